"""Composite plans: bronze landing, silver cleaning, gold marts, reports and refresh runs."""
