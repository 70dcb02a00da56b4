"""Structured Streaming jobs: continuous landing, change-feed merge and daily revenue.

Each job reads arriving files as a stream, keeps its progress in a checkpoint folder
separate from the data, and writes every micro-batch idempotently (a re-run of the same
batch id after a failure rewrites that batch's output instead of adding to it).
"""
