"""Pipeline settings: table names, column roles and cleaning rules in one frozen object.

The appointments refresh is one preset (``APPOINTMENTS``); another feed with the same
shape only needs another instance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class PipelineSettings:
    project: str = "hospital_analytics"
    source_label: str = "hospital_app"

    # Catalog namespaces and table names of each layer.
    bronze_db: str = "hospital_bronze"
    silver_db: str = "hospital_silver"
    gold_db: str = "hospital_gold"
    raw_table: str = "raw_appointments"
    bronze_table: str = "appointments"
    silver_table: str = "appointments"
    quarantine_table: str = "appointments_quarantine"
    entity_table: str = "entity_kpis"
    category_table: str = "category_kpis"
    daily_table: str = "daily_trends"
    audit_table: str = "pipeline_logs"

    # Column roles.
    key: str = "appointment_id"
    version_col: str = "_ingest_seq"
    entity: str = "doctor_id"
    category: str = "department"
    measure: str = "bill_amount"
    rating: str = "rating"
    status: str = "status"
    event_ts: str = "visit_date"
    age: str = "age"

    # Cleaning rules.
    double_cols: tuple[str, ...] = ("bill_amount", "rating")
    int_cols: tuple[str, ...] = ("age", "wait_time_mins")
    ts_cols: tuple[str, ...] = ("visit_date",)
    required_cols: tuple[str, ...] = ("appointment_id", "doctor_id")
    positive_cols: tuple[str, ...] = ("bill_amount",)
    fill_values: tuple[tuple[str, float], ...] = (("rating", 4.0), ("tip_amount", 0.0))
    title_cols: tuple[str, ...] = ("department", "city")
    lower_cols: tuple[str, ...] = ("status", "gender")

    # Gold rules.
    completed_value: str = "completed"
    allowed_status: tuple[str, ...] = ("completed", "cancelled", "no_show")
    tiers: tuple[tuple[str, int], ...] = (("Gold", 3), ("Silver", 10))
    bottom_tier: str = "Bronze"

    def with_(self, **changes) -> "PipelineSettings":
        return replace(self, **changes)


APPOINTMENTS = PipelineSettings()
