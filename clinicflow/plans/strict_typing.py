"""Strict typing: name every text value that typing would lose, and stop the load for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.plans.appointments import typed_rows
from clinicflow.settings import APPOINTMENTS, PipelineSettings
from clinicflow.sources.layers import LayerStore

REPORT_TABLE = "lost_values"


class StrictTypingError(ValueError):
    """Raised by a strict load; ``columns`` names the columns with lost values."""

    def __init__(self, columns: list[str]):
        self.columns = columns
        super().__init__(f"typing would lose values of {', '.join(columns)}; see the table {REPORT_TABLE}")


def lost_values(raw: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """Each text that is not NULL but would be once typed, with its rows and first sequence."""
    columns = (*settings.double_cols, *settings.int_cols, *settings.ts_cols)
    both = typed_rows(raw.withColumns({f"{c}_text": F.col(c).cast("string") for c in columns}), settings)
    texts = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNull(), F.col(f"{c}_text")).alias("value")) for c in columns
    ])
    lost = both.select(settings.version_col, F.inline(texts)).where("value IS NOT NULL")
    return lost.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.min(settings.version_col).alias("first_seq")
    )


def report_lost_values(raw: DataFrame, store: LayerStore) -> DataFrame:
    """Write the report of lost values beside the gold tables and return it as stored."""
    store.write(lost_values(raw, store.settings), "gold", REPORT_TABLE)
    return store.read("gold", REPORT_TABLE)


def require_typed(raw: DataFrame, store: LayerStore) -> None:
    """Write the report, then raise :class:`StrictTypingError` when it has any row."""
    columns = report_lost_values(raw, store).select("column_name").distinct().orderBy("column_name").collect()
    if columns:
        raise StrictTypingError([r["column_name"] for r in columns])
