"""Positions of rows in the order of a whole table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import saved

#: ``monotonically_increasing_id`` keeps the partition above this bit and the row below it.
ROW_BITS = 33


def numbered(rows: DataFrame, *order: str, name: str = "at") -> DataFrame:
    """``rows`` with ``name``, their position from 0 when sorted by the ``order`` columns, nulls first.

    Rows are dealt to tasks by ranges of the order and sorted there, so no task sees more than
    its range. They are written once: their places stay the same whenever they are read.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(ranges.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", ROW_BITS)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per range, thus never more than the session has shuffle partitions.
    placed = rows.join(F.broadcast(offsets), part == F.col("_part"))
    at = F.col("_offset") + F.col("_row").bitwiseAND((1 << ROW_BITS) - 1)
    return placed.withColumn(name, at).drop("_row", "_part", "_offset")


def with_own_ids(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, in which every row has a ``doc_id`` of its own.

    Usually that is so already. If ids repeat, or several are null, rows are numbered by id (null
    first) and text while ``work`` runs, and get their own ids back afterwards.
    """
    if docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        return work(docs)
    placed = numbered(docs, "doc_id", "text", name="_own_id")
    done = work(placed.withColumnsRenamed({"doc_id": "_given_id", "_own_id": "doc_id"}))
    return done.withColumn("doc_id", F.col("_given_id")).drop("_given_id")
