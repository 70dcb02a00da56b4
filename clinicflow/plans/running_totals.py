"""Gold totals that are carried forward when silver changes.

For every silver version that an update publishes, the sums behind the gold tables are stored
beside it. The next update takes the rewritten parts' old contribution out and puts the new one
in, so its cost depends on these parts and on the number of totals, not on all of silver. Sums
are exact decimals: nothing is left behind when an appointment is taken out again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.plans import gold
from clinicflow.plans.appointments import completed
from clinicflow.plans.refresh import publish_sums
from clinicflow.sources.layers import LayerStore
from clinicflow.storage import exists

TOTALS_TABLE = "running_totals"
SUMS = ("records", "amount", "amounts", "rating", "ratings")


def _keys(store: LayerStore) -> tuple[str, str, str]:
    return store.settings.entity, store.settings.category, "event_date"


def _totals(store: LayerStore, silver: DataFrame, sign: int = 1) -> DataFrame:
    """Sums per doctor, per department and per day in one table; ``by`` tells which."""
    done = completed(silver, store.settings)
    found = [gold.sums(done, key, store.settings).withColumn("by", F.lit(key)) for key in _keys(store)]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return every.withColumns({c: F.col(c) * sign for c in SUMS}) if sign != 1 else every


def _location(store: LayerStore, version: str) -> str:
    return f"{store.location('gold', TOTALS_TABLE)}/version={version}"


def _current(store: LayerStore) -> DataFrame | None:
    """Totals of the current silver version, added up anew only if no update published it."""
    current = store.current_version_location("silver", store.settings.silver_table)
    if current is None:
        return None
    stored = _location(store, current.rsplit("version=", 1)[1])
    if exists(store.spark, f"{stored}/_SUCCESS"):
        return store.spark.read.parquet(stored)
    return _totals(store, store.read_current("silver", store.settings.silver_table))


def carry_forward(store: LayerStore, version: str, old: DataFrame | None, new: DataFrame) -> None:
    """Store the totals of the coming silver ``version``. They count once it is published."""
    found = [_current(store), None if old is None else _totals(store, old, -1), _totals(store, new)]
    every = reduce(lambda a, b: a.unionByName(b), [part for part in found if part is not None])
    carried = every.groupBy("by", *_keys(store)).agg(*[F.sum(c).cast(every.schema[c].dataType).alias(c) for c in SUMS])
    carried.where("records <> 0").write.mode("overwrite").parquet(_location(store, version))


def publish_totals(store: LayerStore) -> None:
    """Replace the gold tables by those made from the current totals."""
    totals = _current(store)
    if totals is not None:
        publish_sums(store, *[totals.where(F.col("by") == key).select(key, *SUMS) for key in _keys(store)])
