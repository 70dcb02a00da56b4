"""Skew-tolerant lookups of dimension rows for fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    salt_by: Sequence[str] = (),
    salt_buckets: int = 1,
) -> DataFrame:
    """Left join ``dim`` (one row per ``key``) onto ``fact``; no fact row is lost or repeated.

    With ``salt_buckets`` > 1 each fact row gets a deterministic salt from a hash of
    ``salt_by`` (a unique fact column, so a re-run task draws the same salt) and the
    dimension is replicated once per salt value: a key holding a large share of the
    facts is spread over ``salt_buckets`` join tasks instead of one. The dimension grows
    by that factor, which stays small for a per-key dimension. Without salting, adaptive
    execution still splits oversized join partitions at run time.
    """
    if salt_buckets <= 1 or not salt_by:
        return fact.join(dim, key, "left")
    salted = fact.withColumn("__salt", F.pmod(F.xxhash64(*salt_by), F.lit(salt_buckets)).cast("int"))
    spread = dim.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted.join(spread, [key, "__salt"], "left").drop("__salt")
