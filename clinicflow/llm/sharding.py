"""Shards of nearly equal size, cut at sampled splitters.

Records are ordered by a hash of their text, so equal texts stand together. A sample of the
records, drawn by size, gives boundaries that cut this order into many small ranges. Ranges that
turn out overfull are sampled again and subdivided. Whole ranges are then dealt to the shards.

What the driver sees is bounded by the number of ranges, whatever the size of the data.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import saved

#: What a record takes besides its text.
RECORD_BYTES = 8
#: Ranges that an average shard is made of, and sampled records per range.
RANGES, DRAWS = 200, 16
#: No record's hash is lower.
LOWEST = -(1 << 63)


@dataclass(frozen=True)
class Splitters:
    """Drawn keys (text hash, record hash) in ascending order; a range starts at each.

    Only a text that fills several ranges is cut inside: its first range starts before all its
    records.
    """

    texts: np.ndarray
    records: np.ndarray

    def merged(self, other: Splitters) -> Splitters:
        both = np.stack([np.concatenate([self.texts, other.texts]), np.concatenate([self.records, other.records])], 1)
        both = np.unique(both, axis=0)
        return Splitters(both[:, 0], both[:, 1])

    def inside_text(self) -> np.ndarray:
        """Which ranges start inside a text."""
        return np.concatenate([[False], self.texts[1:] == self.texts[:-1]])[: len(self.texts)]

    def ranges(self, text: Column, record: Column) -> Column:
        """Number of the range that a key falls into."""
        starts = _sortable(self.texts, np.where(self.inside_text(), self.records, LOWEST))

        @F.pandas_udf("int")
        def find(texts: pd.Series, records: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(starts, _sortable(texts.to_numpy(), records.to_numpy()), side="right"), dtype="int32")

        return find(text, record)


def _sortable(texts: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Pairs of signed numbers as 16 bytes each that sort alike."""
    pairs = np.stack([texts, records], 1).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(pairs.astype(">u8")).view("S16").ravel()


def _keyed(records: DataFrame, text: str, key: str) -> DataFrame:
    """Records with their size and the two hashes that order them. The record's hash ends in one
    of the row's number, which tells repeated rows apart."""
    row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(0xFFFFFFFF)
    return records.withColumns({
        "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES,
        "text_crc32": F.crc32(F.coalesce(text, F.lit(""))),
        "_text": F.xxhash64(F.coalesce(text, F.lit(""))),
        "_record": F.xxhash64(key).bitwiseAND(~0xFFFFFFFF).bitwiseOR(row),
    })


def _draw(keys: DataFrame, width: float, seed: int) -> Splitters:
    """Splitters about ``width`` apart, from records drawn with a chance in proportion to their load."""
    step = width / DRAWS
    chance = F.pmod(F.xxhash64("_text", "_record", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    drawn = keys.where(F.col("load") > chance * step).select("_text", "_record", F.greatest("load", F.lit(step)).alias("weight"))
    sample = drawn.toPandas().sort_values(["_text", "_record"])
    before = (sample["weight"].cumsum() - sample["weight"]) // width
    starts = sample[before.diff().fillna(0) > 0]
    return Splitters(starts["_text"].to_numpy(np.int64), starts["_record"].to_numpy(np.int64))


def _deal(ranges: pd.DataFrame, splitters: Splitters, shards: int) -> pd.DataFrame:
    """Give every range a shard, the largest first, always to the least filled shard.

    Ranges cut inside one text stay together where they fit.
    """
    inside = np.concatenate([[False], splitters.inside_text()])
    unit = np.cumsum(~inside)[ranges["range"].to_numpy()]
    share = ranges["bytes"].sum() / shards
    filled = [(0, shard) for shard in range(shards)]
    heapq.heapify(filled)
    chosen = {}
    groups = [group for _, group in ranges.groupby(unit)]
    whole = [group for group in groups if len(group) == 1 or group["bytes"].sum() <= share]
    pieces = [group.iloc[[i]] for group in groups if len(group) > 1 and group["bytes"].sum() > share for i in range(len(group))]
    for group in sorted(whole + pieces, key=lambda g: (-g["bytes"].sum(), g["range"].iloc[0])):
        parts = [group] if filled[0][0] + group["bytes"].sum() <= share else [group.iloc[[i]] for i in range(len(group))]
        for part in parts:
            load, shard = heapq.heappop(filled)
            chosen.update(dict.fromkeys(part["range"], shard))
            heapq.heappush(filled, (load + int(part["bytes"].sum()), shard))
    dealt = ranges.assign(shard=ranges["range"].map(chosen)).sort_values(["shard", "range"])
    return dealt.assign(first=dealt.groupby("shard")["rows"].cumsum() - dealt["rows"])


def sharded(records: DataFrame, shards: int = 24, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``records`` with ``size`` (UTF-8 bytes of the text plus ``RECORD_BYTES``), ``text_crc32``,
    ``shard`` from 0 and ``slot``, the record's place from 0 in its shard. Input columns of these
    names are replaced.

    The shards' sizes are nearly equal: they differ by about a range (a ``RANGES``-th of a shard),
    or by a record larger than that. Equal texts share a shard unless they would overfill it. A
    null text counts as empty. Null and repeated keys and repeated rows are records like others.
    With fewer records than shards, some shards stay empty.
    """
    keyed = _keyed(records, text, key)
    keys = saved(keyed.select("size", "_text", "_record"), "shard_keys")
    total, rows = keys.agg(F.sum("size"), F.count(F.lit(1))).first()
    # A range is bounded in bytes and in records: each record also counts as much as an average one.
    keys = keys.withColumn("load", F.col("size") + (total or 0) / max(rows, 1))
    width = max(2 * (total or 0) / (shards * RANGES), 1.0)
    splitters, seed = _draw(keys, width, 0), 0
    while True:
        placed = keys.withColumn("range", splitters.ranges(F.col("_text"), F.col("_record")))
        ranges = placed.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.sum("load").alias("load"), F.max("load").alias("largest")
        ).toPandas()
        # What is left without the largest record can be cut off.
        overfull = ranges[ranges["load"] - ranges["largest"] > 2 * width]["range"].tolist()
        if not overfull:
            break
        seed += 1
        finer = splitters.merged(_draw(placed.where(F.col("range").isin(overfull)), width / 2, seed))
        if len(finer.texts) == len(splitters.texts):
            break
        splitters = finer
    session = records.sparkSession
    dealt = _deal(ranges, splitters, shards)[["range", "shard", "first"]]
    # One row per range.
    places = F.broadcast(session.createDataFrame(dealt.astype("int64").values.tolist(), "_range long, _shard int, _first long"))
    ranged = keyed.withColumn("_range_of", splitters.ranges(F.col("_text"), F.col("_record")))
    place = F.row_number().over(Window.partitionBy("_range_of").orderBy("_text", "_record")) - 1
    return (
        ranged.withColumn("_place", place)
        .join(places, F.col("_range_of") == F.col("_range"))
        .withColumns({"shard": F.col("_shard"), "slot": F.col("_first") + F.col("_place")})
        .drop("_text", "_record", "_range_of", "_place", "_range", "_shard", "_first")
    )


def write_shards(records: DataFrame, location: str, shards: int = 24) -> None:
    """Write ``records`` to one folder per shard, ``shard=0`` and so on, below ``location``."""
    sharded(records, shards).write.partitionBy("shard").parquet(location)
