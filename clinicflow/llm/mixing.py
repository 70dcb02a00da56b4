"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words by weight, and each of its documents the same
fractional number of copies. The whole part is taken as it is. The fractions are settled in
pairs: mass moves at random from one document to the other, in proportion to their sizes,
until one of the two is taken or left. Every move keeps the source's expected words exactly
as they were, so a source ends within one document of its target. Pairs are settled inside
small random groups; the one undecided document of each group goes on to the next level of
the reduction tree, until one per source is left, which is rounded.

Only DataFrame functions are used, and all randomness comes from hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import saved
from clinicflow.llm.words import WORD_PATTERN

#: Undecided documents that meet in one group of the reduction tree.
GROUP = 32
#: A document is repeated at most so many times.
MOST_COPIES = 3


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source, weight``: distinct sources in code point order, nulls last, weighted in turn.

    ``sources`` holds one row per source; this one small table is ordered as a whole.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.select("source", F.get(F.array(*map(F.lit, map(float, weights))), place).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``target`` to ``source, source_size``: each source's words in the mix.

    The mix is as large as all sources together. A source stops at ``MOST_COPIES`` times its
    size; what it leaves goes to the others by weight. Sources are ordered by the level at
    which they stop, so running sums tell which do. Sources without a weight get nothing.
    """
    weighted = weights.select(F.col("source").alias("weighted"), "weight")
    s = sizes.join(weighted, F.col("source").eqNullSafe(F.col("weighted")), "left").select(
        "source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
    )
    most = (MOST_COPIES * F.col("source_size")).cast("double")
    s = s.withColumn("stop", F.when(F.col("weight") > 0, most / F.col("weight")).otherwise(F.lit(float("inf"))))
    everything = Window.partitionBy()
    up_to = Window.orderBy("stop").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    capped = F.when(F.col("weight") > 0, most).otherwise(0.0)
    s = s.select(
        "source", "source_size", "weight", "stop", capped.alias("most"),
        F.sum("source_size").over(everything).alias("total"),
        F.sum("weight").over(everything).alias("weights"),
        F.sum(capped).over(up_to).alias("most_below"),
        F.sum("weight").over(up_to).alias("weight_below"),
    )
    stops = (F.col("weight") > 0) & (F.col("most_below") + F.col("stop") * (F.col("weights") - F.col("weight_below")) <= F.col("total"))
    s = s.withColumn("stops", stops)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("stops"), F.col("most"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("stops"), F.col("weight"))).over(everything)
    target = F.when(F.col("stops") | (F.col("weight") == 0), F.col("most")).otherwise(left * F.col("weight") / open_weight)
    return s.select("source", "source_size", target.alias("target"))


def _settle(one: Column, other: Column, level: int) -> Column:
    """Move mass between two undecided documents until one is settled: ``(settled, left)``."""
    p, q = one["share"], other["share"]
    up = F.least((1 - p) * one["size"], q * other["size"])  # words that may move to the first
    down = F.least(p * one["size"], (1 - q) * other["size"])
    draw = F.pmod(F.xxhash64(one["doc_id"], other["doc_id"], one["size"], F.lit(level)), F.lit(2**52)) / float(2**52)
    gains = draw * (up + down) < down
    first_done = F.when(gains, (1 - p) * one["size"] <= q * other["size"]).otherwise(p * one["size"] <= (1 - q) * other["size"])
    moved = F.when(gains, up).otherwise(-down)
    kept = lambda d, share: F.struct(*[d[f].alias(f) for f in ("doc_id", "size", "whole")], share.alias("share"))
    bounded = lambda share: F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))
    settled = F.when(first_done, kept(one, F.when(gains, 1.0).otherwise(0.0))).otherwise(kept(other, F.when(gains, 0.0).otherwise(1.0)))
    left = F.when(first_done, kept(other, bounded(q - moved / other["size"]))).otherwise(kept(one, bounded(p + moved / one["size"])))
    return F.struct(settled.alias("settled"), left.alias("left"))


def _level(undecided: DataFrame, level: int) -> DataFrame:
    """Settle all but one document of each group: ``source, groups, done, left``."""

    def step(state: Column, document: Column) -> Column:
        pair = _settle(state["left"], document, level)
        return F.struct(F.concat(state["done"], F.array(pair["settled"])).alias("done"), pair["left"].alias("left"))

    document = F.struct("doc_id", "size", "whole", "share")
    groups = undecided.groupBy("source", "groups", F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), "groups").alias("group")).agg(
        F.array_sort(F.collect_list(document)).alias("members")
    )
    first = F.struct(F.slice("members", 1, 0).alias("done"), F.get("members", F.lit(0)).alias("left"))
    state = F.aggregate(F.slice("members", 2, F.size("members")), first, step)
    return groups.select("source", "groups", state.alias("state")).select("source", "groups", "state.done", "state.left")


def _groups(documents: str | Column) -> Column:
    return F.ceil(F.col(documents) / GROUP if isinstance(documents, str) else documents / GROUP).cast("long")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies`` for every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weights`` has one row per source
    (``source, weight``) and defaults to 5, 2, 1 in turn over the sources in code point
    order. ``size`` counts words, ``copies`` says how often the mix repeats the document and
    ``taken`` is their product. A null source is a source of its own. Documents without words
    are never taken. Ids should be unique; a repeated row is a document of its own.
    """
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size")), "mixing")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents"))
    targets = saved(
        source_targets(sizes, weights if weights is not None else cycled_weights(sizes))
        .join(sizes.select(F.col("source").alias("s"), "documents"), F.col("source").eqNullSafe(F.col("s"))).drop("s"),
        "mixing",
    )
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "documents", F.floor(copies).alias("whole"), (copies - F.floor(copies)).alias("share")
    )
    open_ = (F.col("size") > 0) & (F.col("share") > 0)
    decided = planned.where(~open_).select("doc_id", "source", "size", F.when(F.col("size") > 0, F.col("whole")).otherwise(0).alias("copies"))
    undecided = planned.where(open_).withColumn("groups", _groups("documents"))
    most = targets.agg(F.max("documents")).first()[0] or 0
    level = 0
    rounded = lambda d: (d["whole"] + F.round(d["share"])).cast("long")
    while most > 0:
        settled = saved(_level(undecided, level), "mixing")
        done = settled.select("source", F.explode("done").alias("d"))
        last = settled.where("groups = 1").select("source", F.col("left").alias("d"))
        decided = decided.unionByName(
            done.unionByName(last).select(F.col("d.doc_id").alias("doc_id"), "source", F.col("d.size").alias("size"), rounded(F.col("d")).alias("copies"))
        )
        undecided = settled.where("groups > 1").select("source", "left.*", _groups("groups").alias("groups"))
        most = -(-most // GROUP) if most > GROUP else 0
        level += 1
    return decided.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
