"""Merkle manifests: one root digest for a dataset, and a short proof for every row.

Rows are the leaves of one tree per group (such as a source); the groups' roots are the leaves
of a last tree. In every tree up to ``arity`` consecutive nodes become the digest of their
concatenation, until one node is left. Each level of all trees is one self-join: a node's
siblings have computed indices, and the node in slot 0 of every run emits the parent.

Digests are SHA-256. What is digested is always text; digests enter it as lowercase hex digits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.numbering import numbered
from clinicflow.llm.tables import saved

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*fields: str | Column) -> Column:
    """Hex digest of a row's fields: ``-`` for a null, else the UTF-8 byte count, ``:`` and the value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _node(children: Column) -> Column:
    """Binary digest of concatenated binary digests."""
    return F.unhex(F.sha2(_hex(children), 256))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the digests that stand before and after them in their run.

    The sibling of a node in a binary tree is at its index XOR 1; otherwise the siblings' slots
    are the node's own slot plus 1, 2 and so on, modulo the arity.
    """
    at, slot = F.col("at"), F.col("at") % arity
    out = nodes
    for offset in range(1, arity):
        sibling = at.bitwiseXOR(1) if arity == 2 else at - slot + (slot + offset) % arity
        others = nodes.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("digest").alias(f"_{offset}"))
        out = out.join(others, (F.col("tree") == F.col("_tree")) & (sibling == F.col("_at")), "left").drop("_tree", "_at")
    run = F.array("digest", *[f"_{offset}" for offset in range(1, arity)])
    nothing = F.lit(b"")

    def in_slots(wanted) -> Column:
        found = [F.coalesce(F.get(run, (F.lit(s + arity) - slot) % arity), nothing) for s in range(arity)]
        return F.concat(*[F.when(wanted(F.lit(s)), digest).otherwise(nothing) for s, digest in enumerate(found)])

    return out.select(*nodes.columns, in_slots(lambda s: s < slot).alias("before"), in_slots(lambda s: s > slot).alias("after"))


def _levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees in ``nodes``, the leaves first.

    ``tree`` names a node's tree, ``at`` its index from 0 there, ``n`` the nodes of that tree on
    this level. A tree ends at the level where it has one node.
    """
    widest = nodes.agg(F.max("n")).first()[0] or 0
    levels = [saved(_with_siblings(nodes, arity), "merkle_level")]
    while widest > 1:
        widest = -(-widest // arity)
        slot_zero = levels[-1].where((F.col("n") > 1) & (F.col("at") % arity == 0))
        parents = slot_zero.select(
            "tree", F.expr(f"at div {arity}").alias("at"), F.expr(f"(n + {arity - 1}) div {arity}").alias("n"),
            _node(F.concat("digest", "after")).alias("digest"),
        )
        levels.append(saved(_with_siblings(parents, arity), "merkle_level"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree."""
    tops = [level.where("n = 1").select("tree", "digest") for level in levels]
    out = tops[0]
    for more in tops[1:]:
        out = out.unionByName(more)
    return out


def _with_paths(levels: list[DataFrame], arity: int) -> DataFrame:
    """The leaves with ``path``: what stands before and after them and each of their ancestors."""
    below = None
    for level in reversed(levels):
        step = F.struct("before", "after")
        own = F.filter(F.array(step), lambda _: F.col("n") > 1)
        if below is None:
            below = level.withColumn("path", own)
            continue
        above = below.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("path").alias("_path"))
        parent = (F.col("tree") == F.col("_tree")) & (F.expr(f"at div {arity}") == F.col("_at")) & (F.col("n") > 1)
        path = F.when(F.col("_path").isNull(), own).otherwise(F.concat(own, "_path"))
        below = level.join(above, parent, "left").withColumn("path", path).drop("_tree", "_at", "_path")
    return below


def merkle_manifest(
    rows: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "source",
    key: str = "doc_id",
    arity: int = 3,
    keep: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per input row: the ``key`` column, ``leaf``, ``subroot`` (its group's root),
    ``root`` and ``path``, from which :func:`folded` computes the root again.

    ``keep`` names further values of the input row to return. Groups are ordered by value, null
    first; leaves of a group by key (null first), then by digest, so repeated keys have a fixed
    order, and rows that are equal throughout are leaves of their own. A lone leaf is the root of
    its group. An empty text differs from a null one. Columns other than ``fields`` don't count.
    An empty table gives an empty manifest.
    """
    if arity < 2:
        raise ValueError("a run of siblings needs at least two nodes")
    kept = F.struct(F.col(key).alias("key"), *[value.alias(name) for name, value in (keep or {}).items()])
    leaves = saved(
        rows.select(
            F.col(group).alias("part"), F.col(key).alias("key"), row_digest(*fields).alias("leaf"),
            F.monotonically_increasing_id().alias("row"), kept.alias("kept"),
        ),
        "merkle_leaves",
    )
    placed = numbered(leaves, "part", "key", "leaf", "row").withColumnRenamed("at", "place")
    trees = saved(placed.groupBy("part").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("n")), "merkle_trees")
    nodes = placed.join(trees.withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "n", F.unhex("leaf").alias("digest"), "kept"
    )
    return _joined_paths(saved(nodes, "merkle_nodes"), arity).select(
        F.col("kept.key").alias(key), _hex(F.col("digest")).alias("leaf"),
        *[F.col(f"kept.{name}").alias(name) for name in keep or {}], "subroot", "root", "path",
    )


def _joined_paths(nodes: DataFrame, arity: int) -> DataFrame:
    """Leaves with the digests of their tree and of the last tree, and the path through both."""
    levels = _levels(nodes, arity)
    subroots = numbered(_tops(levels), "tree")
    last = subroots.select(
        F.lit(0).cast("long").alias("tree"), "at", F.lit(subroots.count()).cast("long").alias("n"), "digest",
        F.col("tree").alias("group_tree"),
    )
    last_levels = _levels(last, arity)
    root = _tops(last_levels).first()
    ends = _with_paths(last_levels, arity).select(
        F.col("group_tree").alias("_tree"), _hex(F.col("digest")).alias("subroot"), F.col("path").alias("_path")
    )
    leaves = _with_paths(levels, arity).join(saved(ends, "merkle_subroots"), F.col("tree") == F.col("_tree"))
    whole = leaves.withColumn("path", F.concat("path", "_path"))
    return whole.withColumn("root", F.lower(F.hex(F.lit(bytes(root["digest"]) if root else None))))


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a row with the digest ``leaf`` has at the end of ``path``, as hex digits."""
    start = F.unhex(F.col(leaf) if isinstance(leaf, str) else leaf)
    steps = F.col(path) if isinstance(path, str) else path
    return _hex(F.aggregate(steps, start, lambda node, step: _node(F.concat(step["before"], node, step["after"]))))


def siblings(path: Column | str = "path") -> Column:
    """The digests on a path as hex digits: from the leaf's run to the root's, left to right."""
    steps = F.col(path) if isinstance(path, str) else path
    return F.array_join(F.transform(steps, lambda step: _hex(F.concat(step["before"], step["after"]))), "")
