"""Connected components over a node-to-group membership table.

Records that share an attribute value (a phone number, an e-mail) belong to one group.
Members are never paired with each other. Every node points at a node with a smaller or
equal id. In each round a group takes the smallest id that its members' pointers lead to,
and offers it to the members and to the nodes they point at, while every pointer also skips
one step ahead. The number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.storage import ensure_checkpoint_dir


def connected_components(
    nodes: DataFrame,
    memberships: DataFrame,
    node_col: str = "node",
    group_col: str = "group",
) -> DataFrame:
    """Return ``(node, component)`` with component = the smallest node id connected to it.

    ``nodes`` holds every node (one column ``node_col``); ``memberships`` holds
    ``(node_col, group_col)`` rows. Nodes without groups are their own component. Each
    round is checkpointed to the session's shared folder.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    members = memberships.select(F.col(node_col).alias("n"), F.col(group_col).alias("g")).distinct().checkpoint()
    linked = members.groupBy("n").agg(F.first("n").alias("parent")).checkpoint()
    moved = not linked.isEmpty()
    while moved:
        ahead = linked.select(F.col("n").alias("parent"), F.col("parent").alias("ahead"))
        pointers = linked.join(ahead, "parent")
        group_low = members.join(pointers, "n").groupBy("g").agg(F.min("ahead").alias("low"))
        offers = members.join(group_low, "g").groupBy("n").agg(F.min("low").alias("low"))
        moves = pointers.join(offers, "n").select(
            F.explode(
                F.array(
                    F.struct(F.col("n"), F.least("low", "ahead").alias("parent"), F.col("parent").alias("was")),
                    F.struct(F.col("parent").alias("n"), F.col("low").alias("parent"), F.lit(None).alias("was")),
                )
            ).alias("move")
        )
        updated = (
            moves.groupBy("move.n").agg(F.min("move.parent").alias("parent"), F.max("move.was").alias("was"))
        ).checkpoint()
        moved = not updated.where(F.col("parent") != F.col("was")).isEmpty()
        linked = updated.drop("was")
    labels = linked.select("n", F.col("parent").alias("component"))
    return (
        nodes.select(F.col(node_col).alias("n")).distinct().join(labels, "n", "left")
        .select(F.col("n").alias(node_col), F.coalesce("component", "n").alias("component"))
    )
