"""Spark settings sized for a given input volume.

The library sets nothing on a session by itself. These are the settings a cluster run of
the jobs is meant for: adaptive execution (partition coalescing, skew splitting for joins
and rebalanced writes), shuffle partitions sized so each holds about ``target_bytes``, and
scan splits of the same size.
"""

from __future__ import annotations

MB = 1024 * 1024


def recommended_settings(input_bytes: int, target_bytes: int = 256 * MB) -> dict[str, str]:
    partitions = max(200, -(-input_bytes // target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
