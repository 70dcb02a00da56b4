"""Silver and gold kept current while appointment records and their changes stream in.

Every micro-batch merges its records and changes into stored silver by key, carries the gold
totals forward and publishes both. Stored silver is the only state: it knows the newest version
and the changes of every appointment, so records may come late, twice or out of order. A batch
that is repeated after a failure finds its rows there and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clinicflow.plans.appointments import silver_rows
from clinicflow.plans.changes import change_summary
from clinicflow.plans.running_totals import carry_forward, publish_totals
from clinicflow.plans.upserts import upsert
from clinicflow.run import RunContext
from clinicflow.sources.layers import LayerStore

Source = tuple[str, StructType]


def keep_current(
    spark: SparkSession,
    store: LayerStore,
    checkpoint: str,
    appointments: Source | None = None,
    changes: Source | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Apply arriving Parquet files of appointment records, of changes, or of both, each given as a
    folder and its columns. Changes alone need silver in the store. ``checkpoint`` keeps the
    progress, apart from the data."""
    sources = {name: source for name, source in (("appointment", appointments), ("change", changes)) if source}
    streams = []
    for name, (folder, schema) in sources.items():
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        others = [F.lit(None).cast(of).alias(other) for other, (_, of) in sources.items() if other != name]
        streams.append(rows.select(F.struct("*").alias(name), *others))
    stream = streams[0] if len(streams) == 1 else streams[0].unionByName(streams[1])

    def merge(batch: DataFrame, batch_id: int) -> None:
        live = LayerStore(batch.sparkSession, store.root, store.settings)

        def arrived(name: str) -> DataFrame | None:
            return batch.where(F.col(name).isNotNull()).select(f"{name}.*") if name in sources else None

        if len(sources) > 1:  # a single source is read once
            batch.persist()
        records, changed = arrived("appointment"), arrived("change")
        upsert(
            live, RunContext(),
            None if records is None else silver_rows(records, store.settings),
            None if changed is None else change_summary(changed),
            before_publish=lambda version, old, new: carry_forward(live, version, old, new),
        )
        publish_totals(live)
        batch.unpersist()

    return stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
