"""Continuous bronze landing of arriving appointment files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicflow.plans.appointments import add_lineage
from clinicflow.run import RunContext
from clinicflow.settings import APPOINTMENTS, PipelineSettings


def land_stream(
    spark: SparkSession,
    source: str,
    schema,
    target: str,
    checkpoint: str,
    settings: PipelineSettings = APPOINTMENTS,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each micro-batch of newly arrived files to bronze with lineage columns
    (``_batch_id`` per micro-batch). Every batch is written to its own folder, replaced
    if the batch is re-run, so a restart neither loses nor doubles rows."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run = RunContext()
        stamped = add_lineage(batch, settings.source_label, run)
        stamped = stamped.withColumn("_batch_id", F.concat(F.col("_batch_id"), F.lit(f"_{batch_id:06d}")))
        stamped.write.mode("overwrite").parquet(f"{target}/micro_batch={batch_id:06d}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
