"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from clinicflow.storage import fresh_location


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and return it as read from there.

    Later steps read the files instead of computing the rows again, also after the loss of
    an executor.
    """
    location = fresh_location(df.sparkSession, purpose)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


ARROW_TYPES = {
    "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
}
#: Rows that a function over frames sees at a time.
FRAME_ROWS = 500
BATCH_SETTING, SPARK_DEFAULT = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"


def keep_batches_small(df: DataFrame) -> None:
    """Hand texts to Python ``FRAME_ROWS`` at a time, unless the session has a number of its own.

    Spark's default of 10,000 rows suits short rows, not whole documents.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, SPARK_DEFAULT) == SPARK_DEFAULT:
        df.sparkSession.conf.set(BATCH_SETTING, str(FRAME_ROWS))


def map_frames(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` in small frames, so that long texts and what is made of them stay few in
    memory. Values are plain Python objects, with None for null; ids keep all their digits."""
    keep_batches_small(df)
    names = [column.split() for column in schema.split(", ")]
    fields = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (
            pd.DataFrame({k: pd.Series(v, dtype=object) for k, v in batch.slice(at, FRAME_ROWS).to_pydict().items()})
            for batch in batches
            for at in range(0, batch.num_rows, FRAME_ROWS)
        )
        for frame in function(frames):
            yield pa.RecordBatch.from_pandas(frame, fields, preserve_index=False)

    return df.mapInArrow(run, schema)
