"""Landing of CSV deliveries that contain broken records.

A record is broken when its number of fields differs from the header's. Broken records go to a
table of their own with their file and text, neither padded nor cut to fit, and have no say in the
column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.plans.refresh import land_bronze
from clinicflow.run import RunContext
from clinicflow.sources.layers import LayerStore
from clinicflow.sources.tables import has_whole_lines, read_csv, write_csv
from clinicflow.storage import fresh_location

BROKEN_TABLE = "appointments_broken"
QUOTED = r'"(?:[^"]|"")*"'


def field_count(record: Column | str) -> Column:
    """Fields of a CSV record: separators outside quotes, plus one."""
    return F.regexp_count(F.regexp_replace(record, QUOTED, ""), F.lit(",")) + 1


def read_records(spark: SparkSession, folder: str, multi_line: bool = True) -> DataFrame:
    """Every record below ``folder`` with its fields as text, the ``_file`` it is in and, for broken
    ones only, its text in ``_record``."""
    names = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(folder).columns
    schema = ", ".join([f"`{name}` string" for name in names] + ["_record string"])
    reader = spark.read.option("columnNameOfCorruptRecord", "_record").option("columnPruning", False).schema(schema)
    records = reader.csv(
        folder, header=True, multiLine=multi_line, escape='"', mode="PERMISSIVE", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return records.select("*", F.col("_metadata.file_name").alias("_file"))


def land_damaged_csv(spark: SparkSession, folder: str, store: LayerStore, run: RunContext | None = None) -> int:
    """Land the good records as bronze, gated as any landing and typed by their own values, and
    write the broken ones to the table ``appointments_broken``. Returns the rows landed."""
    multi_line = not has_whole_lines(spark, folder)
    records = read_records(spark, folder, multi_line)
    first = records.columns[0]
    broken = records.where(F.col("_record").isNotNull())
    store.write(
        broken.select(first, field_count("_record").alias("fields"), F.col("_file").alias("file"), F.col("_record").alias("record_text")),
        "bronze", BROKEN_TABLE,
    )
    good = fresh_location(spark, "good_records")
    write_csv(records.where(F.col("_record").isNull()).drop("_record", "_file"), good)
    return land_bronze(read_csv(spark, good, multi_line=multi_line), store, run or RunContext())
