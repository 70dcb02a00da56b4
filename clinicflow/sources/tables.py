"""Sources and sinks.

Tables are stored as Parquet at explicit locations and registered in the session catalog,
so a new session can overwrite leftovers of an earlier run instead of failing on an
existing managed-table folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinicflow.storage import exists

#: Columns of the raw tables, for sources that don't carry types.
HOSPITAL_SCHEMAS = {
    "raw_appointments": "_ingest_seq long, appointment_id string, doctor_id long, patient_id long, department string, "
    "city string, status string, gender string, age string, wait_time_mins string, bill_amount string, rating string, "
    "tip_amount double, visit_date string, treatment string, received_at timestamp_ntz, notes string",
    "doctors": "doctor_id long, doctor_code string, full_name string, department string, specialty string, city string, "
    "hired_on date, consult_fee double, is_active boolean, updated_at timestamp_ntz",
    "patients": "patient_id long, full_name string, gender string, birth_date date, city string, phone string, "
    "email string, insurance_plan string, registered_at timestamp_ntz, updated_at timestamp_ntz",
    "admissions": "admission_id long, patient_id long, doctor_id long, department string, ward string, "
    "admission_type string, admitted_at timestamp_ntz, discharged_at timestamp_ntz, diagnosis_code string, "
    "discharge_notes string, received_at timestamp_ntz",
    "invoices": "invoice_id long, patient_id long, appointment_id string, admission_id long, issued_at timestamp_ntz, "
    "amount double, insurer_paid double, patient_paid double, currency string, payment_method string, status string, "
    "paid_at timestamp_ntz",
    "appointment_changes": "change_id long, appointment_id string, op string, new_status string, new_bill_amount string, "
    "changed_at timestamp_ntz, received_at timestamp_ntz",
}
HOSPITAL_TABLES = tuple(HOSPITAL_SCHEMAS)


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """All raw tables by name, from a catalog namespace, from a folder that holds one folder of CSV
    files per table, or from one with a ``<name>.parquet`` per table."""
    if source.isidentifier():
        return {name: spark.table(f"{source}.{name}") for name in HOSPITAL_TABLES}
    if exists(spark, f"{source.rstrip('/')}/{HOSPITAL_TABLES[0]}"):
        return {name: read_csv(spark, f"{source.rstrip('/')}/{name}", schema) for name, schema in HOSPITAL_SCHEMAS.items()}
    return {name: read_parquet_table(spark, source, name) for name in HOSPITAL_TABLES}


def read_csv(spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = True) -> DataFrame:
    """CSV files with a header line.

    Without a schema, each column's type is inferred from all of its values: whole numbers
    become long, other numbers (and NaN) double, timestamps timestamp, anything else string.
    Text is kept exactly, surrounding spaces included; empty fields are NULL. Where no text holds
    line breaks, ``multi_line=False`` lets several tasks share a large file.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("preferDate", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("escape", '"')
    )
    if schema is not None:
        return reader.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").schema(schema).csv(path)
    df = reader.option("inferSchema", True).option("samplingRatio", 1.0).csv(path)
    # Whole numbers are read as 64-bit ids and counts whatever their range.
    widen = {f.name: F.col(f.name).cast("bigint") for f in df.schema if f.dataType.simpleString() in ("int", "smallint", "tinyint")}
    return df.withColumns(widen) if widen else df


def has_whole_lines(spark: SparkSession, path: str) -> bool:
    """Whether every record of the CSV files at ``path`` is one line, so that tasks can share a file.

    False as well where a line alone can't tell: at carriage returns, blank lines and stray quotes."""
    lines = spark.read.option("lineSep", "\n").text(path)
    unquoted = F.regexp_replace(F.replace("value", F.lit('""'), F.lit("")), '(?<=^|,)"[^"]*"(?=,|$)', "")
    return lines.where(F.col("value").contains("\r") | F.col("value").rlike(r"^\s+$") | unquoted.contains('"')).isEmpty()


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a header CSV folder that :func:`read_csv` reads back value for value."""
    out = df.repartition(files) if files else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", "")
        .csv(path)
    )


def ensure_namespace(spark: SparkSession, db: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{db}`{loc}")


def observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, Observation]:
    """``df`` instrumented to report a row count (``rows``) and any extra aggregate
    metrics during the next action that runs over it."""
    obs = Observation(f"{name}_{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *[m.alias(k) for k, m in metrics.items()]), obs


def write_parquet(
    df: DataFrame,
    location: str,
    mode: str = "overwrite",
    partition_by: tuple[str, ...] = (),
    **metrics,
) -> dict:
    """Write Parquet files at ``location``; return the rows written and any extra
    metrics, observed during the write itself (no second pass over the data)."""
    out, obs = observed(df, "write", **metrics)
    # Replacing a folder replaces all of it, whatever overwrite mode the session prefers.
    writer = out.write.format("parquet").mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return {k: (0 if v is None else v) for k, v in obs.get.items()}


def save_table(
    df: DataFrame,
    table: str,
    location: str,
    mode: str = "overwrite",
    partition_by: tuple[str, ...] = (),
    **metrics,
) -> dict:
    """Write ``df`` as the named catalog table stored at ``location`` and return the rows
    written (``rows``) plus any extra metrics, observed during the write.

    The files come first and the catalog entry after them. A catalog that doesn't know the
    table yet, as in a new process, therefore never makes an append replace earlier rows."""
    written = write_parquet(df, location, mode, partition_by, **metrics)
    register_table(df.sparkSession, table, location)
    return written


def forget_table(spark: SparkSession, table: str) -> None:
    """Drop a catalog entry, whether it is an external table or a view. Files stay."""
    if spark.catalog.tableExists(table):
        kind = "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {table}")


def register_table(spark: SparkSession, table: str, location: str) -> None:
    """Point the catalog name at the Parquet files at ``location``, with their present columns
    and partitions. Tables are external: an earlier entry goes without its files."""
    forget_table(spark, table)
    spark.catalog.createTable(table, path=location, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
