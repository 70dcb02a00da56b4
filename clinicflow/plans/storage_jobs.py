"""Jobs about storage itself: schema validation before landing, a table round trip
across sessions, and a month-partitioned export of silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.sources.tables import save_table, write_parquet

# Required raw columns and the type families each may arrive as.
REQUIRED_RAW_COLUMNS = (
    ("appointment_id", ("string", "integer")),
    ("doctor_id", ("string", "integer")),
    ("department", ("string",)),
    ("city", ("string",)),
    ("status", ("string",)),
    ("gender", ("string",)),
    ("age", ("string", "numeric")),
    ("wait_time_mins", ("string", "numeric")),
    ("bill_amount", ("string", "numeric")),
    ("rating", ("string", "numeric")),
    ("tip_amount", ("string", "numeric")),
    ("visit_date", ("string", "date", "timestamp")),
    ("_ingest_seq", ("integer",)),
)


class SchemaCheckError(ValueError):
    """Raised when required columns are missing or of an unacceptable type."""


def _families(dtype: T.DataType) -> set[str]:
    if isinstance(dtype, T.StringType):
        return {"string"}
    if isinstance(dtype, T.IntegralType):
        return {"integer", "numeric"}
    if isinstance(dtype, T.NumericType):
        return {"numeric"}
    if isinstance(dtype, T.DateType):
        return {"date"}
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return {"timestamp"}
    return set()


def schema_report(spark: SparkSession, schema: T.StructType, required=REQUIRED_RAW_COLUMNS) -> DataFrame:
    """One row per required column: present, its type name, and whether it is acceptable."""
    fields = {f.name: f.dataType for f in schema.fields}
    rows = []
    for name, allowed in required:
        dtype = fields.get(name)
        ok = dtype is not None and bool(_families(dtype) & set(allowed))
        rows.append((name, dtype is not None, dtype.simpleString() if dtype is not None else None, ok))
    return spark.createDataFrame(rows, "column_name string, present boolean, input_type string, acceptable boolean")


def check_schema(spark: SparkSession, schema: T.StructType, required=REQUIRED_RAW_COLUMNS) -> DataFrame:
    """The schema report; raises naming every missing or unacceptable column."""
    report = schema_report(spark, schema, required)
    bad = [(r["column_name"], r["input_type"]) for r in report.collect() if not r["acceptable"]]
    if bad:
        detail = ", ".join(f"{c} ({t or 'missing'})" for c, t in bad)
        raise SchemaCheckError(f"raw appointment feed rejected: {detail}")
    return report


def row_sums(df: DataFrame) -> dict[str, Column]:
    """Aggregates that are equal for equal rows in any order, copies counted: the sums of the four
    quarters of every row's SHA-256. They need no shuffle of rows."""
    row = F.to_json(F.struct(*[F.col(f"`{c}`").cast("string").alias(f"c{k}") for k, c in enumerate(df.columns)]))
    quarters = [F.conv(F.substr(F.sha2(row, 256), F.lit(at), F.lit(16)), 16, 10) for at in (1, 17, 33, 49)]
    return {f"sum{k}": F.sum(quarter.cast("decimal(20,0)")) for k, quarter in enumerate(quarters)}


def table_roundtrip(build, spark: SparkSession, table: str, location: str) -> DataFrame:
    """Write ``build(spark)`` as ``table`` at ``location``, read it back, then overwrite
    it from a new session with the same rows built there. Returns one row of findings."""
    first = build(spark)
    written = save_table(first, table, location, **row_sums(first))
    read_back = spark.table(table)
    same_schema = [(f.name, f.dataType.simpleString()) for f in first.schema] == [
        (f.name, f.dataType.simpleString()) for f in read_back.schema
    ]
    other = spark.newSession()
    try:
        save_table(build(other), table, location)
        rewrite_ok = True
    except Exception:
        rewrite_ok = False
    final = spark.read.parquet(location)
    read = final.agg(F.count(F.lit(1)).alias("rows"), *[F.coalesce(v, F.lit(0)).alias(k) for k, v in row_sums(final).items()]).first()
    return spark.createDataFrame(
        [(written["rows"], read["rows"], read.asDict() == written, same_schema, rewrite_ok)],
        "rows_written long, rows_read long, same_rows boolean, same_schema boolean, rewrite_ok boolean",
    )


def export_by_month(silver: DataFrame, location: str) -> int:
    """Replace ``location`` with silver partitioned by ``visit_month`` (yyyy-MM of the
    event date; NULL dates in their own partition).

    Rows are rebalanced by month before the write: each task writes few files, and
    adaptive execution splits a month holding a large share of rows across several tasks
    instead of giving it to one."""
    out = silver.withColumn("visit_month", F.date_format("event_date", "yyyy-MM"))
    out = out.hint("rebalance", "visit_month")
    return write_parquet(out, location, "overwrite", ("visit_month",))["rows"]


def read_month_export(spark: SparkSession, location: str, schema: T.StructType, month: str | None = None) -> DataFrame:
    """Read the export back; with ``month`` only that partition's folder is scanned."""
    df = spark.read.schema(schema).parquet(location)
    return df.where(F.col("visit_month") == month) if month else df
