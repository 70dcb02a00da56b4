"""Versioned tables: only published versions become current, newest first."""

from clinicflow.sources.layers import LayerStore
from clinicflow.storage import fresh_location


def test_current_version_is_newest_published(spark):
    store = LayerStore(spark, fresh_location(spark, "test-storage"))
    one = spark.range(3).toDF("x")
    two = spark.range(5).toDF("x")
    store.write_version(one, "silver", "t", "20240101T000000000000_a")
    assert store.current_version_location("silver", "t") is None
    store.publish_version("silver", "t", "20240101T000000000000_a")
    store.write_version(two, "silver", "t", "20240102T000000000000_b")
    # Written but not published, as after a failed gate or a stopped run.
    assert store.read_current("silver", "t").count() == 3
    store.publish_version("silver", "t", "20240102T000000000000_b")
    assert store.read_current("silver", "t").count() == 5
    assert spark.table(store.name("silver", "t")).count() == 5
    other = LayerStore(spark.newSession(), store.root)
    assert other.read_current("silver", "t").count() == 5


def test_schema_check_names_missing_and_bad_columns(spark, sf0001):
    import pytest
    from pyspark.sql import functions as F

    from clinicflow import jobs
    from clinicflow.plans.storage_jobs import SchemaCheckError, check_schema, schema_report

    raw = jobs.raw_appointments(spark, sf0001)
    assert all(r["acceptable"] for r in check_schema(spark, raw.schema).collect())
    bad = raw.drop("tip_amount").withColumn("_ingest_seq", F.col("_ingest_seq").cast("string"))
    rows = {r["column_name"]: r for r in schema_report(spark, bad.schema).collect()}
    assert rows["tip_amount"]["present"] is False and rows["tip_amount"]["input_type"] is None
    assert rows["_ingest_seq"]["input_type"] == "string" and rows["_ingest_seq"]["acceptable"] is False
    with pytest.raises(SchemaCheckError, match="tip_amount.*_ingest_seq|_ingest_seq.*tip_amount"):
        check_schema(spark, bad.schema)


def test_row_sums_tell_rows_and_copies_apart(spark):
    from clinicflow.plans.storage_jobs import row_sums

    def sums(*rows):
        df = spark.createDataFrame(rows, "a string, b string")
        return df.agg(*[value.alias(name) for name, value in row_sums(df).items()]).first()

    one, two = ("x", None), (None, "x")
    assert sums(one, two, two) == sums(two, one, two)
    assert len({sums(one, two, two), sums(one, one, two), sums(one, two), sums(one, one)}) == 4
