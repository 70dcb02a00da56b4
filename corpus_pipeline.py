"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder with
the other tables. What it returns is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.decontamination import without_benchmark
from clinicflow.llm.languages import in_known_languages, train_language_models
from clinicflow.llm.mixing import mix_sources
from clinicflow.llm.near_duplicates import near_duplicates
from clinicflow.llm.numbering import with_own_ids
from clinicflow.llm.repeated_passages import remove_repeated_passages
from clinicflow.llm.tables import saved


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages the corpus is labelled with."""
    return in_known_languages(docs, train_language_models(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each component of texts that are 80 percent alike."""
    return with_own_ids(docs, _first_of_each).select(docs.columns)


def _first_of_each(docs: DataFrame) -> DataFrame:
    dropped = near_duplicates(docs, percent=80).where("NOT kept").select(F.col("doc_id").alias("copy"))
    return docs.join(dropped, F.col("doc_id") == F.col("copy"), "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat earlier text; documents with nothing else go."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights; ``copy`` counts from 1."""
    return with_own_ids(docs, _copies).select(*docs.columns, "copy")


def _copies(docs: DataFrame) -> DataFrame:
    copies = mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("mixed"), "copies")
    chosen = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed")))
    return chosen.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
