"""Corpus jobs over a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.decontamination import benchmark_matches
from clinicflow.llm.divergence import source_divergence
from clinicflow.llm.languages import identify_languages, train_language_models
from clinicflow.llm.mixing import mix_sources
from clinicflow.llm.near_duplicates import near_duplicates
from clinicflow.llm.repeated_passages import remove_repeated_passages
from clinicflow.llm.sharding import sharded
from clinicflow.llm.toxicity import score_toxicity, train_toxicity
from clinicflow.llm.url_filters import Rule, judge_urls
from clinicflow.llm.warc import archived_pages


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document (85% shared five-word shingles)."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those in passages that repeat earlier text, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 5, 2, 1 in turn."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, whole or edited, and where."""
    return benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report what the archives hold of it."""
    return archived_pages(_table(spark, tables_dir, "pages"))


#: Hosts and paths with a verdict of their own.
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the languages known for four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = train_language_models(docs.where(~held_out))
    return identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three quarters of them."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the words each source overuses."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def sharded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document in 24 shards of nearly equal size."""
    return sharded(_table(spark, tables_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
