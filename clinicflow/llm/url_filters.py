"""URL filters: a list of host and path rules, and association rules for the rest.

Pages that the list allows or blocks are labels. FP-growth finds combinations of URL parts
(path segments, alone or together with the host or one of its parent domains) that labelled
pages have nearly only when they are blocked. Pages that no listed rule fits are blocked when
they hold such a combination.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import saved

BLOCKED = "blocked"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col("path").startswith(self.path)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A to Z in lower case) and ``path``; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract("url", parts, k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def url_parts() -> Column:
    """A page's host with its parent domains (``h:``) and its path segments (``p:``)."""
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(F.lit("h:"), F.array_join(F.slice(labels, k, F.size(labels)), "."))
    )
    segments = F.transform(F.split("path", "/"), lambda s: F.concat(F.lit("p:"), s))
    return F.array_distinct(F.array_remove(F.array_remove(F.concat(domains, segments), "p:"), "h:"))


def mine_rules(labelled: DataFrame, least_support: float, least_confidence: float) -> DataFrame:
    """``part, parts, confidence``: combinations that mark blocked pages, by their rarest part.

    ``labelled`` has ``parts`` and a boolean ``blocked``.
    """
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append("parts", BLOCKED)).otherwise(F.col("parts")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    rules = model.associationRules.where((F.get("consequent", F.lit(0)) == BLOCKED) & F.exists("antecedent", lambda p: p.startswith("p:")))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("part"), "freq")
    return (
        rules.select(F.col("antecedent").alias("parts"), "confidence", F.explode("antecedent").alias("part"))
        .join(single, "part").groupBy("parts", "confidence").agg(F.min_by("part", F.struct("freq", "part")).alias("part"))
    )


def judge_urls(pages: DataFrame, rules: list[Rule], least_support: float = 0.001, least_confidence: float = 0.9) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The longest listed rule that fits decides; without one, mined combinations do. Support and
    confidence are shares of the pages that have a listed verdict, and of those among them with a
    combination. Null urls, and urls without ``://``, have an empty host and path and are allowed. Equal urls always get
    equal verdicts.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    listed, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in reversed(ordered):
        listed = F.when(rule.fits(), rule.host + rule.path).otherwise(listed)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    parsed = with_host_and_path(pages.select("page_id", "url")).withColumns({"rule": listed, "listed": verdict})
    parts = parsed.withColumn("parts", url_parts())
    labelled = parts.where("listed IS NOT NULL").select("parts", (F.col("listed") == "block").alias("blocked"))
    mined = saved(mine_rules(labelled, least_support, least_confidence), "url_filters")
    open_urls = parts.where("listed IS NULL").select("host", "path", "parts").distinct()
    caught = (
        open_urls.select("*", F.explode("parts").alias("part")).join(mined.withColumnRenamed("parts", "needed"), "part")
        .where(F.size(F.array_except("needed", "parts")) == 0)
        .select(F.col("host").alias("h"), F.col("path").alias("p"), F.lit("block").alias("learned")).distinct()
    )
    same = (F.col("host") == F.col("h")) & (F.col("path") == F.col("p"))
    return parsed.join(caught, same, "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "learned", F.lit("allow")).alias("verdict")
    )
