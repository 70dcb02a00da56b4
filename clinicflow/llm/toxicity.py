"""Toxicity scores: boosted trees over a few dense text features, calibrated.

Features are densities of learned toxic words, plain and disguised, how close they stand to
words that address the reader, capitals, exclamation and question marks, and other marks. The
lexicon, the trees and the isotonic calibration each learn from their own part of a bounded
sample of the labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.tables import keep_batches_small, saved

#: Labelled texts that the model learns from, about.
TRAINING_DOCS = 20_000
#: Words are learned whole and, as insults are inflected and compounded, by their first letters.
STEMS = range(4, 8)
#: From this share of toxic texts on, one occurrence says much by itself.
STRONG = 0.8
#: So many words and stems are learned at most, those that tell toxic texts best.
LEXICON_WORDS = 1000
#: Log-likelihood by which toxic texts must explain a word better than chance to learn it.
LEAST_EVIDENCE = 14.0
#: Common insults that need no learning, in English, German, French and Spanish.
INSULTS = (
    "asshole bastard clown crap disgusting dumb fool garbage idiot idiotic imbecile jerk loser moron pathetic scum shit "
    "stupid trash ugly vermin worthless arschloch blödmann depp dummkopf trottel wertlos widerlich abruti connard crétin "
    "débile dégoûtant imbécile minable salaud asqueroso basura estúpido gilipollas idiota patético payaso inútil"
).split()
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())
#: Digits and signs that stand in for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
LETTERS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"\b[^\W\d_]++(?:[\d@$!*#][^\W\d_]*+)++")
NEAR = 6


class Lexicon(dict):
    """Remembers for each word how toxic it, or a stem of it, is: the share of toxic texts
    among those with the entry. Entries that end in a space are whole words."""

    def __init__(self, entries: Mapping[str, float], limit: int = 300_000):
        super().__init__()
        self.entries, self.limit = entries, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        found = max(self.entries.get(x, 0.0) for x in (f"{word} ", *(word[:k] for k in STEMS if k <= len(word))))
        self[word] = found
        return found


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The dense features of a text; all zero for null and empty texts."""
    text = text or ""
    lower = text.lower()
    words = LETTERS.findall(lower)
    shares = np.fromiter(map(lexicon.__getitem__, words), float, len(words))
    toxic = np.flatnonzero(shares)
    strong = int((shares >= STRONG).sum())
    disguised = DISGUISED.findall(lower)
    hidden = sum(lexicon[w.translate(DISGUISES)] >= STRONG for w in disguised)
    addressed = [k for k, w in enumerate(words) if w in SECOND_PERSON]
    near = 0
    if len(toxic) and addressed:
        places = np.searchsorted(addressed, toxic)
        gaps = [min(abs(addressed[min(p, len(addressed) - 1)] - k), abs(addressed[max(p - 1, 0)] - k)) for p, k in zip(places, toxic)]
        near = sum(gap <= NEAR for gap in gaps)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    n, chars = max(1, len(words)), max(1, len(raw))
    capitals = int(((raw >= 65) & (raw <= 90)).sum())
    marks = int(((raw > 32) & (raw < 48) | (raw > 57) & (raw < 65) | (raw > 90) & (raw < 97) | (raw > 122) & (raw < 127)).sum())
    return [
        float(strong + hidden), (strong + hidden) / n, float(len(toxic)), len(toxic) / n, float(shares.sum()), hidden / n, len(disguised) / n,
        float(near), len(addressed) / n, capitals / chars, (text.count("!") + text.count("?")) / n, marks / chars, float(np.log1p(len(words))),
    ]


def _features(entries: Mapping[str, float]) -> Column:
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(texts: pd.Series) -> pd.Series:
        lexicon = Lexicon(entries)
        return pd.Series([features(text, lexicon) for text in texts], dtype=object)

    return array_to_vector(run("text"))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words and stems whose texts are toxic far more often than usual, from ``text, toxic``."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))

    def stems_of(letters: int) -> Column:
        return F.transform(F.filter(found, lambda w: F.length(w) >= letters), lambda w: F.left(w, F.lit(letters)))

    words = F.explode(F.array_distinct(F.concat(F.transform(found, lambda w: F.concat(w, F.lit(" "))), *map(stems_of, STEMS))))
    usual = min(max(labelled.agg(F.avg("toxic")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    clean = F.col("n") - F.col("toxic")
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (F.col("n") * share))).otherwise(0.0)
    learned = (
        labelled.select(words.alias("word"), "toxic").groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
        .withColumn("evidence", part(F.col("toxic"), usual) + part(clean, 1 - usual))
        .where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("toxic") > 2 * usual * F.col("n")))
        .orderBy(F.desc("evidence"), "word").limit(LEXICON_WORDS)
    )
    return {r["word"]: r["toxic"] / r["n"] for r in learned.collect()}


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    usual: float


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0 or 1).

    At most about ``TRAINING_DOCS`` labelled texts are used, chosen by a hash of their id.
    Half of them give the lexicon, a third the trees and the rest the calibration. Null labels
    are skipped, and a document with both labels counts as toxic. With labels of only one kind, every text gets that kind's share.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_DOCS / max(1, known.count()))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(6_000_000)) / 1_000_000
    chosen = saved(known.withColumn("part", part).where(F.col("part") - F.floor("part") < share), "toxicity")
    sample = saved(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic", F.floor("part").alias("part")), "toxicity")
    lexicon = learn_lexicon(sample.where("part < 3")) | {f"{word} ": 1.0 for word in INSULTS}
    rows = saved(sample.where("part >= 3").select(_features(lexicon).alias("features"), "toxic", "part"), "toxicity")
    usual = sample.agg(F.avg("toxic")).first()[0] or 0.0
    kinds = rows.groupBy().agg(F.count_distinct(F.when(F.col("part") < 5, F.col("toxic"))).alias("a"), F.count_if(F.col("part") == 5).alias("b")).first()
    if kinds["a"] < 2 or not kinds["b"]:
        return ToxicityModel(lexicon, None, None, usual)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=11).fit(rows.where("part < 5").coalesce(4))
    raw = _chance(trees.transform(rows.where("part = 5")))
    calibration = IsotonicRegression(featuresCol="chance", labelCol="toxic").fit(raw.select("chance", "toxic"))
    return ToxicityModel(lexicon, trees, calibration, usual)


def _chance(judged: DataFrame) -> DataFrame:
    return judged.withColumn("chance", F.get(vector_to_array("probability"), F.lit(1)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs``: the calibrated chance that a text is
    toxic, 0 to 1. Null and empty texts are scored like any text without words."""
    keep_batches_small(docs)
    rows = docs.select("doc_id", "text")
    if model.trees is None:
        return rows.select("doc_id", F.lit(float(model.usual)).alias("score"))
    judged = _chance(model.trees.transform(rows.select("doc_id", _features(model.lexicon).alias("features"))))
    calibrated = model.calibration.setPredictionCol("calibrated").transform(judged.select("doc_id", "chance"))
    return calibrated.select("doc_id", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))
