"""Language identification with character models under interpolated Kneser-Ney smoothing.

Every language has a model of four characters, from the counts of all its training texts.
The models are kept in sorted arrays of packed character sequences with one column per
language, so one binary search serves all languages. A text gets the language whose model
needs the fewest nats per character. It is rejected when even that is far more than texts of
the language usually need, given its length.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import keep_batches_small, map_frames, saved

ORDER = 4
UNKNOWN = "und"
#: The rejection limit is at least so many times the usual variation of a text's length. Measured
#: on models of invented prose: texts of the same kind stay below 11, single sentences of everyday
#: English and German below 17, and single sentences in other languages start at 20.
LEAST_LIMIT = 18.0
PREDICTION = "doc_id long, lang_pred string, score double, rejected boolean, nats double, characters long"


@lru_cache(maxsize=1)
def _characters() -> np.ndarray:
    """Lower-case letter for every code point below 65536, and a space for anything else."""
    lower = [c.lower() if c.isalpha() else " " for c in map(chr, range(2**16))]
    table = np.array([ord(c[0]) for c in lower], np.uint64)
    table[-1] = 2**16 - 1  # stands for all letters beyond
    return table


def sequences(text: str | None) -> np.ndarray:
    """The text's overlapping four-character sequences, packed into 64 bits each."""
    order = "utf-32-le" if sys.byteorder == "little" else "utf-32-be"
    points = np.frombuffer((text or "").encode(order, "surrogatepass"), np.uint32)
    letters = _characters()[np.minimum(points, 2**16 - 1)]
    for point in np.unique(points[points >= 2**16 - 1]):
        if not chr(point).isalpha():
            letters[points == point] = 32
    letters = np.concatenate((np.full(ORDER - 1, 32, np.uint64), letters, np.full(1, 32, np.uint64)))
    blank = letters == 32
    keep = ~(blank[ORDER - 1 :] & blank[ORDER - 2 : -1])
    letters = np.concatenate((letters[: ORDER - 1], letters[ORDER - 1 :][keep]))
    if len(letters) < ORDER:
        return np.empty(0, np.uint64)
    return letters[:-3] << np.uint64(48) | letters[1:-2] << np.uint64(32) | letters[2:-1] << np.uint64(16) | letters[3:]


def _low(order: int) -> np.uint64:
    return np.uint64(2 ** (16 * order) - 1)


class Level:
    """One language's sequences of one length, their counts, and the context that each continues."""

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        self.grams, self.n = grams, n
        self.contexts, self.context = np.unique(grams >> np.uint64(16), return_inverse=True)
        self.total, self.followers = np.bincount(self.context, n), np.bincount(self.context)
        self.once, self.twice = int((n == 1).sum()), int((n == 2).sum())
        self.suffix = np.empty(0, np.int64)  # place of each sequence without its first character, a level below


def _discount(once: int, twice: int) -> float:
    return min(0.95, max(0.1, once / max(1, once + 2 * twice)))


def levels_of(grams: np.ndarray, n: np.ndarray) -> dict[int, Level]:
    """Levels by length, from a language's sorted four-character sequences and their counts."""
    levels = {ORDER: Level(grams, n)}
    for order in range(ORDER - 1, 0, -1):  # shorter sequences count the characters seen before them
        longer = levels[order + 1]
        shorter, longer.suffix, seen = np.unique(longer.grams & _low(order), return_inverse=True, return_counts=True)
        levels[order] = Level(shorter, seen)
    return levels


def _probabilities_without(levels: dict[int, Level], at: np.ndarray, taken: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Probabilities of the different sequences at places ``at``, had each been counted ``taken`` times less."""
    level = levels[order]
    left = level.n[at] - taken
    gone = left == 0
    contexts, context = np.unique(level.context[at], return_inverse=True)
    total = (level.total[contexts] - np.bincount(context, taken))[context]
    followers = (level.followers[contexts] - np.bincount(context, gone))[context]
    once, twice = (known + (left == k).sum() - (level.n[at] == k).sum() for k, known in ((1, level.once), (2, level.twice)))
    discount = _discount(once, twice)
    shorter = np.full(len(at), 2.0**-16)
    if order > 1:
        suffixes, suffix = np.unique(level.suffix[at], return_inverse=True)
        shorter = _probabilities_without(levels, suffixes, np.bincount(suffix, gone), order - 1)[suffix]
    seen = np.maximum(left - discount, 0) + discount * followers * shorter
    return np.where(total > 0, seen / np.maximum(total, 1), shorter)


def nats_without(levels: dict[int, Level], grams: np.ndarray, n: np.ndarray) -> float:
    """Cross-entropy per character of a text under its language, learned from all other texts.

    The text is given by its different sequences and their counts. ``levels`` hold the counts of
    all texts, this one included."""
    chances = _probabilities_without(levels, np.searchsorted(levels[ORDER].grams, grams), n)
    return float(-(n * np.log(chances)).sum() / n.sum())


@dataclass
class LanguageModels:
    """Log probabilities by sequence, and of falling back to shorter ones by context."""

    languages: list[str]
    keys: dict[int, np.ndarray] = field(default_factory=dict)
    logs: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    backoffs: dict[int, np.ndarray] = field(default_factory=dict)
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural logarithms, a row per sequence and a column per language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), -np.log(2.0**16), np.float32)
        keys = self.keys[order]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        found = self.logs[order][at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            found[missing] = self._shorter(grams[missing], order)
        return found

    def _shorter(self, grams: np.ndarray, order: int) -> np.ndarray:
        context, known = grams >> np.uint64(16), self.contexts[order]
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        weight = np.where((known[at] == context)[:, None], self.backoffs[order][at], np.float32(0))
        return weight + self.log_probabilities(grams & _low(order - 1), order - 1)

    @classmethod
    def of(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        """Models from each language's sorted four-character sequences and their counts."""
        return cls.from_levels({lang: levels_of(*found) for lang, found in counts.items()})

    @classmethod
    def from_levels(cls, levels: dict[str, dict[int, Level]]) -> LanguageModels:
        models = cls(sorted(levels))
        for order in range(1, ORDER + 1):
            found = [levels[lang][order] for lang in models.languages]
            keys = np.unique(np.concatenate([level.grams for level in found]))
            contexts = np.unique(keys >> np.uint64(16))
            seen = np.zeros((len(keys), len(models.languages)))
            backoff = np.zeros((len(contexts), len(models.languages)))
            for column, level in enumerate(found):
                discount = _discount(level.once, level.twice)
                seen[np.searchsorted(keys, level.grams), column] = (level.n - discount) / level.total[level.context]
                backoff[np.searchsorted(contexts, level.contexts), column] = np.log(discount * level.followers / level.total)
            models.contexts[order], models.backoffs[order] = contexts, backoff.astype(np.float32)
            models.keys[order] = keys
            models.logs[order] = np.log(seen + np.exp(models._shorter(keys, order).astype(np.float64))).astype(np.float32)
        return models

    def nats(self, grams: np.ndarray, n: np.ndarray | None = None) -> np.ndarray:
        """Cross-entropy per character of a text under each language, in bounded memory. With ``n``,
        each sequence counts so many times."""
        total = np.zeros(len(self.languages))
        for at in range(0, len(grams), 100_000):
            logs = self.log_probabilities(grams[at : at + 100_000])
            total -= logs.sum(axis=0, dtype=np.float64) if n is None else n[at : at + 100_000] @ logs
        return total / (len(grams) if n is None else n.sum())


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting: dict[str, list[np.ndarray]] = {}

    def counted(lang: str) -> pd.DataFrame:
        grams, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        return pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            waiting.setdefault(lang, []).append(sequences(text))
        if sum(len(part) for parts in waiting.values() for part in parts) > 2_000_000:
            yield from map(counted, list(waiting))
    yield from map(counted, list(waiting))


def _has_letters(grams: np.ndarray) -> bool:
    return bool((grams & np.uint64(0xFFFF) != 32).any())


def _judge_left_out(shared) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models, levels = shared.value
        for frame in frames:
            rows = []
            for lang, text in zip(frame["lang"], frame["text"]):
                grams, n = np.unique(sequences(text), return_counts=True)
                if _has_letters(grams):
                    nats = models.nats(grams, n)
                    own = models.languages.index(lang)
                    nats[own] = nats_without(levels[lang], grams, n)
                    if nats.argmin() == own:
                        rows.append((lang, float(nats[own]), float(spread(n.sum()))))
            yield pd.DataFrame(rows, columns=["lang", "nats", "spread"])

    return judge


def _predict(shared) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models: LanguageModels = shared.value
        for frame in frames:
            rows = []
            for text in frame["text"]:
                grams = sequences(text)
                if not _has_letters(grams) or not models.languages:
                    rows.append((UNKNOWN, 0.0, True, None, len(grams)))
                    continue
                nats = models.nats(grams)
                best = int(nats.argmin())
                score = 1 / np.exp((nats[best] - nats) * min(len(grams), 50)).sum()
                excess = (nats[best] - models.usual[best]) / spread(len(grams)) if models.usual is not None else 0.0
                rejected = models.limit is not None and excess > models.limit[best]
                rows.append((models.languages[best], float(score), bool(rejected), float(nats[best]), len(grams)))
            out = pd.DataFrame(rows, columns=["lang_pred", "score", "rejected", "nats", "characters"])
            out.insert(0, "doc_id", frame["doc_id"].array)
            yield out

    return predict


def spread(characters: np.ndarray | int) -> np.ndarray | float:
    """How the cross-entropy of clean texts varies with their length, up to a factor."""
    return 0.02 + 1 / np.sqrt(characters)


def train_language_models(labelled: DataFrame) -> LanguageModels:
    """Models for the languages in ``labelled`` (``text, lang``; null languages are skipped).

    Every sequence of every text enters the models, which grow with the variety of the texts.
    The rejection limits come from all texts as well, each judged as if the models had learned
    from the others only. The limit of each language is one and a half times the excess that 999
    of 1000 of its texts stay below; texts closer to another language than to their label don't count.
    """
    rows = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    found = map_frames(rows, _count, "lang string, gram long, n long")
    grams = saved(found.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "languages")
    levels = {}
    for lang, part in grams.toPandas().groupby("lang"):
        keys = part["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        levels[lang] = levels_of(keys[order], part["n"].to_numpy(np.int64)[order])
    if not levels:
        return LanguageModels([])
    models = LanguageModels.from_levels(levels)
    shared = labelled.sparkSession.sparkContext.broadcast((models, levels))
    judged = saved(map_frames(rows, _judge_left_out(shared), "lang string, nats double, spread double"), "languages")
    # Rounded, so that the different values that a percentile counts stay few.
    usual = judged.groupBy("lang").agg(F.percentile(F.round("nats", 3), F.lit(0.5)).alias("usual"))
    excess = F.round((F.col("nats") - F.col("usual")) / F.col("spread"), 3)
    limits = judged.join(F.broadcast(usual), "lang").groupBy("lang", "usual").agg(F.percentile(excess, F.lit(0.999)).alias("excess"))
    models.usual, models.limit = np.zeros(len(levels)), np.full(len(levels), np.inf)
    for row in limits.collect():
        k = models.languages.index(row["lang"])
        models.usual[k], models.limit[k] = row["usual"], max(LEAST_LIMIT, 1.5 * row["excess"])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id, lang_pred, score, rejected, nats, characters`` for every row of ``docs``.

    ``score`` is the language's share of the likelihood over up to 50 characters. Texts
    without any letter, null and empty ones included, are ``und`` with a score of 0 and
    rejected. Rows with equal ids are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return map_frames(docs.select("doc_id", "text"), _predict(shared), PREDICTION)


def in_known_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` without the texts that language identification rejects; columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    keep_batches_small(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = pd.DataFrame({"doc_id": None, "text": batch.column("text").to_pylist()})
            judged = next(_predict(shared)(iter((frame,))))
            yield batch.filter(pa.array(~judged["rejected"].to_numpy(bool)))

    return docs.mapInArrow(keep, docs.schema)
