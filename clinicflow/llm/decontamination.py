"""Benchmark decontamination: rare word triples find passages, alignment scores them.

1. Triples of neighbouring words are taken from every test item, and one pass over the
   training texts counts the documents that hold each.
2. Those that are rare for their item or for the few words around them become its seeds, so
   every stretch of an item has seeds, however often it is quoted.
3. A second pass looks the triples up in every text. One seed, or two common triples close
   together, mark a passage that may hold the item. The item is aligned with that passage
   (Smith-Waterman), so copies with changed, missing or added words still score.

The test items are a stated query set. They are taken in blocks of bounded size; each block
is sent to the executors and meets all training texts, which never leave their partitions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import map_frames

SEED_WORDS = 3
#: Items with fewer words are too short to tell an edited copy from chance, and match only word
#: for word. One or two words are no passage and match nothing.
LEAST_WORDS = 8
#: Copying so many words counts as much as copying a whole item that is longer.
ENOUGH_WORDS = 40
#: Words of test items per block. Word numbers below 2**21 let a triple fit into 63 bits.
BLOCK_WORDS = 1_000_000
#: A triple is rare if no more documents hold it than so many times its item's median, or so
#: many times the least of the ``STRETCH`` triples it is among.
RARE = 4
STRETCH = 8
#: Places where triples of items meet a text that are looked at together.
HITS = 1_000_000
SIMPLE_WORD = re.compile(r"\w+")
#: Letters of scripts that put no blanks between words (Thai, Lao, Burmese, Khmer, Japanese,
#: Chinese). Each counts as a word.
UNSPACED = (
    "[\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u109d\u1780-\u17d3"
    "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af]"
)
UNSPACED_LETTER = re.compile(UNSPACED)
MATCHES = "doc_id long, item_id long, score double, start_word long, end_word long"


def simple_words(text: str | None) -> list[str]:
    """The text's ``\\w+`` words in lower case, with a word per letter in scripts without blanks."""
    text = (text or "").lower()
    return SIMPLE_WORD.findall(text if text.isascii() else UNSPACED_LETTER.sub(r" \g<0> ", text))


class Items:
    """A block of test items as word numbers, with an index of their triples."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.numbers: dict[str, int] = {}
        self.ids, self.words = [], []
        for item, text in zip(ids, texts):
            found = simple_words(text)
            if len(found) >= SEED_WORDS:
                self.ids.append(item)
                self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in found]))
        owners = [(code, item, at) for item, words in enumerate(self.words) for at, code in enumerate(triples(words)[1])]
        self.codes, self.items, self.offsets = (np.array(x, np.int64) for x in (zip(*sorted(owners)) if owners else ([], [], [])))
        self.lengths = np.array([len(words) for words in self.words], np.int64)
        self.seeds = np.ones(len(self.codes), bool)

    def choose_seeds(self, documents: dict[int, int]) -> None:
        """Mark the triples that are rare where they stand, given how many documents hold each.

        Triples that no document holds find nothing, so they don't count as the least.
        """
        held = pd.Series([documents.get(c, 0) for c in self.codes.tolist()], dtype="float64")
        usual = held.groupby(self.items).transform("median")
        least = held.where(held > 0).groupby([self.items, self.offsets // STRETCH]).transform("min").fillna(0)
        self.seeds = (held <= RARE * np.maximum(1, np.maximum(usual, least))).to_numpy(bool)
        self.seeds |= self.lengths[self.items] < LEAST_WORDS

    def read(self, text: str | None) -> np.ndarray:
        """The text's words as numbers; 0 for words that no item has."""
        found = simple_words(text)
        return np.fromiter(map(self.numbers.get, found, repeat(0)), np.int64, len(found))


def triples(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and codes of the triples without unknown words."""
    if len(words) < SEED_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b, c = words[:-2], words[1:-1], words[2:]
    at = np.flatnonzero((a > 0) & (b > 0) & (c > 0))
    return at, a[at] << 42 | b[at] << 21 | c[at]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment: its score and the position in ``passage`` after its end.

    Two points for an equal word, one less for each changed, missing or added word.
    """
    steps = np.arange(len(passage))
    row, best, end = np.zeros(len(passage), np.int64), 0, 0
    for word in item:
        before = np.concatenate(([0], row[:-1]))
        row = np.maximum(0, np.maximum(before + np.where(passage == word, 2, -1), row - 1))
        row = np.maximum.accumulate(row + steps) - steps  # words added to the passage
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top + 1
    return best, end


def find_exactly(item: np.ndarray, passage: np.ndarray) -> int | None:
    """Where ``passage`` first holds all words of ``item`` in a row."""
    if len(passage) < len(item):
        return None
    found = np.flatnonzero((np.lib.stride_tricks.sliding_window_view(passage, len(item)) == item).all(axis=1))
    return int(found[0]) if len(found) else None


def passages(items: Items, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``item, start, end``: where in a text each item may lie, by the triples found there."""
    at, codes = triples(words)
    low, high = np.searchsorted(items.codes, codes), np.searchsorted(items.codes, codes, side="right")
    at, low, owners = at[high > low], low[high > low], (high - low)[high > low]
    firsts = np.unique(np.cumsum(owners) // HITS, return_index=True)[1]
    for first, end in zip(firsts, [*firsts[1:], len(at)]):
        first = np.searchsorted(at, at[first] - items.lengths.max())  # no passage is torn between two parts
        yield from _places(items, at[first:end], low[first:end], owners[first:end])


def _places(items: Items, at: np.ndarray, low: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, int, int]]:
    hit = np.arange(owners.sum()) + np.repeat(low - np.cumsum(owners) + owners, owners)
    item, begin = items.items[hit], np.repeat(at, owners) - items.offsets[hit]
    order = np.lexsort((begin, item))
    hit, item, begin = hit[order], item[order], begin[order]
    apart = (np.diff(item) != 0) | (np.diff(begin) > items.lengths[item[1:]])
    first = np.concatenate(([0], np.flatnonzero(apart) + 1))
    last = np.append(first[1:], len(hit)) - 1
    offsets = items.offsets[hit]
    several = np.maximum.reduceat(offsets, first) > np.minimum.reduceat(offsets, first)
    for k in np.flatnonzero(several | np.logical_or.reduceat(items.seeds[hit], first)):
        length = int(items.lengths[item[first[k]]])
        yield int(item[first[k]]), max(0, int(begin[first[k]]) - length // 2), int(begin[last[k]]) + length + length // 2


def _count(items) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.unique(items.value.codes)
        for frame in frames:
            held = np.zeros(len(known) + 1, np.int64)
            for text in frame["text"]:
                codes = np.unique(triples(items.value.read(text))[1])
                at = np.searchsorted(known, codes)
                held[at[np.append(known, -1)[at] == codes]] += 1
            found = np.flatnonzero(held)
            yield pd.DataFrame({"code": known[found], "documents": held[found]})

    return count


def _match(items, least_score: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = items.value
        for frame in frames:
            rows = {}
            for row, (doc, text) in enumerate(zip(frame["doc_id"].array, frame["text"])):
                words = block.read(text)
                for item, start, end in passages(block, words):
                    own, passage = block.words[item], words[start:end]
                    if len(own) < LEAST_WORDS:
                        begin = find_exactly(own, passage)
                        if begin is not None and (row, item) not in rows:
                            rows[row, item] = (doc, block.ids[item], 1.0, start + begin, start + begin + len(own))
                        continue
                    whole = 2 * min(len(own), ENOUGH_WORDS)
                    if 2 * np.isin(own, passage).sum() / whole < least_score:
                        continue  # too few common words for any alignment
                    points, stop = align(own, passage)
                    score = min(1.0, points / whole)
                    if score >= least_score and score > rows.get((row, item), (0, 0, 0.0))[2]:
                        begin = stop - align(own[::-1], passage[:stop][::-1])[1]
                        rows[row, item] = (doc, block.ids[item], score, start + begin, start + stop)
            yield pd.DataFrame(rows.values(), columns=["doc_id", "item_id", "score", "start_word", "end_word"])

    return match


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Return ``doc_id, item_id, score, start_word, end_word`` for each contaminated document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. There is one row per document and test item whose best passage
    reaches ``least_score`` (1: a whole item, or ``ENOUGH_WORDS`` words of it, unchanged).
    Items of three to seven words must be there word for word. Word positions count ``\\w+``
    words, and single letters in scripts without blanks. Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text", F.regexp_count("text", F.lit(rf"(?U){UNSPACED}|\w+")).alias("n")).where("n > 0")
    blocks = -(-(items.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS)
    texts, found = docs.select("doc_id", "text"), []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").collect()
        index = Items([r["item_id"] for r in block], [r["text"] for r in block])
        held = map_frames(texts, _count(spark.sparkContext.broadcast(index)), "code long, documents long")
        index.choose_seeds({r["code"]: r["n"] for r in held.groupBy("code").agg(F.sum("documents").alias("n")).collect()})
        found.append(map_frames(texts, _match(spark.sparkContext.broadcast(index), least_score), MATCHES))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], MATCHES)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a passage of a test item."""
    leaks = benchmark_matches(docs, benchmark, least_score).select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("__leak")), "left_anti")
