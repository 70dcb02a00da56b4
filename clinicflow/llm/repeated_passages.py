"""Removal of long repeated passages, by compacting the De Bruijn graph of the corpus.

Every run of 20 words is an edge of the graph. Edges are never listed one by one where it
can be avoided: consecutive runs that share their minimizer (the smallest hash of the
8-word sequences inside) form one *path*, and equal text always yields equal paths.

1. A first pass counts paths per minimizer. Minimizers seen once cannot lie in repeated
   text. If all occurrences of one carry the same path, the graph does not branch there.
2. A second pass emits only what may be repeated: whole paths where the graph does not
   branch, and their single 20-word edges where it does.
3. A join with the first source coordinate (document, word) of each path or edge gives the
   spans that repeat earlier text, and the spans are cut from their documents.

The second pass is told about minimizers through two bit tables of bounded size. A false hit
only sends a path along that turns out not to repeat; it never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.numbering import with_own_ids
from clinicflow.llm.tables import keep_batches_small, map_frames, saved
from clinicflow.llm.words import WORD, WordHashes, mixed

SPAN, SEED = 20, 8
#: Low bits of a minimizer hold its position, so that equal hashes resolve to the leftmost.
POSITION_BITS = np.uint64(20)
#: Bits per repeated minimizer in the filter, and the most bits that a table may take (32 MB).
BITS_EACH, MOST_BITS = 16, 2**28
#: Words of 64 bits that a task packs into one block of the tables.
BLOCK = 2**10
_BASE = 0x9E3779B97F4A7C15


class RangeHashes:
    """Hashes of any word range of a text in constant time, from prefix sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, words: np.ndarray):
        if len(self.powers) < len(words) + 1:
            size = 2 * len(words) + 2
            for name, factor in (("powers", _BASE), ("inverses", pow(_BASE, -1, 2**64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(RangeHashes, name, np.cumprod(steps))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[: len(words)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start] + length * np.uint64(0xD6E8FEB86659FD93))


def paths(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, RangeHashes]:
    """Minimizer, hash, first edge and number of edges of each path of a text."""
    ranges = RangeHashes(words)
    at = np.arange(len(words) - SEED + 1)
    least = ranges(at, at + SEED) >> POSITION_BITS << POSITION_BITS | at.astype(np.uint64) & np.uint64(2**20 - 1)
    width, reach = 1, SPAN - SEED + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    edges = np.diff(np.append(start, len(least)))
    return least[start] >> POSITION_BITS, ranges(start, start + edges + SPAN - 1), start, edges, ranges


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def count_paths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for frame in frames:
        minimizers, keys = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for text in frame["text"]:
            found = WORD.findall(text or "")
            if len(found) >= SPAN:
                minimizer, key, *_ = paths(hashes.of(found))
                minimizers.append(minimizer)
                keys.append(key)
        yield pd.DataFrame({"minimizer": _signed(np.concatenate(minimizers)), "path": _signed(np.concatenate(keys))})


def _bit_tables(repeated: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the minimizers that repeat, and of those where the graph branches."""
    size = 2**16
    wanted = repeated.count() * BITS_EACH
    while size < min(wanted, MOST_BITS):
        size *= 2
    bit = F.expr("shiftleft(1L, cast(minimizer & 63 AS int))")
    words = repeated.groupBy(F.expr(f"shiftright(minimizer & {size - 1}L, 6)").alias("at")).agg(
        F.bit_or(bit).alias("all"), F.bit_or(F.when(F.col("branches"), bit).otherwise(F.lit(0))).alias("branching")
    )
    tables = np.zeros((2, size // 64), np.int64)
    blocks = words.groupBy((F.col("at") / BLOCK).cast("long").alias("block")).applyInPandas(_packed, "block long, bits binary")
    for block, bits in blocks.toLocalIterator():  # the driver holds the tables, never their rows
        tables[:, block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(bits, np.int64).reshape(2, BLOCK)
    return tables[0].view(np.uint64), tables[1].view(np.uint64)


def _packed(words: pd.DataFrame) -> pd.DataFrame:
    """One block of both tables as bytes."""
    bits = np.zeros((2, BLOCK), np.int64)
    bits[:, words["at"] % BLOCK] = words[["all", "branching"]].to_numpy(np.int64).T
    return pd.DataFrame({"block": [words["at"].iloc[0] // BLOCK], "bits": [bits.tobytes()]})


def _hit(table: np.ndarray, minimizers: np.ndarray) -> np.ndarray:
    slot = minimizers & np.uint64(64 * len(table) - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def list_candidates(filters) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Emit the paths or edges of each text that may repeat."""

    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repeats, branches = filters.value
        hashes = WordHashes()
        for frame in frames:
            rows = [(np.empty(0, np.int64),) * 4]
            for at, text in enumerate(frame["text"]):
                found = WORD.findall(text or "")
                if len(found) < SPAN:
                    continue
                minimizer, key, start, edges, ranges = paths(hashes.of(found))
                repeated = _hit(repeats, minimizer)
                branching = repeated & _hit(branches, minimizer)
                whole = repeated & ~branching
                first = np.repeat(start[branching], edges[branching])
                offset = np.arange(len(first)) - np.repeat(np.cumsum(edges[branching]) - edges[branching], edges[branching])
                single = first + offset
                begins = np.concatenate((start[whole], single))
                rows.append((
                    np.full(len(begins), at),
                    _signed(np.concatenate((key[whole], ranges(single, single + SPAN)))),
                    begins,
                    begins + np.concatenate((edges[whole], np.ones(len(single), np.int64))) + SPAN - 1,
                ))
            at, key, begins, ends = map(np.concatenate, zip(*rows))
            yield pd.DataFrame({"doc_id": frame["doc_id"].array[at], "key": key, "start": begins, "end": ends})

    return candidates


def cut(text: str, spans: list) -> tuple[str, int, int]:
    """``text`` without the words in ``spans``, its number of words, and of those removed.

    What stays keeps its own blanks; one space stands in for each gap.
    """
    bounds = np.array([m.span() for m in WORD.finditer(text)])
    change = np.zeros(len(bounds) + 1, np.int64)
    for span in spans:
        change[span["start"]] += 1
        change[span["end"]] -= 1
    kept = np.concatenate(([False], np.cumsum(change)[:-1] == 0, [False]))
    turns = np.flatnonzero(kept[1:] != kept[:-1]).reshape(-1, 2)
    parts = [text[bounds[a][0] : bounds[b - 1][1]] for a, b in turns]
    return " ".join(parts), len(bounds), int((~kept[1:-1]).sum())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return all columns of ``docs`` with ``text`` cut, plus ``n_words`` and ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``. A word goes when some run of 20 words that covers
    it also starts earlier: in a document with a smaller id, or earlier in the same one. Runs
    are judged on the texts as given. Null ids sort before all others; rows that share an id are
    documents of their own, ordered by text. Null texts stay null with no words; texts without
    repeats stay as they are. Existing columns named ``n_words`` or ``n_removed`` are replaced.
    """
    return with_own_ids(docs, _remove)


def _remove(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text")
    repeated = saved(
        map_frames(texts, count_paths, "minimizer long, path long").groupBy("minimizer")
        .agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
        .where("n > 1").select("minimizer", (F.col("low") != F.col("high")).alias("branches")),
        "repeated_passages",
    )
    filters = docs.sparkSession.sparkContext.broadcast(_bit_tables(repeated))
    candidates = saved(
        map_frames(texts, list_candidates(filters), "doc_id long, key long, start long, end long"), "repeated_passages"
    )
    # Written first, so that the join can split a passage that stands in very many documents.
    firsts = saved(
        candidates.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).where("n > 1"),
        "repeated_passages",
    )
    spans = (
        candidates.join(firsts, "key").where(~F.struct("doc_id", "start").eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("__span_doc")).agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    )
    keep_batches_small(docs)
    source = docs.drop("n_words", "n_removed")
    matched = source.join(spans, source["doc_id"].eqNullSafe(spans["__span_doc"]), "left").drop("__span_doc")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def without_spans(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [
            (t, len(WORD.findall(t or "")), 0) if s is None or t is None else cut(t, s) for t, s in zip(text, spans)
        ]
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    done = matched.withColumn("__spans", without_spans("text", "__spans"))
    kept = [F.col("__spans.text").alias("text") if c == "text" else F.col(c) for c in source.columns]
    return done.select(*kept, "__spans.n_words", "__spans.n_removed")
