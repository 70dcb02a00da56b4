"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact checks.

Two documents are linked when their sets of five-word shingles overlap by a given share of
their union; linked documents, directly or through others, form one component.

1. One pass over the texts gives each document a digest of its shingle set and one key per
   signature band. Documents with equal sets collapse to the one with the smallest id.
2. Representatives that share a band key fall into one candidate cluster. A linked pair
   misses every band with a probability of at most 3e-6, whatever the threshold.
3. Inside a cluster, signatures are compared in batches. After each batch a pair is dropped
   once the posterior probability that it reaches the threshold is below ``miss``; survivors
   are decided on their full shingle sets. Pairs already connected are not compared again.

Clusters of more than ``BLOCK_DOCS`` texts (or ``BLOCK_CHARS`` characters) are cut into
blocks, and each pair of blocks is a task of its own, so no task holds a whole cluster and
no pair goes unexamined. That work grows with the square of the number of *different* texts
in one cluster; exact copies never enter it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import keep_batches_small, map_frames, saved
from clinicflow.llm.words import LOWER_ASCII, WORD, WordHashes, sequence_hashes
from clinicflow.operators.linkage import connected_components

SHINGLE_WORDS = 5
ROWS = 8
#: The most likely a pair at the threshold may be to share no band.
MISSED = 3e-6
#: Signature values compared between two looks at the posterior.
BATCH = 32
BLOCK_DOCS, BLOCK_CHARS = 1500, 6_000_000


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; of all words when there are fewer."""
    found = WORD.findall(text.translate(LOWER_ASCII)) if text else []
    if not found:
        return np.empty(0, np.uint64)
    return np.unique(sequence_hashes(hashes.of(found), min(SHINGLE_WORDS, len(found))))


@lru_cache(maxsize=None)
def multipliers(size: int) -> np.ndarray:
    return np.random.default_rng(20240229).integers(0, 2**31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(items: np.ndarray, size: int) -> np.ndarray:
    """``size`` minimum hashes of a non-empty set, 32 bits each."""
    low = (items >> np.uint64(32)).astype(np.uint32)
    found = np.full(size, 0xFFFFFFFF, np.uint32)
    step = max(1, 65_536 // size)
    for at in range(0, len(low), step):
        np.minimum(found, (low[at : at + step, None] * multipliers(size)).min(axis=0), out=found)
    return found


def bands_for(percent: int) -> int:
    """The fewest bands that miss a pair with this similarity no more often than ``MISSED``."""
    apart = 1 - (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log(apart)) if apart > 0 else 1


def sketch(frames: Iterator[pd.DataFrame], n_bands: int) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for frame in frames:
        counts, digests, keys = [], [], []
        for text in frame["text"]:
            items = shingles(text, hashes)
            counts.append(len(items))
            if not len(items):
                digests.append(None)
                keys.append(None)
                continue
            digests.append(xxhash.xxh3_128_digest(items.tobytes()))
            bands = signature(items, n_bands * ROWS).reshape(n_bands, ROWS)
            keys.append([xxhash.xxh3_64_intdigest(row.tobytes(), seed=k) - 2**63 for k, row in enumerate(bands)])
        yield pd.DataFrame({"doc_id": frame["doc_id"], "chars": frame["text"].str.len().fillna(0).astype("int64"),
                            "n_shingles": counts, "digest": digests, "bands": keys})


@lru_cache(maxsize=None)
def fewest_matches(compared: int, threshold: float, miss: float) -> int:
    """The least number of equal signature values, of ``compared``, with which a pair may
    still reach ``threshold``: P(similarity >= threshold | matches) >= ``miss`` under a
    uniform prior."""
    grid = (np.arange(2000) + 0.5) / 2000
    for matches in range(compared + 1):
        log_density = matches * np.log(grid) + (compared - matches) * np.log1p(-grid)
        density = np.exp(log_density - log_density.max())
        if density[grid >= threshold].sum() >= miss * density.sum():
            return matches
    return compared


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets overlap by at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    common = int((b[at] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked_parts(sets: list[np.ndarray], blocks: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Labels of the connected parts of a cluster, from links within and between its blocks.

    The texts are taken in turn; each is compared with all before it, the most alike first,
    and one exact link to a part settles that part. When the texts come from two blocks,
    only pairs across them are compared, as each block also has a task to itself.
    """
    signatures = np.stack([signature(s, 8 * BATCH) for s in sets])
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    across = len(np.unique(blocks)) > 1
    for k in range(1, len(sets)):
        close = 100 * np.minimum(sizes[:k], sizes[k]) >= percent * np.maximum(sizes[:k], sizes[k])
        near = np.flatnonzero(close & (blocks[:k] != blocks[k]) if across else close)
        matches = np.zeros(len(near), np.int64)
        for at in range(0, 8 * BATCH, BATCH):
            if not len(near):
                break
            matches += (signatures[near, at : at + BATCH] == signatures[k, at : at + BATCH]).sum(axis=1)
            keep = matches >= fewest_matches(at + BATCH, percent / 100, miss)
            near, matches = near[keep], matches[keep]
        for other in near[np.argsort(-matches, kind="stable")]:
            if label[other] != label[k] and similar(sets[other], sets[k], percent):
                label[label == label[k]] = label[other]
    return label


def near_duplicates(docs: DataFrame, percent: int = 85, miss: float = 1e-6) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``component_id`` is
    the smallest id reachable over links, ``kept`` is true for that document. Texts that are
    null, empty or blank have no shingles, link with nothing and are kept. Rows with the
    same id share a component, which each of their texts can link to others. A null id is returned with
    a null component unless its text equals or resembles another's, and is kept.
    """
    sketches = saved(
        map_frames(
            docs.select("doc_id", "text"), partial(sketch, n_bands=bands_for(percent)), "doc_id long, chars long, n_shingles long, digest binary, bands array<long>"
        ),
        "near_duplicates",
    )
    distinct = saved(
        sketches.where("digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.min_by(F.struct("bands", "chars"), "doc_id").alias("any"))
        .where("rep is not null").select("digest", "rep", "any.bands", "any.chars"),
        "near_duplicates",
    )
    keys = distinct.select("rep", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    # A text that shares many bands with others meets the same smallest id in most of them.
    links = saved(keys.join(shared, "key").select("rep", "low").distinct(), "near_duplicates")
    clusters = connected_components(links.select("rep"), links, "rep", "low")
    labels = connected_components(distinct.select("rep"), _confirmed(docs, distinct, clusters, percent, miss), "rep", "part")
    by_digest = distinct.select("digest", "rep").join(labels, "rep").select("digest", "component")
    return sketches.join(by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def _confirmed(docs: DataFrame, distinct: DataFrame, clusters: DataFrame, percent: int, miss: float) -> DataFrame:
    """``(rep, part)`` rows: representatives that exact links connect share a part."""
    member = clusters.join(distinct.select("rep", "chars"), "rep")
    sizes = member.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("chars") / BLOCK_CHARS)).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = (
        member.select("rep", "component").join(sizes.select("component", blocks.alias("blocks")), "component")
        .select("rep", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("rep", "own", F.struct("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("task"))
    )
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(dealt, "rep").select("task", "own", "rep", "text")

    def confirm(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["rep", "text"]).sort_values("rep")
        hashes = WordHashes()
        sets = [shingles(text, hashes) for text in frame["text"]]
        label = linked_parts(sets, frame["own"].to_numpy(), percent, miss)
        reps = frame["rep"].to_numpy()
        return pd.DataFrame({"rep": reps, "part": reps[label], "i": frame["task"].iloc[0]["i"], "j": frame["task"].iloc[0]["j"]})

    keep_batches_small(docs)
    found = texts.groupBy("task").applyInPandas(confirm, "rep long, part long, i int, j int")
    return saved(found.select("rep", F.struct("part", "i", "j").alias("part")), "near_duplicates")
