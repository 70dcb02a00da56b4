"""Document fingerprints by consistent weighted sampling.

The terms of a text are its pairs of neighbouring words, weighted by how often they occur.
For each of ``SAMPLES`` positions every term draws two gamma variates and a uniform one from
its own hash, and the term with the smallest resulting value is sampled together with the
rung that its weight reaches. Two texts sample the same at a position with a probability
equal to their generalised Jaccard similarity: the sum of the smaller weights over the sum
of the larger ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.tables import keep_batches_small
from clinicflow.llm.words import WORD, WordHashes, mixed, sequence_hashes

SAMPLES = 64
#: Terms that are worked on at a time, which bounds memory for very long texts.
BLOCK = 512


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """Tables that turn 16 hash bits into variates: logarithms of Gamma(2, 1) quantiles, pairs
    of a Gamma(2, 1) and a uniform one, what such a pair takes off for a weight of one, and the
    odd multipliers that derive a term's hash for each sample."""
    steps = np.arange(2**16)
    share = (steps + 0.5) / 2**16
    low, high = np.zeros(2**16), np.full(2**16, 40.0)
    for _ in range(50):  # bisection on 1 - (1 + x) exp(-x)
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    uniform = share[steps * 40503 % 2**16]
    factors = (mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return *(x.astype(np.float32) for x in (np.log(low), low, uniform, low * (1 - uniform))), factors[:, None]


def samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The 16-bit sample of each position, for distinct term hashes with positive weights."""
    log_gamma, gamma, uniform, for_one, factors = _draws()
    best, found = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    position, once = np.arange(SAMPLES), weights == 1
    for group, logs in ((terms[once], None), (terms[~once], np.log(weights[~once]).astype(np.float32))):
        for at in range(0, len(group), BLOCK):
            term = group[at : at + BLOCK]
            draw = factors * (term >> np.uint64(32)).astype(np.uint32)
            draw ^= draw >> np.uint32(16)
            draw *= np.uint32(0x45D9F3B)
            draw ^= draw >> np.uint32(16)
            value, pair = log_gamma.take(draw >> np.uint32(16)), draw & np.uint32(0xFFFF)
            if logs is None:
                value -= for_one.take(pair)
            else:
                rate, shift = gamma.take(pair), uniform.take(pair)
                rung = np.floor(logs[at : at + BLOCK] / rate + shift)
                value -= rate * (rung - shift + 1)
            least = value.argmin(axis=1)
            reached = np.uint64(0) if logs is None else rung[position, least].astype(np.int64).astype(np.uint64)
            lower = value[position, least] < best
            best[lower] = value[position, least][lower]
            found[lower] = mixed(term[least] + reached * np.uint64(0x9E3779B97F4A7C15))[lower]
    return (found >> np.uint64(48)).astype(">u2")


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text: ``SAMPLES`` groups of four hexadecimal digits.

    A text of one word has that word as its only term. Null, empty and blank texts share a
    fingerprint of zeros.
    """
    hashes = WordHashes()
    out = []
    for text in texts:
        words = WORD.findall(text) if text else []
        if not words:
            out.append("0000" * SAMPLES)
            continue
        terms, weights = np.unique(sequence_hashes(hashes.of(words), min(2, len(words))), return_counts=True)
        out.append(samples(terms, weights).tobytes().hex())
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.DoubleType())
def _equal_share(a: pd.Series, b: pd.Series) -> pd.Series:
    known = a.notna() & b.notna()
    split = lambda s: np.frombuffer("".join(s[known]).encode(), "S4").reshape(-1, SAMPLES)
    out = pd.Series(np.nan, index=a.index)
    if known.any():
        out[known] = (split(a) == split(b)).mean(axis=1)
    return out


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprinted texts, 0 to 1."""
    return _equal_share(a, b)


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``{"text": "fingerprint"}``."""
    keep_batches_small(docs)
    return docs.withColumns({name: fingerprint(text) for text, name in columns.items()})
