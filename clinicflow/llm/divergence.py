"""Source divergence audit: how far the sources of each language differ in the words they use.

Words of a language that enough documents hold get consecutive numbers. The counts that a source
has of them are the leaves of a segment tree. Trees are kept in pieces of ``PIECE`` words, so a
language of any size spreads over many tasks, and sums over pieces are Spark aggregations. In a
piece all sources share their nodes: equal subtrees of counts are one node. Two trees are compared
by walking both at once; a pair of nodes that occurs many times is followed and priced once.

All numbers are exact integers. Shares are in billionths.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.numbering import numbered
from clinicflow.llm.tables import map_frames, saved

#: Words per piece of a tree, a power of two.
PIECE = 1 << 13
#: A share of 1, and what every count gets added before shares are taken.
WHOLE, SMOOTHING = 10**9, 2
#: Different words that a task adds up before it hands them on.
WORDS_HELD = 400_000
#: Marks the places of a last piece that no word has.
NO_WORD = -1

#: Lower-cases A to Z and blanks all other ASCII characters, in UTF-8. What is left are words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, in lower case as far as they are ASCII."""
    return text.encode().translate(WORD_BYTES).split()


def _word_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each word by language and source, added up before they leave the task."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def rows() -> pd.DataFrame:
        found = [(*group, word.decode(), n, documents[group][word]) for group, of in counts.items() for word, n in of.items()]
        counts.clear()
        documents.clear()
        return pd.DataFrame(found, columns=["lang", "source", "term", "count", "docs"])

    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            found = words(text)
            counts[lang, source].update(found)
            documents[lang, source].update(set(found))
        if sum(map(len, counts.values())) > WORDS_HELD:
            yield rows()
    yield rows()


class Trees:
    """Segment trees over the same places. Equal subtrees are one node."""

    def __init__(self, leaves: np.ndarray):
        """``leaves`` has a row of counts per tree; its width is a power of two."""
        self.counts, nodes = np.unique(leaves, return_inverse=True)
        self.leaves = nodes = nodes.reshape(leaves.shape)
        self.children = []  # per level, the root first: the left and right child of every node
        while nodes.shape[1] > 1:
            pairs, nodes = np.unique(nodes[:, ::2] << 32 | nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(leaves.shape[0], -1)
            self.children.insert(0, (pairs >> 32, pairs & 0xFFFFFFFF))
        self.roots = nodes[:, 0]

    def leaf_pairs(self, one: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of leaves that two trees have in the same place, and how often."""
        left, right, times = self.roots[[one]], self.roots[[other]], np.ones(1, np.int64)
        for first, second in self.children:
            pairs = np.concatenate([first[left] << 32 | first[right], second[left] << 32 | second[right]])
            pairs, where = np.unique(pairs, return_inverse=True)
            # Adding integers in place stays exact.
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, where, np.concatenate([times, times]))
            left, right, times = pairs >> 32, pairs & 0xFFFFFFFF, total
        return left, right, times


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of two shares of one word: the squared difference over the sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def _compare(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Compare the sources of a language over one piece: the price of every pair, and the words
    that each source overuses most against the language, with all ties.

    Rows without a term name the sources and the size that each one's shares refer to; the null
    source is the language as a whole.
    """
    groups = rows[rows["term"].isna()].sort_values("source", na_position="first")
    sources, sizes = groups["source"].tolist(), groups["count"].tolist()
    found = rows[rows["term"].notna()]
    places, counts = found["place"].to_numpy(np.int64) % PIECE, found["count"].to_numpy(np.int64)
    number = {source: at for at, source in enumerate(sources)}
    leaves = np.zeros((len(sources), PIECE), np.int64)
    leaves[found["source"].map(number).to_numpy(np.int64), places] = counts
    np.add.at(leaves[0], places, counts)
    terms = np.full(PIECE, None, object)
    terms[places] = found["term"]
    leaves[:, [term is None for term in terms]] = NO_WORD
    trees = Trees(leaves)
    # Python's integers hold the products of very large counts.
    shares = [np.array([1 + WHOLE * (c + SMOOTHING) // max(size, 1) for c in trees.counts.tolist()], np.int64) for size in sizes]
    out = []
    for one in range(1, len(sources)):
        for other in range(one):
            left, right, times = trees.leaf_pairs(one, other)
            p, q = shares[one][left], shares[other][right]
            prices = np.where(trees.counts[left] == NO_WORD, 0, price(p, q))
            if other:
                total = int((prices * times).sum())
                out += [(sources[one], "pair", sources[other], total), (sources[other], "pair", sources[one], total)]
                continue
            overused = np.flatnonzero((trees.counts[left] > 0) & (p > q))
            overused = overused[np.argsort(-prices[overused], kind="stable")]
            reached = overused[np.cumsum(times[overused]) >= most]
            least = prices[reached[0]] if len(reached) else 0
            values = dict(zip((left[overused] << 32 | right[overused]).tolist(), prices[overused].tolist()))
            here = [values.get(pair, -1) for pair in (trees.leaves[one] << 32 | trees.leaves[0]).tolist()]
            out += [(sources[one], "term", terms[at], value) for at, value in enumerate(here) if value >= least]
    return pd.DataFrame(out, columns=["source", "part", "item", "value"]).assign(lang=rows["lang"].iloc[0])


def source_divergence(docs: DataFrame, least_docs: int = 10, most: int = 10) -> DataFrame:
    """How far each source of a language is from every other one (``part`` is ``pair``), and the
    words it overuses most against the language as a whole (``term``, at most ``most``).

    Returns lang, source, part, item, value and ``rank`` from 1, by value descending, then item.
    Words that fewer than ``least_docs`` documents of the language hold don't count. With N
    occurrences of V words, one that occurs c times has a share of (c + 2) / (N + 2 V). Null
    texts, languages and sources count as empty ones; a source without words is compared too, and
    one that is alone in its language has no pairs. Repeated documents count each time. Other
    columns don't matter.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    groups = docs.select("lang", "source").distinct()
    counted = map_frames(docs, _word_counts, "lang string, source string, term string, count long, docs long")
    sums = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    counts = saved(sums, "word_counts")
    per_term = counts.groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("docs").alias("docs"))
    # Words of like frequency stand together, so that more subtrees are equal.
    known = numbered(per_term.where(F.col("docs") >= least_docs), "lang", "total", "term")
    langs = known.groupBy("lang").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("known"))
    terms = saved(known.join(langs, "lang").select("lang", "term", (F.col("at") - F.col("first")).alias("place")), "terms")
    found = saved(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "place", "count"), "known_word_counts")

    uses = found.groupBy("lang", "source").agg(F.sum("count").alias("uses"))
    sizes = groups.join(uses, ["lang", "source"], "left").join(langs, "lang").select(
        "lang", "source", F.coalesce("uses", F.lit(0)).alias("uses"), (SMOOTHING * F.col("known")).alias("added")
    )
    whole = sizes.groupBy("lang", "added").agg(F.sum("uses").alias("uses")).withColumn("source", F.lit(None).cast("string"))
    pieces = terms.select("lang", F.expr(f"place div {PIECE}").alias("piece")).distinct()
    totals = pieces.join(sizes.unionByName(whole), "lang").select(
        "lang", "piece", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("place"),
        (F.col("uses") + F.col("added")).alias("count"),
    )
    trees = found.withColumn("piece", F.expr(f"place div {PIECE}")).unionByName(totals)
    priced = saved(
        trees.groupBy("lang", "piece").applyInPandas(
            lambda rows: _compare(rows, most), "source string, part string, item string, value long, lang string"
        ),
        "priced_pieces",
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where(F.col("source") != F.col("item")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")
    )
    values = priced.select(pairs.columns).unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= most))
