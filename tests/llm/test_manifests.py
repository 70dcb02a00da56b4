import hashlib

from pyspark.sql import functions as F

from clinicflow.llm.manifests import folded, merkle_manifest, row_digest, siblings

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, path int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes, arity):
    """Root and, per node, the siblings on its way up, by plain loops."""
    proofs, where = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for leaf_at, at in enumerate(where):
            run = runs[at // arity]
            proofs[leaf_at] += "".join(run[: at % arity] + run[at % arity + 1 :])
            where[leaf_at] = at // arity
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], proofs


def expected(rows, arity):
    def first_null(value):
        return (value is not None, "" if value is None else value)

    groups = {}
    for row in sorted(rows, key=lambda r: (first_null(r[1]), (r[0] is not None, r[0] or 0), leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {source: climb([leaf(r) for r in found], arity) for source, found in groups.items()}
    root, tops = climb([subroot for subroot, _ in trees.values()], arity)
    out = []
    for (source, found), top in zip(groups.items(), tops):
        subroot, proofs = trees[source]
        out += [(r[0], leaf(r), subroot, root, proof + top) for r, proof in zip(found, proofs)]
    return sorted(out, key=str)


# Made-up rows: null and repeated ids, a null source, null and empty texts, one source with a lone row.
ROWS = [(i, f"s{i % 2}", "en", i, f"text\n{i}", "x", 1) for i in range(40, 0, -1)] + [
    (None, "s1", None, None, None, None, None),
    (None, "s1", "en", 0, "", None, None),
    (7, "s1", "en", 4, "once more", None, None),
    (7, "s1", "en", 4, "once more", None, None),
    (90, None, "en", 1, "é", None, None),
    (91, "", "en", 1, "z" * 100_000, None, None),
]


def test_proofs_equal_those_of_plain_loops(spark):
    for arity in (2, 3):
        got = merkle_manifest(spark.createDataFrame(ROWS, SCHEMA), arity=arity)
        found = got.select("doc_id", "leaf", "subroot", "root", siblings()).collect()
        assert sorted(map(tuple, found), key=str) == expected(ROWS, arity)
        assert got.where(folded("leaf") != F.col("root")).isEmpty()


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    presented = row_digest("doc_id", "source", "lang", "n_chars", F.replace("text", F.lit("\n"), F.lit("")))
    got = merkle_manifest(docs, keep={"presented": presented}).where(folded("presented") != F.col("root"))
    assert sorted(r["doc_id"] for r in got.collect()) == list(range(1, 41))


def test_small_tables(spark):
    one = merkle_manifest(spark.createDataFrame(ROWS[:1], SCHEMA)).select("leaf", "subroot", "root", siblings()).first()
    assert one[0] == one[1] == one[2] == leaf(ROWS[0]) and one[3] == ""
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
