from collections import Counter, defaultdict
from zlib import crc32

from clinicflow.llm.sharding import sharded, write_shards
from clinicflow.storage import fresh_location

SCHEMA = "doc_id long, text string, shard string, _text int"


def check(rows, got, shards):
    """Every record once, with its size, and slots without gaps; returns the bytes per shard."""
    want = Counter((doc, text, len((text or "").encode()) + 8, crc32((text or "").encode())) for doc, text, *_ in rows)
    assert Counter((r["doc_id"], r["text"], r["size"], r["text_crc32"]) for r in got) == want
    slots, loads = defaultdict(list), dict.fromkeys(range(shards), 0)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return loads


def test_shards_are_nearly_equal_and_keep_equal_texts_together(spark):
    # Made-up texts: mostly distinct, one held by a third of all records, some in small groups, nulls.
    texts = [f"{i} " * (1 + i * i % 97) for i in range(6000)] + ["copied to many " * 6] * 4000
    texts += [f"group {i % 50} " * 20 for i in range(500)] + [None] * 1500
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    got = sharded(spark.createDataFrame(rows, SCHEMA), 8).collect()
    loads = check(rows, got, 8)
    mean = sum(loads.values()) / 8
    assert max(abs(load - mean) for load in loads.values()) < 0.02 * mean
    where = defaultdict(set)
    for r in got:
        where[r["text"]].add(r["shard"])
    assert all(len(found) == 1 for text, found in where.items() if text and text.startswith("group"))


def test_odd_records(spark):
    # Made-up: repeated and null ids, equal rows, an empty text and one longer than all others together.
    rows = [(None, None, None, None)] * 300 + [(5, "same", "x", 1)] * 300 + [(6, "", "x", 1), (7, "long " * 50_000, "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    loads = check(rows, sharded(frame, 4).collect(), 4)
    # The long record fills a shard alone; the others are nearly equal, as measured by a fair share.
    assert sorted(loads.values())[2] - min(loads.values()) < 0.02 * sum(loads.values()) / 4
    location = fresh_location(spark, "test_shards")
    write_shards(frame, location, 4)
    check(rows, spark.read.parquet(location).collect(), 4)


def test_empty_and_tiny_tables(spark):
    assert sharded(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "only", "x", 1)]
    check(rows, sharded(spark.createDataFrame(rows, SCHEMA)).collect(), 24)
