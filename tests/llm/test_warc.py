"""Archives: round trip through Spark, and salvage of deliberately damaged bytes."""

import base64
import gzip
import hashlib
import random

from clinicflow.llm import warc


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 40_000)
    html = [None, "", "<p>é</p>", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "x" * 300_000, "a\r\n\r\nb", "<p>é</p>"]
    rows = [(k, f"http://a.org/{k}\r\nX: 1" if k % 5 else None, html[k % 7] if k % 3 else f"page {k}") for k in range(400)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS response", "2 AS digest")
    found = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(df).collect()}
    last = {}
    for k, _, text in rows:
        last[text or ""] = k
    want = {}
    for k, _, text in rows:
        text = text or ""
        response = last[text] == k
        want[k] = (len(text.encode()), digest(text), "response" if response else "revisit", None if response else last[text])
    assert found == want
    assert warc.archived_pages(df.limit(0)).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "a"), (None, "b"), (None, "c"), (None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'http://a.org/' AS url")
    found = [(r["page_id"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in warc.archived_pages(pages).collect()]
    want = [
        (1, digest("a"), "revisit", 3), (1, digest("b"), "response", None), (1, digest("b"), "response", None),
        (2, digest("a"), "revisit", 3), (3, digest("a"), "response", None), (None, digest("b"), "revisit", 1),
        (None, digest("c"), "response", None), (None, digest(""), "response", None),
    ]
    assert sorted(found, key=str) == sorted(want, key=str)


def record(k, payload):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    sha = base64.b32encode(hashlib.sha1(payload).digest())
    return (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Payload-Digest: sha1:%s\r\n"
            b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (k, sha, len(block), block))


def salvaged(data):
    rows = list(warc.salvage(data))
    covered = {}
    for r in rows:
        covered[r["offset"]] = r["length"]
    at = 0
    while at < len(data):  # records and gaps cover every byte once
        at += covered.pop(at)
    assert not covered and at == len(data)
    return [r.get("record_id") or r["problem"] for r in rows]


def test_salvage_after_damage(spark, tmp_path):
    plain = [record(k, b"payload %d " % k * 50) for k in range(5)]
    ids = [f"<urn:page:{k}>" for k in range(5)]
    assert salvaged(b"".join(plain)) == ids and salvaged(b"".join(map(gzip.compress, plain))) == ids
    changed = plain[1].replace(b"payload 1", b"damaged 1", 1)
    assert salvaged(plain[0] + changed + plain[2]) == [ids[0], "payload digest does not hold", ids[2]]
    assert salvaged(b"junk" + plain[0] + plain[1][:200] + plain[2]) == ["no record header", ids[0], "record length does not hold", ids[2]]
    members = [bytearray(gzip.compress(x)) for x in plain]
    members[2][30] ^= 0xFF
    mixed = b"".join(members[:4]) + plain[4] + members[0][:-5]
    assert salvaged(mixed) == ids[:2] + ["gzip member is damaged"] + ids[3:] + [ids[0], "gzip member is cut off"]
    (tmp_path / "a.warc").write_bytes(mixed)
    rows = warc.read_archives(spark, f"file://{tmp_path}").collect()
    assert sum(r["problem"] is not None for r in rows) == 2 and bytes(rows[0]["payload"]).startswith(b"payload 0")
    assert salvaged(b"") == []


def test_salvage_inside_one_gzip_member():
    plain = [record(k, random.Random(k).randbytes(90_000)) for k in range(5)]
    ids = [f"<urn:page:{k}>" for k in range(5)]
    changed = plain[1][:-9] + b"damaged" + plain[1][-2:]  # deliberately corrupted for the test
    whole = gzip.compress(b"".join([plain[0], changed, *plain[2:]]))
    first, gap, *others = salvaged(whole + gzip.compress(plain[0]))
    assert [first, *others] == [ids[0], *ids[2:], ids[0]] and gap.startswith("record length does not hold (unpacked bytes ")
    cut = gzip.compress(b"".join(plain))[:-40_000]
    assert salvaged(cut) == ids[:4] + ["gzip member is cut off"]
    assert salvaged(cut + plain[4]) == ids[:4] + ["gzip member is damaged", ids[4]]
