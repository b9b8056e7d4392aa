"""Web archives: round trips, revisits against a direct count, and the order of captures."""

from __future__ import annotations

import datetime as dt
import gzip
import glob
import hashlib
import os
import random
import tempfile

import pytest

from tessera.llm import web_archive as W

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)


def direct(rows: list[tuple]) -> list[tuple]:
    """What each page's record must say: rows of (page_id, html)."""
    payload = [(h or "").encode() for _, h in rows]
    last: dict = {}
    for (i, _), p in zip(rows, payload):
        if i is not None:
            last[p] = max(last.get(p, i), i)
    out = []
    for (i, _), p in zip(rows, payload):
        again = i is not None and len(p) >= 1000 and i < last[p]
        out.append((i, len(p), hashlib.sha1(p).hexdigest(), "revisit" if again else "response", last[p] if again else None))
    return out


def _same(got, want) -> None:
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)


def test_records_equal_a_direct_count(spark):
    # made up for the test: copies, payloads just under and at the limit, odd addresses
    long = "é" * 500
    rows = [(1, "http://b.example/x", long), (7, "http://a.example/", long), (3, None, long), (4, "http://b.example/x", "é" * 499 + "a")]
    rows += [(5, "not a url\r\nWARC-Type: x", None), (6, "http://[", ""), (None, "http://a.example/", long), (8, "http://b.example/x", "é" * 499 + "a"), (8, "http://é/", "\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id int, url string, html string, digest string, offset int")
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-warc-"), "archives")
    W.write_archives(pages, folder, NOON, size=300)
    found = W.capture_history(spark, folder).collect()
    _same([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found], direct([(i, h) for i, _, h in rows]))
    order = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in found]
    assert order == sorted(order) and len({r.archive for r in found}) > 1
    whole = b"".join(gzip.open(p).read() for p in glob.glob(f"{folder}/*.warc.gz"))
    assert whole.count(b"WARC/1.1\r\n") == len(rows) and whole.count(long.encode()) == 2
    empty = os.path.join(tempfile.mkdtemp(prefix="tessera-warc-"), "none")
    W.write_archives(pages.limit(0), empty, NOON)
    assert W.capture_history(spark, empty).collect() == []


def test_query_equals_a_direct_count(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).select("page_id", "html").collect()
    _same(W.page_captures(spark, odd_dir).collect(), direct([tuple(r) for r in rows]))


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 8])
def test_loser_tree_merges(n):
    draw = random.Random(n)
    runs = [sorted((draw.randrange(9), i) for i in range(draw.randrange(6))) for _ in range(n)]
    assert list(W.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_damaged_payloads_are_noticed():
    record = gzip.decompress(W.warc_record(1, "http://a.example/", b"payload", "2026-06-01T12:00:00Z"))
    assert W.read_capture("a", 0, record)[5] == 7
    with pytest.raises(ValueError, match="damaged"):
        W.read_capture("a", 0, record.replace(b"payload", b"paylord"))


def test_url_keys():
    assert [W.url_key(u) for u in ("https://News.example.org:81/a?b=1#c", None, "x")] == ["org,example,news:81)/a?b=1", ")/", ")x"]
