"""Web pages as WARC archives, and the history of captures in them.

Writing: pages with the same payload are stored once.  The last of them (by page_id) keeps the payload
in a ``response`` record, the others refer to it in ``revisit`` records.  Each task writes archives of a
limited size, one gzip member per record, so any record can be read by itself.

Reading: each archive is read from front to back and gives a run of captures, sorted by URL key and
time.  Runs are cut at common keys, and a loser tree merges the pieces of all runs between two cuts.
The partitions of the result, one after another, hold all captures in order: every URL's history.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import open_storage
from tessera.llm.text import light_batches
from tessera.operators.joins import frequent_keys, look_up
from tessera.session import stored, work_dir

#: Payloads of fewer bytes are stored each time.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
#: Captures that a task merges at a time, at most about so many.
MERGED_ROWS = 1 << 20
_CHUNK = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, archive string, offset long"
_NAMES = [f.split()[0] for f in _CAPTURE.split(", ")]
_SCHEMA = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string()}[f.split()[1]]) for f in _CAPTURE.split(", ")])


# --- records --------------------------------------------------------------------------


def _record_id(page_id: int | None, digest: str) -> str:
    """Follows from page and payload, so that a revisit can name the record it refers to."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, captured_at: str, refers_to: int | None = None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without the payload."""
    digest = hashlib.sha1(payload).hexdigest()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to, digest),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (len(payload) if refers_to is None else 0),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return b"".join(packer.compress(x) for x in (head.encode(), http, payload if refers_to is None else b"", b"\r\n\r\n")) + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _members(stream) -> Iterator[tuple[int, bytes]]:
    """The gzip members of an archive, unpacked, each with its offset; one is in memory at a time."""
    at, rest = 0, stream.read(_CHUNK)
    while rest:
        unpacker, parts, size = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if not rest:
                raise EOFError("an archive ends within a record")
            parts.append(unpacker.decompress(rest))
            size += len(rest) - len(unpacker.unused_data)
            rest = unpacker.unused_data or stream.read(_CHUNK)
        yield at, b"".join(parts)
        at += size


def url_key(url: str | None) -> str:
    """A sort key that keeps the pages of a site and its subdomains together: ``org,example)/path``."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not a URL, but it can still be sorted
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/") + query


def read_capture(archive: str, offset: int, member: bytes) -> tuple:
    """A record as a row of captures; fails if the payload doesn't have the digest that the record gives."""
    head, _, block = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{archive}: the payload at {offset} is damaged")
    number = lambda name: int(fields[name]) if name in fields else None
    url = fields.get("WARC-Target-URI")
    size = len(payload) if fields["WARC-Type"] == "response" else int(_fields(http)["Content-Length"])
    return url_key(url), fields["WARC-Date"], number("Page-ID"), url, fields["WARC-Type"], size, digest, number("Refers-To-Page-ID"), archive, offset


# --- writing --------------------------------------------------------------------------


def _revisits(pages: DataFrame, least: int, folder: str) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a later page has too."""
    large = pages.where((F.octet_length("html") >= least) & F.col("page_id").isNotNull())
    hashed, n = stored(large.select("page_id", "digest"), f"{folder}/digests")
    groups = hashed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = look_up(hashed, groups, "digest", frequent_keys(groups, "digest", n)).where("page_id < refers_to")
    return stored(found.select("page_id", "digest", "refers_to").distinct(), f"{folder}/revisits")[0]


def write_archives(pages: DataFrame, folder: str, captured_at: dt.datetime, least: int = REVISIT_BYTES, size: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives in the new folder ``folder``.

    A null html is an empty payload.  Among equal payloads of ``least`` bytes or more, those with the
    largest page_id are stored and the others refer to it; a page without page_id is always stored.
    Archives are closed at about ``size`` bytes.  The table ``archives`` lists them; files that it doesn't
    list come from attempts that were lost.  Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # small, so sent to all tasks, or else joined by page: Spark knows its size
    rows = rows.join(_revisits(rows, least, work_dir(pages.sparkSession, "payloads")), ["page_id", "digest"], "left")
    date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_storage(folder)
        store.create_dir(path, recursive=True)
        out, written, names = None, 0, []
        for batch in (b for big in batches for b in light_batches(big, "html")):
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None or written >= size:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, written = store.open_output_stream(f"{path}/{names[-1]}", compression=None), 0
                record = warc_record(page_id, url, html.encode(), date, refers_to)
                out.write(record)
                written += len(record)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "archive string").write.parquet(f"{folder}/archives")


# --- reading --------------------------------------------------------------------------


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted lists by a loser tree: each item costs one comparison per level of the tree."""
    width = 1
    while width < len(runs):
        width *= 2
    heads = [iter(run) for run in runs]
    # a run that has ended stands behind all others; equal items come in order of their runs
    head = lambda k: (0, item, k) if (item := next(heads[k], None)) is not None else (1, None, k)
    leaves = [head(k) for k in range(len(runs))] + [(1, None, k) for k in range(len(runs), width)]
    before = lambda x, y: x[::2] < y[::2] if x[0] or y[0] else x < y
    winners, losers = [None] * width + leaves, [None] * width
    for node in range(width - 1, 0, -1):
        x, y = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (x, y) if before(x, y) else (y, x)
    best = winners[1]
    while not best[0]:
        yield best[1]
        node, best = (width + best[2]) // 2, head(best[2])
        while node:  # replay the games on the way up
            if before(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in the archives of ``folder``, read from these alone: a sorted run per archive."""
    archives = spark.read.schema("archive string").parquet(f"{folder}/archives")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_storage(folder)
        for name in (n for batch in batches for n in batch.column("archive").to_pylist()):
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                run = pa.Table.from_pylist([dict(zip(_NAMES, read_capture(name, *member))) for member in _members(stream)], _SCHEMA)
            yield from run.sort_by([(c, "ascending") for c in ("url_key", "captured_at", "page_id", "offset")]).to_batches(10_000)

    spread = archives.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "archive")
    return spread.mapInArrow(read, _CAPTURE)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder`` in order of URL key, time and page_id.

    Returns url_key, captured_at, page_id, url, record_type, payload_bytes and payload_digest (of the full
    payload, also for revisits), refers_to, archive and offset.  A URL with any number of captures is
    spread over as many tasks as these need.  No archives give no rows.
    """
    runs, n = stored(capture_runs(spark, folder), work_dir(spark, "capture-runs"))
    order = ["url_key", "captured_at", "page_id", "archive", "offset"]
    pieces = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // MERGED_ROWS))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, _SCHEMA)
        runs: dict[str, list] = {}
        keys = (rows.column(c).to_pylist() for c in order)
        for at, (key, time, page_id, archive, offset) in enumerate(zip(*keys)):
            runs.setdefault(archive, []).append((key, time, page_id is not None, page_id or 0, archive, offset, at))
        # a shuffle may deliver the blocks of a run in any order; sorting costs nothing where they are in order
        merged = [item[-1] for item in merge_runs([sorted(run) for run in runs.values()])]
        yield from rows.take(pa.array(merged, pa.int64())).combine_chunks().to_batches(10_000)

    return runs.repartitionByRange(pieces, *order).mapInArrow(merge, _CAPTURE)


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page of ``pages`` and return what the archives hold, in order of URL."""
    from tessera.llm.tables import table

    folder = work_dir(spark, "web-archive")
    write_archives(table(spark, tables_dir, "pages"), folder, dt.datetime.now(dt.timezone.utc))
    found = capture_history(spark, folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset")
