"""Web archives with a two-level capture index.

Captures are sorted by reversed-host key (``com,example)/path``) and written as
WARC 1.1 files, one compressed member a record.  Beside each archive lies its
index: the sorted keys with the places of their records, in compressed blocks.
The manifest table keeps only the first key and the place of each block.  A lookup
prunes the manifest, finds its block by binary search, and reads that block and
the records by byte range.

Archives are written and read through pyarrow file systems, so the store may be
a shared folder or an object store.  A task that is repeated writes new files;
files that the manifest does not name are leftovers of lost tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Captures in one index block.
BLOCK = 200

_PRINTABLE = "".join(map(chr, range(33, 127)))
_URL = re.compile(r"(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/?#]*)/?([^#]*)")
_MANIFEST = "archive string, first_key string, last_key string, keys array<string>, places array<bigint>"
CAPTURE = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


def sort_key(url: str | None) -> str:
    """The host's labels in reverse, then port, path and query; empty for null.

    Scheme, fragment, letter case of the host and a leading ``www`` do not count.
    """
    if url is None:
        return ""
    host, path = _URL.match(url).groups()
    host, colon, port = host.rpartition("@")[2].lower().partition(":")
    labels = ",".join(reversed(host.removeprefix("www.").split(".")))
    return quote(f"{labels}{colon}{port})/{path}", safe=_PRINTABLE)


@F.pandas_udf(StringType())
def _sort_key(urls: pd.Series) -> pd.Series:
    return pd.Series([sort_key(url) for url in urls], dtype=object)


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(capture: dict, date: str) -> bytes:
    """One record as a gzip member.  A revisit keeps only the HTTP head."""
    payload = capture["payload"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": capture["record_type"],
        "WARC-Record-ID": f"<urn:page:{'' if capture['page_id'] is None else capture['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["url"] is not None:
        fields["WARC-Target-URI"] = quote(capture["url"], safe=_PRINTABLE.replace("%", ""))
    if capture["record_type"] == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{capture['refers_to']}>"
    else:
        block += payload
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def decode_record(member: bytes) -> dict:
    """The capture of a record; a revisit has no payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:") : -1]) else None
    url = fields.get("WARC-Target-URI")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "url": None if url is None else unquote(url),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": None if revisit else payload,
    }


def _revisits(captures: DataFrame, ways: int = 64) -> DataFrame:
    """The captures (_key, page_id, _same) that repeat one with a smaller page_id,
    and the smallest in ``refers_to``.

    A payload's captures are dealt to ``ways`` groups, so that one that very many
    pages share is not gathered in one task.
    """
    dealt = captures.withColumn("_way", F.pmod(F.xxhash64("_key", "page_id"), F.lit(ways)))
    groups = dealt.groupBy("_same", "_way").agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
    first = (
        groups.groupBy("_same")
        .agg(F.min("_first").alias("refers_to"), F.sum("_n").alias("_n"), F.collect_list("_way").alias("_ways"))
        .where("_n > 1 and refers_to is not null")
        .select("_same", "refers_to", F.explode("_ways").alias("_way"))
    )
    found = dealt.join(first, ["_same", "_way"])
    return found.where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("_key", "page_id", "_same", "refers_to")


def _with_types(rows: Iterator[dict]) -> Iterator[dict]:
    """The captures of sorted rows; a row without payload says what those with the
    same place and payload after it refer to."""
    decided, refers_to = None, None
    for row in rows:
        place = row["_key"], row["page_id"], row["_same"]
        if row["payload"] is None:
            decided, refers_to = place, row["refers_to"]
        elif place == decided:
            yield row | {"record_type": "revisit", "refers_to": refers_to}
        else:
            yield row | {"record_type": "response"}


def write_archives(pages: DataFrame, store: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in the folder ``store``; returns the manifest.

    Of captures with equal payloads of at least ``least_bytes`` the one with the
    smallest page_id is a response and the others are revisits of it; smaller
    payloads are always responses.  A null html is an empty payload.  Rows that
    repeat the smallest page_id are responses too; a null page_id comes last.
    A null url has an empty key.  An empty table gives an empty manifest.
    """
    captures = pages.select(
        "page_id", "url", _sort_key("url").alias("_key"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("_same", F.unhex(F.sha2("payload", 256)))
    place = ["_key", "page_id", "_same"]
    # Payloads move once, to their archive.  What a revisit refers to is found from
    # narrow rows and sent there too, where it sorts right before its capture.
    ordered = (
        captures.withColumn("refers_to", F.lit(None).cast("bigint"))
        .unionByName(_revisits(captures.where(F.length("payload") >= least_bytes).select(*place)), allowMissingColumns=True)
        .repartitionByRange(*place)
        .sortWithinPartitions(*place, F.col("payload").isNotNull())
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _with_types(row for batch in batches for part in _slices(batch) for row in part.to_pylist())
        row = next(rows, None)
        if row is None:
            return
        files, root = fs.FileSystem.from_uri(store)
        name = f"captures-{uuid.uuid4().hex}"
        files.create_dir(root, recursive=True)
        keys, places, lines, last, place = [], [0], [], row["_key"], 0
        # The records and blocks are compressed one by one, not the files.
        new = lambda end: files.open_output_stream(f"{root}/{name}.{end}", compression=None)
        with new("warc.gz") as archive, new("idx.gz") as index:
            while row is not None:
                member = encode_record(row, date)
                archive.write(member)
                if not lines:
                    keys.append(row["_key"])
                lines.append(json.dumps([row["_key"], place, len(member)]))
                place, last, row = place + len(member), row["_key"], next(rows, None)
                if row is None or len(lines) == BLOCK:
                    block = gzip.compress("\n".join(lines).encode(), mtime=0)
                    index.write(block)
                    places.append(places[-1] + len(block))
                    lines = []
        found = {"archive": [name], "first_key": [keys[0]], "last_key": [last], "keys": [keys], "places": [places]}
        yield pa.RecordBatch.from_pydict(found)

    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{store}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).parquet(f"{store}/manifest")


def _slices(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, len(batch), rows))


def _captures(files: fs.FileSystem, path: str, start: int, stop: int, key: str | None = None) -> Iterator[dict]:
    """The captures of one index block, or those with ``key``, by two range reads."""
    with files.open_input_file(f"{path}.idx.gz") as index:
        lines = [json.loads(line) for line in gzip.decompress(index.read_at(stop - start, start)).splitlines()]
    if key is not None:
        names = [line[0] for line in lines]
        lines = lines[bisect_left(names, key) : bisect_right(names, key)]
    if lines:
        with files.open_input_file(f"{path}.warc.gz") as archive:
            for _, place, size in lines:
                yield decode_record(archive.read_at(size, place))


def _batches(captures: Iterator[dict], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``limit`` payload bytes."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    held, size = [], 0
    for capture in captures:
        held.append(capture)
        size += 200 + len(capture["payload"] or b"")
        if size >= limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def read_archives(manifest: DataFrame, store: str) -> DataFrame:
    """Every capture of the archives, block by block through the index."""
    blocks = manifest.select(
        "archive", F.posexplode(F.slice("places", F.lit(1), F.size("keys"))).alias("_n", "start"), "places"
    ).select("archive", "start", F.get("places", F.col("_n") + 1).alias("stop"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(store)
        for batch in batches:
            for b in batch.to_pylist():
                yield from _batches(_captures(files, f"{root}/{b['archive']}", b["start"], b["stop"]))

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(tasks, "archive", "start").mapInArrow(read, CAPTURE)


def lookup(spark: SparkSession, store: str, url: str) -> DataFrame:
    """All captures of ``url``, whatever its scheme; no rows if there are none."""
    key = sort_key(url)
    manifest = spark.read.schema(_MANIFEST).parquet(f"{store}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(store)
        for batch in batches:
            for archive in batch.to_pylist():
                keys, places = archive["keys"], archive["places"]
                # The key may begin inside the block before the first that starts with it.
                for n in range(max(0, bisect_left(keys, key) - 1), bisect_right(keys, key)):
                    yield from _batches(_captures(files, f"{root}/{archive['archive']}", places[n], places[n + 1], key))

    return manifest.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).mapInArrow(read, CAPTURE)
