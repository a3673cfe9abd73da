"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so a record
can be read by its offset and length. Of pages with equal content, one is a
response and the others are revisits that refer to it.

The index has one line per record, sorted by URL with the host reversed, in
compressed blocks. A sparse directory keeps the first key of each block. To find
captures, the directory is searched by bisection, the blocks that can hold the
key are unpacked, and only the records' ranges of bytes are read.

Archives and blocks are written and read by Spark alone, so they can lie in any
store it reaches. Contents are never shuffled; what moves is one short line per
record. Files are kept small (``RECORDS_PER_FILE``), and each is read in one task.

Odd input: a null page is an empty one, a null URL an empty string.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.sizing import join_small
from zonal.llm.tables import read_table
from zonal.session import scratch_path, stored

REVISIT_BYTES = 1000
RECORDS_PER_FILE = 1000
LINES_PER_BLOCK = 3000
DATE = "2024-01-01T00:00:00Z"
END = b"\r\n\r\n"
LINE = ("url_key", "file", "offset", "length")


def url_key(url: str | None) -> str:
    """The URL with its host reversed (com,example,www)/path?query), so sites sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:  # not a URL; it still gets a key of its own
        return (url or "").strip()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def with_records(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as WARC record heads and bodies."""
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
                        body.alias("html"), F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("bytes"))
    # The largest page_id of equal contents; only contents that occur twice take part in the join.
    equal = stored(rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "equal-pages")
    rows = join_small(rows, equal, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))), F.lit(f"WARC-Date: {DATE}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_id")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), F.lit("\r\n"))
    return rows.select(F.concat(head, block, F.lit("\r\n\r\n")).alias("record"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip members without their last byte, a zero, which the writer puts back."""
    def member(data: bytes) -> bytes:
        packer = zlib.compressobj(1, wbits=31)
        return packer.compress(data) + packer.flush()
    for batch in batches:
        for part in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
            packed = (member(r.as_py().encode()) for r in part.column(0))
            # The last byte is part of the length and zero below 16 MB; longer records get an empty member.
            yield pa.RecordBatch.from_arrays([pa.array(
                [p[:-1] if p[-1] == 0 else p + member(b"")[:-1] for p in packed], pa.binary())], names=["value"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one WARC record per page, in gzip members, under ``path``."""
    packed = with_records(pages).mapInArrow(_members, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _unpacked(content: memoryview, at: int) -> tuple[bytes, int]:
    """The gzip member that starts at a position, and the position after it."""
    state, out = zlib.decompressobj(wbits=31), []
    while not state.eof and at < len(content):
        piece = content[at:at + 16384]
        out.append(state.decompress(piece))
        at += len(piece) - len(state.unused_data)
    return b"".join(out), at


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index lines of all records of each archive file."""
    for batch in batches:
        for file, value in zip(batch.column("path"), batch.column("content")):
            content, at, lines = memoryview(value.as_buffer()), 0, []
            while at < len(content):
                record, end = _unpacked(content, at)
                if record:  # an empty member ends a very long record
                    lines.append((url_key(_fields(record.split(END, 1)[0])["WARC-Target-URI"]),
                                  file.as_py(), at, end - at))
                at = end
            if lines:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lines)], names=list(LINE))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted index lines as compressed blocks with their first and last key."""
    waiting: list[tuple] = []

    def block(lines: list[tuple]) -> pa.RecordBatch:
        text = "\n".join("\t".join(map(str, line)) for line in lines)
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (
            lines[0][0], lines[-1][0], zlib.compress(text.encode()))], names=["first_key", "last_key", "lines"])

    for batch in batches:
        waiting += zip(*(batch.column(c).to_pylist() for c in LINE))
        while len(waiting) >= LINES_PER_BLOCK:
            yield block(waiting[:LINES_PER_BLOCK])
            waiting = waiting[LINES_PER_BLOCK:]
    if waiting:
        yield block(waiting)


def build_index(spark: SparkSession, archives: str, path: str) -> None:
    """Write the blocks of the capture index of all archive files, sorted by URL key."""
    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    lines = files.mapInArrow(_list_records, "url_key string, file string, offset bigint, length bigint")
    ordered = lines.repartitionByRange("url_key", "file", "offset").sortWithinPartitions("url_key", "file", "offset")
    blocks = ordered.mapInArrow(_blocks, "first_key string, last_key string, lines binary")
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)


def find_captures(spark: SparkSession, index: str, urls: DataFrame) -> DataFrame:
    """Index lines (url_key, file, offset, length) of all captures of the URLs (url).

    The directory holds one pair of keys per ``LINES_PER_BLOCK`` captures: about
    20 MB for half a billion pages.
    """
    blocks = spark.read.parquet(index)
    directory = sorted(tuple(r) for r in blocks.select("first_key", "last_key", "block").collect())
    first, last, number = ([r[k] for r in directory] for k in range(3))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, block) for key in {url_key(u) for u in batch.column("url").to_pylist()}
                     for block in number[bisect_left(last, key):bisect_right(first, key)]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["url_key", "block"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("lines"):
                lines = [line.split("\t") for line in zlib.decompress(value.as_py()).decode().split("\n")]
                keys, files, offsets, lengths = zip(*lines)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(files), pa.array(map(int, offsets)),
                                                  pa.array(map(int, lengths))], names=list(LINE))

    wanted = stored(urls.select("url").distinct().mapInArrow(locate, "url_key string, block bigint").distinct(),
                    "wanted-captures")
    needed = blocks.join(wanted.select("block").distinct(), "block", "left_semi").select("lines")
    lines = needed.mapInArrow(unpack, "url_key string, file string, offset bigint, length bigint")
    return lines.join(wanted.select("url_key").distinct(), "url_key", "left_semi")


def read_records(spark: SparkSession, archives: str, captures: DataFrame) -> DataFrame:
    """Read the captures' ranges of bytes: page_id, record_type, payload_digest, payload_bytes, refers_to, payload.

    A revisit has no payload of its own; its digest and length are those of the full page.
    """
    ranges = captures.groupBy(F.col("file").alias("path")).agg(
        F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("ranges"))
    files = spark.read.format("binaryFile").load(archives).select("path", "content")

    def page_of(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, places in zip(batch.column("content"), batch.column("ranges").to_pylist()):
                content, rows = memoryview(value.as_buffer()), []
                for place in places:
                    record, _ = _unpacked(content[place["offset"]:place["offset"] + place["length"]], 0)
                    head, http, rest = record.split(END, 2)
                    fields, payload = _fields(head), rest[:-len(END)]
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    rows.append((page_of(fields["WARC-Record-ID"]), kind, digest, int(_fields(http)["Content-Length"]),
                                 page_of(fields.get("WARC-Refers-To")), payload if kind == "response" else None))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[
                    "page_id", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])

    return join_small(files, ranges, "path").select("content", "ranges").mapInArrow(
        read, "page_id bigint, record_type string, payload_digest string, payload_bytes bigint, "
              "refers_to bigint, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all rows of ``pages``, index the archives, and read every page back by its URL."""
    pages = read_table(spark, data_dir, "pages")
    archives, index = scratch_path(spark, "archives"), scratch_path(spark, "capture-index")
    write_archives(pages, archives)
    build_index(spark, archives, index)
    urls = pages.select(F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"))
    return read_records(spark, archives, find_captures(spark, index, urls)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
