"""Web archives: write pages as WARC files and read archives back, damaged ones too.

A page whose content another page already carries becomes a revisit record that
points to it. The reader checks every record's length, end and digest. After a
failed check it looks for the next gzip member or version line that reads well,
goes on from there, and reports the bytes it had to leave out.
"""

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.common import stored
from smogwatch.session import run_dir

VERSION = b"WARC/1.0\r\n"
ANY_VERSION = re.compile(rb"WARC/1\.[0-9]+\r\n")
END = b"\r\n\r\n"
GZIP = b"\x1f\x8b\x08"
#: Bytes inflated at a time. What follows a member is copied, so it has to be short.
SLICE = 1 << 14
#: The standard's name for revisits whose payload is that of another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
REVISIT_BYTES = 1000
#: Most bytes of an archive file, as one task reads it whole; only a single longer record may pass it.
FILE_BYTES = 1 << 27
#: More than a record's header takes besides the URL.
HEAD_BYTES = 512
RECORD_SCHEMA = (
    "file string, position long, skipped long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_length long, payload binary"
)


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<page:"), F.coalesce(page_id.cast("string"), F.lit("null")), F.lit(">"))


def _page_of(record_name: str) -> Column:
    return F.regexp_extract(record_name, r"^<page:(-?\d+)>$", 1).try_cast("long")


def write_archives(pages: DataFrame, path: str, records_per_file: int = 5000, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per page to WARC files under ``path``.

    A file has at most ``records_per_file`` records and ``file_bytes`` bytes, or
    a single longer record. Long pages go to files of their own with fewer records.

    Among pages with equal content of at least ``REVISIT_BYTES`` bytes, the one
    with the largest ``page_id`` keeps it and the others refer to it. A null
    ``html`` is empty content; rows with a null ``page_id`` are written as
    ``page:null`` and never take part in revisits. Repeated rows are written
    once each. All records carry the time of writing. Other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    seen = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"),
                        F.sha1(html.cast("binary")).alias("digest"))
    repeated = stored(
        seen.where((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.min("page_id").alias("least")).where("keeper > least")
        .select("digest", "keeper"), "repeated-pages")
    counts = [records_per_file]
    while counts[-1] > 1:
        counts.append(max(counts[-1] // 8, 1))
    length = F.col("size").cast("long") + F.coalesce(F.octet_length("url"), F.lit(0)) + HEAD_BYTES
    fitting = F.coalesce(*(F.when(length * n <= file_bytes, n) for n in counts), F.lit(1))
    known = seen.join(repeated, "digest", "left")
    revisit = F.col("keeper").isNotNull() & F.col("page_id").isNotNull() & (F.col("page_id") != F.col("keeper"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    head = F.concat(
        F.lit(VERSION.decode()),
        F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"\r\nWARC-Date: {dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"),
        F.lit("\r\nWARC-Record-ID: "), _record_name(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "),
                                 _record_name(F.col("keeper")))).otherwise(F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"),
        F.lit("\r\nContent-Length: "), F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string")),
        F.lit(END.decode()),
    )
    record = F.concat(head, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    found = [r.n for r in seen.select(fitting.alias("n")).distinct().collect()] or [records_per_file]
    for i, n in enumerate(found):
        (known.where(fitting == n).select(record.alias("value")).write.mode("append" if i else "error")
         .option("lineSep", END.decode()).option("maxRecordsPerFile", n).text(path))


def _record_at(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that starts at ``at`` and where it ends, or None if a check fails."""
    version = ANY_VERSION.match(data, at)
    if not version:
        return None
    body = data.find(END, at) + len(END)
    if body < len(END):
        return None
    fields = {}
    for line in data[version.end() : body - len(END)].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        return None
    stop = body + int(length)
    if data[stop : stop + len(END)] != END:
        return None
    payload = data[body:stop]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("warc-type") != "revisit" and len(digest) == 40 and hashlib.sha1(payload).hexdigest() != digest:
        return None
    return fields | {"payload": payload}, stop + len(END)


def _member_at(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member that starts at ``at`` and where it ends, or None if it is damaged."""
    if data[at : at + len(GZIP)] != GZIP:
        return None
    inflate, rest, content = zlib.decompressobj(31), memoryview(data), []
    try:
        while at < len(data) and not inflate.eof:
            content.append(inflate.decompress(rest[at : at + SLICE]))
            at = min(at + SLICE, len(data))
    except zlib.error:
        return None
    return (b"".join(content), at - len(inflate.unused_data)) if inflate.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """Records of an archive as (position, skipped bytes, record); gaps have no record.

    Positions are those in the file; for a record inside a gzip member, the
    member's. A member whose content is damaged gives its good records and a
    gap with the number of inflated bytes left out. Content that is gzipped once
    more isn't read and is such a gap as a whole.
    """
    at = gap = 0
    start = re.compile(re.escape(GZIP) + b"|" + ANY_VERSION.pattern)
    while at < len(data):
        member = _member_at(data, at)
        found = None if member else _record_at(data, at)
        if member or found:
            if gap < at:
                yield gap, at - gap, None
            if member:
                twice = member[0].startswith(GZIP)
                for _, skipped, record in [(0, len(member[0]), None)] if twice else salvage(member[0]):
                    yield at, skipped, record
            else:
                yield at, 0, found[0]
            at = gap = member[1] if member else found[1]
        else:
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap < len(data):
        yield gap, len(data) - gap, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``, gzipped or not, and one per gap.

    A gap has a null ``record_type`` and the number of ``skipped`` bytes. A file
    is read by one task, so files should stay well below its memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for file, content in zip(batch.path, batch.content, strict=True):
                rows = []
                for position, skipped, r in salvage(bytes(content)):
                    f = r or {}
                    n = f.get("warc-payload-length", str(len(f["payload"])) if r else "")
                    rows.append((file, position, skipped, f.get("warc-type"), f.get("warc-record-id"),
                                 f.get("warc-target-uri"), f.get("warc-refers-to"),
                                 f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 int(n) if n.isdigit() else None, f.get("payload")))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(run, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read these back, and describe each page by what its record says."""
    spark = pages.sparkSession
    path = run_dir(spark, "archives")
    write_archives(pages, path)
    records = read_archives(spark, path).where(F.col("record_type").isNotNull())
    own = F.col("record_type") == "response"
    return records.select(
        _page_of("record_id").alias("page_id"),
        F.when(own, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(own, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", _page_of("refers_to").alias("refers_to"),
    )
