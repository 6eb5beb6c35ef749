"""Write web pages as WARC archives, and read archives in parallel by verified record boundaries.

Writing: every page becomes one record, a ``response`` with the page as HTTP
payload or, for a repeated payload, a ``revisit`` that refers to the response.
The archives are plain text files whose rows end as WARC records do, so Spark's
text writer lays them out and commits them like any other table.

Reading: an archive is cut into blocks that tasks read independently. A block
may begin anywhere, and payloads may hold text that looks like a record, so a
first pass only collects candidates: everything that looks like a header, with
the offset at which its record would end. A block resolves its own chains of
candidates; then pointer jumping over the blocks, from the start of each file,
tells which offset each block's first true record has. A second pass cuts the
records out along that chain. Records that cross blocks are put together again.

Both passes must see the same blocks, whatever executors come and go, so the
archives are read by a session whose block size does not follow the number of
cores. One row per block is broadcast, which is small beside the block itself.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir, work_root

#: What stands between a header and its content, and after every record.
BREAK = b"\r\n\r\n"
#: How a record begins. Archives are read in pieces from one such mark after a line feed to the next.
MARK = b"WARC/"
#: Payloads of fewer bytes are stored each time they occur.
REVISIT_BYTES = 1000
#: At most so many repeated digests are broadcast, some 50 MB; more are joined by a shuffle.
SENT_DIGESTS = 500_000
#: Records leave a task in batches of about this many bytes.
BATCH_BYTES = 8 << 20

_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE)


def write_archives(pages: DataFrame, path: str, written_at: dt.datetime | None = None, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    The payload is the html in UTF-8, empty for NULL. Of equal payloads of at
    least ``revisit_bytes`` bytes, the one with the largest page_id is the
    response and the others revisit it. Control characters in a url are left
    out; a page without a url has its record id as its address. A page
    without a page_id gets a record without a number.
    """
    work_root(pages.sparkSession)
    stamp = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string").alias("url"), body.alias("body"))
    page = page.withColumn("digest", F.sha1(F.col("body").cast("binary")))
    repeated = (
        page.where(F.octet_length("body") >= revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
        .select("digest", "latest").checkpoint()
    )
    # Pages stay where they are if the repeated digests are few enough to be sent to them.
    page = page.join(F.broadcast(repeated) if repeated.count() <= SENT_DIGESTS else repeated, "digest", "left")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.coalesce(F.col("latest") != F.coalesce("page_id", F.col("latest") - 1), F.lit(False))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x1F\x7F]", ""), F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("body").cast("string"), F.lit("\r\n\r\n"))
    content = F.when(revisit, http).otherwise(F.concat(http, "body"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit(f"\r\nWARC-Date: {stamp}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name(F.col("latest")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(content).cast("string"),
        F.lit("\r\n\r\n"), content,
    )
    page.select(record.alias("value")).write.option("lineSep", BREAK.decode()).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives' bytes between marks, in order within each block (``path``, ``block``)."""
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))
    reader.conf.set("spark.sql.files.minPartitionNum", "1")
    text = reader.read.option("lineSep", "\n" + MARK.decode()).text(path)
    return text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("piece")
    )


def _record_end(data: bytes, at: int) -> int | None:
    """Where the record ends whose header ``data`` at offset ``at`` looks like."""
    header = data.find(BREAK)
    length = _LENGTH.search(data, 0, header + 2) if header > 0 and data.startswith(MARK) else None
    return at + header + 2 * len(BREAK) + int(length[1]) if length else None


def _blocks(batches: Iterator[pa.RecordBatch], more: tuple[str, ...] = ()) -> Iterator[tuple[tuple, bool, bytes]]:
    """(block's columns, whether the block begins, bytes from a mark up to the next) in order."""
    current = None
    for batch in batches:
        for block, piece in zip(zip(*(batch.column(c).to_pylist() for c in ("path", "block", *more))), batch.column("piece")):
            new, current = block != current, block
            opens = new and block[1] == 0  # the file's first mark has no line feed before it
            yield block, new, (b"" if opens else MARK) + piece.as_py() + b"\n"


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its length (``start`` NULL), and each candidate's start, and where its chain leaves the block."""

    def table(block: tuple, size: int, found: list[tuple[int, int]]) -> pa.RecordBatch:
        start, leave = (np.array(x, np.int64) for x in (zip(*found) if found else ((), ())))
        while len(start):
            at = np.searchsorted(start, leave)
            inside = (at < len(start)) & (start[np.minimum(at, len(start) - 1)] == leave)
            if not inside.any():
                break
            leave = np.where(inside, leave[np.minimum(at, len(start) - 1)], leave)
        n = len(start) + 1
        return pa.RecordBatch.from_arrays(
            [pa.array([block[0]] * n), pa.array([block[1]] * n, pa.int64()), pa.array([None, *start.tolist()], pa.int64()), pa.array([size, *leave.tolist()], pa.int64())],
            ["path", "block", "start", "leave"],
        )

    current, at, found = None, 0, []
    for block, new, data in _blocks(batches):
        if new:
            if current:
                yield table(current, at, found)
            current, at, found = block, 0, []
        if end := _record_end(data, at):
            found.append((at, end))
        at += len(data)
    if current:
        yield table(current, at, found)


def _first_records(candidates: DataFrame) -> DataFrame:
    """(path, block, begins, first): each block's own offset, and the first true record start at or after it."""
    totals = candidates.where("start IS NULL").select("path", "block", F.col("leave").alias("size"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("path", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begins")).checkpoint()
    chains = candidates.where("start IS NOT NULL").join(begins, ["path", "block"]).select(
        "path", (F.col("start") + F.col("begins")).alias("start"), (F.col("leave") + F.col("begins")).alias("leave")
    )
    # Only starts at which another block's chain arrives can matter between blocks.
    arrivals = chains.select("path", F.col("leave").alias("start")).distinct()
    jumps = chains.join(arrivals, ["path", "start"], "left_semi").unionByName(chains.where("start = 0")).distinct().checkpoint()
    reached = begins.where("begins = 0").select("path", F.lit(0).cast("bigint").alias("start")).distinct()
    known = -1
    while True:
        reached = reached.unionByName(reached.join(jumps, ["path", "start"]).select("path", F.col("leave").alias("start"))).distinct().checkpoint()
        count = reached.count()
        if count == known:
            break
        known = count
        onward = jumps.select("path", F.col("start").alias("leave"), F.col("leave").alias("_further"))
        jumps = jumps.join(onward, ["path", "leave"], "left").select("path", "start", F.coalesce("_further", "leave").alias("leave")).checkpoint()
    ahead = reached.select("path", F.col("start").alias("first"))
    return begins.join(ahead, "path").where("first >= begins").groupBy("path", "block", "begins").agg(F.min("first").alias("first"))


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each record, or the part of them that lies in the block; ``ends`` names the record."""
    out: list[tuple] = []
    held = 0
    names = ["path", "ends", "block", "whole", "content"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    current, at, ends, own, parts = None, 0, 0, False, []

    def close(whole: bool) -> None:
        nonlocal held, parts
        if parts:
            out.append((current[0], ends, current[1], whole, b"".join(parts)))
            held += len(out[-1][-1])
        parts = []

    for block, new, data in _blocks(batches, ("begins", "first")):
        if new:
            if current:
                close(False)
            current, (at, ends), own = block, block[2:], False
            if at is None:
                raise RuntimeError(f"{block[0]}: block {block[1]} was not there when the archive was indexed")
        while data:
            if at == ends:  # a record begins, with its whole header before the next mark
                end = _record_end(data, at)
                if end is None:  # bytes after the last record
                    at += len(data)
                    ends = at
                    break
                ends, own = end, True
            take = data[: ends - at]
            parts.append(take)
            at += len(take)
            data = data[len(take) :]
            if at == ends:
                close(own)
        if held >= BATCH_BYTES:
            yield pack()
            out, held = [], 0
    if current:
        close(False)
    if out:
        yield pack()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_type, record_id, target_uri, refers_to, payload_digest, payload) of every record below ``path``.

    ``payload`` is the HTTP body of the record's content, or the content
    itself where it is no HTTP response. Files must not be compressed.
    """
    work_root(spark)
    candidates = _pieces(spark, path).mapInArrow(_candidates, "path string, block bigint, start bigint, leave bigint").checkpoint()
    first = _first_records(candidates)
    parts = _pieces(spark, path).join(F.broadcast(first), ["path", "block"], "left").mapInArrow(
        _cut_records, "path string, ends bigint, block bigint, whole boolean, content binary"
    )
    crossing = parts.where("NOT whole").groupBy("path", "ends").agg(F.array_sort(F.collect_list(F.struct("block", "content"))).alias("parts"))
    joined = crossing.select(F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["content"])).alias("content"))
    records = parts.where("whole").select("content").unionByName(joined)
    text = F.col("content").cast("string")
    header = F.substring_index(text, BREAK.decode(), 1)
    field = lambda name: F.nullif(F.regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), F.lit(""))
    # What follows the header, without the break after the record.
    rest = F.expr("substring(content, octet_length(header) + 5, octet_length(content) - octet_length(header) - 8)")
    return (
        records.withColumn("header", header)
        .withColumn("block", rest)
        .withColumn("http", F.when(F.expr("substring(block, 1, 5) = CAST('HTTP/' AS BINARY)"), F.substring_index(F.col("block").cast("string"), BREAK.decode(), 1)))
        .select(
            field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Target-URI").alias("target_uri"),
            field("WARC-Refers-To").alias("refers_to"), field("WARC-Payload-Digest").alias("payload_digest"),
            F.when(F.col("http").isNull(), F.col("block")).otherwise(F.expr("substring(block, octet_length(http) + 5)")).alias("payload"),
        )
    )


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of the pages in archives written here.

    Size and digest are taken from the payload read back; a revisit has those of the response that it refers to.
    """
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:([0-9-]*)>', 1) AS BIGINT)")
    records = read_archives(spark, path).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"),
    ).checkpoint()
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    responses = records.where("record_type = 'response'")
    origin = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    return responses.unionByName(revisits.join(origin, "refers_to", "left").select(*responses.columns))


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages under ``source`` in the shared work folder and read the archives back."""
    path = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{source}/pages.parquet"), path)
    return archived_pages(spark, path)
