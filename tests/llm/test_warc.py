"""Pages come back from the archives as they were, whatever they hold and wherever blocks begin."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlake.llm import warc


def _pages():
    """Made-up pages, some of which hold whole records, breaks and headers."""
    rng = random.Random(6)
    record = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: {}\r\n\r\n"
    pages = [None, "", "\r\n", "\r\n\r\n", "x\r\n", "x\r", "\r\n\r\n\r\n", "<p>é漢</p>", "a" * 999, "a" * 999, "a" * 1000, "a" * 1000, "é" * 500, "é" * 500]
    for _ in range(150):
        text = "".join(rng.choice(["<p>", "text ", "\r\n", record.format(rng.randint(0, 3000)), "\n", "é"]) for _ in range(rng.randint(1, 60)))
        pages += [text] * rng.choice([1, 1, 1, 3])
    pages.append("long " * 20000)
    return [(3 * i, None if i == 5 else f"https://site.example/{i}\r\nX: y", p, "v") for i, p in enumerate(pages)]


@pytest.mark.parametrize("block", ["128m", "700", "20000"])
def test_round_trip(spark, tmp_path, block):
    rows = _pages()
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, record_type string").repartition(3)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        warc.write_archives(pages, str(tmp_path / "warc"))
        got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path / "warc")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    latest = {p: i for i, _, p, _ in rows}
    want = {}
    for i, _, p, _ in rows:
        data = (p or "").encode()
        again = len(data) >= 1000 and latest[p] != i
        want[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", latest[p] if again else None)
    assert got == want


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"))
    assert warc.archived_pages(spark, str(tmp_path / "none")).collect() == []
