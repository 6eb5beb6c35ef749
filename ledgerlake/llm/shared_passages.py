"""Remove passages that an earlier document already holds, by fixed-block anchors.

A passage is a run of ``WINDOW`` words. Each document is cut into blocks of
``BLOCK`` words that do not overlap. A window always holds exactly one whole
block of its own document, so a passage that occurs twice can be found by
looking up a block.

* The blocks of all documents are indexed by their hash and probed with every
  rolling window of ``BLOCK`` words of all documents. A block that is met
  outside its own place is a hit.
* Hits are extended: only windows around them are compared, by hashes of all
  their words, and a window is removed if the first document that holds it is
  another one. Adjoining windows make up a maximal repeat, however long it is.

Within a task, equal windows settle each other before anything is sent, so a
passage in very many documents costs every bucket of the shuffle a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import arrays
from ledgerlake.llm.cells import CELL, bucket_count, buckets, cells, deal
from ledgerlake.llm.keys import with_keys
from ledgerlake.session import work_root

#: Words of a passage that may not be repeated.
WINDOW = 13
#: Words of a block: the most for which every window holds a whole one, wherever it starts.
BLOCK = (WINDOW + 1) // 2
#: Windows that a task gathers before it sends them.
GATHERED = 1_000_000


def _rolled(h: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The hash of every ``size`` consecutive words, those across documents included."""
    n = max(0, len(h) - size + 1)
    total = np.full(n, seed, np.uint64)
    for k in range(size):
        total = arrays.mix(total + h[k : k + n])
    return total


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document, and number within the document of every word, and the words from it to the document's end."""
    starts, _, h = arrays.words(data, offsets, lower=False)
    upto = np.searchsorted(starts, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(upto))
    at = np.arange(len(h))
    return h, doc, at - upto[doc], upto[doc + 1] - at


def _place(h: np.ndarray, count: int) -> np.ndarray:
    """The bucket of each hash, by its upper half."""
    return ((h >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def _gathered(batches: Iterator[pa.RecordBatch], found) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns that ``found`` returns for runs of documents, joined until there are GATHERED rows."""
    held, size = [], 0
    for batch in batches:
        data, offsets = arrays.text_bytes(batch.column("text"))
        for lo, hi in arrays.runs(offsets):
            held.append(found(batch, lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]))
            size += len(held[-1][0])
            if size >= GATHERED:
                yield tuple(np.concatenate(c) for c in zip(*held))
                held, size = [], 0
    if size:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _index_and_probe(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Cells of kind 0: rolling windows; 1: blocks; 2: blocks already met in this task."""

    def found(batch, lo, hi, data, offsets):
        h, doc, number, left = _windows(data, offsets)
        rolled = _rolled(h, BLOCK, 1)
        fits = np.flatnonzero(left[: len(rolled)] >= BLOCK)
        return rolled[fits], batch.column("key").to_numpy()[lo:hi][doc[fits]], number[fits]

    for rolled, key, number in _gathered(batches, found):
        value, inverse, times = np.unique(rolled, return_inverse=True, return_counts=True)
        # Twice says as much as a thousand times.
        sent = np.repeat(value, np.minimum(times, 2))
        yield cells(0, _place(sent, count), [sent.astype(np.uint32)])
        block = number % BLOCK == 0
        for kind, rows in (1, np.flatnonzero(block & (times[inverse] == 1))), (2, np.flatnonzero(block & (times[inverse] > 1))):
            if len(rows):
                bucket = _place(rolled[rows], count) if kind == 1 else np.arange(len(rows)) * count // len(rows)
                yield cells(kind, bucket, [rolled[rows].astype(np.uint32), key[rows], (number[rows] // BLOCK).astype(np.int32)])


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, block) of the blocks that a window elsewhere has met."""
    block = [np.uint32, np.int64, np.int32]
    for (probes,), (value, key, number), (_, met, met_number) in buckets(batches, [[np.uint32], block, block]):
        probes.sort()
        hit = np.searchsorted(probes, value, side="right") - np.searchsorted(probes, value) > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((key[hit], met))), pa.array(np.concatenate((number[hit], met_number)))], ["key", "block"]
        )


def _runs(key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive starts as (key, first start, how many)."""
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1] + 1) | (key[1:] != key[:-1])
    first = np.flatnonzero(new)
    return key[first], start[first], np.diff(np.append(first, len(start)))


def _extend(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Cells of kind 0: windows around hits, from the first document of this task that holds them; 1: runs in later ones."""

    def found(batch, lo, hi, data, offsets):
        h, doc, number, left = _windows(data, offsets)
        blocks = batch.column("blocks").slice(lo, hi - lo)
        size = np.diff(offsets) // (2 * BLOCK) + 2  # at least as many as the document has blocks
        first = np.concatenate(([0], np.cumsum(size)))
        hit = np.zeros(first[-1], bool)
        own = np.repeat(np.arange(hi - lo), np.diff(blocks.offsets.to_numpy()))
        hit[first[own] + blocks.flatten().to_numpy()] = True
        value = _rolled(h, WINDOW, 2)
        fits = np.flatnonzero(left[: len(value)] >= WINDOW)
        fits = fits[hit[first[doc[fits]] + -(-number[fits] // BLOCK)]]
        return value[fits], batch.column("key").to_numpy()[lo:hi][doc[fits]], number[fits]

    for value, key, number in _gathered(batches, found):
        order = np.lexsort((key, value))
        new = np.ones(len(order), bool)
        new[1:] = value[order][1:] != value[order][:-1]
        earliest = np.empty_like(key)
        earliest[order] = key[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        open_, later = np.flatnonzero(key == earliest), np.flatnonzero(key != earliest)
        # The bucket comes from other bits than the value, so that a larger corpus compares longer hashes.
        bucket = _place(arrays.mix(value ^ np.uint64(0x5BD1E9955BD1E995)), count)
        yield cells(0, bucket[open_], [value[open_], key[open_], number[open_].astype(np.int32)])
        if len(later):
            key, start, n = _runs(key[later], number[later])
            yield cells(1, np.arange(len(key)) * count // len(key), [key, start.astype(np.int32), n.astype(np.int32)])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, start, n) of windows that an earlier document holds too."""
    for (value, key, number), settled in buckets(batches, [[np.uint64, np.int64, np.int32], [np.int64, np.int32, np.int32]]):
        order = np.lexsort((key, value))
        value, key, number = value[order], key[order], number[order]
        new = np.ones(len(order), bool)
        new[1:] = value[1:] != value[:-1]
        later = np.flatnonzero(key != key[np.flatnonzero(new)][np.cumsum(new) - 1]) if len(key) else order
        once = np.ones(len(later), np.int32)
        columns = [np.concatenate(c) for c in zip((key[later], number[later], once), settled)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "n"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's kept words, joined by one space."""
    for batch in batches:
        data, offsets = arrays.text_bytes(batch.column("text"))
        found = batch.column("found")
        for lo, hi in arrays.runs(offsets):
            part, at = data[offsets[lo] : offsets[hi]].copy(), offsets[lo : hi + 1] - offsets[lo]
            starts, ends, _ = arrays.words(part, at, lower=False)
            upto = np.searchsorted(starts, at)
            own = found.slice(lo, hi - lo)
            spans = own.flatten()
            doc = np.repeat(np.arange(hi - lo), own.value_lengths().fill_null(0).to_numpy())
            first = upto[doc] + spans.field("start").to_numpy()
            cover = np.zeros(len(starts) + 1, np.int64)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + spans.field("n").to_numpy() + WINDOW - 1, -1)
            kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
            # A kept word takes the byte after it along as a space, unless it is the document's last.
            count = np.searchsorted(kept, upto)
            last = np.zeros(len(kept), bool)
            last[count[1:][np.diff(count) > 0] - 1] = True
            part[ends[kept[~last]]] = 0x20
            edge = np.zeros(len(part) + 1, np.int8)
            stop = ends[kept] + ~last
            edge[starts[kept]] += 1
            np.subtract.at(edge, stop, 1)
            taken = np.cumsum(edge[:-1], dtype=np.int8) > 0
            size = np.concatenate(([0], np.cumsum(taken)))[at]
            kept_text = pa.Array.from_buffers(
                pa.large_binary(), hi - lo, [None, pa.py_buffer(size.astype(np.int64)), pa.py_buffer(part[taken])]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(lo, hi - lo), pa.array(np.diff(upto)), pa.array(np.diff(upto) - np.diff(count)), kept_text.cast(pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )


def remove_shared_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the passages that a document with a smaller doc_id holds.

    Words are runs of characters other than space and ``\\t`` to ``\\r`` and
    compare as they are; ``kept`` joins the remaining ones by a space. All
    windows are judged on the input. A passage that only repeats within its own
    document stays, and so does everything in a document with fewer than
    ``WINDOW`` words. A NULL text is empty. Rows without a doc_id come after all
    others, and rows that share one count as documents of their own that follow
    each other, so of exact repeats one keeps its words. Every row is returned.
    """
    work_root(docs.sparkSession)
    texts = with_keys(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")), "key")
    count = bucket_count(texts)
    # Both joins take the same rows and columns of the texts, so that Spark shuffles these once for both.
    wide = texts.where("key IS NOT NULL").select("key", "doc_id", "text")
    hits = deal(texts.select("key", "text").mapInArrow(lambda b: _index_and_probe(b, count), CELL)).mapInArrow(_hits, "key bigint, block int")
    blocks = hits.groupBy("key").agg(F.collect_list("block").alias("blocks"))
    around = wide.join(blocks, "key")
    later = deal(around.mapInArrow(lambda b: _extend(b, count), CELL)).mapInArrow(_later, "key bigint, start int, n int")
    found = later.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("found"))
    return wide.join(found, "key", "left").select("doc_id", "text", "found").mapInArrow(
        _remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def documents_without_shared_passages(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document under ``source`` stand in earlier ones too, and a digest of the rest."""
    cut = remove_shared_passages(spark.read.parquet(f"{source}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
