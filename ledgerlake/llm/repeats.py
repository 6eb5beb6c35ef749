"""Remove long byte strings that occur more than once, by sorting sampled suffixes.

Every string of ``LENGTH`` bytes that also starts elsewhere is removed, in all
its places. Sorting the suffix at every byte would move each text hundreds of
times, so only suffixes at anchors are sorted: of the ``TOKEN``-byte tokens in
a string of ``LENGTH`` bytes, the one with the smallest hash is its anchor, and
equal strings have equal anchors. The strings that share an anchor overlap and
form one segment of text.

* Segments are sorted by anchor token and then by the rest of the segment.
  Splitters taken from a sample range-partition them, also within one frequent
  anchor, and each bucket is sorted on its own. Equal neighbours are repeated as
  a whole.
* Different neighbours with one anchor may still share some strings: these are
  the ends of repeats. Only their bytes are fetched; their strings are sorted by
  the hashes of their two tokens, and equal neighbours are repeated. Where a
  splitter cuts an anchor, its segments count as having such neighbours. An anchor
  with very many different segments has its strings sorted across all tasks.

A text of ``n`` bytes so costs about n / 50 short rows instead of n long ones,
and no repeat is missed. Texts and strings are compared by 64-bit and 128-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import arrays
from ledgerlake.session import new_run_dir

#: Bytes of a string that may not be repeated, and of the tokens that it is sorted by.
LENGTH = 200
TOKEN = LENGTH // 2
#: Text whose segments give the splitters, in bytes, and rows per bucket that these aim at.
SAMPLED_BYTES = 16 << 20
BUCKET_ROWS = 200_000
#: Different segments of one anchor that are compared within one task.
TOGETHER = 1000


class _Hashes:
    """64-bit hashes of any substring of a byte array."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = arrays.hash_powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(arrays.byte_values(data) * up[: len(data)], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return arrays.mix((self.total[end] - self.total[start]) * self.down[start])

    def tokens(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` bytes."""
        n = len(self.total) - size
        return arrays.mix((self.total[size:] - self.total[:-size]) * self.down[:n])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima within blocks of that width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, start, strings, anchor, content) of the segments of all documents.

    ``start`` counts from the document's first byte; ``strings`` is how many
    strings of LENGTH bytes start in the segment; anchor and content are hashes.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = _Hashes(data)
    token = hashes.tokens(TOKEN)
    low = np.uint64(0xFFFFFFFF)
    # With the position below the hash, the first of equal tokens is the smallest.
    anchor = _sliding_minimum((token & ~low) | np.arange(len(token), dtype=np.uint64), LENGTH - TOKEN + 1) & low
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    fits = np.arange(len(anchor)) + LENGTH <= offsets[1:][doc]
    new = fits.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    start = np.flatnonzero(new)
    upto = np.concatenate(([0], np.cumsum(fits)))
    strings = np.diff(upto[np.append(start, len(anchor))])
    content = hashes.of(start, start + strings + LENGTH - 1)
    return doc[start], start - offsets[doc[start]], strings, token[anchor[start].astype(np.int64)], content


def _order(anchor: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Sort key over both tokens: half of its bits from each."""
    low = np.uint64(0xFFFFFFFF)
    return (anchor & ~low) | (content >> np.uint64(32))


def _segment_rows(batches: Iterator[pa.RecordBatch], splitters: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """A row per segment with its bucket, or only the sort keys if there are no splitters yet.

    Of equal segments in a batch, two go to their bucket and prove each other
    repeated. The others are ``settled`` by that and spread over all buckets.
    """
    for batch in batches:
        data, offsets = arrays.text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_numpy()
        found = []
        for lo, hi in arrays.runs(offsets):
            doc, *rest = segments(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            found.append((ids[lo + doc], *rest))
        if not found:
            continue
        doc, start, strings, anchor, content = (np.concatenate(c) for c in zip(*found))
        order = _order(anchor, content)
        if splitters is None:
            yield pa.RecordBatch.from_arrays([pa.array(order.view(np.int64))], ["order"])
            continue
        by = np.lexsort((content, anchor))
        same = np.zeros(len(by), bool)
        same[1:] = (anchor[by][1:] == anchor[by][:-1]) & (content[by][1:] == content[by][:-1])
        settled = np.zeros(len(by), bool)
        settled[by[2:]] = same[2:] & same[1:-1]
        bucket = np.where(settled, np.arange(len(by)) % (len(splitters) + 1), np.searchsorted(splitters, order, side="right"))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(bucket.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                pa.array(doc), pa.array(start), pa.array(strings.astype(np.int32)), pa.array(settled),
            ],
            ["bucket", "anchor", "content", "doc_id", "start", "strings", "settled"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch], splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Repeated segments (``repeated``), and one of each content whose neighbour has the same anchor (``single``: it occurs once).

    Rows come in order of bucket, anchor and content. Only the first row of the
    last content is kept between batches, however often that content occurs. An
    anchor is dealt to several buckets only if its upper half is that of a
    splitter between them, so such segments count as having a neighbour.
    """
    names = ["doc_id", "start", "strings", "anchor"]
    half = (splitters >> np.uint64(32)).astype(np.int64)
    below, above = np.concatenate(([-1], half)), np.concatenate((half, [-1]))
    held: pa.RecordBatch | None = None
    held_size, held_linked = 1, False

    def out(rows: pa.RecordBatch, at: np.ndarray, repeated: bool, single: np.ndarray | None = None) -> pa.RecordBatch:
        taken = rows.take(pa.array(at))
        single = np.zeros(len(at), bool) if single is None else single
        return pa.RecordBatch.from_arrays(
            [*(taken.column(c) for c in names), pa.array(np.full(len(at), repeated)), pa.array(single)], [*names, "repeated", "single"]
        )

    for batch in batches:
        settled = batch.column("settled").to_numpy(zero_copy_only=False)
        if settled.any():
            yield out(batch, np.flatnonzero(settled), True)
            batch = batch.take(pa.array(np.flatnonzero(~settled)))
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([held, batch]) if held else batch
        bucket, anchor, content = (rows.column(c).to_numpy() for c in ("bucket", "anchor", "content"))
        new = np.ones(len(bucket), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(new)))
        if held:
            size[0] += held_size - 1
        upper = (anchor[first].view(np.uint64) >> np.uint64(32)).astype(np.int64)
        cut = (upper == below[bucket[first]]) | (upper == above[bucket[first]])
        like_last = (anchor[first][1:] == anchor[first][:-1]) & (bucket[first][1:] == bucket[first][:-1])
        linked = np.concatenate(([held_linked], like_last)) | np.concatenate((like_last, [False])) | cut
        yield out(rows, np.flatnonzero(np.repeat(size > 1, np.diff(np.append(first, len(new))))), True)
        done = np.flatnonzero(linked[:-1])
        yield out(rows, first[done], False, size[done] == 1)
        held, held_size, held_linked = rows.slice(int(first[-1]), 1), int(min(size[-1], 2)), bool(linked[-1])
    if held and held_linked:
        yield out(held, np.array([0]), False, np.array([held_size == 1]))


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each document."""
    for batch in batches:
        data, offsets = arrays.text_bytes(batch.column("text"))
        raw = data.tobytes()
        wanted = batch.column("wanted")
        row = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        flat = wanted.flatten()
        start, strings = flat.field("start"), flat.field("strings")
        at = offsets[row] + start.to_numpy()
        pieces = [raw[a : a + n + LENGTH - 1] for a, n in zip(at.tolist(), strings.to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [flat.field("anchor"), batch.column("doc_id").take(pa.array(row)), start, flat.field("single"), pa.array(pieces, pa.binary())],
            ["anchor", "doc_id", "start", "single", "piece"],
        )


def repeated_strings(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each (first, second) token pair occurs more than once: rows are sorted by the first token, and its ties by the second."""
    order = np.argsort(first)
    tied = np.zeros(len(order) + 1, bool)
    tied[1:-1] = first[order][1:] == first[order][:-1]
    ties = np.flatnonzero(tied[1:] | tied[:-1])
    part = order[ties]
    part = part[np.lexsort((second[part], first[part]))]
    same = np.zeros(len(part) + 1, bool)
    same[1:-1] = (first[part][1:] == first[part][:-1]) & (second[part][1:] == second[part][:-1])
    out = np.zeros(len(order), bool)
    out[part[same[1:] | same[:-1]]] = True
    return out


def _strings(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """(row, start in the document, first token, second token) of every string in the fetched segments."""
    data, offsets = arrays.text_bytes(table.column("piece"))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(data))
    if len(data) < LENGTH:
        at = at[:0]
        return row[:0], at, at.astype(np.uint64), at.astype(np.uint64)
    at = at[at + LENGTH <= offsets[1:][row]]
    token = _Hashes(data).tokens(TOKEN)
    row = row[at]
    return row, table.column("start").to_numpy()[row] + at - offsets[row], token[at], token[at + TOKEN]


def _spans(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Runs of consecutive starts as (doc_id, start, strings)."""
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1] + 1) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[first]), pa.array(start[first]), pa.array(np.diff(np.append(first, len(new))).astype(np.int32))], ["doc_id", "start", "strings"]
    )


def _compare_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among the segments of each anchor."""
    for table in arrays.whole_groups(batches, ["anchor"]):
        row, start, first, second = _strings(table)
        found = np.flatnonzero(repeated_strings(first, second) & table.column("single").to_numpy()[row])
        yield _spans(table.column("doc_id").to_numpy()[row[found]], start[found])


def _deal_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, start, first, second = _strings(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(start)],
            ["first", "second", "doc_id", "start"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's spans and join the bytes between them."""
    for batch in batches:
        data, offsets = arrays.text_bytes(batch.column("text"))
        raw, spans, kept = data.tobytes(), [], []
        for lo, hi, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("found")):
            merged: list[list[int]] = []
            if found.is_valid:
                flat = found.values
                start = flat.field("start").to_numpy()
                order = np.argsort(start)
                end = (start + flat.field("strings").to_numpy() + LENGTH - 1)[order]
                start, end = start[order], np.maximum.accumulate(end)
                first = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                merged = list(zip(start[first].tolist(), end[np.append(first[1:], len(end)) - 1].tolist()))
            spans.append([{"start": a, "end": b} for a, b in merged])
            edges = [0, *(x for span in merged for x in span), hi - lo]
            kept.append(b"".join(raw[lo + a : lo + b] for a, b in zip(edges[::2], edges[1::2])))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"]
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text without its repeated strings.

    ``spans`` are the removed byte ranges, in order and apart; ``kept`` joins
    the bytes between them, which need not be valid UTF-8. Texts are compared
    as given, overlapping repeats within one text too; a NULL text is empty.
    ``docs`` needs a unique ``doc_id``; rows without one are left out.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    total = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    share = min(1.0, SAMPLED_BYTES / max(total, 1))
    sample = texts.sample(fraction=share, seed=5).mapInArrow(lambda b: _segment_rows(b, None), "order bigint").toArrow()
    order = np.sort(sample.column("order").to_numpy().view(np.uint64))
    buckets = max(1, int(len(order) / share / BUCKET_ROWS), min(len(order), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    splitters = np.unique(order[(np.arange(1, buckets) * len(order)) // buckets]) if len(order) else order

    sorted_by = ["bucket", "anchor", "content"]
    path = new_run_dir(spark, "repeats")
    texts.mapInArrow(
        lambda b: _segment_rows(b, splitters), "bucket int, anchor bigint, content bigint, doc_id bigint, start bigint, strings int, settled boolean"
    ).repartition("bucket").sortWithinPartitions(*sorted_by).mapInArrow(
        lambda b: _neighbours(b, splitters), "doc_id bigint, start bigint, strings int, anchor bigint, repeated boolean, single boolean"
    ).write.parquet(path)
    found = spark.read.parquet(path)
    whole = found.where("repeated").select("doc_id", "start", "strings")

    ends = found.where("NOT repeated")
    wanted = ends.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings", "single")).alias("wanted"))
    pieces = texts.join(wanted, "doc_id").mapInArrow(_fetch, "anchor bigint, doc_id bigint, start bigint, single boolean, piece binary")
    crowded = ends.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TOGETHER).select("anchor").checkpoint()
    pieces = pieces.checkpoint()
    # By a hash of the key: Spark drops a repartition by the join's own key, and may then read the join's rows in parts.
    compared = pieces.join(crowded, "anchor", "left_anti").repartition(F.xxhash64("anchor")).sortWithinPartitions("anchor").mapInArrow(
        _compare_segments, "doc_id bigint, start bigint, strings int"
    )
    dealt = pieces.join(crowded, "anchor").mapInArrow(_deal_strings, "first bigint, second bigint, doc_id bigint, start bigint")
    twice = dealt.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("first", "second")
    across = dealt.join(twice, ["first", "second"]).select("doc_id", "start", F.lit(1).alias("strings"))
    spans = whole.unionByName(compared).unionByName(across).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("found"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )


def texts_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document under ``source`` is repeated elsewhere, and a digest of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{source}/documents.parquet"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
