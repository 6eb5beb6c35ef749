"""Document fingerprints that tell how two versions differ: invertible Bloom lookup sketches.

A text is the collection of its paragraphs; a long line counts as several,
which end at words that the text itself chooses, so an edit changes only what
is near to it. Each paragraph's digest is added to three cells of a small
table. Subtracting the tables of two versions cancels all common paragraphs,
and peeling the cells that hold a single digest recovers those that differ.

A fingerprint is this table as a string, so two stored ones can be compared
without their texts. Its size follows the number of paragraphs; a large table
folds into a small one by adding its parts. If two versions differ in too many
paragraphs for their tables, both are peeled on their own and the comparison is
repeated with tables four times as large, until every difference is recovered.

Tables of equal size are built, subtracted and peeled together.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm import arrays

#: Cells of the smallest fingerprint, three times a power of two.
CELLS = 48
#: A long line ends a paragraph at one in so many words.
WORDS = 16
#: A stored cell: number of digests, their sum, and the lower half of the sum of their checks.
CELL_BYTES = 2 + 8 + 4
_CHECKED = np.uint64(0xFFFFFFFF)


def paragraph_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, digest) of every paragraph; repeats within one text have different digests."""
    starts, ends, word = arrays.words(data, offsets, lower=False)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.searchsorted(offsets, starts, side="right") - 1
    lines = np.concatenate(([0], np.cumsum(data == 0x0A)))
    last = np.ones(len(starts), bool)
    last[:-1] = (text[1:] != text[:-1]) | (lines[starts[1:]] != lines[ends[:-1]]) | (word[:-1] % np.uint64(WORDS) == 0)
    first = np.concatenate(([True], last[:-1]))
    text = text[first]
    place = np.arange(len(word)) - np.repeat(np.flatnonzero(first), np.diff(np.append(np.flatnonzero(first), len(word))))
    digest = arrays.mix(np.add.reduceat(arrays.mix(word + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), np.flatnonzero(first)))
    order = np.lexsort((digest, text))
    text, digest = text[order], digest[order]
    same = np.zeros(len(text), bool)
    same[1:] = (text[1:] == text[:-1]) & (digest[1:] == digest[:-1])
    run = np.arange(len(text)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(text))))
    return text, arrays.mix(digest + run.astype(np.uint64))


def _cells(digest: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest, one in each third of the table."""
    third = np.uint64(cells // 3)
    return np.stack([arrays.mix(digest + np.uint64(101 * k + 1)) % third + third * np.uint64(k) for k in range(3)]).astype(np.int64)


def _check(digest: np.ndarray) -> np.ndarray:
    return arrays.mix(digest ^ np.uint64(0x5851F42D4C957F2D))


class Tables:
    """One lookup table for each of ``n`` texts: per cell the number of digests, their sum and the sum of their checks."""

    def __init__(self, n: int, cells: int) -> None:
        self.n, self.cells = n, cells
        self.count = np.zeros(n * cells, np.int64)
        self.total, self.check = np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)

    def add(self, text: np.ndarray, digest: np.ndarray, times: np.ndarray | int = 1) -> None:
        """Add digests to their texts' tables; ``times`` -1 takes them out."""
        times = np.broadcast_to(np.asarray(times, np.int64), len(digest))
        factor = times.astype(np.uint64)
        for cell in _cells(digest, self.cells):
            at = text * self.cells + cell
            np.add.at(self.count, at, times)
            np.add.at(self.total, at, digest * factor)
            np.add.at(self.check, at, _check(digest) * factor)

    def minus(self, other: Tables) -> Tables:
        """The tables of what each text has and its counterpart in ``other`` has not, and the other way round."""
        out = Tables(0, self.cells)
        out.n, out.count = self.n, self.count - other.count
        out.total, out.check = self.total - other.total, self.check - other.check
        return out

    def folded(self, cells: int) -> Tables:
        """The same tables with fewer cells."""
        out = Tables(0, cells)
        out.n = self.n
        for name in ("count", "total", "check"):
            setattr(out, name, getattr(self, name).reshape(self.n, 3, -1, cells // 3).sum(axis=2, dtype=getattr(self, name).dtype).ravel())
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, digest) of the digests recovered, and how many stay in each text's table. Takes the tables apart."""
        texts, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            digest = self.total[at] * sign.astype(np.uint64)
            pure = (_check(digest) * sign.astype(np.uint64) ^ self.check[at]) & _CHECKED == 0
            text, digest, sign = at[pure] // self.cells, digest[pure], sign[pure]
            if not len(digest):
                break
            order = np.lexsort((digest, text))  # a digest may be alone in several of its cells
            text, digest, sign = text[order], digest[order], sign[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])
            self.add(text[new], digest[new], -sign[new])
            texts.append(text[new])
            digests.append(digest[new])
        count = np.abs(self.count).reshape(self.n, self.cells).sum(axis=1)
        some = (self.total != 0).reshape(self.n, self.cells).any(axis=1)
        return np.concatenate(texts), np.concatenate(digests), np.maximum(-(-count // 3), some)


def differences(n: int, one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], cells: int = CELLS) -> np.ndarray:
    """How many paragraphs differ between two versions of each of n texts."""
    out, open_ = np.zeros(n, np.int64), np.arange(n)
    while len(open_):
        number = np.full(n, -1)
        number[open_] = np.arange(len(open_))
        tables = Tables(len(open_), cells)
        for (text, digest), times in ((one, 1), (other, -1)):
            mine = number[text] >= 0
            tables.add(number[text[mine]], digest[mine], times)
        text, _, left = tables.peel()
        found, complete = np.bincount(text, minlength=len(open_)), left == 0
        out[open_[complete]] = found[complete]
        open_, cells = open_[~complete], cells * 4
    return out


def fingerprint_strings(data: np.ndarray, offsets: np.ndarray, paragraphs: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each text's table in base 64, after a hash of its bytes; equal texts have equal ones."""
    n = len(offsets) - 1
    up, _ = arrays.hash_powers(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(arrays.byte_values(data) * up[: len(data)])))
    _, down = arrays.hash_powers(len(data) + 1)
    whole = arrays.mix((sums[offsets[1:]] - sums[offsets[:-1]]) * down[offsets[:-1]] + np.diff(offsets).astype(np.uint64))
    text, digest = paragraphs
    # Twice as many cells as paragraphs, so that a table can be peeled on its own.
    size = CELLS << np.ceil(np.log2(np.maximum(2 * np.bincount(text, minlength=n) / CELLS, 1))).astype(np.int64)
    out = np.empty(n, object)
    for cells in np.unique(size).tolist():
        own = np.flatnonzero(size == cells)
        number = np.full(n, -1)
        number[own] = np.arange(len(own))
        mine = number[text] >= 0
        tables = Tables(len(own), cells)
        tables.add(number[text[mine]], digest[mine])
        parts = [whole[own].astype("<u8").reshape(-1, 1).view(np.uint8)]
        for values, kind in (tables.count, "<i2"), (tables.total, "<u8"), (tables.check, "<u4"):
            parts.append(values.astype(kind).reshape(len(own), cells).view(np.uint8))
        out[own] = [base64.b64encode(row.tobytes()).decode() for row in np.concatenate(parts, axis=1)]
    return out.tolist()


def _stored(fingerprints: list[bytes]) -> Tables:
    """The tables of fingerprints of one size."""
    cells = (len(fingerprints[0]) - 8) // CELL_BYTES
    rows = np.frombuffer(b"".join(fingerprints), np.uint8).reshape(len(fingerprints), -1)[:, 8:]
    out = Tables(0, cells)
    out.n = len(fingerprints)
    edges = np.cumsum([0, 2 * cells, 8 * cells, 4 * cells])
    count, total, check = (np.ascontiguousarray(rows[:, a:b]).view(k).ravel() for a, b, k in zip(edges[:-1], edges[1:], ("<i2", "<u8", "<u4")))
    out.count, out.total, out.check = count.astype(np.int64), total.astype(np.uint64), check.astype(np.uint64)
    return out


def likeness(one: list[str], other: list[str]) -> np.ndarray:
    """For each pair of fingerprints, the share of paragraphs that both texts have among those that either has.

    It is 1 for two texts without words. A few digests that no table tells
    apart count as differences.
    """
    pairs = [(base64.b64decode(a), base64.b64decode(b)) for a, b in zip(one, other)]
    sizes = np.array([[len(a), len(b)] for a, b in pairs]).reshape(-1, 2)
    out = np.ones(len(pairs))
    for size in np.unique(sizes, axis=0):
        at = np.flatnonzero((sizes == size).all(axis=1))
        a, b = (_stored([pairs[i][side] for i in at]) for side in (0, 1))
        both = sum(t.count.reshape(t.n, -1).sum(axis=1) for t in (a, b)) // 3
        cells = min(a.cells, b.cells)
        text, _, left = a.folded(cells).minus(b.folded(cells)).peel()
        apart = np.bincount(text, minlength=len(at)) + left
        if left.any():
            whole = [t.peel() for t in (a, b)]
            again = np.flatnonzero((left > 0) & (whole[0][2] == 0) & (whole[1][2] == 0))
            number = np.full(len(at), -1)
            number[again] = np.arange(len(again))
            chosen = [(number[t[number[t] >= 0]], d[number[t] >= 0]) for t, d, _ in whole]
            apart[again] = differences(len(again), *chosen, cells=4 * cells)
        apart = np.minimum(apart, both)
        out[at] = np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)
    return out


def compare_versions(versions: DataFrame, text: str, others: list[str], fingerprinted: list[str]) -> DataFrame:
    """Compare the column ``text`` of each row with other versions of it in the columns ``others``.

    Adds ``<column>_likeness`` for each of ``others``, the ``likeness`` of the
    fingerprints of both, and ``<column>_fingerprint`` for each column of ``fingerprinted``. The text
    columns are left out of the result, all others stay. NULL counts as empty.
    """
    columns = [text, *others]
    kept = [f for f in versions.schema.fields if f.name not in columns]
    names = [*(f.name for f in kept), *(f"{c}_fingerprint" for c in fingerprinted), *(f"{c}_likeness" for c in others)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = {c: arrays.text_bytes(batch.column(c)) for c in columns}
            together = np.sum([offsets for _, offsets in texts.values()], axis=0)
            for lo, hi in arrays.runs(together, 4 * arrays.RUN_BYTES):
                cut = {c: (data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]) for c, (data, at) in texts.items()}
                found = {c: fingerprint_strings(*x, paragraph_digests(*x)) for c, x in cut.items()}
                alike = [pa.array(likeness(found[text], found[c])) for c in others]
                strings = [pa.array(found[c]) for c in fingerprinted]
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name).slice(lo, hi - lo) for f in kept), *strings, *alike], names)

    schema = T.StructType([
        *kept, *(T.StructField(f"{c}_fingerprint", T.StringType()) for c in fingerprinted), *(T.StructField(f"{c}_likeness", T.DoubleType()) for c in others)
    ])
    chosen = [*(F.col(f"`{f.name}`") for f in kept), *(F.col(f"`{c}`").cast("string").alias(c) for c in columns)]
    return versions.select(*chosen).mapInArrow(compare, schema)
