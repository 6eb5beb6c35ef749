"""Array helpers for work inside Spark tasks: text as bytes, word hashes, whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Byte texts are hashed in runs of whole documents of about this many bytes, which keeps arrays in the CPU's cache.
RUN_BYTES = 1 << 18
#: Most documents in a run; their number shares 64 bits with a hash when sets are made distinct by sorting.
RUN_DOCS = 4096
#: Hash bits that remain beside a document's number.
SET_BITS = 52

_WORD = np.ones(256, dtype=bool)
_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64."""
    out = np.ones(n, dtype=np.uint64)
    if n > 1:
        out[1:] = np.uint64(base)
        np.multiply.accumulate(out, out=out)
    return out


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = powers(_BASE, n), powers(_BASE_INVERSE, n)
        return self.up, self.down


_POWERS = _Powers()


def hash_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of the substring hash's base, and of its inverse."""
    return _POWERS.upto(n)


def byte_values(data: np.ndarray) -> np.ndarray:
    """The random 64-bit value that stands for each byte in substring hashes."""
    return _BYTE_VALUE[data]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and the n + 1 offsets of the texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, most_bytes: int = RUN_BYTES, most_docs: int = RUN_DOCS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive documents that together hold about ``most_bytes``; a longer document is alone."""
    n, lo = len(offsets) - 1, 0
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + most_bytes, side="right")) - 1
        hi = min(n, max(hi, lo + 1), lo + most_docs)
        yield lo, hi
        lo = hi


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word: runs of bytes other than space and ``\\t`` to ``\\r``.

    Words never cross documents. With ``lower``, A-Z hash as a-z.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    inside = _WORD[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | first[1:-1]
    stop = inside.copy()
    stop[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(stop) + 1
    up, down = _POWERS.upto(len(data) + 1)
    value = _BYTE_VALUE[_LOWER[data] if lower else data]
    value *= up[: len(data)]
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(value, out=total[1:])
    return starts, ends, mix((total[ends] - total[starts]) * down[starts])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each document's ``size``-word shingles, and the n + 1 offsets of the sets.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has an empty set. At most ``RUN_DOCS`` documents a call.
    """
    n = len(offsets) - 1
    starts, _, h = words(data, offsets)
    upto = np.searchsorted(starts, offsets)
    count = np.diff(upto)
    doc = np.repeat(np.arange(n), count)
    left = upto[1:][doc] - np.arange(len(h))  # words from here to the document's end
    total = np.zeros(len(h), np.uint64)
    for k in range(size):
        upto_k = max(0, len(h) - k)
        part = h[k:] * _PLACE[k]
        total[:upto_k] += np.where(left[:upto_k] > k, part, np.uint64(0))
    whole = (count[doc] < size) & (left == count[doc])
    keep = (left >= size) | whole
    total = mix(total + np.minimum(left, size).astype(np.uint64))
    key = (doc[keep].astype(np.uint64) << np.uint64(SET_BITS)) | (total[keep] >> np.uint64(64 - SET_BITS))
    key.sort()
    if len(key):
        key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    bounds = np.searchsorted(key, np.arange(n + 1).astype(np.uint64) << np.uint64(SET_BITS))
    if n == RUN_DOCS:
        bounds[n] = len(key)
    return key & np.uint64((1 << SET_BITS) - 1), bounds


def minhash(sets: np.ndarray, offsets: np.ndarray, functions: int, seed: int = 1) -> np.ndarray:
    """(documents, functions) of 32-bit minimum hashes; an empty set has the largest value everywhere."""
    rng = np.random.default_rng(seed)
    factor = rng.integers(1, 2**63, functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.full((len(offsets) - 1, functions), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return out
    spread = mix(sets)
    for j in range(functions):
        top = ((spread * factor[j]) >> np.uint64(32)).astype(np.uint32)
        out[filled, j] = np.minimum.reduceat(top, offsets[filled])
    return out


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group of equal keys begins in a table sorted by its (integer) keys."""
    if not table.num_rows:
        return np.zeros(0, np.int64)
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for k in keys:
        v = table.column(k).to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold only complete groups, from batches of rows sorted by their (integer) keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(group_starts(pa.Table.from_batches([batch]), keys)[-1])
        if held:
            before = held[-1].slice(held[-1].num_rows - 1)
            goes_on = all(before.column(k)[0] == batch.column(k)[0] for k in keys)
            if not last and goes_on:
                held.append(batch)
                continue
        if held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n items linked by the pairs (a, b): the smallest item each one reaches."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label
