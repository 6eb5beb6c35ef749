"""Send very many small rows through a shuffle as few packed ones.

A task that hashes every word of its documents makes a row of a few bytes per
word, and Spark would add more than that to each of them. So the rows of a task
that belong to one bucket travel as one cell: a binary value per column, in
which integers are kept as compressed differences. Buckets are sized by the
data, so a reader can hold one of them, and a cell only gets smaller, never
larger, when there are more buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import arrays

#: Text that one bucket covers, in bytes.
BUCKET_BYTES = 128 << 20


def bucket_count(texts: DataFrame) -> int:
    """Buckets for rows made from the words of ``text``: at least one per shuffle partition."""
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


def _pack(values: np.ndarray) -> bytes:
    """Differences of the values, their bytes sorted by place so that the zeros lie together."""
    step = np.diff(values, prepend=values.dtype.type(0))
    return pa.compress(step.view(np.uint8).reshape(len(step), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int, dtype: np.dtype) -> np.ndarray:
    raw = pa.decompress(packed, decompressed_size=n * dtype.itemsize, codec="zstd", asbytes=True)
    step = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(dtype.itemsize, n).T).view(dtype).ravel()
    return np.cumsum(step, dtype=dtype)


def cells(kind: int, bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """A row per bucket: (bucket, kind, n, packed), where ``packed`` lists the columns."""
    order = np.argsort(bucket, kind="stable")
    columns = [c[order] for c in columns]
    found, first = np.unique(bucket[order], return_index=True)
    edges = np.append(first, len(order))
    packed = [[_pack(c[a:b]) for c in columns] for a, b in zip(edges[:-1], edges[1:])]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(found.astype(np.int32)), pa.array(np.full(len(found), kind, np.int32)), pa.array(np.diff(edges).astype(np.int32)),
            pa.array(packed, pa.list_(pa.binary())),
        ],
        ["bucket", "kind", "n", "packed"],
    )


CELL = "bucket int, kind int, n int, packed array<binary>"


def buckets(batches: Iterator[pa.RecordBatch], kinds: list[list[type]]) -> Iterator[list[list[np.ndarray]]]:
    """The columns of every kind, bucket by bucket, from cells sorted by bucket; ``kinds`` gives their types."""
    for table in arrays.whole_groups(batches, ["bucket"]):
        starts = arrays.group_starts(table, ["bucket"]).tolist()
        for a, b in zip(starts, [*starts[1:], table.num_rows]):
            part = table.slice(a, b - a)
            rows = list(zip(part.column("kind").to_pylist(), part.column("n").to_pylist(), part.column("packed").to_pylist()))
            out = []
            for kind, types in enumerate(kinds):
                own = [(n, packed) for k, n, packed in rows if k == kind]
                out.append([
                    np.concatenate([np.zeros(0, t), *(_unpack(packed[i], n, np.dtype(t)) for n, packed in own)]) for i, t in enumerate(types)
                ])
            yield out


def deal(packed: DataFrame) -> DataFrame:
    """Bring the cells of each bucket together, in order."""
    return packed.repartition("bucket").sortWithinPartitions("bucket")
