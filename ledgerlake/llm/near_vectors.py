"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Normalised vectors with a cosine of at least ``threshold`` lie within a small
Euclidean distance. A hash is a random projection, shifted and cut into steps
of ``STEP``; a bucket is a tuple of such hashes, and several independent tables
of buckets make close vectors meet. The number of hashes per table follows the
number of vectors, so that unrelated ones rarely share a bucket at any size,
and the number of tables follows from the wanted recall.

Within a bucket all cosines are taken in double precision. A pair counts only
in the first table in which it shares a bucket, so nothing has to be made
distinct, and a bucket hands on sums and one link per vector, never its pairs.
Large buckets are dealt out in pairs of blocks. Vectors with equal components
are one vector with a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import arrays
from ledgerlake.operators.graph import connected_components
from ledgerlake.session import work_root

#: Width of a projection's steps, for unit vectors.
STEP = 2.0
#: Unrelated vectors expected in a bucket. More of them cost comparisons, but save tables, and with them copies of every vector.
STRANGERS = 500
#: Share of the pairs right at the threshold that should meet; closer pairs meet more often.
RECALL = 0.999
#: Vectors of a bucket compared at once; larger buckets are cut into blocks.
BLOCK = 2000


def meeting_chance(distance: float, step: float = STEP) -> float:
    """Probability that one quantised random projection is equal for two vectors at this distance."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """(hashes per table, tables) for so many vectors."""
    near, far = meeting_chance(math.sqrt(2 - 2 * threshold)), meeting_chance(math.sqrt(2))
    hashes = max(1, math.ceil(math.log(max(1.0, vectors / STRANGERS)) / -math.log(far)))
    return hashes, math.ceil(math.log(1 - RECALL) / math.log(1 - near**hashes))


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _buckets(batches: Iterator[pa.RecordBatch], hashes: int, tables: int) -> Iterator[pa.RecordBatch]:
    """A row per vector and table: the bucket, and the vector's buckets in all tables."""
    for batch in batches:
        length = np.array([len(v) for v in batch.column("embedding")], np.int64)
        for size in np.unique(length):
            rows = batch.take(pa.array(np.flatnonzero(length == size)))
            rng = np.random.default_rng([7, int(size)])
            steps = _units(rows.column("embedding")) @ rng.standard_normal((size, hashes * tables)) / STEP
            steps = np.floor(steps + rng.random(hashes * tables)).astype(np.int64).view(np.uint64)
            keys = np.full((len(rows), tables), int(size), np.uint64)
            for j in range(hashes):
                keys = arrays.mix(keys * np.uint64(31) + steps[:, j::hashes])
            keys = keys.astype(np.uint32)
            every = pa.array([k.tobytes() for k in keys], pa.binary())
            for t in range(tables):
                bucket = keys[:, t].astype(np.int64) + (t << 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket), *(rows.column(c) for c in ("vec_id", "copies", "embedding")), every],
                    ["bucket", "vec_id", "copies", "embedding", "keys"],
                )


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """For every linked vector of a bucket: how many vectors it links to here first, and one that it is joined to."""
    group = ["bucket", "low", "high"]
    for table in arrays.whole_groups(batches, group):
        starts = np.append(arrays.group_starts(table, group), table.num_rows)
        vec, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32).reshape(table.num_rows, -1)
        number = (table.column("bucket").to_numpy() >> 32).astype(np.int64)
        second = table.column("block").to_numpy() != table.column("low").to_numpy()
        out: list[list[np.ndarray]] = [[], [], []]
        vectors = table.column("embedding").combine_chunks()
        length = vectors.value_lengths().to_numpy()
        # Vectors of different lengths can meet by chance, but only those of one length are compared.
        order = np.lexsort((length, np.repeat(np.arange(len(starts) - 1), np.diff(starts))))
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = length[order][1:] != length[order][:-1]
        new[starts] = True
        edges = np.flatnonzero(new)
        for at in np.split(order, edges[1:-1]):
            if len(at) < 2:
                continue
            unit = _units(vectors.take(pa.array(at)))
            a, b = np.nonzero(unit @ unit.T >= threshold)
            other = second[at]
            keep = (a < b) & ((other[a] != other[b]) if other.any() else True)
            a, b = a[keep], b[keep]
            t = number[at[0]]
            keep = (keys[at[a], :t] != keys[at[b], :t]).all(axis=1)
            a, b = a[keep], b[keep]
            links = np.zeros(len(at), np.int64)
            np.add.at(links, a, copies[at[b]])
            np.add.at(links, b, copies[at[a]])
            root = arrays.local_components(len(at), a, b)
            linked = np.flatnonzero(links)
            for part, values in zip(out, (vec[at[linked]], vec[at[root[linked]]], links[linked])):
                part.append(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *part])) for part in out], ["src", "dst", "links"]
        )


def near_vector_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``; ``component_id`` is the smallest vec_id reachable over such
    links, and ``kept`` marks that vector. A vector that is NULL, empty or all
    zero, or that holds a NULL or non-finite component, links with nothing, as
    do vectors of different lengths. Rows without a vec_id are left out.
    """
    work_root(vectors.sparkSession)
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    fit = F.expr(
        "embedding IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    fit = F.coalesce(fit, F.lit(False))
    rows = rows.select(
        "vec_id", "embedding", fit.alias("fit"), F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")
    )
    equal = rows.where("fit").groupBy("a", "b").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    distinct = equal.count()
    hashes, tables = table_plan(distinct, threshold)
    one_each = rows.where("fit").join(equal.select("a", "b", F.col("first").alias("vec_id"), "copies"), ["a", "b", "vec_id"])
    # Whoever stores single precision gets it back; all cosines are taken in double precision.
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind = "array<float>" if single else "array<double>"
    one_each = one_each.select("vec_id", "copies", F.col("embedding").cast(kind).alias("embedding"))
    dealt = one_each.dropDuplicates(["vec_id"]).mapInArrow(
        lambda b: _buckets(b, hashes, tables), f"bucket bigint, vec_id bigint, copies bigint, embedding {kind}, keys binary"
    )
    large = dealt.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    blocked = dealt.join(large, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    blocked = blocked.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["bucket", "low", "high"]
    found = (
        blocked.select(
            "bucket", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"),
            "block", "vec_id", "copies", "embedding", "keys",
        )
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda b: _compare(b, threshold), "src bigint, dst bigint, links bigint")
        .checkpoint()
    )
    groups = connected_components(found.select("src", "dst")).select(F.col("node").alias("first"), "component")
    links = found.groupBy(F.col("src").alias("first")).agg(F.sum("links").alias("links"))
    classes = equal.join(groups, "first", "left").join(links, "first", "left")
    linked = rows.where("fit").join(classes, ["a", "b"]).select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    alone = rows.where(~F.col("fit")).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Group all embeddings under ``source`` by links of cosine 0.9 or more."""
    return near_vector_groups(spark.read.parquet(f"{source}/embeddings.parquet"))
