"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles. To find sets with a Jaccard
similarity of at least ``threshold`` without comparing all pairs, several
independent trees branch the documents by selected minwise tokens: documents
go to the same node while they share the minimum hash of the functions chosen
for the path. A node is small enough after a few steps and is then compared
exhaustively; one that hardly shrinks any more holds alike documents and is
compared as a whole. Two documents of similarity 0.85 meet in one of ten trees
with a probability above 0.99.

The trees work on short sketches. Documents that they bring together form
clusters, and only there full shingle sets are compared: each cluster walks
from document to document over links found on the full sets, so linked
documents are not compared again. A large cluster is dealt out in blocks that
all hold its first document. If that does not join all of it, only what is
still apart is compared across blocks. Documents with equal sets are one node
of the join from the start.

Defined results: a document without words (NULL, empty or blank text) has
``n_shingles`` 0 and links with nothing; one with fewer than five words has
its whole word sequence as its only shingle; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import arrays
from ledgerlake.llm.filters import Members, only_members
from ledgerlake.operators.graph import connected_components
from ledgerlake.session import work_root

#: Minimum hashes a document is sketched with; trees branch on them, and the share of equal ones estimates similarity.
FUNCTIONS = 64
#: Documents whose sketches agree less than the threshold by this much are not compared in full: over four standard errors.
SKETCH_MARGIN = 0.2
#: A node of at most this many documents is compared exhaustively.
SMALL_NODE = 200
#: A node that keeps this share of its parent's documents holds alike documents: branching it further separates nothing.
ALIKE_NODE = 0.75
#: Shingles compared at once in one task; larger clusters are cut into blocks.
BLOCK_SHINGLES = 100_000


def _profile(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, 126-bit digest and minimum hashes of each document's shingle set."""
    for batch in batches:
        data, offsets = arrays.text_bytes(batch.column("text"))
        for lo, hi in arrays.runs(offsets):
            sets, at = arrays.shingle_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], size)
            sums = [np.concatenate(([0], np.cumsum(arrays.mix(sets + np.uint64(k)))))[at] for k in (11, 29)]
            sketch = arrays.minhash(sets, at, FUNCTIONS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(lo, hi - lo),
                    pa.array(np.diff(at)),
                    *(pa.array(np.diff(s.astype(np.uint64)).view(np.int64)) for s in sums),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
            )


def _plant(batches: Iterator[pa.RecordBatch], trees: int, shared: Members | None) -> Iterator[pa.RecordBatch]:
    """The first node of every document in each tree, by one minimum hash, if it may be one of the ``shared`` ones.

    The sketch goes on with a byte per function.
    """
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(n, FUNCTIONS)
        short = pa.array([row.tobytes() for row in sketch.astype(np.uint8)], pa.binary())
        for t in range(trees):
            node = arrays.mix(sketch[:, t * FUNCTIONS // trees].astype(np.uint64) + (np.uint64(t + 1) << np.uint64(40)))
            rows = pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), batch.column("doc_id"), short], ["node", "doc_id", "sketch"])
            yield rows.filter(pa.array(shared.has(node))) if shared else rows


def _branch(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Each document's children of its node. A node chooses 1 / threshold functions on average, from its own key."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(n, FUNCTIONS)
        node = batch.column("node").to_numpy().view(np.uint64)
        chance = arrays.mix(node + np.uint64(77)) / 2.0**64
        for k in (0, 1):
            rows = np.flatnonzero(chance < 1 / threshold - 1) if k else np.arange(n)
            own = arrays.mix(node[rows] + np.uint64(k + 1))
            value = sketch[rows, (own % np.uint64(FUNCTIONS)).astype(np.int64)]
            child = arrays.mix(own + value.astype(np.uint64) + np.uint64(1))
            take = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(child.view(np.int64)), batch.column("doc_id").take(take), batch.column("sketch").take(take), batch.column("size").take(take)],
                ["node", "doc_id", "sketch", "parent_size"],
            )


def _compare_sketches(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links from each document to the first of those it is alike to within its node, directly or through others."""
    for table in arrays.whole_groups(batches, ["node"]):
        starts = arrays.group_starts(table, ["node"])
        sizes = np.diff(np.append(starts, table.num_rows))
        rows = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if not len(rows):
            continue
        left = np.repeat(starts + sizes, sizes)[rows] - rows
        taken = table.take(pa.array(rows))
        doc = taken.column("doc_id").to_numpy()
        sketch = np.frombuffer(b"".join(taken.column("sketch").to_pylist()), np.uint8).reshape(len(rows), FUNCTIONS)
        a, b, step, at = [], [], 1, np.flatnonzero(left > 1)
        while len(at):
            alike = at[(sketch[at] == sketch[at + step]).sum(axis=1) >= least * FUNCTIONS]
            a.append(alike)
            b.append(alike + step)
            step += 1
            at = at[left[at] > step]
        label = arrays.local_components(len(rows), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(label != np.arange(len(rows)))
        yield pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[label[linked]])], ["src", "dst"])


def _walk(sets: np.ndarray, at: np.ndarray, side: np.ndarray, threshold: float) -> tuple[list[int], list[int]]:
    """Links that join a block's documents as all its links would, found on full sets.

    From every document reached, the full overlap with all documents not yet
    reached is counted at once. ``side`` 0 and 1 tell two blocks apart, whose
    inner links are found elsewhere; documents of one block have side 0 only.
    """
    n, sizes = len(at) - 1, np.diff(at)
    _, token = np.unique(sets, return_inverse=True)
    marked = np.zeros(token.max(initial=-1) + 1, dtype=bool)
    crossing = side.any()
    open_, a, b = np.ones(n, dtype=bool), [], []
    for first in range(n):
        if not open_[first]:
            continue
        open_[first] = False
        reached = [first]
        while reached:
            x = reached.pop()
            rest = np.flatnonzero(open_ & (side != side[x]) if crossing else open_)
            few, many = np.minimum(sizes[rest], sizes[x]), np.maximum(sizes[rest], sizes[x])
            rest = rest[few >= threshold * many - 1e-9]
            if not len(rest):
                continue
            marked[token[at[x] : at[x + 1]]] = True
            length = sizes[rest]
            ends = np.cumsum(length)
            index = np.arange(ends[-1]) + np.repeat(at[rest] - (ends - length), length)
            common = np.add.reduceat(marked[token[index]].astype(np.int64), ends - length)
            marked[token[at[x] : at[x + 1]]] = False
            # In whole hundredths, so that a similarity of exactly the threshold counts.
            union = sizes[rest] + sizes[x] - common
            new = rest[100 * common >= round(100 * threshold) * union]
            open_[new] = False
            reached.extend(new.tolist())
            a.extend([x] * len(new))
            b.extend(new.tolist())
    return a, b


def _compare_texts(batches: Iterator[pa.RecordBatch], size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links on full shingle sets within each (cluster, pair of blocks)."""
    keys = ["cluster", "low", "high"]
    for table in arrays.whole_groups(batches, keys):
        data, offsets = arrays.text_bytes(table.column("text"))
        parts, bounds, total = [], [np.zeros(1, np.int64)], 0
        for lo, hi in arrays.runs(offsets):
            got, at = arrays.shingle_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], size)
            parts.append(got)
            bounds.append(at[1:] + total)
            total += len(got)
        sets, at = np.concatenate(parts), np.concatenate(bounds)
        doc = table.column("doc_id").to_numpy()
        side = (table.column("block").to_numpy() != table.column("low").to_numpy()).astype(np.int8)
        starts = np.append(arrays.group_starts(table, keys), table.num_rows)
        src, dst = [], []
        for lo, hi in zip(starts, starts[1:]):
            if hi - lo > 1:
                a, b = _walk(sets[at[lo] : at[hi]], at[lo : hi + 1] - at[lo], side[lo:hi], threshold)
                src.extend(doc[lo + np.array(a, np.int64)])
                dst.extend(doc[lo + np.array(b, np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])


def _candidate_links(sets: DataFrame, threshold: float, trees: int) -> DataFrame:
    """(src, dst) that connect all documents which the trees bring together with alike sketches."""
    compare = lambda b: _compare_sketches(b, threshold - SKETCH_MARGIN)
    planted = lambda shared: sets.mapInArrow(lambda b: _plant(b, trees, shared), "node bigint, doc_id bigint, sketch binary")
    # Most documents are alone in their nodes. Those sketches need not be moved.
    shared = Members(planted(None).groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "node")
    nodes = planted(shared).withColumn("parent_size", F.lit(None).cast("bigint")).checkpoint()
    links: DataFrame | None = None
    while True:
        large = nodes.groupBy("node", "parent_size").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > SMALL_NODE)
        large = large.select("node", "size").checkpoint()
        # By a hash of the key: Spark drops a repartition by the join's own key, and may then read the join's rows in parts.
        found = (
            nodes.join(large, "node", "left_anti").select("node", "doc_id", "sketch")
            .repartition(F.xxhash64("node")).sortWithinPartitions("node").mapInArrow(compare, "src bigint, dst bigint")
        )
        links = found if links is None else links.unionByName(found)
        if large.isEmpty():
            return links
        inside = nodes.join(large, "node")
        alike = inside.where(F.col("size") >= ALIKE_NODE * F.col("parent_size"))
        first = alike.groupBy("node").agg(F.min("doc_id").alias("dst"))
        links = links.unionByName(alike.join(first, "node").select(F.col("doc_id").alias("src"), "dst"))
        nodes = (
            inside.where(F.coalesce(F.col("size") < ALIKE_NODE * F.col("parent_size"), F.lit(True)))
            .mapInArrow(lambda b: _branch(b, threshold), "node bigint, doc_id bigint, sketch binary, parent_size bigint")
            .checkpoint()
        )


def _compared(texts: DataFrame, members: DataFrame, size: int, threshold: float) -> DataFrame:
    """(src, dst): links found on full sets, where ``members`` tells which pairs of blocks a document takes part in."""
    keys = ["cluster", "low", "high"]
    rows = texts.join(members, "doc_id").select(*keys, "block", "doc_id", "text")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda b: _compare_texts(b, size, threshold), "src bigint, dst bigint")


def _unsettled(member: DataFrame, groups: DataFrame) -> DataFrame:
    """(cluster, doc_id, low, high, block) for clusters of several blocks that are not in one of the ``groups`` yet.

    What is linked need not be compared again. So the documents of a cluster's
    largest group meet only those outside it, and these meet everything. While
    they fit in one block, each document is moved once.
    """
    linked = groups.select(F.col("node").alias("doc_id"), "component")
    member = member.select("cluster", "doc_id", "shingles").join(linked, "doc_id", "left").withColumn("part", F.coalesce("component", "doc_id"))
    parts = member.groupBy("cluster", "part").agg(F.sum("shingles").alias("size"))
    size = lambda s: F.ceil(s / BLOCK_SHINGLES).cast("int")
    clusters = parts.groupBy("cluster").agg(
        F.max_by("part", "size").alias("main"), size(F.max("size")).alias("inner"), size(F.sum("size") - F.max("size")).alias("outer")
    ).where("outer > 0")
    spread = F.xxhash64("doc_id")
    inside = F.col("part") == F.col("main")
    block = F.when(inside, F.pmod(spread, "inner")).otherwise(F.col("inner") + F.pmod(spread, "outer")).cast("int")
    met = F.explode(F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1))
    return member.join(clusters, "cluster").select("cluster", "doc_id", block.alias("block"), met.alias("met")).select(
        "cluster", "doc_id", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "block"
    )


def near_text_groups(docs: DataFrame, threshold: float = 0.85, shingle_words: int = 5, trees: int = 10) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of alike documents that each document belongs to.

    Documents link when the Jaccard similarity of their whole shingle sets is
    at least ``threshold`` (a whole number of hundredths). ``component_id`` is
    the smallest doc_id reachable over links; ``kept`` marks that document.
    ``docs`` needs a unique, non-NULL ``doc_id`` and ``text``.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    profiles = texts.mapInArrow(
        lambda b: _profile(b, shingle_words), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary"
    ).checkpoint()
    # Documents with equal sets are one from here on, stood for by the smallest doc_id.
    equal = profiles.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("shingles")
    )
    first = equal.select(F.col("first").alias("doc_id"), "shingles").checkpoint()
    sketches = profiles.select("doc_id", "sketch").join(first, "doc_id", "left_semi")
    clusters = connected_components(_candidate_links(sketches, threshold, trees)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster")
    )
    clusters = clusters.join(first, "doc_id").checkpoint()
    # Only texts within a cluster are moved.
    texts = only_members(texts, Members(clusters, "doc_id"), "doc_id")
    compare = lambda members: _compared(texts, members, shingle_words, threshold)
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    member = clusters.join(blocks, "cluster")
    # Every block compares its documents with each other and with the cluster's first one.
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    meets = F.explode(F.when(F.col("doc_id") == F.col("cluster"), everywhere).otherwise(F.array(own)))
    links = compare(member.select("cluster", "doc_id", meets.alias("low")).select("*", F.col("low").alias("high"), F.col("low").alias("block"))).checkpoint()
    groups = connected_components(links)
    across = _unsettled(member.where("blocks > 1"), groups).checkpoint()
    if not across.isEmpty():
        # Each group stands for its links, which spares most of the rounds.
        joined = groups.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        groups = connected_components(joined.unionByName(compare(across)))
    groups = groups.select(F.col("node").alias("first"), "component")
    shared = profiles.where("n_shingles > 0").join(
        equal.join(groups, "first", "left").select("set_a", "set_b", F.coalesce("component", "first").alias("component")),
        ["set_a", "set_b"],
    )
    empty = profiles.where("n_shingles = 0").withColumn("component", F.col("doc_id"))
    return shared.select("doc_id", "n_shingles", "component").unionByName(
        empty.select("doc_id", "n_shingles", "component")
    ).select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group all documents under ``source`` whose shingle sets are alike by 0.85 or more."""
    return near_text_groups(spark.read.parquet(f"{source}/documents.parquet"))
