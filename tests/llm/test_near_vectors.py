"""Near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import near_vectors


def _brute(rows, threshold):
    ids = [i for i, _ in rows]
    fit = [k for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: 0 for i in ids}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for p, i in enumerate(fit):
        for j in fit[p + 1 :]:
            a, b = (np.array(rows[k][1], np.float64) for k in (i, j))
            if len(a) == len(b) and a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= threshold:
                links[ids[i]] += 1
                links[ids[j]] += 1
                x, y = find(ids[i]), find(ids[j])
                parent[max(x, y)] = min(x, y)
    return {i: (links[i], find(i)) for i in ids}


@pytest.mark.parametrize("block", [near_vectors.BLOCK, 7])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(40):
        centre = rng.standard_normal(16)
        rows += [(centre + rng.standard_normal(16) * 0.08).astype(np.float32).tolist() for _ in range(rng.integers(1, 8))]
    rows += [rows[0]] * 20 + [[x * 3 for x in rows[0]]] + [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15], [1.0, 2.0]]
    rows = [(5 * i + 2, v) for i, v in enumerate(rows)]
    df = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id bigint, embedding array<float>, links bigint")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vector_groups(df).collect()}
    assert got == _brute(rows, 0.9)


def test_vectors_of_two_lengths_in_one_bucket_lose_no_link(spark):
    rng = np.random.default_rng(4)
    a, b = rng.standard_normal(8), rng.standard_normal(5)
    keys = np.zeros(3, np.uint32).tobytes()
    rows = [(7 + (1 << 32), 0, 0, 0, i, 1, v.tolist(), keys) for i, v in enumerate([a, b, a * 2, b * 3, a * 4, -b])]
    names = ["bucket", "low", "high", "block", "vec_id", "copies", "embedding", "keys"]
    table = pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)})
    # The first table has not seen these pairs, as its keys differ there.
    table = table.set_column(7, "keys", pa.array([np.array([i, 0, 0], np.uint32).tobytes() for i in range(6)]))
    got = {r["src"]: (r["dst"], r["links"]) for batch in near_vectors._compare(iter(table.to_batches()), 0.9) for r in batch.to_pylist()}
    assert got == {0: (0, 2), 2: (0, 2), 4: (0, 2), 1: (1, 1), 3: (1, 1)}


def test_double_precision_decides(spark):
    # The cosine lies between the threshold and the next smaller single-precision number.
    angle = np.arccos(0.9 + 1e-12)
    rows = [(1, [1.0, 0.0]), (2, [float(np.cos(angle)), float(np.sin(angle))])]
    got = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [r.n_links for r in got] == [1, 1]


def test_recall_at_the_threshold():
    """Of made-up pairs right at the threshold, nearly all share a bucket, as planned for a million vectors."""
    rng = np.random.default_rng(3)
    hashes, tables = near_vectors.table_plan(1_000_000, 0.9)
    a = rng.standard_normal((400, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal((400, 32))
    side -= (side * a).sum(axis=1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    b = 0.9 * a + np.sqrt(1 - 0.81) * side
    direction, shift = rng.standard_normal((32, hashes * tables)), rng.random(hashes * tables)
    same = np.floor(a @ direction / near_vectors.STEP + shift) == np.floor(b @ direction / near_vectors.STEP + shift)
    assert same.reshape(400, tables, hashes).all(axis=2).any(axis=1).mean() > 0.9


def test_no_vectors(spark):
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []


@pytest.mark.parametrize("vectors", [1_000, 1_000_000, 1_000_000_000])
def test_plan_misses_at_most_one_link_in_a_thousand(vectors):
    hashes, tables = near_vectors.table_plan(vectors, 0.9)
    meets = near_vectors.meeting_chance(np.sqrt(2 - 2 * 0.9)) ** hashes
    assert (1 - meets) ** tables <= 0.001
