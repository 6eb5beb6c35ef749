"""Removed bytes against brute force over all strings of the given length."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import repeats


def _brute(texts):
    n = repeats.LENGTH
    count = Counter(t[i : i + n] for t in texts.values() for i in range(len(t) - n + 1))
    out = {}
    for k, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if count[t[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        spans = sum(1 for i, x in enumerate(gone) if x and (not i or not gone[i - 1]))
        out[k] = (len(t), spans, bytes(b for b, x in zip(t, gone) if not x))
    return out


def _texts():
    """Made-up texts with copies, shared passages of many lengths, and periodic runs."""
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [letters(n) for n in (150, 180, 195, 199, 200, 201, 230, 500, 3000)]
    out = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "ab" * 400, "abc" * 70]
    for _ in range(120):
        out.append("".join(rng.choice([letters(rng.randint(1, 300)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 60) :]]) for _ in range(rng.randint(1, 5))))
    return [(2 * i, t, 0) for i, t in enumerate(out + out[20:25])]


@pytest.mark.parametrize("together", [repeats.TOGETHER, 3])
def test_equals_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(5)
    got = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    want = _brute({i: (t or "").encode() for i, t, _ in rows})
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert got == want


@pytest.mark.parametrize("seed", range(20))
def test_no_neighbour_is_lost_where_buckets_cut_crowded_anchors(seed):
    rng = np.random.default_rng(seed)
    # Anchors that share their upper halves, as in a very large corpus, above and below the sign bit.
    halves = np.array([5, 6, 2**31 + 1], np.uint64)
    anchors = (rng.choice(halves, 40) << np.uint64(32)) | rng.integers(0, 2**32, 40).astype(np.uint64)
    anchor = rng.choice(anchors, 120)
    content = rng.integers(0, 2**63, 60).astype(np.uint64)[rng.integers(0, 60, 120)] * np.uint64(2)
    order = repeats._order(anchor, content)
    splitters = np.unique(rng.choice(order, 9))
    bucket = np.searchsorted(splitters, order, side="right")
    by = np.lexsort((content.view(np.int64), anchor.view(np.int64), bucket))
    columns = {
        "bucket": bucket.astype(np.int32), "anchor": anchor.view(np.int64), "content": content.view(np.int64), "doc_id": np.arange(120),
        "start": np.zeros(120, np.int64), "strings": np.ones(120, np.int32), "settled": np.zeros(120, bool),
    }
    table = pa.table({c: v[by] for c, v in columns.items()})
    found = [r for b in repeats._neighbours(iter(table.to_batches(max_chunksize=int(rng.integers(1, 50)))), splitters) for r in b.to_pylist()]
    groups = Counter(zip(anchor.tolist(), content.tolist()))
    contents = Counter(a for a, _ in groups)
    compared = {(int(anchor[r["doc_id"]]), int(content[r["doc_id"]])) for r in found if not r["repeated"]}
    assert compared >= {g for g in groups if contents[g[0]] > 1}
    repeated = {r["doc_id"] for r in found if r["repeated"]}
    assert repeated == {i for i, g in enumerate(zip(anchor.tolist(), content.tolist())) if groups[g] > 1}


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
