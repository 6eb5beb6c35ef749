"""Removed passages equal those of a search over all windows."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from ledgerlake.llm import cells, shared_passages
from ledgerlake.llm.shared_passages import WINDOW, remove_shared_passages


def brute_force(texts):
    """(words, removed, kept) of each text; the texts are in the order of their documents."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first, out = {}, []
    for i, w in enumerate(words):
        for p in range(len(w) - WINDOW + 1):
            first.setdefault(tuple(w[p : p + WINDOW]), i)
    for i, w in enumerate(words):
        gone = {p + k for p in range(len(w) - WINDOW + 1) if first[tuple(w[p : p + WINDOW])] < i for k in range(WINDOW)}
        out.append((len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return out


def _texts(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "É", "word", "A", "x-1"])
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 20, 60)]
    texts = []
    for _ in range(120):
        words = [word() for _ in range(rng.randrange(9))]
        for _ in range(rng.randrange(4)):
            words += rng.choice(passages)
            words += [str(rng.random()) for _ in range(rng.randrange(3))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t\r"]) for w in words))
    return texts + ["", None, " \n", "a b " * 5000, "only once"]


def test_equals_a_search_over_all_windows(spark):
    texts = _texts(1)
    docs = spark.createDataFrame([(3 * i, t, "x", 0) for i, t in enumerate(texts)], "doc_id int, text string, found string, key int")
    got = remove_shared_passages(docs.repartition(5)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute_force(texts)
    assert remove_shared_passages(docs.limit(0)).collect() == []


def test_repeated_and_missing_ids_count_in_order(spark):
    text = " ".join(map(str, range(20)))
    rows = [(None, text), (7, text), (7, text), (4, "x " + text), (None, None), (7, "other")]
    got = sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(4, 21, 0), (7, 1, 0), (7, 20, 20), (7, 20, 20), (99, 0, 0), (99, 20, 20)]
    only = spark.createDataFrame([(7, text), (7, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_shared_passages(only).collect()) == [0, 20]


def test_windows_are_sent_in_parts_without_loss(monkeypatch):
    monkeypatch.setattr(shared_passages, "GATHERED", 40)
    monkeypatch.setattr(shared_passages.arrays, "RUN_DOCS", 3)
    texts = _texts(2)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["key", "text"])
    sent = sorted((r for b in shared_passages._index_and_probe(iter([batch]), 4) for r in b.to_pylist()), key=lambda r: r["bucket"])
    found = pa.Table.from_batches(shared_passages._hits(iter([pa.RecordBatch.from_pylist(sent, schema=_schema())])))
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    size = shared_passages.BLOCK
    seen = {}
    for i, w in enumerate(words):
        for p in range(len(w) - size + 1):
            seen.setdefault(tuple(w[p : p + size]), []).append((i, p))
    expected = {(i, p // size) for places in seen.values() if len(places) > 1 for i, p in places if p % size == 0}
    assert set(zip(found["key"].to_pylist(), found["block"].to_pylist())) == expected


def _schema():
    return pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("n", pa.int32()), ("packed", pa.list_(pa.binary()))])


def test_cells_hold_what_was_packed():
    import numpy as np

    rng = np.random.default_rng(3)
    bucket = rng.integers(0, 9, 500)
    columns = [rng.integers(-(2**62), 2**62, 500), rng.integers(0, 2**32, 500).astype(np.uint32), np.arange(500, dtype=np.int32)]
    whole = list(cells.buckets(iter([cells.cells(0, bucket, columns)]), [[np.int64, np.uint32, np.int32]]))
    assert len(whole) == 9
    for b, (got,) in enumerate(whole):
        for g, c in zip(got, columns):
            assert g.dtype == c.dtype and np.array_equal(g, c[bucket == b])
