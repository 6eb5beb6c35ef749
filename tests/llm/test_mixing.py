"""The mix meets its targets, repeats no document too often and is the same on every run."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ledgerlake.llm import mixing


def test_targets_stop_at_the_cap_and_reshare():
    got = mixing.capped_targets({"a": 10, "b": 100, "c": 890, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}, 3)
    assert got == {"a": 30.0, "b": 300.0, "c": 670.0, "d": 0.0}
    assert mixing.capped_targets({}, {}, 3) == {}


def _shared(total, weights, order):
    """Targets by pouring words into the sources a little at a time, by weight, until each is full."""
    goal, left = {s: 0.0 for s in order}, float(sum(total.values()))
    while left > 1e-7:
        open_ = {s: w for s, w in zip(order, weights) if goal[s] < 3 * total[s]}
        part = min(left, min((3 * total[s] - goal[s]) * sum(open_.values()) / w for s, w in open_.items()))
        for s, w in open_.items():
            goal[s] = min(goal[s] + part * w / sum(open_.values()), 3 * total[s])
        left -= part
    return goal


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_DOCS", 40)
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        source = rng.choice(["web"] * 10 + ["code", "Ärzte", "", None])
        rows.append((3 * i, " ".join(["w"] * min(3000, int(rng.lognormvariate(4, 1)))), source, 1))
    rows += [(-1, None, "web", 1), (-2, "", "void", 1), (-3, " \n", "void", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int").repartition(7)
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source = {r[0]: r[2] for r in rows}
    total, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 3 * r.size
        total[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    order = sorted(total, key=lambda s: (s is None, s))
    goal = _shared(total, [(5, 2, 1)[i % 3] for i in range(len(order))], order)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == total[s] and abs(r.target - goal[s]) < 1e-6
        assert abs(taken[s] - goal[s]) <= 3000
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(3)).collect()}
    assert again == {r.doc_id: r.taken for r in got}


def test_sources_and_languages_meet_their_targets_together(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice("aabbbbc"), rng.choice(["en"] * 8 + ["fr", "fr", None])) for i in range(4000)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, source string, lang string")
    got = {r.doc_id: r for r in mixing.mix_sources(df, (2, 1, 1), 50, {"lang": {"en": 3, "fr": 1, "xx": 5}}).collect()}
    words = defaultdict(int)
    for i, _, source, lang in docs:
        words[source] += got[i].taken
        words[lang] += got[i].taken
    total = sum(r.size for r in got.values())
    wanted = {"a": total / 2, "b": total / 4, "c": total / 4, "en": 0.75 * total, "fr": 0.25 * total, None: 0}
    assert {k: words[k] for k in wanted} == pytest.approx(wanted, abs=300)


def test_very_small_and_large_rates_end(spark):
    cells = spark.createDataFrame([("0a", 10**9), ("0b", 100), ("0c", 0)], "source_key string, words bigint")
    goal = {"0a": 12_345.0, "0b": 10**7, "0c": 0.0}
    rate = {r.source_key: r.rate for r in mixing.balance(cells, {"source_key": goal}).collect()}
    assert abs(rate["0a"] * 1e9 / 12_345 - 1) < 1e-8 and abs(rate["0b"] / 1e5 - 1) < 1e-8 and rate["0c"] is None


def test_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []
