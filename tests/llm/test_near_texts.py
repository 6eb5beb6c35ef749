"""Near-duplicate groups against brute force over all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlake.llm import near_texts


def _set(text, size=5):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def _groups(texts, threshold=85):
    sets = {k: _set(t) for k, t in texts}
    parent = {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= threshold * (len(sets[a]) + len(sets[b]) - both):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    return {k: (len(sets[k]), find(k)) for k in ids}


def _texts(seed=1):
    """Made-up texts: bases with edited copies, shared passages, short, empty and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    common = " ".join(word() for _ in range(40))
    out = []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(30, 400))]
        if rng.random() < 0.4:
            base += common.split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 60))):
                copy[rng.randrange(len(copy))] = word()
            out.append(rng.choice([" ", "\n", "\t "]).join(copy))
    out += [None, "", " \n\t", "one", "ONE", "one two", "É ß", "é ß", "a b c d e", "A b c  d e", "a b c d e f", "x" * 50000, " ".join(["y"] * 3000)]
    out += [out[0]] * 5 + [out[0].upper()]
    return [(7 * i + 3, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("limits", [{}, {"SMALL_NODE": 3, "BLOCK_SHINGLES": 500}])
def test_groups_equal_brute_force(spark, monkeypatch, limits):
    for k, v in limits.items():
        monkeypatch.setattr(near_texts, k, v)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id bigint, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_texts.near_text_groups(docs).collect()}
    assert got == {k: (n, c, k == c) for k, (n, c) in _groups(texts).items()}


def test_a_chain_of_edits_across_many_blocks(spark, monkeypatch):
    """Made-up versions of one text: each is alike to the one before, but the last has little in common with the first."""
    monkeypatch.setattr(near_texts, "BLOCK_SHINGLES", 700)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for version in range(40):
        at = 7 * version % 290
        words[at : at + 5] = [f"v{version}-{k}" for k in range(5)]
        texts.append((rng.randrange(10**6) * 50 + version, " ".join(words)))
    stranger = [f"s{i}" for i in range(60)] + words[60:]
    texts.append((7, " ".join(stranger)))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts.near_text_groups(docs).collect()}
    assert got == _groups(texts)
    assert len({c for _, c in got.values()}) == 2


def test_no_documents(spark):
    assert near_texts.near_text_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
