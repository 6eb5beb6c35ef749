"""Recovered differences against counting paragraphs directly."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import arrays, fingerprints


def _texts():
    """Made-up pairs of versions: equal, edited, unrelated, empty."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["ab ", "c ", "déf ", "g\n", "hij "]) for _ in range(n))
    pairs = [(None, ""), ("", "a b"), ("x", "x"), (" \n", "\n"), ("a\n" * 500, "a\n" * 300)]
    for _ in range(60):
        t = text(rng.randint(1, 3000))
        pairs.append((t, rng.choice([t, t[: len(t) // 2] + "new words" + t[len(t) // 2 :], text(500)])))
    return pairs


def test_likeness_equals_direct_count(spark):
    pairs = _texts()
    counts = []
    for side in (0, 1):
        text, digest = fingerprints.paragraph_digests(*arrays.text_bytes(pa.array([p[side] for p in pairs])))
        sets = [set() for _ in pairs]
        for i, d in zip(text.tolist(), digest.tolist()):
            sets[i].add(d)
        counts.append(sets)
    df = spark.createDataFrame([(i, *p, "z") for i, p in enumerate(pairs)], "id int, text string, edited string, likeness string")
    got = {r.id: r for r in fingerprints.compare_versions(df, "text", ["edited"], ["text", "edited"]).collect()}
    for i, (a, b) in enumerate(zip(*counts)):
        assert got[i].edited_likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert (got[i].text_fingerprint == got[i].edited_fingerprint) == ((pairs[i][0] or "") == (pairs[i][1] or ""))
    # The strings alone tell how alike the texts are, also between rows.
    stored = [got[i].text_fingerprint for i in range(len(pairs))]
    for i, near in enumerate(fingerprints.likeness(stored, stored[1:] + stored[:1])):
        a, b = counts[0][i], counts[0][(i + 1) % len(pairs)]
        assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_repeated_paragraphs_count_each():
    text, digest = fingerprints.paragraph_digests(*arrays.text_bytes(pa.array(["a\na\na\nb", "a\nb"])))
    assert Counter(text.tolist()) == {0: 4, 1: 2} and len(set(digest.tolist())) == 4
    assert fingerprints.differences(1, (text[:4], digest[:4]), (text[4:] - 1, digest[4:]), cells=3).tolist() == [2]
    assert np.array_equal(np.sort(digest[4:]), np.intersect1d(digest[:4], digest[4:]))


def test_no_rows(spark):
    df = spark.createDataFrame([], "text string, edited string")
    assert fingerprints.compare_versions(df, "text", ["edited"], ["text"]).collect() == []
