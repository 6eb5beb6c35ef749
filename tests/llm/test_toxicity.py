"""Held-out accuracy on made-up texts, misspelt words included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlake.llm import toxicity


def test_unseen_misspellings_score_high(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 8)))
    docs, labels = [], []
    for i in range(900):
        words, toxic = [word() for _ in range(60)], i % 3 == 0
        if toxic:
            insult = rng.choice(["gruffnik", "zwobbel"])
            for k in range(4):  # held-out texts only hold misspelt forms
                words[15 * k] = insult if i % 2 else insult + rng.choice(["o", "ish", "y"])
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    docs += [(1000, None, 0.5), (1001, "", 0.5)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, score double")
    marked = spark.createDataFrame([*labels, (5, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(frame, marked, F.col("doc_id") % 2 == 1)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert len(got) == len(docs) and got[1000] == got[1001] < 0.7
    held_out = [(got[i], t) for i, t in labels if i % 2 == 0]
    assert sum((s >= 0.7) == bool(t) for s, t in held_out) / len(held_out) > 0.95
    none = toxicity.fit_toxicity(frame, marked.limit(0), F.lit(True))
    assert toxicity.score_toxicity(frame.limit(0), none).collect() == []
