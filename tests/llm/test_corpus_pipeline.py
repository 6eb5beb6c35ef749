"""The corpus pipeline's stages on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, score string"


def _documents(spark):
    """Made-up prose; one near copy, repeated rows, rows without a doc_id, and two texts under one doc_id."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 8)))
    texts = [[word() for _ in range(120)] for _ in range(40)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(100, " ".join([*texts[3][:-2], "other", "end"])), (7, rows[7][1]), (7, rows[7][1]), (8, " ".join(word() for _ in range(90)))]
    rows += [(None, " ".join(word() for _ in range(50))), (None, " ".join(word() for _ in range(50))), (200, None), (201, "")]
    return spark.createDataFrame([(i, t, "en", None if (i or 0) % 5 == 0 else f"s{(i or 0) % 5}", len(t or ""), "kept") for i, t in rows], SCHEMA)


def _pairs(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_of_each_group_of_copies_stays(spark):
    docs = _documents(spark)
    got = pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert _pairs(got) == _pairs(docs.where("doc_id IS NULL OR doc_id <> 100").distinct())


def test_near_copies_go_by_row_and_not_by_doc_id(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choice("aeioubdklmnrst") for _ in range(6)) for _ in range(120)) for _ in range(3)]
    rows = [(1, texts[0]), (9, texts[0] + " end"), (9, texts[1]), (None, texts[2]), (None, texts[2] + " end"), (None, texts[0] + " other")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "kept") for i, t in rows], SCHEMA)
    got = _pairs(pipeline.drop_near_duplicates(spark, docs, ""))
    assert got[:2] == [(1, texts[0]), (9, texts[1])]
    assert len(got) == 3 and got[2] in rows[3:5]


def test_mix_takes_no_row_more_often_than_three_times(spark):
    docs = _documents(spark)
    got = pipeline.mix_sources(spark, docs, "")
    assert got.columns == docs.columns
    times = {tuple(r)[:2]: r["count"] for r in got.groupBy("doc_id", "text").count().collect()}
    rows = {tuple(r)[:2]: r["count"] for r in docs.groupBy("doc_id", "text").count().collect()}
    assert all(n <= 3 * rows[k] for k, n in times.items())
    assert any(k[0] is None for k in times)


def test_mix_meets_its_targets_without_doc_ids(spark):
    rows = [(None, "w " * 50, "en", f"s{i % 2}", 100, "kept") for i in range(800)]
    got = pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    taken = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(taken["s0"] - 800 * 5 / 7) < 2 and abs(taken["s1"] - 800 * 2 / 7) < 2


def test_columns_with_clashing_names_stay(spark):
    docs = _documents(spark).limit(30).withColumns({"_key": F.lit("a"), "_copies": F.lit("b"), "_toxicity": F.lit("c")})
    for stage in (pipeline.drop_near_duplicates, pipeline.mix_sources):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert {tuple(r) for r in got.select("_key", "_copies", "_toxicity").collect()} == {("a", "b", "c")}


def test_secrets_go_with_and_without_doc_id(spark):
    # Made-up credentials for the test.
    rng = random.Random(6)
    values = ["".join(rng.choice("0123456789abcdef") for _ in range(38)) + "a1" for _ in range(60)]
    rows = [(i if i % 3 else None, f"some words password={v} and order {rng.randrange(10**16, 10**17)} more", "en", "s", 1, "kept") for i, v in enumerate(values)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = pipeline.redact_secrets(spark, docs, "").collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) and "[secret]" in r.text and "order" in r.text for r in got)
    assert not any(v in r.text for r in got for v in values)


def test_toxic_documents_go_and_other_columns_stay(spark, tmp_path):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 8)))
    texts = []
    for i in range(300):  # "gruffnik" is an insult made up for the test
        words = [word() for _ in range(40)]
        texts.append(" ".join(["gruffnik" if i % 3 == 0 and k % 10 == 0 else w for k, w in enumerate(words)]))
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "kept") for i, t in enumerate([*texts, None, ""])], SCHEMA)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and {r.score for r in got.select("score").distinct().collect()} == {"kept"}
    assert {r.doc_id for r in got.collect()} == {i for i in range(302) if i >= 300 or i % 3}


def test_stages_take_no_documents(spark):
    none = _documents(spark).limit(0)
    for stage in (pipeline.drop_near_duplicates, pipeline.redact_secrets, pipeline.mix_sources):
        assert stage(spark, none, "").collect() == []
