"""The training corpus pipeline: filter, deduplicate, redact, mix and tokenize documents.

Each stage takes the documents that the one before it kept, and all but the
last return documents. ``run`` writes every stage to the shared work folder as
Parquet, so a lost executor never costs more than the stage at hand.

Documents without text pass all filters. Exact repeats of a row's doc_id and
text count as copies and go. Different texts under one doc_id, or without any,
are documents of their own: each goes only if it is a near copy itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import mixing, near_texts, secrets, tokens, toxicity
from ledgerlake.llm.keys import unused, with_keys
from ledgerlake.session import new_run_dir, work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    score = unused(docs, "_toxicity")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < toxicity.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingles are alike by 0.8 or more: the one with the smallest doc_id, if any has one."""
    work_root(spark)
    key = unused(docs, "_key")
    keyed = docs.withColumn(key, F.col("doc_id"))
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_id")).checkpoint()
    if not unclear.isEmpty():
        is_unclear = F.col("doc_id").eqNullSafe(F.col("_id"))
        once = docs.join(unclear, is_unclear, "left_semi").dropDuplicates(["doc_id", "text"])
        rows = docs.join(unclear, is_unclear, "left_anti").unionByName(once)
        # Every row gets a key in the order of the doc_ids. Written once, as another run could number the rows differently.
        path = new_run_dir(spark, "keys")
        rows.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
        keyed = spark.read.parquet(path)
    groups = near_texts.near_text_groups(keyed.select(F.col(key).alias("doc_id"), "text"), threshold=0.8)
    return keyed.join(groups.where("NOT kept").select(F.col("doc_id").alias(key)), key, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced and their lengths brought up to date."""
    clean = secrets.redact_secrets(docs, secrets.scan_secrets(docs.select("doc_id", "text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as many times as the mix of sources takes it; copies share a doc_id."""
    # Every row counts on its own, also if it shares its doc_id or has none.
    key, copies = unused(docs, "_key"), unused(docs, "_copies")
    keyed = with_keys(docs, key)
    mix = mixing.mix_sources(keyed.select(F.col(key).alias("doc_id"), "text", "source"))
    taken = keyed.join(mix.where("copies > 0").select(F.col("doc_id").alias(key), F.col("copies").alias(copies)), key)
    return taken.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document; ``tokens.decode_tokens`` gives the texts back."""
    vocabulary = tokens.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.encode_texts(docs, vocabulary).select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents under ``sf_dir`` through all stages and return the last one's result."""
    root = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
