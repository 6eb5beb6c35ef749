"""Score texts for toxicity with averaged subword embeddings and a linear softmax.

A text is the bag of its character n-grams (as bytes, A-Z as a-z). Each n-gram
has a learned vector; the text's vector is their average, and a linear softmax
turns it into class probabilities. Vectors and classifier are trained together,
in numpy, on a bounded sample of labelled texts. Since a misspelt or inflected
word shares most n-grams with its known forms, it is recognised too.

N-grams that tell the classes apart in the sample have vectors; for all others
the vector is zero, but they count in the average. When texts are scored, the
classifier is folded into one number per n-gram, so whole texts of any length
take one pass over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import arrays

#: Lengths of the n-grams, and the number of hash buckets for them (a power of two).
SIZES = (4, 5, 6)
BUCKET_BITS = 20
#: Bounds of the training sample: labelled texts of either class, and bytes of a text that is used for training.
SAMPLE_PER_CLASS = 4000
SAMPLE_BYTES = 20_000
#: Standard errors by which an n-gram's share of texts must differ between the classes; chance alone rarely gets there.
CLEAR = 4.0
#: N-grams with a vector, their dimensions, and passes over the sample.
FEATURES = 2048
DIMENSIONS = 8
PASSES = 100
#: A text is called toxic from this probability on.
TOXIC = 0.7

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)


def _ngrams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(n, hash bucket of the n-gram at every byte)."""
    byte = _LOWER[data]
    for n in SIZES:
        if len(data) < n:
            continue
        packed = np.zeros(len(data) - n + 1, np.uint64)
        for k in range(n):
            packed |= byte[k : len(data) - n + 1 + k] << np.uint64(8 * k)
        yield n, ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass(frozen=True)
class Model:
    """What each n-gram adds to a text's log-odds, and the log-odds of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic."""
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for n, bucket in _ngrams(data):
            upto = np.concatenate(([0.0], np.cumsum(self.weights[bucket], dtype=np.float64)))
            start = np.minimum(offsets[:-1], len(bucket))
            end = np.maximum(start, offsets[1:] - n + 1)
            total += upto[end] - upto[start]
            count += end - start
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -30, 30)))


def _frequencies(data: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """(texts, chosen n-grams): occurrences per thousand n-grams."""
    column = np.full(1 << BUCKET_BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    out = np.zeros((len(offsets) - 1, len(chosen)), np.float32)
    for i, (lo, hi) in enumerate(zip(offsets[:-1], offsets[1:])):
        buckets = [b for _, b in _ngrams(data[lo:hi])]
        if buckets:
            found = column[np.concatenate(buckets)]
            out[i] = np.bincount(found[found >= 0], minlength=len(chosen)) * (1000 / len(found))
    return out


def train(data: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Fit vectors and classifier to labelled texts; ``weight`` is how many texts each one stands for."""
    toxic = toxic.astype(bool)
    share = weight[toxic].sum() / max(weight.sum(), 1e-9)
    prior = float(np.clip(share, 0.001, 0.999))
    prior = float(np.log(prior / (1 - prior)))
    if toxic.all() or not toxic.any():
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), prior)
    seen = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for label, lo, hi in zip(toxic.astype(int), offsets[:-1], offsets[1:]):
        buckets = [b for _, b in _ngrams(data[lo:hi])]
        if buckets:
            seen[label, np.unique(np.concatenate(buckets))] += 1
    texts = np.array([[(~toxic).sum()], [toxic.sum()]])
    rate, overall = seen / texts, seen.sum(axis=0) / len(toxic)
    apart = np.abs(rate[1] - rate[0]) / np.sqrt(np.maximum(overall * (1 - overall), 1e-9) * (1 / texts).sum())
    order = np.argsort(-apart, kind="stable")[:FEATURES]
    chosen = order[(apart[order] >= CLEAR) & (seen[:, order].sum(axis=0) >= 3)]
    x = _frequencies(data, offsets, chosen)

    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((len(chosen), DIMENSIONS)) * 0.01).astype(np.float32)
    classes = (rng.standard_normal((DIMENSIONS, 2)) * 0.5).astype(np.float32)
    bias = np.array([0.0, prior], np.float32)
    parameters = [vectors, classes, bias]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    wanted = np.stack([~toxic, toxic], axis=1).astype(np.float32)
    part = (weight / weight.sum()).astype(np.float32)[:, None]
    for step in range(1, PASSES + 1):
        hidden = x @ vectors
        logits = hidden @ classes + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - wanted) * part
        gradients = [x.T @ (error @ classes.T) + 1e-4 * vectors, hidden.T @ error, error.sum(axis=0)]
        for p, g, m, s in zip(parameters, gradients, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[chosen] = 1000 * (vectors @ (classes[:, 1] - classes[:, 0]))
    return Model(weights, float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> Model:
    """Train on labelled documents: up to SAMPLE_PER_CLASS texts of either class, chosen by a hash of their doc_id.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or NULL); ``usable`` tells
    by ``doc_id`` which of them may be learned from. Longer texts than
    SAMPLE_BYTES are scored, but not learned from.
    """
    marked = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES)
    pool = marked.join(texts.select("doc_id"), "doc_id", "left_semi")
    size = {r.toxic: r["count"] for r in pool.groupBy("toxic").count().collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = None
    for label in (0, 1):
        some = pool.where(F.col("toxic") == label).orderBy(*order).limit(SAMPLE_PER_CLASS)
        picked = some if picked is None else picked.unionByName(some)
    sample = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held).sort_by("doc_id")
            toxic = table.column("toxic").to_numpy()
            stands_for = np.array([size.get(k, 0) / max(1, (toxic == k).sum()) for k in (0, 1)])
            model = train(*arrays.text_bytes(table.column("text")), toxic, stands_for[toxic])
            bucket = np.flatnonzero(model.weights)
            columns = [np.append(bucket, -1), np.append(model.weights[bucket].astype(np.float64), model.bias)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "weight"])

    # The sample is bounded, so one task can learn from it, and the driver gets the weights only.
    learned = sample.repartition(1).mapInArrow(learn, "bucket bigint, weight double").toArrow()
    if not learned.num_rows:
        return train(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0))
    bucket, weight = (learned.column(c).to_numpy() for c in ("bucket", "weight"))
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[bucket[bucket >= 0]] = weight[bucket >= 0]
    return Model(weights, float(weight[bucket < 0][0]))


def score_toxicity(docs: DataFrame, model: Model, into: str = "score") -> DataFrame:
    """``docs`` with the probability that its whole text is toxic in the column ``into``; others stay. NULL counts as empty."""
    kept = [f for f in docs.schema.fields if f.name != into]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column("text"))
            scores = [model.score(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]) for lo, hi in arrays.runs(offsets)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(np.concatenate([np.zeros(0), *scores]))], [*(f.name for f in kept), into]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(score, f"{schema}, `{into}` double")


def toxic_documents(spark: SparkSession, source: str) -> DataFrame:
    """Score every document under ``source``; a third of the ids, by checksum, is held out from training."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, spark.read.parquet(f"{source}/labels.parquet"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
