"""Encode whole texts with a byte-level BPE vocabulary, and decode them again.

Texts of usual length are encoded in one go. A longer one is cut into halves,
the halves into halves and so on; the parts are encoded in parallel and then
concatenated as a tree. At each join a window around the seam is encoded anew,
and grows until its first token is the left side's own and its last token the
right side's own. A token sequence is the BPE encoding of its text exactly when
every adjacent pair of tokens is, so the result equals encoding the whole text.

Token ids travel as one binary value of little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")``), which shuffles and stores compactly.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import arrays

#: Texts of more characters are cut in halves.
PART_CHARS = 50_000
#: How words are told apart before merging, as byte-level BPE vocabularies of this family expect it.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_symbol() -> dict[str, int]:
    """Bytes by the visible character that stands for them in vocabulary files: printable ones are themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens of a ``tokenizer.json`` file with a byte-level BPE model, small enough to send with each task."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, kind = spec["model"], (spec.get("pre_tokenizer") or {})
        if model["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path}: not a byte-level BPE tokenizer without prefix space and normalizer")
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: token ids are not in the order of the merges")
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte = _byte_of_symbol()
        self.ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in self.special}
        self.key = hashlib.sha256(json.dumps([sorted(self.special.items()), len(self.ranks), merged[-1:]]).encode()).hexdigest()

    def codec(self) -> Codec:
        return _codec(self)

    def __hash__(self) -> int:
        return hash(self.key)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self.key == other.key and self.ranks == other.ranks


@lru_cache(maxsize=4)
def _codec(vocabulary: Vocabulary) -> Codec:
    """One codec per vocabulary and worker process."""
    return Codec(vocabulary)


class Codec:
    def __init__(self, vocabulary: Vocabulary) -> None:
        import tiktoken

        self.bpe = tiktoken.Encoding(
            "byte-level", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.special
        )
        #: A special token may lie across a seam, so windows reach at least this many bytes to each side.
        self.reach = max([16, *(len(s.encode()) for s in vocabulary.special)])

    def encode(self, text: str) -> np.ndarray:
        """Token ids; special tokens' own strings become those tokens."""
        return self.bpe.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return self.bpe.decode_bytes(ids.tolist())

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def _starts_char(self, token: int) -> bool:
        return self.bpe.decode_single_token_bytes(int(token))[0] & 0xC0 != 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of a text from the encodings of its two parts."""
        reach = self.reach
        while len(left) and len(right):
            # A token has a byte at least, so this many tokens reach far enough; then on to where a character begins.
            p, q = max(0, len(left) - reach), min(len(right), reach)
            while p and not self._starts_char(left[p]):
                p -= 1
            while q < len(right) and not self._starts_char(right[q]):
                q += 1
            window = self.encode(self.decode_bytes(np.concatenate((left[p:], right[:q]))).decode("utf-8"))
            if (p == 0 or window[0] == left[p]) and (q == len(right) or window[-1] == right[q - 1]):
                return np.concatenate((left[:p], window, right[q:]))
            reach *= 2
        return left if len(left) else right

    def concatenate(self, parts: list[np.ndarray]) -> np.ndarray:
        """Join the encodings of consecutive parts pair by pair, as a tree."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


def halves(text: str, most: int) -> list[str]:
    """Cut a text in halves until none is longer than ``most`` characters."""
    if len(text) <= most:
        return [text]
    middle = len(text) // 2
    return [*halves(text[:middle], most), *halves(text[middle:], most)]


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Put ``ids`` in the place of ``text``, in steps of a few megabytes."""
    codec = vocabulary.codec()
    for batch in batches:
        at = batch.schema.get_field_index("text")
        _, offsets = arrays.text_bytes(batch.column(at))
        for lo, hi in arrays.runs(offsets):
            rows = batch.slice(lo, hi - lo)
            ids = pa.array([codec.encode(t or "").tobytes() for t in rows.column(at).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(rows.columns) if i != at), ids], [*(n for n in rows.schema.names if n != "text"), "ids"])


def _cut(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, doc, text in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "text"))):
            parts = halves(text, most)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(parts)), pa.array([doc] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int64()), pa.array(parts)],
                ["key", "doc_id", "part", "text"],
            )


def _concatenate(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    codec = vocabulary.codec()
    for table in arrays.whole_groups(batches, ["key"]):
        starts = [*arrays.group_starts(table, ["key"]).tolist(), table.num_rows]
        for lo, hi in zip(starts, starts[1:]):
            part = table.column("part").slice(lo, hi - lo).to_numpy()
            rows = table.slice(lo, hi - lo)
            repeats = int((part == 0).sum())  # repeated rows come with the same parts
            ids = codec.concatenate([np.frombuffer(rows.column("ids")[i].as_py(), "<u4") for i in range(0, hi - lo, repeats)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows.column("doc_id")[0].as_py()] * repeats, pa.int64()), pa.array([ids.tobytes()] * repeats, pa.binary())], ["doc_id", "ids"]
            )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, part_chars: int = PART_CHARS) -> DataFrame:
    """(doc_id, ids): the token ids of each row's whole ``text``; none for a NULL or empty text.

    Every row of ``docs`` gives one row, repeated rows and rows without a
    doc_id too; other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    is_long = F.coalesce(F.length("text") > part_chars, F.lit(False))
    usual = texts.where(~is_long).mapInArrow(lambda b: _encode(b, vocabulary), "doc_id bigint, ids binary")
    parts = texts.where(is_long).withColumn("key", F.xxhash64("doc_id", "text")).mapInArrow(
        lambda b: _cut(b, part_chars), "key bigint, doc_id bigint, part bigint, text string"
    )
    long = (
        parts.repartition("key", "part")
        .mapInArrow(lambda b: _encode(b, vocabulary), "key bigint, doc_id bigint, part bigint, ids binary")
        .repartition("key")
        .sortWithinPartitions("key", "part")
        .mapInArrow(lambda b: _concatenate(b, vocabulary), "doc_id bigint, ids binary")
    )
    return usual.unionByName(long)


def decode_tokens(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with a column ``text`` decoded from ``ids`` in its place; NULL ids give an empty text."""
    kept = [f for f in tokens.schema.fields if f.name not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary.codec()
        for batch in batches:
            ids = batch.column("ids")
            _, offsets = arrays.text_bytes(ids)
            for lo, hi in arrays.runs(offsets):
                texts = pa.array([codec.decode(np.frombuffer(x or b"", "<u4")) for x in ids.slice(lo, hi - lo).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name).slice(lo, hi - lo) for f in kept), texts], [*(f.name for f in kept), "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return tokens.select(*(f.name for f in kept), "ids").mapInArrow(decode, f"{schema}, text string")


def token_round_trip(spark: SparkSession, source: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and of the decoded text."""
    vocabulary = Vocabulary(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = encode_texts(spark.read.parquet(f"{source}/documents.parquet"), vocabulary)
    counted = tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return decode_tokens(counted, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
