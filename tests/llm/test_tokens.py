"""Encoding equals the tokenizers library's, whole and in parts; decoding gives the text back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from ledgerlake.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.Vocabulary(PATH)


def _odd_text(rng: random.Random, n: int) -> str:
    """Made-up text with long runs, contractions, wide characters and special tokens."""
    pieces = ["a", "the", "'s", "'", "''ll", "!!", " ", "  ", "\n", "\n\n ", "é", "漢字", "🙂", "7", "2024", "<|endoftext|>", "<|endof", "text|>", " ", "zzzz", "hello", "ing"]
    chosen = rng.sample(pieces, rng.randint(1, 8))
    return "".join(rng.choice(chosen) for _ in range(n))


def test_parts_join_to_the_encoding_of_the_whole(library, vocabulary):
    codec, rng = vocabulary.codec(), random.Random(4)
    for i in range(1500):
        text = _odd_text(rng, rng.randint(2, 60))
        parts = [codec.encode(t) for t in tokens.halves(text, rng.randint(1, 40))]
        assert codec.concatenate(parts).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_encode_and_decode_documents(spark, library, vocabulary):
    rng = random.Random(9)
    texts = [None, "", " ", "x" * 3000, "ab" * 700, *(_odd_text(rng, 400) for _ in range(20))]
    rows = [(i, t, b"ids") for i, t in enumerate(texts)] + [(3, texts[3], b""), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids binary")
    encoded = tokens.encode_texts(docs, vocabulary, part_chars=100)
    got = sorted((r.doc_id if r.doc_id is not None else -1, np.frombuffer(r.ids, "<u4").tolist()) for r in encoded.collect())
    want = sorted((i if i is not None else -1, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows)
    assert got == want
    back = sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in tokens.decode_tokens(encoded, vocabulary).collect())
    assert back == sorted((i if i is not None else -1, t or "") for i, t, _ in rows)
    assert tokens.encode_texts(docs.limit(0), vocabulary).count() == 0
