"""Chunked encoding and counting give what the libraries give for whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pitchline.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def texts(odd_rows):
    draw = random.Random(3)
    parts = [" ", "  ", "\n", "\n\n", "\t", "word", "'s", "don't", "12", "é", "ß!", "▁", "...", "x" * 90, "日本", " a"]
    made = ["".join(draw.choices(parts, k=draw.randint(1, 400))) for _ in range(60)]
    return [*odd_rows, *[(100 + i, t) for i, t in enumerate(made)]]


@pytest.mark.parametrize("chunk,overlap", [(50_000, 500), (40, 15), (64, 200), (7, 3)])
def test_ids_are_those_of_the_whole_text(make_docs, vocabulary, texts, chunk, overlap):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = make_docs(texts)
    encoded = byte_bpe.encode_documents(docs, ranks, chunk_chars=chunk, overlap_chars=overlap)
    assert encoded.columns == [*docs.columns, "token_ids"]
    rows = encoded.withColumn("bytes", byte_bpe.decode(F.col("token_ids"), ranks)).collect()
    assert len(rows) == len(texts)
    whole = byte_bpe.encoding(ranks)
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode()


@pytest.mark.parametrize("chunk", [100_000, 50, 3])
def test_counts_are_those_of_the_library(make_docs, vocabulary, texts, chunk):
    model = vocabulary("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = token_counts.count_tokens(make_docs(texts), model, chunk_chars=chunk).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["n_tokens"] == len(pieces.encode(row["text"] or "")), row["text"]


def test_empty_tables(make_docs, vocabulary):
    assert byte_bpe.encode_documents(make_docs([]), vocabulary("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(make_docs([]), vocabulary("piece_bpe_32k.model")).count() == 0
