"""Shared fixtures: small made-up documents with odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from pitchline.llm.storage import ship_package

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType()),
    # Extra columns named like columns that operators make on the way.
    *[T.StructField(name, T.StringType()) for name in ("digest", "tokens", "row", "id", "block", "part", "key")],
])


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source) rows; missing source is null."""
    ship_package(spark)

    def make(rows):
        full = [(*row, *[None] * (3 - len(row)), *["x"] * 7) for row in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


# Made-up texts for edge cases: null, empty, white space only, repeated, accented, very long.
@pytest.fixture(scope="session")
def odd_rows():
    return [
        (1, None, "a"), (2, "", "a"), (3, "  ", "a"), (4, "one two three", "b"), (5, "one two three", "b"),
        (5, "one two three", "b"), (None, "no id here", None), (7, "né à Þing ▁x\t\n\n  y  ", "b"),
        (8, "word " * 3000 + "end", "c"), (9, "x" * 5000, "c"), (10, "it's   done\n\n\nnow" * 200, None),
    ]
