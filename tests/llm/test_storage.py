"""Counts that the driver needs take little of its memory."""

from __future__ import annotations

import tracemalloc

import pytest
from pyspark.sql import functions as F

from pitchline.llm.near_copies import COUNT_BITS, _rarity

BY_COLUMNS = "spark.sql.execution.arrow.pyspark.enabled"


@pytest.fixture
def plain_session(spark, make_docs):
    """Tables come to the driver row by row unless the code asks for columns, as in a session without settings."""
    before = spark.conf.get(BY_COLUMNS)
    spark.conf.set(BY_COLUMNS, "false")
    yield spark
    spark.conf.set(BY_COLUMNS, before)


def test_shingle_counts_reach_the_driver_in_little_memory(plain_session):
    # Made-up texts of 2000 different words each, enough to fill most buckets.
    words = F.transform(F.sequence(F.lit(0), F.lit(1999)), lambda i: (F.col("id") * 2000 + i).cast("string"))
    texts = plain_session.range(300).select(F.array_join(words, " ").alias("text"))
    tracemalloc.start()
    try:
        counts = _rarity(texts, 1)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.sum() == 600_000 and (counts > 0).sum() > 0.8 * (1 << COUNT_BITS)
    assert most < 30 << 20
