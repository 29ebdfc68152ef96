"""Results of the forest against a search of all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitchline.llm.vector_forest import nearest

SCHEMA = "vec_id long, embedding array<float>, size int, block int"


def test_recall_and_order(spark, make_docs):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((3000, 24)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(vectors)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, count=10).toPandas()
    exact = vectors.astype(np.float64)
    hits = 0
    for query_id, group in found.groupby("query_id"):
        scores = exact @ exact[query_id]
        scores[query_id] = -np.inf
        group = group.sort_values("rank")
        assert group["rank"].tolist() == list(range(1, 11))
        np.testing.assert_allclose(group["score"], scores[group["vec_id"]])
        pairs = list(zip(-group["score"], group["vec_id"], strict=True))
        assert pairs == sorted(pairs)
        hits += len(set(np.lexsort((np.arange(len(scores)), -scores.round(9)))[:10]) & set(group["vec_id"]))
    assert found["query_id"].nunique() == 150
    assert hits >= 0.95 * 1500


def test_odd_vectors(spark, make_docs):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, [1.0, 0.0, 0.0]), (9, [2.0, 0.0]), (None, [1.0, 1.0]), (20, [nan, 1.0]), (40, [1.0])]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    found = nearest(table, F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 9, 2.0), (0, 2, 1, 0.5)]
    assert nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
