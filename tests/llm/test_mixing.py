"""Weights reach their target and budgets are met to the document."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from pitchline.llm.mixing import mix_sources, source_weights


def made_up_docs():
    sizes = {"big": 800, "middle": 150, "small": 50, None: 20}
    rows = [(i, "w " * (1 + i % 7), source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return [*rows, (5000, None, "silent"), (5001, "", "silent"), (5002, "", "big")]


def test_weights_reach_the_entropy(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    weights = source_weights(totals, max_passes=None, entropy=0.8).collect()
    assert math.isclose(-sum(r["weight"] * math.log(r["weight"]) for r in weights), 0.8, abs_tol=1e-6)
    assert math.isclose(sum(r["weight"] for r in weights), 1)
    with pytest.raises(ValueError):
        source_weights(totals, max_passes=2.0, entropy=0.8)


@pytest.mark.parametrize("passes", [1.0, 1.5, 3.0])
def test_every_document_is_used_and_no_source_too_often(make_docs, passes):
    rows = made_up_docs()
    used = mix_sources(make_docs(rows), max_passes=passes, block_tokens=100).collect()
    tokens, times = defaultdict(int), Counter((r["id"], r["pass"]) for r in used)
    for r in used:
        tokens[r["source"]] += r["tokens"]
    assert {i for i, _ in times} == {r[0] for r in rows} and max(times.values()) == 1
    whole = defaultdict(int)
    for _, text, source in rows:
        whole[source] += len((text or "").split())
    ratio = {s: tokens[s] / n for s, n in whole.items() if n}
    assert math.isclose(ratio["big"], 1)
    assert math.isclose(max(ratio.values()), passes, abs_tol=8 / whole[None])  # one document at most over the budget
    assert used[0]["row"]["digest"] == "x"


def test_empty_table(make_docs):
    assert mix_sources(make_docs([])).count() == 0
