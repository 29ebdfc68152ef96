"""Scores of texts under the hidden Markov language model."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchline.llm import hidden_markov
from pitchline.llm.hidden_markov import Model, score_texts


@pytest.fixture(scope="module")
def small_model():
    draw = np.random.default_rng(4)
    even = lambda *shape: draw.dirichlet(np.ones(shape[-1]), shape[:-1])
    return Model(even(3), even(3), even(3, 3), even(3, 5))


def paths(model, codes, start):
    """Probability of the codes together with every possible sequence of states."""
    for states in product(range(3), repeat=len(codes)):
        p = start[states[0]] * model.choices[states[0], codes[0]]
        for before, state, code in zip(states, states[1:], codes[1:], strict=False):
            p *= model.moves[before, state] * model.choices[state, code]
        yield states, p


SEQUENCES = [np.array(s, dtype="<u2") for s in ([1, 2, 0], [0], [4, 4, 3, 2, 1, 0], [3, 0], [2, 1, 0])]


def test_likelihood_is_the_sum_over_all_state_sequences(small_model):
    wanted = [math.log10(sum(p for _, p in paths(small_model, s, small_model.first))) for s in SEQUENCES]
    assert np.allclose(small_model.log_likelihood(SEQUENCES), wanted)


def test_expected_counts_are_those_of_all_state_sequences(small_model):
    opens = np.array([True, False, True, True, False])
    first, resumed, moves, choices = np.zeros(3), np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for codes, opening in zip(SEQUENCES, opens, strict=True):
        every = list(paths(small_model, codes, small_model.first if opening else small_model.resumed))
        total = sum(p for _, p in every)
        for states, p in every:
            (first if opening else resumed)[states[0]] += p / total
            for before, state in zip(states, states[1:], strict=False):
                moves[before, state] += p / total
            for code, state in zip(codes, states, strict=True):
                choices[state, code] += p / total
    for found, wanted in zip(small_model.expected(SEQUENCES, opens), (first, resumed, moves, choices), strict=True):
        assert np.allclose(found, wanted)


@pytest.fixture(scope="module")
def rows(odd_rows):
    """Made-up texts in two languages that share no words but a few."""
    draw = random.Random(6)
    languages = [[f"{start}{i}" for i in range(40)] + ["the"] * 10 for start in ("ba", "Do")]
    made = [(100 + i, " ".join(draw.choices(languages[i % 2], k=draw.randint(1, 60)))) for i in range(400)]
    return [*odd_rows, *made, (900, "never seen before"), (901, "ba1 " * 700)]


@pytest.mark.parametrize("common", [8, 1 << 14])
def test_scores(make_docs, rows, common, monkeypatch):
    monkeypatch.setattr(hidden_markov, "COMMON", common)
    monkeypatch.setattr(hidden_markov, "KNOWN", 4 * common)
    held_out = F.coalesce(F.col("doc_id"), F.lit(0)) % 5 == 0
    found = score_texts(make_docs(rows).repartition(3), ~held_out, states=3, rounds=5).collect()
    assert len(found) == len(rows)
    words = {}
    for doc_id, text, *_ in rows:
        words.setdefault(doc_id, []).append("".join(c.lower() if c.isascii() else c for c in text or "").encode().split() + ["end"])
    counts = Counter(w for i, texts in words.items() if (i or 0) % 5 for text in texts for w in text)
    tokens = sum(counts.values())
    better = []
    for row in found:
        assert row["learns"] == bool((row["doc_id"] or 0) % 5) and row["train_tokens"] == tokens
        options = [(len(text), sum(counts[w] > 0 for w in text), sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in text))
                   for text in words[row["doc_id"]]]
        assert any(row["n_tokens"] == n and row["n_known"] == k and math.isclose(row["base_score"], b, rel_tol=1e-9) for n, k, b in options)
        assert row["score"] < 0
        if 100 <= (row["doc_id"] or 0) < 900 and not row["learns"] and row["n_tokens"] > 20:
            better.append(row["score"] > row["base_score"])
    assert sum(better) > 0.95 * len(better)


def test_nothing_to_learn_from(make_docs, rows):
    found = score_texts(make_docs(rows[:8]), F.lit(False), rounds=1).collect()
    assert {r["n_known"] for r in found} == {0} and {r["train_tokens"] for r in found} == {0}
    assert all(r["score"] <= 0 and r["base_score"] == 0 for r in found)
    assert score_texts(make_docs([]), F.lit(True), rounds=1).collect() == []
