"""Components equal those of comparing every pair."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from pyspark.sql import functions as F

from pitchline.llm import near_copies as module
from pitchline.llm.near_copies import drop_near_copies, near_copies
from pitchline.llm.words import window_hashes, word_hashes


def shingle_set(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def by_all_pairs(rows, width):
    sets = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            sets.setdefault(doc_id, []).append(shingle_set(text, width))
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in sets}


@pytest.fixture(scope="module")
def rows(odd_rows):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    made = []
    for group in range(12):
        text = draw.choices(words, k=draw.choice([2, 6, 30, 200]))
        # A chain: each copy changes a little more, so its ends are no longer alike.
        for _ in range(draw.choice([1, 2, 15])):
            made.append(" ".join(text))
            for _ in range(max(1, len(text) // 30)):
                text[draw.randrange(len(text))] = draw.choice(words)
    draw.shuffle(made)
    return [*odd_rows, (50, "ONE two THREE"), *[(100 + i, t) for i, t in enumerate(made)]]


@pytest.mark.parametrize("width", [2, 5])
def test_components(make_docs, rows, width):
    found = near_copies(make_docs(rows), width=width).collect()
    assert len(found) == len(rows)
    wanted = by_all_pairs(rows, width)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == wanted
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    sizes = sorted(len(shingle_set(text, width)) for _, text, *_ in rows)
    assert sorted(r["n_shingles"] for r in found) == sizes


def test_one_document_of_each_group_stays(make_docs, rows):
    docs = make_docs(rows)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    wanted = {i for i, root in by_all_pairs(rows, 5).items() if i == root} | {None}
    assert {r["doc_id"] for r in kept.collect()} == wanted


@pytest.fixture(scope="module")
def forms():
    """Made-up texts on one template, most of them just not similar enough, some copied with small changes."""
    draw = random.Random(5)
    template = [f"t{i}" for i in range(160)]
    made = []
    for number in range(300):
        text = template + [f"own{number}x{i}" for i in range(draw.randint(22, 60))]
        made.append(" ".join(text))
        if number % 10 == 0:
            made.append(" ".join([*text[:-3], "changed"]))
    draw.shuffle(made)
    return list(enumerate(made))


def test_components_of_texts_on_one_template(make_docs, forms):
    found = near_copies(make_docs(forms), width=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == by_all_pairs(forms, 2)


def test_texts_that_share_only_a_template_are_not_compared_in_pairs(make_docs, forms, monkeypatch):
    compared = []

    def count(close, texts, width, percent):
        compared.append(close.count())
        return close.limit(0)

    monkeypatch.setattr(module, "_may_be_alike", lambda *_: F.lit(True))
    monkeypatch.setattr(module, "_confirmed", count)
    docs = [(i, t) for i, t in forms if len(t.split()) > 205]
    near_copies(make_docs(docs), width=2)
    assert compared[-1] < len(docs)


def test_templates_of_mixed_sizes(make_docs):
    """Made-up texts of very different lengths on one template, with copies that differ in length."""
    draw = random.Random(9)
    template = [f"t{i}" for i in range(120)]
    made = []
    for number in range(150):
        own = [f"own{number}x{i}" for i in range(draw.choice([5, 20, 35, 90, 400]))]
        text = template[draw.randrange(30):] + own
        made += [" ".join(text), " ".join(text[:int(len(text) * draw.uniform(0.8, 1))])]
    draw.shuffle(made)
    found = near_copies(make_docs(list(enumerate(made))), width=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == by_all_pairs(enumerate(made), 2)


def test_words_of_one_pattern_are_told_apart(make_docs):
    """Made-up words of 1024 letters that sum up alike modulo a power of two."""
    left, right = "a", "b"
    for _ in range(10):
        left, right = left + right, right + left
    found = near_copies(make_docs([(1, f"x {left} y"), (2, f"x {right} y"), (3, f"{left}\0"), (4, left)]), width=2).collect()
    assert all(r["kept"] for r in found)


def test_empty_table(make_docs):
    assert near_copies(make_docs([])).count() == 0


def test_equal_words_have_equal_hashes_in_any_place():
    text = b"aa b  aa\tcc b aa" + b" " + b"z" * 200_000 + b" b " + b"z" * 200_000 + b" q" * 70_000
    words = text.split()
    hashes = word_hashes(text)
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words)) == len(set(hashes.tolist()))
    assert len(np.unique(window_hashes(hashes, 2))) == len(set(zip(words, words[1:], strict=False)))
