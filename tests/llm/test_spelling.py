"""Neighbours, forms and roots equal those of comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pitchline.llm.spelling import spelling_variants


def one_edit(a, b):
    """Whether two words differ by one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_all_pairs(texts, least_letters, least_count, ratio):
    counts = Counter()
    for text in texts:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= least_letters)
    words = {w: n for w, n in counts.items() if n >= least_count}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None
    rows = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return sorted(rows)


@pytest.fixture(scope="module")
def rows(odd_rows):
    """Made-up texts: short words over few letters, so that many are close, with doubled letters and accents."""
    draw = random.Random(2)
    words = {"".join(draw.choices("abé", k=draw.randint(3, 6))) for _ in range(150)}
    text = [w for i, w in enumerate(sorted(words)) for _ in range(draw.choice([1, 2, 3, 11, 40, 300]))]
    chain = ["abcdef"] * 4 + ["abcdeff"] * 16 + ["abcdefff"] * 70 + ["ABCDEFFFg"] * 300 + ["abcdeffggg"] * 2
    long = ["x" * 300, "x" * 299 + " " + "x" * 299, "x" * 150 + "y" + "x" * 149] * 3
    made = text + chain + long
    draw.shuffle(made)
    return [*odd_rows, *[(100 + i, " ".join(made[i::40]) + ".") for i in range(40)]]


@pytest.mark.parametrize("least_count", [1, 3])
def test_variants(make_docs, rows, least_count):
    found = spelling_variants(make_docs(rows).repartition(4), least_letters=4, least_count=least_count, ratio=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == by_all_pairs([r[1] for r in rows], 4, least_count, 3)


def test_no_words(make_docs):
    assert spelling_variants(make_docs([])).collect() == []
    assert spelling_variants(make_docs([(1, None), (2, "12 34"), (3, "")])).collect() == []
