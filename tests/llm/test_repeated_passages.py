"""Words removed equal those of a plain search over all windows."""

from __future__ import annotations

import random

import pytest

from pitchline.llm.repeated_passages import remove_repeated_passages


def plain(rows, width):
    seen, result = set(), {}
    for doc_id, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: r[0]):
        words = (text or "").encode().split()
        stays = [True] * len(words)
        for start in range(len(words) - width + 1):
            window = tuple(words[start:start + width])
            if window in seen:
                stays[start:start + width] = [False] * width
            seen.add(window)
        kept = b" ".join(w for w, s in zip(words, stays, strict=True) if s).decode()
        result[doc_id] = (len(words), stays.count(False), kept)
    return result


@pytest.mark.parametrize("width", [4, 20])
def test_removes_later_repeats(make_docs, odd_rows, width):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["é", " x"]
    passages = [draw.choices(words, k=draw.randint(width - 1, 70)) for _ in range(6)]
    rows = {r[0]: r for r in odd_rows if r[0] is not None}
    for doc_id in range(100, 160):
        parts = [draw.choices(words, k=draw.randint(0, 60)), draw.choice(passages), draw.choices(words, k=9), draw.choice(passages)]
        rows[doc_id] = (doc_id, draw.choice([" ", "\n", " \t"]).join(w for part in parts for w in part))
    rows[200] = (200, "a b " * 200)  # repeats itself
    found = remove_repeated_passages(make_docs(list(rows.values())), width=width).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == plain(rows.values(), width)


def test_null_ids_come_first_and_repeated_rows_stay_alike(make_docs):
    text = " ".join(f"w{i}" for i in range(25))
    found = remove_repeated_passages(make_docs([(3, text), (3, text), (None, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (3, 25), (3, 25)]


def test_rows_without_an_id_of_their_own_lose_only_repeats(make_docs):
    def words(name, count):
        return " ".join(f"{name}{i}" for i in range(count))

    shared = words("shared", 25)
    for doc_id in (None, 3):
        # The first text repeats itself at places where the others have words of their own.
        texts = [f"{words('a', 30)} {words('a', 30)}", f"{words('b', 40)} {shared}", f"{shared} {words('c', 50)}", "short", "short"]
        texts += [words("copy", 30)] * 3
        found = remove_repeated_passages(make_docs([(doc_id, t) for t in texts] + [(9, words("d", 70))])).collect()
        assert {r["doc_id"] for r in found} == {doc_id, 9}
        assert sorted(r["n_removed"] for r in found) == [0, 0, 0, 0, 0, 25, 30, 30, 30]
        left = [word for r in found for word in r["text"].split()]
        assert sorted(left) == sorted([*set(" ".join(texts).split()), "short", *words("d", 70).split()])


def test_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).count() == 0
