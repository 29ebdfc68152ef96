"""Copies found by refinement equal those found by comparing whole texts."""

from __future__ import annotations

from collections import defaultdict

from pitchline.llm.exact_copies import drop_copies, mark_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    top = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, top[t or ""], len(groups[t or ""]), i == top[t or ""]) for i, t, *_ in rows), key=str)


def test_marks_every_copy(make_docs, odd_rows):
    # Same length and start, different ends: only the full hash tells them apart.
    rows = [*odd_rows, (20, "a" * 300 + "b"), (21, "a" * 300 + "c"), (22, "a" * 300 + "b")]
    marked = mark_copies(make_docs(rows))
    found = [(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in marked.collect()]
    assert sorted(found, key=str) == expected(rows)


def test_drops_all_but_the_largest_id_and_keeps_columns(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([2, 3, 5, 5, None, 7, 8, 9, 10], key=str)


def test_empty_table(make_docs):
    assert mark_copies(make_docs([])).count() == 0
    assert drop_copies(make_docs([])).count() == 0
