"""Spans found by SQL equal those of a plain search with Python's regular expressions."""

from __future__ import annotations

import random
import re

from pitchline.llm.personal_data import find_personal_data

# The definitions of the four base kinds, without the anchors that keep the search linear.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if passes(k, m[0])]


def test_base_kinds_match_their_definitions(make_docs, odd_rows):
    draw = random.Random(5)
    # Made-up personal data and near misses.
    parts = ["a.b@c.de", "x@y", "@", "_", ".", "-", " ", "4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "300.1.1.1", "7",
             "+49 (30) 123-4567", "+1", "5500000000000004", "é", "q@w.e.r_t@z.io", "\n", "12", "+", "(", "1.2.3.4.5.6.7.8"]
    rows = [*odd_rows, *[(100 + i, "".join(draw.choices(parts, k=draw.randint(1, 40)))) for i in range(300)]]
    rows.append((999, "9" * 20_000 + " " + "a" * 20_000 + "@" + "1." * 9_000))
    for row in find_personal_data(make_docs(rows)).collect():
        found = [(s["kind"], s["start"], s["end"]) for s in row["personal_data"] if s["kind"] in PLAIN]
        assert found == plain_spans(row["text"] or ""), row["text"]


def test_checksum_and_context_decide_the_other_kinds(make_docs):
    rows = [(1, "IBAN GB82 WEST 1234 5698 7654 32 here"), (2, "IBAN GB83 WEST 1234 5698 7654 32 here"),
            (3, "call me: 030 1234 5678"), (4, "part 030 1234 5678")]  # made-up numbers
    found = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["personal_data"]] for r in find_personal_data(make_docs(rows)).collect()}
    assert found == {1: [("iban", 5)], 2: [], 3: [("local_phone", 9)], 4: []}


def test_empty_table(make_docs):
    assert find_personal_data(make_docs([])).count() == 0
