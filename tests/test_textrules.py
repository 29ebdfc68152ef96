"""Text rule scans against a plain-Python reading of the same files."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from pitchline.operators import textrules
from pitchline.schemas import REPO_FILES

BREAKS = re.compile("\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]")
WORD = re.compile(r"(?<!\w)(" + "|".join(textrules.BANNED_WORDS) + r")(?!\w)", re.IGNORECASE)


def lines_of(text: str) -> list[str]:
    parts = BREAKS.split(text)
    if len(parts) > 1 and parts[-1] == "":
        parts = parts[:-1]
    return parts


def python_findings(rows, revision="head"):
    out = set()
    for r in rows:
        if r["revision"] != revision:
            continue
        try:
            text = bytes(r["content"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        name = r["path"].rsplit("/", 1)[-1]
        suffix = name[name.rfind("."):] if "." in name else ""
        for i, line in enumerate(lines_of(text), 1):
            if suffix in textrules.DASH_SUFFIXES and ("\u2014" in line or "\u2013" in line):
                out.add((r["repo"], r["path"], i, "dash", None))
            if suffix == ".md":
                m = WORD.search(line)
                if m:
                    out.add((r["repo"], r["path"], i, "banned_word", m.group(1)))
    return out


def test_scan_matches_python_reading(spark, sf001):
    files = spark.read.schema(REPO_FILES).parquet(os.path.join(sf001, "repo_files.parquet"))
    want = python_findings([r.asDict() for r in files.collect()])
    got = {tuple(r) for r in textrules.scan_text_rules(files).collect()}
    assert got == want


# Made-up file contents exercising line breaks, word boundaries and encodings.
FILES = [
    ("r", "head", "a.md", "ok line\u2028Delve here\r\nnot delved\x0bunder_score realm_\x1c\u2014 x\n".encode()),
    ("r", "head", "b.MD", "delve\n".encode()),
    ("r", "head", "c.py", "x = 1  # \u2013 range\n".encode()),
    ("r", "head", "d.md", b"\xff\xfe delve"),
    ("r", "head", "e.txt", "\u2014\n".encode()),
    ("r", "head", "f.md", ("x" * 401 + "\n").encode()),
    ("r", "base", "a.md", b"old"),
    ("r", "base", "g.md", "delve\n".encode()),
]


def test_handmade_findings(spark):
    files = spark.createDataFrame(FILES, REPO_FILES)
    got = sorted(tuple(r) for r in textrules.scan_text_rules(files).collect())
    assert got == [
        ("r", "a.md", 2, "banned_word", "Delve"),
        ("r", "a.md", 5, "dash", None),
        ("r", "c.py", 1, "dash", None),
    ]


def test_changed_documents_and_first_violation(spark):
    files = spark.createDataFrame(FILES, REPO_FILES)
    changed = {(r.path, r.status) for r in textrules.changed_documents(files).collect()}
    assert ("a.md", "modified") in changed and ("b.MD", "copied") in changed
    assert ("e.txt", "added") in changed
    first = {r.path: (r.rule, r.rule_no) for r in
             textrules.first_violation(textrules.changed_documents(files), textrules.rule_flags(files)).collect()}
    assert first["a.md"] == ("no_dash", 1)
    assert first["e.txt"] == ("no_dash", 1)
    assert first["f.md"] == ("long_line", 3)
    assert "d.md" not in first
    verdict = textrules.guardrail_scan(files, textrules.changed_documents(files), textrules.rule_flags(files)).first()
    assert verdict.verdict == "blocked" and verdict.blocked == len(first)
    assert verdict.blocked_paths == sorted(first)


def test_copied_document(spark):
    rows = [("r", "base", "x.md", b"same"), ("r", "head", "x.md", b"same"), ("r", "head", "y.md", b"same")]
    files = spark.createDataFrame(rows, REPO_FILES)
    assert [tuple(r) for r in textrules.changed_documents(files).collect()] == [("r", "y.md", "copied")]


def test_blocks_by_rule(spark):
    from pitchline.operators import workflow
    log = b"BLOCKED [no-dash] x\r\nBLOCKED [open\n BLOCKED [indented] y\nblocked [case] z\nBLOCKED [no-dash] again\r"
    files = spark.createDataFrame([("r", "head", ".hooks/blocks.log", log)], REPO_FILES)
    got = sorted(tuple(r) for r in workflow.blocks_by_rule(files).collect())
    assert got == [("r", "no-dash", 2), ("r", "open", 1)]
    assert workflow.blocks_by_rule(files.filter(F.lit(False))).count() == 0


def test_rules_read_changed_files_only(spark):
    rows = [("r", "base", "same.md", b"old"), ("r", "head", "same.md", b"old"), ("r", "base", "new.md", b"old"), ("r", "head", "new.md", b"new"),
            ("other", "head", "same.md", b"added")]
    files = spark.createDataFrame(rows, "repo string, revision string, path string, content binary")
    left = textrules.changed_files(files, textrules.changed_documents(files)).filter("revision = 'head'")
    assert {(r["repo"], r["path"]) for r in left.collect()} == {("r", "new.md"), ("other", "same.md")}
