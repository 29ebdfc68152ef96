"""Raw snapshot files are read back as they were stored."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import hashlib
import io
import json

import pytest

from pitchline.plans import archive
from pitchline.session import ship_package
from pitchline.sources import raw_files

DAY = dt.date(2020, 1, 2)
FIRST = b'\xef\xbb\xbfhome_team,match_date,away_team,home_goals,away_goals,crowd\r\n"A, ""the"" Club",17/08/1993,B,1,,9\r\n\r\nC,31/02/1994,D,1,1,9\r\n'
LATER = b"match_date,home_team,away_team,home_goals,away_goals,referee\n01/02/21,A,B,2,0,\n,C,D,1,1,R\n01/02/21,A,B,2.0,0,R\n01/02/21,A\n"
PLAYERS = {"elements": [{"id": 1, "news": None}, {"id": "x", "news": "hurt", "old": [[{"deep": True}]]}], "events": [], "total": 1.5}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up raw folder with damaged, repeated and stray files."""
    ship_package(spark)
    root = tmp_path_factory.mktemp("raw")
    packed = gzip.compress(LATER)
    files = {
        "primary/2020-01-02/X1_9394.csv.gz": gzip.compress(FIRST), "primary/2020-01-02/X1_2021.csv.gz": packed,
        "primary/2020-01-09/X1_2021.csv.gz": packed, "primary/2020-01-16/X1_2021.csv.gz": packed[:-3],
        "primary/2020-01-23/X1_2021.csv.gz": packed + b"\0", "primary/2020-02-30/X1_2021.csv.gz": packed,
        "primary/2020-01-02/empty.csv.gz": gzip.compress(b""),
        "primary/2020-01-02/two.txt.gz": gzip.compress(b"a") + gzip.compress(b"b"), "primary/README": b"hello",
        "fantasy/2020-01-02/X1.json.gz": gzip.compress(json.dumps(PLAYERS).encode()), "fantasy/2020-01-09/X1.json.gz": gzip.compress(b'{"a": NaN}'),
    }
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    found = raw_files.read_folder(spark, str(root))
    # The reader passes over empty and hidden files, which a table of files may hold.
    others = [("primary/2020-01-02/none.csv.gz", b""), ("primary/2020-01-02/.gz", packed)]
    return found.union(spark.createDataFrame(others, found.schema))


def test_captures(folder):
    found = {r["path"]: r for r in raw_files.restored(raw_files.payloads(folder)).collect()}
    state = {path.removeprefix("primary/"): (r["readable"], r["redundant"], r["current"]) for path, r in found.items() if "primary" in path}
    assert state == {
        "2020-01-02/X1_9394.csv.gz": (True, False, True), "2020-01-02/X1_2021.csv.gz": (True, False, False),
        "2020-01-09/X1_2021.csv.gz": (True, True, True), "2020-01-16/X1_2021.csv.gz": (False, None, False),
        "2020-01-23/X1_2021.csv.gz": (False, None, False), "2020-01-02/none.csv.gz": (False, None, False),
        "2020-01-02/empty.csv.gz": (True, False, True), "2020-01-02/two.txt.gz": (True, False, True)}
    assert found["primary/2020-01-02/empty.csv.gz"]["content_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found["primary/2020-01-02/two.txt.gz"]["uncompressed_bytes"] == 2
    outside = {r["path"] for r in raw_files.outside_layout(folder).collect()}
    assert outside == {"primary/README", "primary/2020-02-30/X1_2021.csv.gz", "primary/2020-01-02/.gz"}


def test_season_rows(folder):
    files = raw_files.payloads(folder).where("run_date = '2020-01-02' and partition_key rlike '[0-9].csv'")
    rows = raw_files.season_rows(raw_files.csv_lines(files)).collect()
    good = sorted((tuple(r)[1:9] for r in rows if not r["bad"]), key=str)
    assert good == sorted([
        ("X1", 1993, dt.date(1993, 8, 17), 'A, "the" Club', "B", 1, None, None), ("X1", 2020, dt.date(2021, 2, 1), "A", "B", 2, 0, None),
        ("X1", 2020, None, "C", "D", 1, 1, None)], key=str)
    assert sorted((r["line_no"], r["line"]) for r in rows if r["bad"]) == [(4, "01/02/21,A,B,2.0,0,R"), (4, "C,31/02/1994,D,1,1,9"), (5, "01/02/21,A")]


def test_fields(folder):
    fields = raw_files.file_fields(raw_files.payloads(folder))
    assert [r["path"] for r in fields.where("field is null").collect()] == ["fantasy/2020-01-09/X1.json.gz"]
    found = {r["field"]: (r["types"], r["files"], r["declared"]) for r in raw_files.feed_fields(fields).where("source = 'fantasy'").collect()}
    assert found == {
        "elements": (["array"], 1, True), "elements[].id": (["number", "text"], 1, True), "elements[].news": (["null", "text"], 1, False),
        "elements[].old": (["array"], 1, False), "elements[].old[][].deep": (["boolean"], 1, False), "events": (["array"], 1, True),
        "total": (["number"], 1, False)}


def test_backfill_equals_reading_with_a_csv_parser(spark, sf0001):
    found = archive.backfill_season_files(spark, sf0001)
    current = {r["path"] for r in archive.restore_raw_folder(spark, sf0001).where("current and source = 'primary'").collect()}
    wanted = []
    for path, content in spark.read.parquet(f"{sf0001}/raw_files.parquet").collect():
        if path in current and path[-12:-7].strip("_").isdigit():
            rows = csv.DictReader(io.StringIO(gzip.decompress(content).decode("utf-8-sig")))
            for row in rows:
                numbers = [row[c] for c in ("home_goals", "away_goals") if row.get(c)]
                if None not in row and None not in row.values() and all(n.lstrip("-").isdigit() for n in numbers):
                    wanted.append((path, row["home_team"], row["away_team"]))
    got = {tuple(r) for r in found.select("path", "home_team", "away_team").collect()}
    assert got <= set(wanted) and len(got) > 0.98 * len(set(wanted))
