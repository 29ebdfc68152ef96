"""Archives give back what was written, whole or in parts."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from pitchline.llm.web_archive import open_storage, read_records, write_archives


@pytest.fixture(scope="module")
def pages(spark, make_docs):
    long = "é" * 600
    # Made-up pages: null and empty, odd addresses, copies above and below the size for revisits.
    rows = [(1, "http://a/ b\r\nX: y", None), (2, None, ""), (3, "http://c", long), (4, "http://d", long), (5, "http://e", "short"),
            (6, "http://f", "short"), (None, "http://g", long), (7, "http://h", "\r\n\r\nWARC/1.1\r\n" * 90), (4, "http://d", long)]
    return rows, spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, digest string, bucket string")


def test_round_trip(pages):
    rows, table = pages
    found = read_records(write_archives(table)).collect()
    wanted = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        is_copy = len(payload) == 1200 and page_id != 4
        wanted.append((page_id, url, "revisit" if is_copy else "response", 4 if is_copy else None, len(payload),
                       hashlib.sha1(payload).hexdigest(), None if is_copy else payload))
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    got = [(*(row[c] for c in columns), None if row["payload"] is None else bytes(row["payload"])) for row in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_reads_only_selected_records_and_files_are_valid_gzip(pages):
    index = write_archives(pages[1])
    assert {r["page_id"] for r in read_records(index.where("page_id in (3, 7)")).collect()} == {3, 7}
    for path in {r["archive"] for r in index.collect()}:
        storage, inner = open_storage(path)
        with storage.open_input_file(inner) as archive:
            assert gzip.decompress(archive.read()).startswith(b"WARC/1.1\r\n")


def test_empty_table(pages):
    assert read_records(write_archives(pages[1].limit(0))).count() == 0
