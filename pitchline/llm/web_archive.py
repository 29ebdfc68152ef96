"""Write pages to WARC archives with an index, and read selected records back.

Every record is a gzip member of its own. The index, written as a table, has
each record's archive, offset, length, URL and payload digest, so a reader
fetches only the byte ranges it needs: ranges are sorted, and neighbours are
fetched in one read.

Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with
the largest id is stored as a response; the others are revisits, which refer
to it and hold no payload. A null payload counts as empty. A null id is smaller
than any other. Rows that repeat an id with the same payload are all
responses if that id is the largest.

Archives live on shared storage that Arrow can open (a mounted path, S3, GCS
or HDFS). Each attempt of a task writes a file of its own and only finished
attempts enter the index, so a lost executor leaves at most an unused file.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored
from pitchline.session import new_folder

REVISIT_BYTES = 1000
BUCKETS = 1 << 20
GAP_BYTES = 1 << 16  # ranges closer than this are read together
READ_BYTES = 8 << 20  # up to this many bytes
INDEX = ("page_id bigint, url string, archive string, offset bigint, length bigint, payload_digest string, "
         "payload_bytes bigint, record_type string, refers_to bigint")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a Hadoop-style path, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, written_at: str) -> bytes:
    """One record: the page's HTTP head and, unless it is a revisit, its payload."""
    is_revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": written_at,
        # White space and control characters cannot stand in a header.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _with_references(pages: DataFrame) -> DataFrame:
    """Adds ``refers_to``. Only payloads that may have a copy are shuffled."""
    digests = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest", "bucket")
    shared = F.broadcast(digests.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1").select("bucket", F.lit(True).alias("shared")))
    marked = pages.join(shared, "bucket", "left").withColumn("shared", F.coalesce("shared", F.lit(False)) & (F.octet_length("payload") >= REVISIT_BYTES))
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    copies = marked.where("shared").join(groups, "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    columns = ["page_id", "url", "payload", "digest"]
    return marked.where("not shared").select(*columns, F.lit(None).cast("bigint").alias("refers_to")).union(
        copies.select(*columns, refers_to.alias("refers_to")))


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload: Column | None = None) -> DataFrame:
    """Write one record per row and return the index, one row per record.

    ``payload`` is a binary column; by default column ``html`` in UTF-8.
    """
    body = F.coalesce(F.col("html").cast("binary") if payload is None else payload, F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(BUCKETS)))
    folder = new_folder(pages.sparkSession, "warc")
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = open_storage(folder)
        storage.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with storage.open_output_stream(f"{root}/{name}", compression=None) as archive:
            for batch in batches:
                index = []
                for row in batch.itertuples(index=False):
                    page_id, refers_to = (None if pd.isna(v) else int(v) for v in (row.page_id, row.refers_to))
                    record = warc_record(page_id, row.url, row.payload, row.digest, refers_to, written_at)
                    member = gzip.compress(record, compresslevel=6, mtime=0)
                    archive.write(member)
                    index.append((page_id, row.url, f"{folder}/{name}", offset, len(member), row.digest, len(row.payload),
                                  "response" if refers_to is None else "revisit", refers_to))
                    offset += len(member)
                frame = pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return stored(_with_references(rows).mapInPandas(write, INDEX), "warc-index")


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, the payload's length as its HTTP head gives it, and the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def _ranges(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of records of one archive that are read together; ``rows`` is sorted."""
    start = 0
    for at in range(1, len(rows) + 1):
        if at < len(rows):
            first, last, row = rows.iloc[start], rows.iloc[at - 1], rows.iloc[at]
            near = row["offset"] - last["offset"] - last["length"] <= GAP_BYTES
            if row["archive"] == first["archive"] and near and row["offset"] + row["length"] - first["offset"] <= READ_BYTES:
                continue
        yield rows.iloc[start:at]
        start = at


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of the given index rows.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (recomputed for responses) and ``payload`` (null for revisits).
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _ranges(batch):
                storage, path = open_storage(rows["archive"].iloc[0])
                start = int(rows["offset"].iloc[0])
                with storage.open_input_file(path) as archive:
                    data = archive.read_at(int(rows["offset"].iloc[-1] + rows["length"].iloc[-1]) - start, start)
                found = []
                for offset, length in zip(rows["offset"] - start, rows["length"], strict=True):
                    fields, size, payload = parse_record(gzip.decompress(data[offset:offset + length]))
                    is_response = fields["WARC-Type"] == "response"
                    digest = hashlib.sha1(payload).hexdigest() if is_response else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    found.append((fields["WARC-Type"], size, digest, payload if is_response else None))
                frame = pd.DataFrame(found, columns=["record_type", "payload_bytes", "payload_digest", "payload"])
                kept = rows[["page_id", "url", "refers_to"]].reset_index(drop=True).astype({"page_id": "Int64", "refers_to": "Int64"})
                yield pd.concat([kept, frame], axis=1)

    wanted = index.select("page_id", "url", "refers_to", "archive", "offset", "length")
    return wanted.repartition("archive").sortWithinPartitions("archive", "offset").mapInPandas(
        read, "page_id bigint, url string, refers_to bigint, record_type string, payload_bytes bigint, payload_digest string, payload binary")
