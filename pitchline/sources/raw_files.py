"""Read back a folder of raw snapshot files, the way an older collector stored them.

A file fits the layout when its path is ``<source>/<run date>/<name>.gz``. Files are
unpacked where they are read; digests and sizes travel, payloads don't.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.functions.columns import csv_fields
from pitchline.sources.feeds import PLAYER_FEED_SCHEMA
from pitchline.sources.results import parse_feed_date, season_from_file

GZIP = 31
PARTITION = ["source", "partition_key"]
SEASON_FILE = r"^(?s)(.+)_[0-9]{4}\.csv\z"
SEASON_COLUMNS = {
    "match_date": "date", "home_team": "string", "away_team": "string", "home_goals": "int", "away_goals": "int",
    "home_ht_goals": "int", "away_ht_goals": "int", "referee": "string", "home_shots": "int", "away_shots": "int",
}


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` (below the folder) and ``content`` of every file of a folder and its subfolders.

    Spark's reader leaves out files of zero bytes.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    below = F.substring_index("path", f"{folder.rstrip('/')}/", -1)
    return found.select(below.alias("path"), "content")


def unpack(content: bytes | None) -> bytes | None:
    """The payload of gzip data; None when it is damaged, incomplete or followed by anything else."""
    parts, rest = [], content
    while rest:
        member = zlib.decompressobj(GZIP)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            return None
        if not member.eof:
            return None
        rest = member.unused_data
    return b"".join(parts) if parts else None


@F.pandas_udf(T.BinaryType())
def unpacked(content: pd.Series) -> pd.Series:
    return pd.Series([unpack(c) for c in content], dtype=object)


def payloads(files: DataFrame) -> DataFrame:
    """Files that fit the layout: ``path``, ``source``, ``run_date``, ``partition_key``, ``body`` and its digest and size.

    ``body`` is NULL when the file is not readable.
    """
    parts = F.split("path", "/", -1)
    run_date = F.when(parts[1].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), parts[1].try_cast("date"))
    name = F.regexp_extract(parts[2], r"^(?s)(.+)\.gz\z", 1)
    fits = (F.size(parts) == 3) & (parts[0] != "") & run_date.isNotNull() & (name != "")
    found = files.where(fits).select("path", parts[0].alias("source"), run_date.alias("run_date"), name.alias("partition_key"),
                                     unpacked("content").alias("body"))
    return found.withColumns({"content_sha256": F.sha2("body", 256), "uncompressed_bytes": F.octet_length("body").cast("bigint")})


def outside_layout(files: DataFrame) -> DataFrame:
    """Paths that do not fit the layout."""
    return files.select("path").join(payloads(files).select("path"), "path", "left_anti")


def restored(found: DataFrame) -> DataFrame:
    """One row per file of ``payloads`` without its body: whether it is readable, repeats the capture before it, or is current."""
    order = Window.partitionBy(*PARTITION, "readable").orderBy("run_date")
    readable = found.drop("body").withColumn("readable", F.col("content_sha256").isNotNull())
    before, after = F.lag("content_sha256").over(order), F.lead("content_sha256").over(order)
    return readable.select(
        "path", "source", "run_date", "partition_key", "readable", "content_sha256", "uncompressed_bytes",
        F.when(F.col("readable"), F.coalesce(before == F.col("content_sha256"), F.lit(False))).alias("redundant"),
        (F.col("readable") & after.isNull()).alias("current"))


def landing_rows(found: DataFrame) -> DataFrame:
    """Readable files as landing rows with their uncompressed payload."""
    return found.where("body is not null").select(
        *PARTITION, "run_date", F.lit(200).alias("status"), F.lit(None).cast("string").alias("etag"), "body",
        F.col("run_date").cast("timestamp").alias("received_at"))


def _lines(body: Column) -> Column:
    """The lines of a text that are not empty, with their number from 1; a byte order mark is left out."""
    text = F.regexp_replace(body.cast("string"), r"^\uFEFF", "")
    numbered = F.transform(F.split(text, "\r?\n", -1), lambda line, place: F.struct((place + 1).alias("line_no"), line.alias("text")))
    return F.filter(numbered, lambda line: line["text"] != "")


def csv_lines(found: DataFrame) -> DataFrame:
    """``path``, ``partition_key``, ``header`` (column names), ``line_no``, ``line`` and ``fields`` of all further lines."""
    lines = _lines(F.col("body"))
    headed = found.select("path", "partition_key", lines.alias("lines"), csv_fields(F.get(lines, F.lit(0))["text"]).alias("header"))
    each = headed.select("path", "partition_key", "header", F.inline(F.slice("lines", F.lit(2), F.greatest(F.size("lines"), F.lit(1)))))
    return each.select("path", "partition_key", "header", "line_no", F.col("text").alias("line"), csv_fields(F.col("text")).alias("fields"))


def season_rows(lines: DataFrame) -> DataFrame:
    """Typed match rows of season files, with ``line_no``, ``line`` and whether the line is ``bad``."""
    season = season_from_file(F.col("partition_key"))

    def value(name: str) -> Column:
        place = F.array_position("header", F.lit(name)).cast("int")
        found = F.when(place > 0, F.get("fields", place - 1))
        return F.when(found != "", found)

    whole = {name: value(name) for name, kind in SEASON_COLUMNS.items() if kind == "int"}
    date = parse_feed_date(value("match_date"), season)
    numbers = {name: F.when(written.rlike(r"^[+-]?[0-9]+\z"), written.try_cast("int")) for name, written in whole.items()}
    bad = (F.size("fields") != F.size("header")) | (value("match_date").isNotNull() & date.isNull())
    for name, written in whole.items():
        bad = bad | (written.isNotNull() & numbers[name].isNull())
    typed = {"match_date": date, **numbers}
    return lines.select(
        "path", F.regexp_extract("partition_key", SEASON_FILE, 1).alias("scope"), season.alias("season"),
        *(typed.get(name, value(name)).alias(name) for name in SEASON_COLUMNS), "line_no", "line", bad.alias("bad"))


def schema_paths(kind: T.DataType, above: str = "") -> set[str]:
    """Every field that a schema reads, written as the path of names to it."""
    if isinstance(kind, T.ArrayType):
        return schema_paths(kind.elementType, f"{above}[]")
    if not isinstance(kind, T.StructType):
        return set()
    names = {f.name: f"{above}.{f.name}" if above else f.name for f in kind}
    return {*names.values()}.union(*(schema_paths(f.dataType, names[f.name]) for f in kind))


class Members(list):
    """Names and values of a JSON object, repeated names included."""


def json_fields(body: bytes) -> dict[str, set[str]] | None:
    """Path and types of every object key of a JSON document; None when it is not valid JSON."""
    def refuse(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(body.decode("utf-8-sig"), object_pairs_hook=Members, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    found: dict[str, set[str]] = {}
    kinds = {bool: "boolean", type(None): "null", int: "number", float: "number", str: "text", Members: "object", list: "array"}
    left = [("", document)]
    while left:
        above, value = left.pop()
        if isinstance(value, Members):
            for name, inner in value:
                path = f"{above}.{name}" if above else name
                found.setdefault(path, set()).add(kinds[type(inner)])
                left.append((path, inner))
        elif isinstance(value, list):
            left += [(f"{above}[]", inner) for inner in value]
    return found


def file_fields(found: DataFrame) -> DataFrame:
    """``source``, ``run_date``, ``path``, ``field`` and its ``types`` for every field of every JSON and CSV file.

    A JSON file that cannot be parsed has one row without a field.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, run_date, path, body in batch.itertuples(index=False):
                fields = json_fields(body)
                rows += [(source, run_date, path, *field) for field in ([(None, None)] if fields is None else
                                                                       [(name, sorted(types)) for name, types in fields.items()])]
            yield pd.DataFrame(rows, columns=["source", "run_date", "path", "field", "types"])

    readable = found.where("body is not null")
    documents = readable.where(F.endswith("partition_key", F.lit(".json"))).select("source", "run_date", "path", "body")
    parsed = documents.mapInPandas(run, "source string, run_date date, path string, field string, types array<string>")
    first = F.get(_lines(F.col("body")), F.lit(0))["text"]
    headers = readable.where(F.endswith("partition_key", F.lit(".csv"))).select(
        "source", "run_date", "path", F.explode(F.array_distinct(csv_fields(first))).alias("field"), F.array(F.lit("text")).alias("types"))
    return parsed.unionByName(headers)


def feed_fields(fields: DataFrame) -> DataFrame:
    """Every field that a source ever delivered, with types, files and dates, and whether a declared schema reads it."""
    read = schema_paths(T.StructType.fromDDL(f"root {PLAYER_FEED_SCHEMA}")["root"].dataType)
    is_json = F.endswith("path", F.lit(".json.gz"))
    declared = F.when(is_json, F.col("field").isin(*read)).otherwise(F.col("field").isin(*SEASON_COLUMNS))
    return fields.where("field is not null").groupBy("source", "field").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"), F.count("*").alias("files"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"), F.bool_or(declared).alias("declared"))
