"""Published marts that are brought up to date season by season.

A publication is a folder:

* ``data/<mart>/build=<id>/competition=.../season=...`` holds the rows. Files are never
  changed or removed, so readers of an earlier state are not disturbed.
* ``manifest/build=<id>`` names the build whose files are current, for every
  mart, competition and season, with the number of rows and their fingerprint.

The newest manifest is the publication. It is written last, so a run that
stops half-way publishes nothing.

Fingerprints form a tree: a row's is a hash of its columns, a season's the sum
over its rows. Sums don't depend on the order of rows, and a repeated row counts
twice. Only seasons whose sums differ are read and compared row by row, and
only these are written again.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.session import written

SEASON = ["competition", "season"]
MANIFEST = "number bigint, mart string, competition string, season int, files string, rows bigint, fingerprint array<string>, columns string, build string"


class SchemaDrift(ValueError):
    """A mart whose columns or types are not those of its published files."""


def row_hashes(columns: list[str]) -> list[Column]:
    """Two independent hashes of a whole row; which columns are NULL counts, as hashing skips those."""
    values = [part for name in columns for part in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]


def season_fingerprints(mart: DataFrame) -> DataFrame:
    """``rows`` and ``fingerprint`` of every competition and season of a mart, in one scan."""
    sums = [F.sum(value.cast("decimal(38,0)")).cast("string") for value in row_hashes(sorted(mart.columns))]
    return mart.groupBy(*SEASON).agg(F.count("*").alias("rows"), F.array(*sums).alias("fingerprint"))


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet table at ``path``; an absent one is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def current_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """What is published in ``folder``: one row per mart, competition and season."""
    every = read_or_empty(spark, f"{folder}/manifest", MANIFEST)
    newest = every.agg(F.max(F.struct("number", "build")).alias("last")).first()["last"]
    if newest is None:
        return every
    return every.where((F.col("build") == newest["build"]) & F.col("mart").isNotNull())


def published_rows(manifest: DataFrame, folder: str, mart: str, schema: T.StructType) -> DataFrame:
    """The rows of the seasons that ``manifest`` lists for a mart, read from their files."""
    layout = T.StructType([*[T.StructField(f.name, f.dataType) for f in schema], T.StructField("build", T.StringType())])
    files = read_or_empty(manifest.sparkSession, f"{folder}/data/{mart}", layout)
    listed = manifest.where(F.col("mart") == mart).select(*(F.col(c).alias(f"_{c}") for c in SEASON), "files")
    same = reduce(lambda a, b: a & b, [files[c].eqNullSafe(listed[f"_{c}"]) for c in SEASON])
    return files.join(listed, (files["build"] == listed["files"]) & same, "left_semi").select(*schema.names)


def read_published(spark: SparkSession, folder: str, mart: str, schema: T.StructType) -> DataFrame:
    """A published mart as it stands."""
    return published_rows(current_manifest(spark, folder), folder, mart, schema)


def row_changes(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """``rows_added`` and ``rows_removed`` per competition and season, rows compared as multisets."""
    both = published.withColumn("_side", F.lit(-1)).unionByName(fresh.withColumn("_side", F.lit(1)))
    surplus = both.groupBy(*fresh.columns).agg(F.sum("_side").alias("_surplus")).where("_surplus != 0")
    return surplus.groupBy(*SEASON).agg(
        F.sum(F.greatest(F.col("_surplus"), F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-F.col("_surplus"), F.lit(0))).alias("rows_removed"))


def _action(published: Column, fresh: Column, same: Column) -> Column:
    return F.when(published.isNull(), "added").when(fresh.isNull(), "removed").when(same, "unchanged").otherwise("replaced")


def _columns(mart: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in mart.schema)


def _compared(mart: str, fresh: DataFrame, before: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(seasons of a mart with their ``action`` and counts, fresh rows of the seasons to write)."""
    was = before.where(F.col("mart") == mart)
    other = was.where(F.col("columns") != _columns(fresh)).select("columns").first()
    if other:
        raise SchemaDrift(f"{mart}: published as {other['columns']}, built as {_columns(fresh)}")
    old = was.select(*(F.col(c).alias(f"_{c}") for c in SEASON), "files", F.col("rows").alias("rows_published"),
                     F.col("fingerprint").alias("published"))
    new = season_fingerprints(fresh).withColumnRenamed("rows", "rows_fresh")
    on = reduce(lambda a, b: a & b, [new[c].eqNullSafe(old[f"_{c}"]) for c in SEASON])
    seasons = new.join(old, on, "full").select(
        *(F.coalesce(c, f"_{c}").alias(c) for c in SEASON), "files", "rows_published", "rows_fresh", "fingerprint",
        _action(F.col("published"), F.col("fingerprint"), F.col("published") == F.col("fingerprint")).alias("action"))
    # Fixed before anything is written: computed again, it would see this run's files.
    seasons = written(seasons, f"{mart}-seasons")
    changed = seasons.where("action != 'unchanged'")
    differs = changed.select(*(F.col(c).alias(f"_{c}") for c in SEASON))

    def of_changed(rows: DataFrame) -> DataFrame:
        same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(differs[f"_{c}"]) for c in SEASON])
        return rows.join(differs, same, "left_semi")

    to_write = of_changed(fresh)
    published = published_rows(changed.where("files is not null").withColumn("mart", F.lit(mart)), folder, mart, fresh.schema)
    counts = row_changes(published, to_write).toDF(*(f"_{c}" for c in SEASON), "rows_added", "rows_removed")
    on = reduce(lambda a, b: a & b, [seasons[c].eqNullSafe(counts[f"_{c}"]) for c in SEASON])
    return seasons.join(counts, on, "left").drop(*(f"_{c}" for c in SEASON)), to_write


def bring_up_to_date(marts: dict[str, DataFrame], folder: str) -> DataFrame:
    """Publish ``marts`` to ``folder``, writing only seasons that differ from what is published there.

    Returns one row per mart, competition and season found before or now: the ``action``
    taken, the numbers of rows, and how many rows were added and removed. Stops with
    SchemaDrift, before anything is written, when a mart's columns or types changed.
    """
    spark = next(iter(marts.values())).sparkSession
    before = written(current_manifest(spark, folder), "manifest-before")
    number = (before.agg(F.max("number")).first()[0] or 0) + 1
    build = f"b{number}-{os.urandom(4).hex()}"
    # Each mart is built once, then fingerprinted, compared and written from these files.
    marts = {name: written(mart, f"fresh-{name}") for name, mart in marts.items()}
    compared = {name: _compared(name, mart, before, folder) for name, mart in marts.items()}
    report, manifest = [], [spark.createDataFrame([(number,)], "number bigint")]  # marks an empty publication, too
    for name, (seasons, to_write) in compared.items():
        seasons = written(seasons.select(F.lit(name).alias("mart"), "*"), f"{name}-changes")
        if not seasons.where("action in ('added', 'replaced')").isEmpty():
            (to_write.withColumn("build", F.lit(build)).repartitionByRange(*SEASON).sortWithinPartitions(*SEASON)
             .write.mode("append").partitionBy("build", *SEASON).parquet(f"{folder}/data/{name}"))
        kept = F.when(F.col("action") == "unchanged", F.col("files")).otherwise(F.lit(build))
        manifest.append(seasons.where("action != 'removed'").select(
            F.lit(number).cast("bigint").alias("number"), "mart", *SEASON, kept.alias("files"), F.col("rows_fresh").alias("rows"),
            "fingerprint", F.lit(_columns(marts[name])).alias("columns")))
        report.append(seasons.select("mart", *SEASON, "action", *(
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_published", "rows_fresh", "rows_added", "rows_removed"))))
    reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), manifest).coalesce(1).write.parquet(f"{folder}/manifest/build={build}")
    return reduce(DataFrame.unionByName, report)
