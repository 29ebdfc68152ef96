"""Readers for the raw results files as the feeds deliver them.

* The historical results file: one CSV (often gzip) with a fixed header.
  It is read with its declared schema in fail-fast mode, so a malformed
  row stops the read instead of turning into NULLs. Gzip is not
  splittable, so the rows are spread over the cluster after the read.
* The per-season results files: one CSV per competition and season whose
  columns grow by era. Files are grouped by their header line, each group
  is read with the columns that header names (a header that disagrees with
  the declared names is an error, never a silent positional match), and
  the groups are unioned by name with absent columns as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pitchline import schemas


def read_results_history_csv(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """The historical results file with its declared schema (header required)."""
    df = (spark.read.schema(schemas.RESULTS_HISTORY).option("header", True)
          .option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd").csv(path))
    return df.repartition(partitions) if partitions else df


SEASON_FILE_TYPES = {f.name: f.dataType for f in schemas.SEASON_RESULTS.fields}


def season_file_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, header) of every per-season file under ``path``: its first line."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file"),
        F.regexp_replace(F.substring_index("value", "\n", 1), "\r$", "").alias("header"))


def read_season_files_csv(spark: SparkSession, path: str) -> DataFrame:
    """Union the per-season CSV files under ``path`` into the season_results layout.

    File names are ``<competition>[-<pool>]_<season code>.csv``:
    ``competition`` is the name up to the first '-' or '_', and
    ``source_file`` the file name; columns a file's era lacks are NULL.
    Headers are read to the driver once per distinct header (a handful of
    eras), together with the files that carry it.
    """
    groups = season_file_headers(spark, path).groupBy("header").agg(
        F.collect_list("file").alias("files")).collect()
    parts = []
    for g in groups:
        names = [n.strip() for n in g["header"].split(",")]
        unknown = [n for n in names if n not in SEASON_FILE_TYPES]
        if unknown:
            raise ValueError(f"read_season_files_csv: unknown columns {unknown} in {g['files'][:3]}")
        schema = StructType([StructField(n, SEASON_FILE_TYPES[n], True) for n in names])
        df = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
              .option("mode", "FAILFAST").csv(g["files"]))
        parts.append(df.withColumn("source_file", F.regexp_extract(F.col("_metadata.file_name"), r"([^/]*)$", 1)))
    if not parts:
        return spark.createDataFrame([], schemas.SEASON_RESULTS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    out = out.withColumn("competition", F.regexp_extract("source_file", r"^([^_-]+)", 1))
    for f in schemas.SEASON_RESULTS.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*[f.name for f in schemas.SEASON_RESULTS.fields])
