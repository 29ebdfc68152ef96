"""Jobs over the raw folder of an older collector: landing history, match history and fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import ingest
from pitchline.session import new_folder, ship_package, written
from pitchline.sources import raw_files
from pitchline.sources.tables import Tables


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every file of the layout, unpacked once."""
    files = Tables(spark, root).raw_files
    ship_package(spark)
    return written(raw_files.payloads(files), "raw-payloads")


def restore_raw_folder(spark: SparkSession, root: str) -> DataFrame:
    """Landing history and last positions rebuilt from the raw files; one row per file that fits the layout.

    Beside the result, the new folder holds ``landing`` (a row per capture with its
    payload), ``state`` (each partition's current capture), ``unreadable`` and ``outside``.
    """
    found = _payloads(spark, root)
    restored = written(raw_files.restored(found), "raw-restored")
    folder = new_folder(spark, "restored")
    raw_files.landing_rows(found).write.partitionBy("source").parquet(f"{folder}/landing")
    captures = restored.where("readable").withColumn("etag", F.lit(None).cast("string"))
    ingest.advance_state(captures).write.parquet(f"{folder}/state")
    restored.where("not readable").select("path").write.parquet(f"{folder}/unreadable")
    raw_files.outside_layout(Tables(spark, root).raw_files).write.parquet(f"{folder}/outside")
    return restored


def backfill_season_files(spark: SparkSession, root: str, source: str = "primary") -> DataFrame:
    """The match history of the current season files, whatever columns each has.

    Lines that do not parse are written to ``quarantine`` in a new folder, columns that
    are not taken to ``ignored``.
    """
    found = _payloads(spark, root)
    current = raw_files.restored(found).where("current").select("path")
    files = found.where((F.col("source") == source) & F.col("partition_key").rlike(raw_files.SEASON_FILE)).join(current, "path", "left_semi")
    lines = raw_files.csv_lines(files)
    rows = written(raw_files.season_rows(lines), "season-rows")
    folder = new_folder(spark, "backfill")
    rows.where("bad").select("path", "line_no", "line").write.parquet(f"{folder}/quarantine")
    ignored = lines.select("path", F.explode("header").alias("column")).where(~F.col("column").isin(*raw_files.SEASON_COLUMNS))
    ignored.distinct().write.parquet(f"{folder}/ignored")
    return rows.where("not bad").drop("line_no", "line", "bad")


def feed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field the raw feeds ever delivered; payloads that cannot be parsed are listed in a new folder."""
    fields = written(raw_files.file_fields(_payloads(spark, root)), "file-fields")
    fields.where("field is null").select("path").write.parquet(new_folder(spark, "unparsed"))
    return raw_files.feed_fields(fields)
