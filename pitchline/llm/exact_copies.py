"""Exact duplicates by progressive refinement.

Texts are compared first by length, then by length and a hash of their
first characters, and only texts that still have company are hashed in
full. What has company is remembered as a table of hash buckets of fixed
size, small enough to broadcast, so the refinement moves no text between
executors. A bucket shared by chance only costs a needless hash.

Definitions: a null text equals an empty one. Of equal texts the row with
the largest id stays; a null id is smaller than any other. Rows that repeat
both id and text are one document, so they all stay or all go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
PREFIX_CHARS = 256


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS))


def _shared(keys: DataFrame, key: str) -> DataFrame:
    """Buckets that hold more than one row: at most BUCKETS rows."""
    return F.broadcast(keys.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key))


def _refined(docs: DataFrame, text: str, keep: list[Column]) -> DataFrame:
    """``keep`` and ``digest``, the SHA-256 of each text that may have a copy, else null."""
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(value.alias("text"), *keep).withColumn("by_length", _bucket(F.octet_length("text")))
    by_start = _bucket(F.octet_length("text"), F.left(F.col("text"), F.lit(PREFIX_CHARS)))
    lengths = _shared(rows, "by_length")
    starts = _shared(rows.join(lengths, "by_length", "left_semi").select(by_start.alias("by_start")), "by_start")
    survivors = (
        rows.join(lengths.withColumn("same_length", F.lit(True)), "by_length", "left")
        .withColumn("by_start", F.when(F.col("same_length"), by_start))
        .join(starts.withColumn("same_start", F.lit(True)), "by_start", "left")
    )
    return survivors.withColumn("digest", F.when(F.col("same_start"), F.sha2("text", 256)))


def _groups(refined: DataFrame) -> DataFrame:
    return (
        refined.where("digest is not null").groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    ``carry`` names further columns computed from the input row.
    """
    carry = carry or {}
    keep = [F.col(id_col).alias("id"), F.struct(F.lit(0), *[c.alias(n) for n, c in carry.items()]).alias("more")]
    refined = _refined(docs, text_col, keep)
    # Rows without company get a key of their own, which spreads them evenly.
    alone = F.concat(F.lit("row "), F.coalesce(F.col("id").cast("string"), F.lit("")))
    rows = refined.select("id", "more", F.coalesce("digest", alone).alias("digest"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return rows.join(_groups(refined), "digest", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        *[F.col("more")[n].alias(n) for n in carry],
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that stay, with all their columns.

    Only texts that may have a copy are shuffled; the rest pass through.
    """
    refined = _refined(docs, text_col, [F.col(id_col).alias("id"), F.struct("*").alias("row")])
    alone = refined.where("digest is null").select("row.*")
    grouped = refined.where("digest is not null").select("digest", "id", "row").join(_groups(refined), "digest", "left")
    first = F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))
    return alone.unionByName(grouped.where(first).select("row.*"))
