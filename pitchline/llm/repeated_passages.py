"""Remove passages that already occurred earlier in a corpus.

A window is ``width`` consecutive words of one document. A word is removed when a
window that covers it also starts earlier: in a row that comes before, or
earlier in the same row. Rows are in the order of their ids. Windows are judged
on the corpus as given.

Windows are not all compared. Every window contains word sequences of half its
length, and the one with the smallest hash is its anchor. Equal windows have
equal anchors, so only windows whose anchor occurs more than once are looked
at. Which anchors do is kept in a bitmap of fixed size that every task gets;
an anchor that shares a bit by chance costs work but changes nothing.

Definitions: a null text has no words. A null id is smaller than any other.
Rows with the same id, or none, are in the order of a hash of their texts. Of
rows that repeat both id and text, all but one are later repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import gathered, stored
from pitchline.llm.words import window_hashes, word_hashes

BITMAP_BITS = 26
YIELD_ROWS = 1 << 19
NO_ID = -(1 << 63)
# Rows whose id is repeated are picked by a hash of the id with this many values.
PICKS = 1 << 20


def anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window: its anchor's hash and the place where the anchor starts."""
    grams = window_hashes(words, width // 2)
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    least, shift = grams[:count].copy(), np.zeros(count, dtype=np.int64)
    for place in range(1, len(grams) - count + 1):
        smaller = grams[place:place + count] < least
        least[smaller] = grams[place:place + count][smaller]
        shift[smaller] = place
    return least, shift + np.arange(count)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _repeated_anchors(texts: DataFrame, width: int) -> np.ndarray:
    """Bitmap of the anchors that start at more than one place of the corpus."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                least, places = anchors(word_hashes(text.encode("utf-8", "surrogatepass")), width)
                found.append(least[np.diff(places, prepend=-1) > 0])
            yield pd.DataFrame({"anchor": np.concatenate(found).view(np.int64)}) if found else pd.DataFrame({"anchor": []})

    counted = texts.select("text").mapInPandas(run, "anchor bigint").groupBy("anchor").agg(F.count("*").alias("places"))
    bucket = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    # One row for each 64 bits, so the driver receives at most 2 ** (BITMAP_BITS - 6) rows.
    words = gathered(counted.where("places > 1").select(bucket.alias("bucket")).groupBy(F.shiftright("bucket", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bucket % 64 as int))")).alias("bits")))
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return bitmap.view(np.uint8)


def _candidates(texts: DataFrame, width: int) -> DataFrame:
    """``window``, ``id``, ``part``, ``start`` and ``again`` of the windows that may occur more than once.

    ``again`` marks windows that started before in the same row.
    """
    repeated = texts.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, width))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = repeated.value
        for batch in batches:
            found, held = [], 0
            for doc_id, part, text in zip(batch["id"], batch["part"], batch["text"], strict=True):
                words = word_hashes(text.encode("utf-8", "surrogatepass"))
                bucket = _bucket(anchors(words, width)[0])
                starts = np.flatnonzero((bits[bucket >> 3] >> (bucket & 7).astype(np.uint8)) & 1)
                if not len(starts):
                    continue
                windows = window_hashes(words, width)[starts].view(np.int64)
                again = np.ones(len(starts), dtype=bool)
                again[np.unique(windows, return_index=True)[1]] = False
                found.append((windows, np.full(len(starts), doc_id), np.full(len(starts), part), starts, again))
                held += len(starts)
                if held > YIELD_ROWS:
                    yield _frame(found)
                    found, held = [], 0
            if found:
                yield _frame(found)

    return texts.mapInPandas(run, "window bigint, id bigint, part bigint, start int, again boolean")


def _frame(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("window", "id", "part", "start", "again"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _told_apart(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """``rows`` with ``part`` and ``copies``, and the columns that together are a key of their own for each row.

    Rows that repeat both id and text become one with their number in ``copies``.
    """
    pick = F.pmod(F.xxhash64("id"), F.lit(PICKS)).alias("pick")
    repeated = stored(rows.groupBy("id").count().where("count > 1").select(pick).distinct(), "passage-ids")
    alone = rows.withColumns({"part": F.lit(0).cast("bigint"), "copies": F.lit(1).cast("bigint")})
    if repeated.isEmpty():
        return alone, ["id"]
    several = rows.withColumn("pick", pick).join(F.broadcast(repeated), "pick", "left_semi")
    several = several.groupBy("given", "text", "id").agg(F.count("*").alias("copies"))
    several = stored(several.select("given", "text", "id", F.xxhash64("text").alias("part"), "copies"), "passage-rows")
    alone = alone.withColumn("pick", pick).join(F.broadcast(repeated), "pick", "left_anti").drop("pick")
    return alone.unionByName(several), ["id", "part"]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """Per row: id, ``n_words``, ``n_removed`` and ``text``, the words that stay joined by single spaces."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("given"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("id", F.coalesce("given", F.lit(NO_ID)))
    rows, key = _told_apart(rows)
    windows = _candidates(rows.select("id", "part", "text"), width).select("window", *key, "start", "again")
    place = F.struct(*key) if len(key) > 1 else F.col("id")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max("again").alias("within"))
    first = first.where("first < last or within").select("window", "first")
    later = windows.join(first, "window").where(F.col("again") | (place > F.col("first")))
    repeats = stored(later.groupBy(*key).agg(F.collect_set("start").alias("starts")), "passage-repeats")

    @F.pandas_udf("n_words bigint, n_removed bigint, text string")
    def cut(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for column, all_starts in rows:
            result = []
            for text, starts in zip(column, all_starts, strict=True):
                words = text.encode("utf-8", "surrogatepass").split()
                removed = 0
                count = len(words)
                if starts is not None:
                    edges = np.zeros(count + 1, dtype=np.int64)
                    inside = starts[starts + width <= count]
                    edges[inside] += 1
                    edges[inside + width] -= 1
                    stays = np.cumsum(edges[:-1]) == 0
                    removed = count - int(stays.sum())
                    words = compress(words, stays)
                result.append((count, removed, b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(result, columns=["n_words", "n_removed", "text"])

    joined = rows.join(repeats, key, "left")
    if len(key) == 1:
        return joined.select(F.col("given").alias(id_col), cut("text", "starts").alias("cut")).select(id_col, "cut.*")
    result = joined.select("given", "copies", cut("text", "starts").alias("cut")).select("given", "copies", "cut.*")
    result = result.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    # Every word of a copy is in a window that occurred before, if it has a window at all.
    gone = (F.col("copy") > 1) & (F.col("n_words") >= width)
    return result.select(F.col("given").alias(id_col), "n_words", F.when(gone, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
                         F.when(gone, F.lit("")).otherwise(F.col("text")).alias("text"))
