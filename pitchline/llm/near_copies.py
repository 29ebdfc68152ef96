"""Near-duplicates: MinHash signatures joined by Hamming distance, then confirmed.

Each text becomes a set of word shingles and the set a signature of ``CHUNKS``
times ``CHUNK_SYMBOLS`` symbols, each the lowest bits of one minimum hash. By
the pigeonhole principle two signatures that differ in fewer than
``2 * CHUNKS`` symbols have a chunk with at most one difference. Every chunk is
therefore indexed once for each symbol left out, and texts that share an
entry are candidates: all pairs under that distance are found, and most
beyond it (a pair at similarity 0.8 is missed about 3 times in a million).
A sketch then rules out most unlike pairs: it holds one bit for each of
``SKETCH_BITS`` parts of the hash range, set when the part has an odd number of
shingles, so two sketches differ in at most as many bits as the sets do in
shingles. What is left is confirmed on the full shingle sets.

Groups of copies are handled without listing their pairs. Texts with the
same set are one class. In each index entry, all classes are first compared
with the smallest and the largest only, which joins nearly every group of
copies. What may be left is a link between texts of different components that
share an entry. These texts are compared by their rarest shingles. Two sets that
are similar enough lack so few of each other's shingles that, with all shingles
in one order, their first ones have one in common. The order puts rare shingles
first, so texts that share a template and little else do not meet. In each
shingle's list, texts of the most frequent component are only compared with
those outside it. No link that could join two components is left out.

Definitions: a text without words has an empty set and no links. Rows with
the same id are one document with the links of all its texts. Rows with a null
id have no links and no component, and stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.llm.components import connected_components
from pitchline.llm.storage import gathered, stored
from pitchline.llm.words import mix, shingles

CHUNKS = 12
CHUNK_SYMBOLS = 6
SYMBOL_BITS = 10
SKETCH_BITS = 1024
# Documents that take part in a candidate pair are first picked by a hash of
# their id with this many values, so the table of picks can be broadcast.
PICKS = 1 << 20
# Shingles are counted in this many buckets to tell rare ones from common ones.
# Any order finds all links; a good one compares fewer texts.
COUNT_BITS = 18
SKETCH = [f"bits_{part}" for part in range(SKETCH_BITS // 64)]
_SIZE = CHUNKS * CHUNK_SYMBOLS
_FACTORS = mix(np.arange(1, _SIZE + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mix(np.arange(1001, _SIZE + 1001, dtype=np.uint64)).astype(np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Lowest bits of the minimum of each hash function over a set of 64-bit hashes."""
    least = np.full(_SIZE, np.iinfo(np.uint32).max, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 4096):
        drawn = _FACTORS[:, None] * short[None, start:start + 4096] + _OFFSETS[:, None]
        least = np.minimum(least, drawn.min(axis=1))
    return (mix(least.astype(np.uint64)) & np.uint64((1 << SYMBOL_BITS) - 1)).astype("<u2")


def index_entries(signatures: np.ndarray) -> np.ndarray:
    """Per signature, one number for each chunk and symbol left out."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.int64)
    entries = []
    for left_out in range(CHUNK_SYMBOLS):
        entry = np.arange(CHUNKS, dtype=np.int64)[None, :] * CHUNK_SYMBOLS + left_out
        for place in range(CHUNK_SYMBOLS):
            if place != left_out:
                entry = (entry << SYMBOL_BITS) | chunks[:, :, place]
        entries.append(entry)
    return np.concatenate(entries, axis=1)


def _table_of(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype="<u2").reshape(-1, _SIZE)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _entries(signatures: pd.Series) -> pd.Series:
    return pd.Series(list(index_entries(_table_of(signatures))), dtype=object)


def sketch(hashes: np.ndarray) -> list[int]:
    """Parity of the number of hashes in each part of the hash range, as 64-bit numbers."""
    counts = np.bincount((hashes & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist()


def _may_be_alike(left: str, right: str, percent: int) -> Column:
    """False only for pairs whose sets differ in too many shingles for the similarity."""
    differ = sum((F.bit_count(F.col(f"{left}.{part}").bitwiseXOR(F.col(f"{right}.{part}"))) for part in SKETCH), F.lit(0))
    total = F.col(f"{left}.size") + F.col(f"{right}.size")
    return differ * (100 + percent) <= total * (100 - percent)


def _signed(text: Column, width: int) -> Column:
    fields = ", ".join(f"{part} bigint" for part in SKETCH)

    @F.pandas_udf(f"n_shingles bigint, set_id binary, signature binary, {fields}")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, width)
            # Two sums of independent hashes tell sets apart.
            sums = [mix(found + np.uint64(salt)).sum(dtype=np.uint64) for salt in (1, 2)]
            rows.append((len(found), np.array(sums).tobytes(), signature(found).tobytes() if len(found) else None, *sketch(found)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature", *SKETCH])

    return run(text)


def _sets(text: Column, width: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, width).view(np.int64) for t in texts], dtype=object)

    return run(text)


def _picked(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """``texts`` joined with the distinct ids in ``needed``; few others are shuffled."""
    pick = F.pmod(F.xxhash64("id"), F.lit(PICKS)).alias("pick")
    picked = texts.withColumn("pick", pick).join(F.broadcast(needed.select(pick).distinct()), "pick", "left_semi")
    return picked.drop("pick").join(needed, "id")


def _close(pairs: DataFrame, marked: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that their sketches do not rule out."""
    both = pairs.join(marked.toDF("a", "left"), "a").join(marked.toDF("b", "right"), "b")
    return both.where(_may_be_alike("left", "right", percent)).select("a", "b")


def _confirmed(close: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the similarity."""
    close = stored(close, "near-candidates")
    needed = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(_picked(texts, needed).select("id", _sets(F.col("text"), width).alias("set")), "near-sets")
    both = close.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return stored(both.where(100 * shared >= percent * union).select("a", "b"), "near-links")


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _rarity(members: DataFrame, width: int) -> np.ndarray:
    """For each bucket of shingles, in how many of the texts its shingles occur."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _bucket(shingles(text, width)), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": used, "texts": counts[used]})

    counted = members.select("text").mapInPandas(run, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    found = gathered(counted)
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[found["bucket"]] = found["texts"]
    return counts


def _rarest(members: DataFrame, width: int, percent: int) -> DataFrame:
    """``id``, ``component``, ``size``, ``place`` and ``shingle``: each set's rarest shingles, the rarest at place 0.

    They are as many as a set can lack of a smaller one that is similar, and one more.
    """
    known = members.sparkSession.sparkContext.broadcast(_rarity(members, width))

    @F.pandas_udf("size bigint, shingles array<bigint>")
    def run(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            found = shingles(text, width)
            length = len(found) - -(-len(found) * percent // 100) + 1
            order = np.lexsort((found, known.value[_bucket(found)]))[:length]
            rows.append((len(found), found[order].view(np.int64)))
        return pd.DataFrame(rows, columns=["size", "shingles"])

    chosen = members.select("id", "component", run("text").alias("s"))
    return chosen.select("id", "component", "s.size", F.posexplode("s.shingles").alias("place", "shingle"))


def _apart(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ``members`` in different components that may be similar."""
    rarest = stored(_rarest(members, width, percent), "near-rarest")
    mixed = stored(_mixed(rarest, "shingle"), "near-shared")
    outside = mixed.where("component != main").select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "size", "place")))
    # Similar sets share at least this many shingles, none of them before the first one they share.
    needed = F.ceil((F.col("size") + F.col("other_size")) * percent / (100 + percent) - 1e-6)
    enough = (F.col("size") - F.col("place") >= needed) & (F.col("other_size") - F.col("other_place") >= needed)
    pairs = mixed.join(outside, "shingle").where((F.col("component") != F.col("other_component")) & enough)
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _mixed(placed: DataFrame, key: str) -> DataFrame:
    """Rows of the keys with several components, with ``main``, the most frequent one of the key."""
    sizes = placed.groupBy(key, "component").agg(F.count("*").alias("rows"))
    mixed = sizes.groupBy(key).agg(F.count("*").alias("components"), F.max_by("component", F.struct("rows", "component")).alias("main"))
    return placed.join(mixed.where("components > 1").drop("components"), key)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``kept``.

    Texts are linked when their sets of ``width``-word shingles share at least
    ``percent`` percent of their union; one document of each component is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.select("id", _signed(F.col("text"), width).alias("s")).select("id", "s.*"), "near-signatures")
    marks = F.struct(F.col("n_shingles").alias("size"), *SKETCH)
    linkable = signed.where("id is not null and signature is not null")

    # One document stands for all that have the same set.
    classes = linkable.groupBy("set_id").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    same = linkable.join(classes, "set_id").select(F.col("id").alias("a"), F.col("first").alias("b")).where("a != b")
    same = stored(same.distinct(), "same-sets")
    single = linkable.join(same.select(F.col("a").alias("id")), "id", "left_anti")

    entries = single.select("id", F.explode(_entries("signature")).alias("entry"))
    met = entries.groupBy("entry").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    met = stored(entries.join(met, "entry"), "near-entries")
    hubs = met.select(F.col("id").alias("a"), F.explode(F.array("first", "last")).alias("b")).where("a != b")
    hubs = hubs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    marked = single.select("id", marks.alias("marks"))
    links = _confirmed(_close(hubs, marked, percent), texts, width, percent)

    # What the comparison with two members per entry may have left apart.
    joined = connected_components(links)
    placed = met.join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "entry", "id", F.coalesce("component", "id").alias("component"))
    between = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = stored(placed.join(between, "entry", "left_semi").select("id", "component").distinct(), "near-mixed")
    apart = _apart(stored(_picked(texts, members), "near-apart"), width, percent)
    more = _confirmed(_close(apart, marked, percent), texts, width, percent)

    components = connected_components(same.union(links).union(more)).withColumnRenamed("node", "id")
    result = signed.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are near copies of another one that is kept."""
    dropped = stored(near_copies(docs, id_col, text_col, width, percent).where("not kept").select(id_col).distinct(), "near-dropped")
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
