"""Byte-level BPE encoding and decoding of whole texts.

Texts longer than ``chunk_chars`` are cut into overlapping chunks that are
split into words by separate tasks. Where the words of two neighbouring
chunks first begin at the same character of their overlap, both readings
agree from there on, and the text is cut at that place. The pieces are then
encoded by separate tasks. If two chunks never agree, the rest of the text
from the last good cut is one piece, so the ids are always those of the
whole text.

Ids are kept as little-endian unsigned 32-bit integers in a binary column.
A null or empty text has no ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder for a rank file, loaded once per Python process."""
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(path).items()}


def encode(text: Column, ranks: str) -> Column:
    """Ids of a text column, each text encoded in one go."""

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoding(ranks)
        for texts in batches:
            yield pd.Series([np.array(encoder.encode_ordinary(t or ""), dtype="<u4").tobytes() for t in texts], dtype=object)

    return run(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that a column of ids stands for."""

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = _token_bytes(ranks).__getitem__
        for column in batches:
            yield pd.Series([b"".join(map(token, np.frombuffer(i or b"", dtype="<u4").tolist())) for i in column], dtype=object)

    return run(ids)


def word_starts(text: str, first: int, last: int) -> list[int]:
    """Where words begin, within a range and not behind white space.

    A cut behind white space could change how the white space is split.
    """
    starts = (match.start() for match in regex.finditer(SPLIT_PATTERN, text))
    return [s for s in starts if first <= s < last and s and not text[s - 1].isspace()]


def _chunks(size: int, overlap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_no, text in zip(batch["row_no"], batch["text"], strict=True):
                for part, start in enumerate(range(0, len(text), size)):
                    yield pd.DataFrame({"row_no": [row_no], "part": [part], "chunk": [text[start:start + size + overlap]]})

    return run


def _encode_long(rows: DataFrame, ranks: str, size: int, overlap: int) -> DataFrame:
    """``row_no`` and ``ids`` of long texts, chunk by chunk."""
    chunks = rows.select("row_no", "text").mapInPandas(_chunks(size, overlap), "row_no bigint, part int, chunk string")
    chunks = chunks.repartition("row_no", "part")

    @F.pandas_udf("heads array<int>, tails array<int>")
    def edges(texts: pd.Series) -> pd.DataFrame:
        found = [word_starts(t, 0, len(t)) for t in texts]
        return pd.DataFrame({
            "heads": [[s for s in starts if s < overlap] for starts in found],
            "tails": [[s - size for s in starts if s >= size] for starts in found],
        })

    order = Window.partitionBy("row_no").orderBy("part")
    cut = F.when(F.col("part") == 0, 0).otherwise(F.array_min(F.array_intersect("edges.heads", F.lag("edges.tails").over(order))))
    cuts = chunks.withColumn("edges", edges("chunk")).withColumn("cut", cut)
    # After the first place without agreement nothing is cut any more.
    good = F.min(F.col("cut").isNotNull()).over(order)
    cuts = cuts.withColumn("piece", F.when(good, F.col("part")))
    cuts = cuts.withColumn("piece", F.last("piece", ignorenulls=True).over(order))
    following = F.lead("cut").over(order)
    cuts = cuts.withColumn("next_cut", F.when(F.lead("piece").over(order) == F.lead("part").over(order), following))
    pieces = cuts.groupBy("row_no", "piece").agg(F.array_sort(F.collect_list(F.struct("part", "chunk", "cut", "next_cut"))).alias("parts"))

    def joined(parts: Column) -> Column:
        """Text from the piece's cut to the next piece's."""
        def own(part: Column) -> Column:
            last = part["part"] == F.element_at(parts, -1)["part"]
            until = F.when(last, F.coalesce(size + part["next_cut"], F.length(part["chunk"]))).otherwise(F.lit(size))
            return F.substring(part["chunk"], F.lit(1), until)
        whole = F.array_join(F.transform(parts, own), "")
        return F.substring(whole, F.get(parts, F.lit(0))["cut"] + 1, F.length(whole))

    pieces = pieces.select("row_no", "piece", joined(F.col("parts")).alias("text")).repartition("row_no", "piece")
    encoded = pieces.select("row_no", F.struct("piece", encode(F.col("text"), ranks).alias("ids")).alias("part"))
    ordered = encoded.groupBy("row_no").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return ordered.select("row_no", F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"))


def encode_documents(docs: DataFrame, ranks: str, text_col: str = "text", into: str = "token_ids",
                     chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with the ids of each text in the binary column ``into`` (replaced if it exists).

    ``ranks`` is the path of the vocabulary's rank file on every executor.
    """
    rest = [F.col(c) for c in docs.columns if c != into]
    rows = docs.select(F.struct(*rest).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = rows.where(~is_long).select("row", encode(F.col("text"), ranks).alias("ids"))
    # A number of its own for each row keeps rows with the same id apart.
    long = rows.where(is_long).withColumn("row_no", F.monotonically_increasing_id())
    encoded = long.select("row_no", "row").join(_encode_long(long, ranks, chunk_chars, overlap_chars), "row_no")
    return short.unionByName(encoded.select("row", "ids")).select("row.*", F.col("ids").alias(into))
