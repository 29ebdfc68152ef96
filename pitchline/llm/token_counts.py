"""Token counts of a sentence-piece vocabulary by a transducer that is compiled as it runs.

Pieces of the vocabulary never reach across the start of a run of spaces,
so a text's count is the sum over its stretches "spaces, then other
characters". A deterministic transducer reads a stretch in one transition and
emits its count; a transition is compiled, by the vocabulary's own library,
when a stretch is first seen.

A chunk of a text is summarised by what it does to any text before it: the
characters up to its first stretch, the count of the whole stretches inside,
and the unfinished stretch at its end. Such summaries can be joined pairwise
in any grouping, so long texts are counted chunk by chunk in separate tasks
and joined afterwards.

A null or empty text has no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 100_000
KEPT_TRANSITIONS = 1 << 19  # compiled transitions kept per Python process
STRETCH = re.compile(r" +[^ ]*")
RUN = re.compile(r" *")


class Transducer:
    """Emits the number of tokens for each stretch that it reads."""

    def __init__(self, model_file: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if any(" " in self.pieces.id_to_piece(i).lstrip("▁").replace("▁", " ") for i in range(len(self.pieces))):
            raise ValueError("a piece of this vocabulary reaches across a space")
        self.emits: dict[str, int] = {}

    def read(self, stretches: list[str]) -> int:
        """Tokens of stretches that each begin with a space."""
        new = [s for s in set(stretches) if s not in self.emits]
        if new:
            if len(self.emits) + len(new) > KEPT_TRANSITIONS:
                self.emits.clear()
                new = list(set(stretches))
            # The library puts a space before each text, so one is left out; a lone space is one token.
            counts = map(len, self.pieces.encode([s[1:] for s in new], num_threads=1))
            self.emits.update(zip(new, (n or 1 for n in counts), strict=True))
        return sum(map(self.emits.__getitem__, stretches))

    def summary(self, chunk: str) -> tuple[str, int, str | None]:
        """(characters before the first stretch, tokens inside, unfinished last stretch or None)."""
        chunk = chunk.replace("▁", " ")
        stretches = STRETCH.findall(chunk)
        if not stretches:
            return chunk, 0, None
        return chunk[:chunk.index(" ")], self.read(stretches[:-1]), stretches[-1]

    def join(self, left: tuple, right: tuple) -> tuple:
        """Summary of two neighbouring chunks; the cut between them is not inside a run of spaces."""
        head, count, tail = left
        next_head, next_count, next_tail = right
        if tail is None:
            return head + next_head, next_count, next_tail
        if next_tail is None:
            return head, count + next_count, tail + next_head
        return head, count + self.read([tail + next_head]) + next_count, next_tail

    def total(self, summaries: list[tuple]) -> int:
        """Tokens of a text from its chunks' summaries, joined in pairs."""
        while len(summaries) > 1:
            pairs = [self.join(*summaries[i:i + 2]) for i in range(0, len(summaries) - 1, 2)]
            summaries = pairs + summaries[2 * len(pairs):]
        _, count, tail = summaries[0]
        return count + self.read([tail])

    def count(self, text: str) -> int:
        return self.total([self.summary(" " + text)]) if text else 0


@lru_cache(maxsize=2)
def transducer(model_file: str) -> Transducer:
    return Transducer(model_file)


def cut_text(text: str, size: int) -> Iterator[str]:
    """Chunks of about ``size`` characters, never cut inside a run of spaces.

    The first gets the space that the vocabulary puts before a text.
    """
    start, space = 0, " "
    while start < len(text):
        end = start + size
        if text[end - 1:end + 1] == "  ":
            end = RUN.match(text, end).end()
        yield space + text[start:end]
        start, space = end, ""


def _count_long(rows: DataFrame, model_file: str, size: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_no, text in zip(batch["row_no"], batch["text"], strict=True):
                for part, chunk in enumerate(cut_text(text.replace("▁", " "), size)):
                    yield pd.DataFrame({"row_no": [row_no], "part": [part], "chunk": [chunk]})

    @F.pandas_udf("head string, inside bigint, tail string")
    def summarise(chunks: pd.Series) -> pd.DataFrame:
        reader = transducer(model_file)
        return pd.DataFrame([reader.summary(c) for c in chunks], columns=["head", "inside", "tail"])

    @F.pandas_udf("bigint")
    def join(texts: pd.Series) -> pd.Series:
        reader = transducer(model_file)
        return pd.Series([reader.total([(p["summary"]["head"], p["summary"]["inside"], p["summary"]["tail"]) for p in parts])
                          for parts in texts], dtype="int64")

    chunks = rows.select("row_no", "text").mapInPandas(cut, "row_no bigint, part int, chunk string").repartition("row_no", "part")
    parts = chunks.select("row_no", F.struct("part", summarise("chunk").alias("summary")).alias("part"))
    return parts.groupBy("row_no").agg(F.array_sort(F.collect_list("part")).alias("parts")).select("row_no", join("parts").alias("tokens"))


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", into: str = "n_tokens",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the number of tokens of each text in ``into`` (replaced if it exists).

    ``model_file`` is the path of the vocabulary on every executor.
    """
    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = transducer(model_file)
        for texts in batches:
            yield pd.Series([reader.count(t) for t in texts], dtype="int64")

    rest = [F.col(c) for c in docs.columns if c != into]
    rows = docs.select(F.struct(*rest).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = rows.where(~is_long).select("row", count("text").alias("tokens"))
    # A number of its own for each row keeps rows with the same id apart.
    long = rows.where(is_long).withColumn("row_no", F.monotonically_increasing_id())
    counted = long.select("row_no", "row").join(_count_long(long, model_file, chunk_chars), "row_no")
    return short.unionByName(counted.select("row", "tokens")).select("row.*", F.col("tokens").alias(into))
