"""Group spelling variants: words that differ by one letter, found by permuterm rotations.

Every word gets an end mark and is rotated so that each place in turn comes last.
Take a word with the letter at some place changed: rotated so that this letter is
last, both words start alike, up to the letter. The same start is a full rotation
of the word without that letter. So words at one insertion, deletion or
replacement meet in the group of a common start, and nowhere else do two words
meet. In a group all words but one differ in a single letter, so it has no
more members than the alphabet has letters and one. Words of a group are never listed
in pairs: each gets the number of its neighbours and the most frequent of them.

A neighbour at least ``ratio`` times as frequent is taken for the form that a word
was meant to have. Forms of forms lead to its root; every step is
to a much more frequent word, so they end.

Definitions: words are maximal runs of letters (A to Z and U+00C0 to U+00FF), A to
Z in lower case. Null and empty texts have none. Equally frequent neighbours are
taken in code-point order.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MARK = "$"
HELD_WORDS = 1 << 18
# Longer starts are stood in for by their digest, so a word of n letters takes n short rows.
LONGEST_START = 64


def lower(text: str) -> str:
    """A to Z in lower case, other letters unchanged."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, text_col: str, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    counts.update(RUN.findall(lower(text)))
                if len(counts) > HELD_WORDS:
                    yield frame(counts)
                    counts.clear()
        yield frame(counts)

    def frame(counts: Counter[str]) -> pd.DataFrame:
        long = {word: n for word, n in counts.items() if len(word) >= least_letters}
        return pd.DataFrame({"word": pd.Series(list(long), dtype=object), "n": pd.Series(list(long.values()), dtype="int64")})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Two rows per word and place: its start with the letter at that place last, and its full rotation.

    Of equal letters in a row, leaving out any gives the same word; ``first`` marks one.
    """
    def start(left_out: int) -> Column:
        rotated = F.concat(F.substring("word", F.col("place") + 1 + left_out, F.char_length("word")), F.lit(MARK),
                           F.left("word", F.col("place")))
        return F.when(F.char_length(rotated) > LONGEST_START, F.sha2(rotated, 256)).otherwise(rotated)

    places = words.withColumn("place", F.explode(F.sequence(F.lit(0), F.char_length("word"))))
    letter, before = (F.substring("word", F.col("place") + at, F.lit(1)) for at in (1, 0))
    cut = places.where(F.col("place") < F.char_length("word")).select(
        start(1).alias("start"), "n", "id", F.lit(False).alias("whole"), ((F.col("place") == 0) | (letter != before)).alias("first"))
    return cut.union(places.select(start(0), "n", "id", F.lit(True), F.lit(True)))


def _neighbours(words: DataFrame) -> DataFrame:
    """``id``, the number ``n_near`` of neighbours, and the frequency and id of the ``best`` one."""
    # A larger order is an earlier word, so the greatest (n, order) is the neighbour to take.
    member = F.struct("n", (-F.col("id")).alias("order"), "id", "whole", "first")
    groups = _rotations(words).groupBy("start").agg(F.collect_list(member).alias("members")).where("size(members) > 1")
    met = groups.selectExpr("""inline(transform(members, x -> struct(x.id as id, filter(members,
        y -> y.id != x.id and (x.whole = y.whole or (x.first and y.first))) as near)))""").where("size(near) > 0")
    return met.select("id", F.size("near").alias("near"), F.array_max("near").alias("best")).groupBy("id").agg(
        F.sum("near").alias("n_near"), F.max(F.struct("best.n", "best.order")).alias("best"))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``id`` and ``root``, where following ``form`` from word to word ends, in at most ``steps`` steps."""
    roots = forms.select("id", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        # Each round doubles the steps taken.
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Per word: ``form``, the word it seems to be a variant of or null, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words have at least ``least_letters`` letters and occur at least ``least_count`` times.
    """
    # Ids follow the order of the words.
    ordered = count_words(docs, text_col, least_letters, least_count).orderBy("word")
    words = stored(ordered.withColumn("id", F.monotonically_increasing_id()), "spelling-words")
    near = stored(_neighbours(words), "spelling-neighbours")
    frequent = F.col("best.n") >= ratio * F.col("n")
    joined = words.join(near, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                                   F.when(frequent, -F.col("best.order")).alias("form"))
    joined = stored(joined, "spelling-forms")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(joined.where("form is not null"), int(math.log(most, ratio)) + 1)
    names = words.select("id", "word", "n")
    return (
        joined.join(roots, "id", "left")
        .join(names.toDF("form", "form_word", "form_n"), "form", "left")
        .join(names.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root", "left")
        .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
    )
