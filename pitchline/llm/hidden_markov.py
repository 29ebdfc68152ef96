"""A hidden Markov language model: trained by Baum-Welch, scored by the forward recursion.

Texts are sequences of words with an end after the last. The model passes from
one latent state to the next with every word, and each state has its own
distribution of words. So that this distribution stays small however many words
a corpus has, a state chooses one of at most ``COMMON + ENDINGS + 1`` classes:
every common word is its own class, as is the end, and all others
are classed by their last bytes. Within its class a word has a
probability from its count in the corpus. These counts are kept for every word,
in a table that is joined and never leaves the executors.

Training reads all sequences in every round. Tasks add up the expected
transitions and choices of their texts, and the sums of all tasks become the next
model. For this, texts are cut into stretches of ``STRETCH`` words, which bounds
memory; the states at their starts are learned apart from those at a text's
start. Scores come from the whole text in one pass.

Definitions: words are runs of bytes other than ASCII white space, with A to Z in
lower case. A null or empty text has the end only. A word that training
has not seen counts as one more word of its class that was seen zero times.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored

ENDINGS = 1 << 12
ENDING_BYTES = 3
# A word is common from a share of 1 in COMMON of all tokens, so there are at most as many: what codes of two bytes leave.
COMMON = (1 << 16) - ENDINGS - 1
END = 0
STRETCH = 256
STRETCHES_AT_ONCE = 2048
# Counts of words from a share of 1 in KNOWN of all tokens are sent to all tasks, those of other words are joined.
KNOWN = 1 << 18
HELD_WORDS = 1 << 18
# Until training says otherwise, states last: topics and languages then settle in few rounds.
STAYS = 0.9
EXACT = "decimal(38,12)"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def ending(word: bytes) -> int:
    """Class of a word that is not common."""
    return 1 + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


class SideBySide:
    """Sequences of codes, the longest first, stored place by place: ``steps`` are the slices of the places."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        widths = np.searchsorted(np.sort(-lengths), -np.arange(lengths.max()), side="left")
        ends = np.cumsum(widths)
        self.steps = [slice(end - width, end) for end, width in zip(ends.tolist(), widths.tolist(), strict=True)]
        self.codes = np.empty(ends[-1], dtype=np.intp)
        for rank, sequence in enumerate(self.order):
            self.codes[(ends - widths)[:lengths[sequence]] + rank] = sequences[sequence]


@dataclass
class Model:
    """Probabilities: of the ``first`` state of a text, of the ``resumed`` state of a later stretch, of ``moves`` from
    state to state, and of each state's ``choices`` of a class."""

    first: np.ndarray
    resumed: np.ndarray
    moves: np.ndarray
    choices: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray, states: int, seed: int = 1) -> Model:
        """Every state chooses classes by their share in the corpus, changed at random to tell the states apart."""
        drawn = shares * np.exp(np.random.default_rng(seed).normal(size=(states, len(shares))))
        even = np.full(states, 1 / states)
        moves = STAYS * np.eye(states) + (1 - STAYS) / states
        return cls(even, even, moves, drawn / drawn.sum(axis=1, keepdims=True))

    def log_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Logarithm (base 10) of each whole sequence's probability, by the forward recursion scaled at every step."""
        side = SideBySide(sequences)
        found = np.zeros(len(sequences))
        state = np.repeat(self.first[:, None], len(sequences), axis=1)
        for place, step in enumerate(side.steps):
            width = step.stop - step.start
            if place:
                state = self.moves.T @ state[:, :width]
            state = state * self.choices[:, side.codes[step]]
            scale = state.sum(axis=0)
            state /= scale
            found[:width] += np.log10(scale)
        result = np.empty_like(found)
        result[side.order] = found
        return result

    def expected(self, sequences: list[np.ndarray], opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, resumed states, moves and choices; ``opens`` marks sequences that start a text."""
        side = SideBySide(sequences)
        opens = opens[side.order]
        # Single precision is enough, as every step is scaled.
        emitted = np.take(self.choices.astype(np.float32), side.codes, axis=1)
        to, back_to = self.moves.T.astype(np.float32), self.moves.astype(np.float32)
        share = np.empty_like(emitted)  # forward, then the share of each state at each place
        scales = []
        state = np.where(opens, self.first[:, None], self.resumed[:, None]).astype(np.float32)
        for place, step in enumerate(side.steps):
            if place:
                state = to @ state[:, :step.stop - step.start]
            state = state * emitted[:, step]
            scales.append(state.sum(axis=0))
            state /= scales[-1]
            share[:, step] = state
        moves = np.zeros_like(self.moves)
        back = np.ones((len(self.first), 0), dtype=np.float32)
        for place in range(len(side.steps) - 1, -1, -1):
            step = side.steps[place]
            width = step.stop - step.start
            if back.shape[1] < width:
                back = np.concatenate([back, np.ones((len(back), width - back.shape[1]), dtype=np.float32)], axis=1)
            if place:
                before = side.steps[place - 1].start
                ahead = emitted[:, step] * back
                ahead /= scales[place]
                moves += share[:, before:before + width] @ ahead.T
            share[:, step] *= back
            if place:
                back = back_to @ ahead
        starts = share[:, side.steps[0]]
        choices = np.stack([np.bincount(side.codes, weights=row, minlength=self.choices.shape[1]) for row in share])
        return starts[:, opens].sum(axis=1, dtype=np.float64), starts[:, ~opens].sum(axis=1, dtype=np.float64), moves * self.moves, choices


def _counted(words: DataFrame) -> DataFrame:
    """``word``, its ``ending`` class and the number ``n`` of occurrences."""

    def frame(counts: Counter[bytes]) -> pd.DataFrame:
        found = list(counts)
        return pd.DataFrame({"word": pd.Series(found, dtype=object), "ending": np.array([ending(w) for w in found], dtype=np.int32),
                             "n": np.array(list(counts.values()), dtype=np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text))
                if len(counts) > HELD_WORDS:
                    yield frame(counts)
                    counts.clear()
        yield frame(counts)

    return words.mapInPandas(run, "word binary, ending int, n bigint").groupBy("word", "ending").agg(F.sum("n").alias("n"))


class Numbers(dict):
    """Number of every frequent word; other words get one for their ending, after the last."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + ending(word)


@dataclass
class Classes:
    """Numbers of words; the class and log10 of the count plus one by number; and what is known of every class: its
    ``tokens`` and, where words share it, how many ``words`` do."""

    numbers: Numbers
    classes: np.ndarray
    log_counts: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    def encode(self, text: str | None) -> tuple[bytes, list[bytes], list[int], int, float]:
        """Class codes of a text; its words that are not frequent, and how often each occurs; the number of tokens that
        are frequent words, and the sum of their logarithms."""
        words = words_of(text)
        found = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        counts = Counter(words)
        others = [word for word in counts if word not in self.numbers]
        times = [counts[word] for word in others]
        codes = np.append(self.classes[found], np.uint16(END)).astype("<u2")
        return codes.tobytes(), others, times, len(words) - sum(times), float(self.log_counts[found].sum())

    @property
    def log_sizes(self) -> np.ndarray:
        """log10 of what a word's count plus one is divided by within its class."""
        return np.log10(self.tokens + self.words + 1)


def _classes(counts: DataFrame, tokens: int, texts: int) -> Classes:
    """Classes of a corpus with ``tokens`` tokens, ends included, in ``texts`` texts."""
    frequent = counts.where(F.col("n") * KNOWN >= tokens).orderBy("word").collect()
    common = [row for row in frequent if row["n"] * COMMON >= tokens]
    sizes = np.zeros((2, 1 + ENDINGS + len(common)))
    sizes[0, END] = texts
    sizes[0, 1 + ENDINGS:] = [row["n"] for row in common]
    for row in counts.where(F.col("n") * COMMON < tokens).groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        sizes[:, row[0]] = row[1:]
    numbers = Numbers({bytes(row["word"]): number for number, row in enumerate(frequent)})
    own = {row["word"]: 1 + ENDINGS + number for number, row in enumerate(common)}
    classes = [own.get(row["word"], row["ending"]) for row in frequent] + list(range(ENDINGS + 1))
    log_counts = [math.log10(row["n"] + 1) for row in frequent] + [0.0] * (ENDINGS + 1)
    return Classes(numbers, np.array(classes, dtype=np.uint16), np.array(log_counts), *sizes)


def _encoded(texts: DataFrame, classes: Classes) -> DataFrame:
    known = texts.sparkSession.sparkContext.broadcast(classes)

    @F.pandas_udf("codes binary, others array<binary>, times array<int>, known bigint, log_counts double")
    def run(column: pd.Series) -> pd.DataFrame:
        rows = [known.value.encode(text) for text in column]
        return pd.DataFrame(rows, columns=["codes", "others", "times", "known", "log_counts"])

    return texts.select("row", "id", "learns", run("text").alias("e")).select("row", "id", "learns", "e.*")


def _read_codes(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(codes, dtype="<u2") for codes in column]


def _improved(codes: DataFrame, model: Model, shares: np.ndarray) -> Model:
    """One round of Baum-Welch over all texts."""
    states, size = model.choices.shape
    known = codes.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One line for each class, then one for each state's moves, then two for the starts.
        total = np.zeros((size + states + 2, states))
        for batch in batches:
            parts = [(text[at:at + STRETCH], at == 0) for text in _read_codes(batch["codes"]) for at in range(0, len(text), STRETCH)]
            for at in range(0, len(parts), STRETCHES_AT_ONCE):
                sequences, opens = zip(*parts[at:at + STRETCHES_AT_ONCE], strict=True)
                first, resumed, moves, choices = known.value.expected(list(sequences), np.array(opens))
                total += np.concatenate([choices.T, moves, [first, resumed]])
        used = np.flatnonzero(total.any(axis=1))
        if len(used):
            yield pd.DataFrame({"line": used, "counts": list(total[used])})

    lines = codes.select("codes").mapInPandas(run, "line int, counts array<double>")
    # Decimal sums do not depend on the order in which tasks end.
    sums = [F.sum(F.col("counts")[state].cast(EXACT)).cast("double").alias(f"s{state}") for state in range(states)]
    found = lines.groupBy("line").agg(*sums).toPandas()
    total = np.zeros((size + states + 2, states))
    total[found["line"]] = found.drop(columns="line").to_numpy()
    choices = total[:size] + shares[:, None]
    rest = total[size:] + 1 / states
    return Model(rest[-2] / rest[-2].sum(), rest[-1] / rest[-1].sum(), rest[:states] / rest[:states].sum(axis=1, keepdims=True),
                 (choices / choices.sum(axis=0)).T)


def _chained(codes: Column, model: Model, classes: Classes, spark) -> Column:
    """log10 of the probability of the classes, less the sizes that the words' counts are divided by."""
    known = spark.sparkContext.broadcast((model, classes.log_sizes))

    @F.pandas_udf("double")
    def run(column: pd.Series) -> pd.Series:
        chain, sizes = known.value
        sequences = _read_codes(column)
        return pd.Series(chain.log_likelihood(sequences) - [sizes[s].sum() for s in sequences] if sequences else [], dtype="float64")

    return run(codes)


def score_texts(docs: DataFrame, learns: Column, states: int = 8, rounds: int = 8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per row: id, ``learns``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from rows where ``learns`` holds. ``score`` is log10 of the text's
    probability. ``base_score`` is that of a model which only counts words: the sum over
    tokens of log10((c + 1) / (N + V + 1)), with the token's count c among the N tokens
    that were learned, V of them distinct. ``n_known`` is the number of tokens with c > 0.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.coalesce(learns, F.lit(False)).alias("learns"), F.col(text_col).alias("text"))
    counts = stored(_counted(texts.where("learns").select("text")), "model-words")
    ends = texts.where("learns").count()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)) + ends, F.count("*") + (1 if ends else 0)).first()
    classes = _classes(counts, tokens, ends)
    encoded = stored(_encoded(texts, classes), "model-codes")

    shares = (classes.tokens + 0.5) / (classes.tokens + 0.5).sum()
    model = Model.initial(shares, states)
    for _ in range(rounds):
        model = _improved(encoded.where("learns"), model, shares)

    # The words that are not frequent: none of them holds more than a small share of the rows.
    others = encoded.select("row", F.inline(F.arrays_zip(F.col("others").alias("word"), F.col("times").alias("times"))))
    looked_up = others.join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_counts"))
    scored = encoded.select("row", "id", "learns", F.expr("octet_length(codes) div 2").alias("n_tokens"), "known", "log_counts",
                            _chained(F.col("codes"), model, classes, docs.sparkSession).alias("chain"))
    joined = scored.join(looked_up.toDF("row", "other_known", "other_counts"), "row", "left").na.fill(0, ["other_known", "other_counts"])
    every_count = F.col("log_counts") + F.col("other_counts") + math.log10(ends + 1)
    return joined.select(
        F.col("id").alias(id_col), "learns", "n_tokens",
        (F.col("known") + F.col("other_known") + (1 if ends else 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (every_count - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        (F.col("chain") + every_count).alias("score"),
    )
