"""Toxicity scores from character n-grams.

A linear classifier over hashed character n-grams whose presence in a text
counts as the n-gram's naive Bayes log-count ratio (how much likelier it is
in toxic texts). The ratios, the choice of n-grams and the weights are
learned from a sample of labelled texts, at most ``fit_rows`` for each
label, which is the only bound; every text is scored in full.

Definitions: null texts score as empty ones. Labels that are null are not
used. With labels of one kind only, every score is that kind's share of the
labels, and 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import gathered, stored

ORDERS = (3, 4, 5)
HASH_BITS = 20
SLICE = 1 << 20  # characters hashed at once


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of ``text``, in arrays of bounded size."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), SLICE):
        part = padded[start:start + SLICE + max(ORDERS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        rolling = codes
        for order in range(2, max(ORDERS) + 1):
            if len(codes) < order:
                break
            rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[order - 1:] + np.uint64(order)
            if order in ORDERS:
                yield (rolling * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - HASH_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """``slots`` maps a bucket to its place in ``weights``; place 0 weighs nothing."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, text: str) -> np.ndarray:
        hits = [found[found > 0] for found in (self.slots[b] for b in ngram_buckets(text))]
        return np.unique(np.concatenate(hits)) if hits else np.zeros(0, dtype=self.slots.dtype)

    def score(self, text: str | None) -> float:
        margin = self.bias + float(self.weights[self.features(text or "")].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _bucket_counts(labelled: DataFrame) -> pd.DataFrame:
    """Texts of each label that hold a bucket; at most one row per bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << HASH_BITS), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *ngram_buckets(text)]).astype(np.int64))
                counts[toxic, seen] += 1
        held = np.flatnonzero(counts.sum(axis=0))
        yield pd.DataFrame({"bucket": held, "clean": counts[0, held], "toxic": counts[1, held]})

    parts = labelled.select("text", "toxic").mapInPandas(count, "bucket bigint, clean bigint, toxic bigint")
    sums = parts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    return gathered(sums.where("clean + toxic > 2"))


def _fit_weights(rows: np.ndarray, places: np.ndarray, values: np.ndarray, labels: np.ndarray,
                 penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps on a sparse table of present features."""
    scaled = values[places]
    size = np.bincount(rows, weights=scaled ** 2, minlength=len(labels)) + 1
    rate = 4 / size.max()
    weights = ahead = np.zeros(len(values))
    bias = bias_ahead = 0.0
    for step in range(steps):
        margin = np.bincount(rows, weights=scaled * ahead[places], minlength=len(labels)) + bias_ahead
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        slope = np.bincount(places, weights=scaled * error[rows], minlength=len(values)) + penalty * ahead
        new, new_bias = ahead - rate * slope, bias_ahead - rate * error.sum()
        pull = step / (step + 3)
        ahead, bias_ahead = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          fit_rows: int = 6000, features: int = 4096) -> ToxicityModel:
    """Learn a model from documents and their labels (1 toxic, 0 clean)."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    slots = np.zeros(1 << HASH_BITS, dtype=np.int16)
    prior = (totals.get(1, 0) + 1e-6) / (sum(totals.values()) + 2e-6)
    constant = ToxicityModel(slots, np.zeros(1), float(np.log(prior / (1 - prior))))
    if len(totals) < 2:
        return constant
    order = F.xxhash64("id")
    chosen = known.where("toxic = 1").orderBy(order, "id").limit(fit_rows).union(
        known.where("toxic = 0").orderBy(order, "id").limit(fit_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "toxicity-sample")

    counts = _bucket_counts(sample)
    if counts.empty:
        return constant
    # Log-count ratio of each n-gram and how far it is from chance.
    hits = counts[["clean", "toxic"]].to_numpy(dtype=float) + 1
    ratio = np.log(hits[:, 1] / hits[:, 1].sum()) - np.log(hits[:, 0] / hits[:, 0].sum())
    strength = np.abs(ratio) / np.sqrt((1 / hits).sum(axis=1))
    best = np.lexsort((counts["bucket"], -strength))[:features]
    slots[counts["bucket"].to_numpy()[best]] = np.arange(1, len(best) + 1)
    ratios = np.concatenate([[0.0], ratio[best]])
    finder = ToxicityModel(slots, ratios, 0.0)

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [finder.features(t).tobytes() for t in batch["text"]]})

    table = gathered(sample.mapInPandas(present, "toxic int, found binary"))
    if table["toxic"].nunique() < 2:
        return constant
    found = [np.frombuffer(f, dtype=np.int16) for f in table["found"]]
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    target = table["toxic"].to_numpy(dtype=float)
    weights, bias = _fit_weights(rows, np.concatenate(found).astype(np.int64), ratios, target)
    # The sample holds more toxic texts than the labels do; the bias takes that back.
    shift = np.log(prior / (1 - prior)) - np.log(target.mean() / (1 - target.mean()))
    return ToxicityModel(slots, weights * ratios, float(bias + shift))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column, from 0 (clean) to 1 (toxic)."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
