"""Held-out accuracy of the classifier and its results for odd input."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitchline.llm import toxicity


def made_up(count, seed):
    """Texts of neutral syllables; toxic ones hold a few made-up slurs in varying forms."""
    draw = random.Random(seed)
    neutral, slurs = ["lo", "mi", "ra", "te", "su", "no", "ka"], ["gorx", "zbluk"]
    for number in range(count):
        words = ["".join(draw.choices(neutral, k=draw.randint(1, 4))) for _ in range(draw.randint(5, 400))]
        toxic = number % 5 == 0
        if toxic:
            for _ in range(2):
                words[draw.randrange(len(words))] = draw.choice(slurs) + draw.choice(neutral)
        yield number, " ".join(words), int(toxic)


def test_separates_held_out_texts(spark, make_docs):
    rows = list(made_up(600, 1))
    docs = make_docs([r[:2] for r in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = docs.where("doc_id >= 400").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    right = sum((r["score"] >= 0.5) == (rows[r["doc_id"]][2] == 1) for r in scored)
    assert right >= 0.98 * len(scored)


def test_odd_labels_and_texts(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)

    def scores(labels):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        return [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect()]

    assert set(scores([])) == {0.5}
    assert max(scores([(4, 0), (5, 0), (8, None)])) < 0.01
    assert all(0 <= s <= 1 for s in scores([(4, 0), (8, 1), (None, 1), (77, 1)]))
