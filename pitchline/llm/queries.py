"""The text operators applied to the tables of a data folder.

Every function takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import byte_bpe, centroids, exact_copies, hidden_markov, mixing, near_copies, personal_data, token_counts
from pitchline.llm import toxicity, vector_forest
from pitchline.llm import repeated_passages as passages
from pitchline.llm import web_archive as archives
from pitchline.llm.storage import table

LONG_DOCUMENT_TOKENS = 4096


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_copies.mark_copies(table(spark, root, "documents"), carry={"text_sha256": digest})


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to, as digests."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(table(spark, root, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    found = personal_data.find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(*personal_data.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(personal_data.as_text(base), 256).alias("base_sha256"),
                        personal_data.as_text(spans).alias("spans"))


def token_counts_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context window."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > LONG_DOCUMENT_TOKENS).alias("over_limit"))


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Each use of a document in a mix where no source is read over twice as often as another."""
    mixed = mixing.mix_sources(table(spark, root, "documents"), with_rows=False)
    return mixed.withColumnRenamed("id", "doc_id")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_copies.near_copies(table(spark, root, "documents"), width=2, percent=80)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 words and more that occurred before."""
    cut = passages.remove_repeated_passages(table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives and read back."""
    index = archives.write_archives(table(spark, root, "pages"))
    return archives.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_forest.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All vectors in 16 clusters, with the digest of each cluster's centroid."""
    found = centroids.cluster(table(spark, root, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        centroids.centroid_digest(F.col("centroid")).alias("centroid_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is to a model of six sevenths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = hidden_markov.score_texts(table(spark, root, "documents"), ~held_out)
    return scored.withColumn("learns", ~F.col("learns")).withColumnRenamed("learns", "held_out")
