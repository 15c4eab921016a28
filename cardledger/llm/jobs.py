"""Runnable corpus jobs: each takes a session and the folder that holds the corpus tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import bpe, decontamination, jaccard_join, line_dedup, neighbours, packing, page_text, personal_data, quality, ranked_search, secrets, toxicity

RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
GOOD_QUALITY, TOXIC = 0.3, 0.7


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _fold(of: int) -> Column:
    """The part of the documents a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def _verdicts(scored: DataFrame, of: int, held_out: int, least: float) -> DataFrame:
    held = F.coalesce(_fold(of) == held_out, F.lit(False))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that many sources share: all their columns and removed_lines."""
    return line_dedup.remove_boilerplate(_read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of links, by at least 85 % of the distinct 4-word shingles, and the group that these form."""
    return jaccard_join.link_documents(_read(spark, folder, "documents"), percent=85, words=4)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's BPE tokens and of what they decode to."""
    return bpe.token_digests(_read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def quality_model(spark: SparkSession, documents: DataFrame, folder: str) -> quality.Network:
    """A network trained on the labels of ``documents`` but for the fifth that is held out."""
    labels = _read(spark, folder, "labels").filter(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality.train(documents, labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality; a fifth of the labels is held out from training."""
    documents = _read(spark, folder, "documents")
    scored = quality.score(documents.select("doc_id", "text"), quality_model(spark, documents, folder))
    return _verdicts(scored, 5, 0, GOOD_QUALITY)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of toxicity; a third of the labels is held out from training."""
    documents = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").filter(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(documents, labels)
    return _verdicts(toxicity.score(documents.select("doc_id", "text"), model), 3, 1, TOXIC)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found of every twentieth vector among all others."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold exact, edited or paraphrased passages of the benchmark."""
    return decontamination.leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract(_read(spark, folder, "pages"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in each document, plain or encoded."""
    return secrets.scan(_read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and telephone numbers in each document."""
    return personal_data.find(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens, in pieces of at most 4096, stand in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.pack_pieces(packing.cut_documents(_read(spark, folder, "documents"), tokenizer, with_ids=False))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for the terms of each benchmark item."""
    return ranked_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=50)
