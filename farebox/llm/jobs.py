"""Named corpus jobs: each takes a session and the folder of the input tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    decontamination, exact_dedup, licenses, ngram_join, pieces, quality, sharding, substring_dedup, token_counts, toxicity, url_rules,
    whitening,
)
from farebox.llm.frames import read_corpus

PIECE_MODEL = "piece_bpe_32k.model"


def _tokenizer(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def piece_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    return pieces.encoding_digests(read_corpus(spark, data_dir, "documents"), _tokenizer(tokenizer_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, learnt from the labels of documents that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    weights, calibration = toxicity.fit(docs, read_corpus(spark, data_dir, "labels"))
    return (toxicity.score_documents(docs, weights, calibration)
            .select("doc_id", (toxicity.fold_of() == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context window."""
    return token_counts.count_tokens(read_corpus(spark, data_dir, "documents"), _tokenizer(tokenizer_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with copies of a text in the same one."""
    return sharding.shard_documents(read_corpus(spark, data_dir, "documents"), shards=8)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the allow and block rules on every page's URL."""
    return url_rules.judge_urls(read_corpus(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_quality(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(read_corpus(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in documents, exact or edited."""
    return decontamination.find_leaks(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages that a document shares with an earlier one."""
    return substring_dedup.repeated_passages(read_corpus(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of similar documents that each document is in."""
    return ngram_join.similar_documents(read_corpus(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight main axes of all of them, at unit variance."""
    rows = whitening.whiten(read_corpus(spark, data_dir, "embeddings"))
    # A sum beyond a long is left out here; the operator has it in full.
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for every document, copies being texts that differ in white space at most."""
    return exact_dedup.exact_copies(read_corpus(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")
