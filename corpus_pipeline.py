"""From raw documents to token ids: the cleaning pipeline of a training corpus.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before it kept and the folder of the input tables; all but the last return
documents with the columns they came with. Repeated rows and rows without an id are
documents like any other; an empty table passes through all stages. ``run`` applies them, writing every
step's result to shared storage, so that a lost executor costs one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontamination, ngram_join, pieces, substring_dedup, toxicity
from farebox.llm.frames import Workspace, read_corpus
from farebox.llm.jobs import PIECE_MODEL


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return toxicity.drop_toxic(docs, *toxicity.fit(docs, read_corpus(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, rows without an id coming last."""
    if docs.where("doc_id is null").isEmpty() and docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        later = ngram_join.similar_documents(docs).where("doc_id > component_id").select("doc_id")
        return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
    # Ids that are missing or repeated do not tell rows apart, so rows get numbers of their own.
    rows = Workspace(spark, "numbered-rows").keep(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = ngram_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("one")).select("one._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each long shared passage left in its first holder only."""
    cut = substring_dedup.drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_corpus(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document with an end id, and the text they decode to."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("shared_passages", drop_shared_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name)
    return docs
