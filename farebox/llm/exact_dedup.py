"""Exact copies of texts, white space aside, found without any group meeting in one task.

Copies are combined in three stages, and each of them groups by the text itself and
not only by its digest: within a task before anything is sent, then in salted groups
of a digest, then over the winners of all salts. However many copies a text has, a
task receives at most one row of it from every sender, and one for each salt.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import Workspace, attach_groups

# Blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 16
# Ids take 65 bits of a rank, counted down from the largest one.
ID_SPAN, ID_END = Decimal(2 ** 65), Decimal(2 ** 63)


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, text)


def _rank(points: Column, doc_id: Column) -> Column:
    """One number that grows with the length and falls with the id; rows without an id come last among equals."""
    return (points.cast("decimal(12,0)") * F.lit(ID_SPAN) + F.coalesce(F.lit(ID_END) - doc_id, F.lit(0))).cast("decimal(38,0)")


def _combine(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max("best").alias("best"), F.sum("size").alias("size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256)) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every row.

    Texts are equal if they are identical once all white space is deleted. Of equal ones
    the row with the most characters stays, then the smallest id; ``keep_id`` is its id.
    A null text counts as empty, and all empty texts are equal. A row that is stored
    several times counts each time, and one of its rows stays. A row without an id stays
    only if no copy of its length has one. An empty table gives an empty result.

    ``digest`` only spreads the work: different texts that share a digest are told apart.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.char_length(text).alias("points"), without_white_space(text).alias("content"))
            .select("doc_id", digest(F.col("content")).alias("digest"), "content", _rank(F.col("points"), F.col("doc_id")).alias("best")))
    salted = _combine(rows.select("digest", "content", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"), "best",
                                  F.lit(1).cast("long").alias("size")), "digest", "salt", "content")
    combined = _combine(salted, "digest", "content")

    work = Workspace(docs.sparkSession, "exact-copies")
    groups = work.keep(combined.groupBy("digest").agg(F.count("*").alias("texts"), F.max("best").alias("best"), F.max("size").alias("size")), "groups")
    # A row that is stored several times travels as one row with a count.
    known = ["doc_id", "digest", "best"]
    counted = work.keep(rows.groupBy(*known).agg(F.count("*").alias("copies")), "rows")
    best = [F.col("best").alias("group_best"), "size"]
    placed = attach_groups(counted, groups.where("texts = 1").select("digest", *best), ["digest"])
    shared = groups.where("texts > 1").select("digest")
    if not shared.isEmpty():
        # Texts that differ under one digest: these rows are joined by their texts.
        mixed = work.keep(rows.join(shared, "digest", "left_semi").groupBy(*known, "content").agg(F.count("*").alias("copies")), "mixed")
        own = work.keep(combined.join(shared, "digest", "left_semi").select("digest", "content", *best), "texts")
        placed = placed.unionByName(attach_groups(mixed, own, ["digest", "content"]).drop("content"))

    from_end = F.col("group_best") % F.lit(ID_SPAN)
    return (placed.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
            .select("doc_id", F.when(from_end > 0, F.lit(ID_END) - from_end).cast("long").alias("keep_id"), F.col("size").alias("group_size"),
                    ((F.col("best") == F.col("group_best")) & (F.col("copy") == 1)).alias("kept"), "digest"))
