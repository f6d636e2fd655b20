"""Exact copies against a plain grouping."""

import hashlib
import re

from pyspark.sql import functions as F

from farebox.llm.exact_dedup import exact_copies

TEXTS = [None, "", " \n\t", "a b", "ab", "a  b", "A b", "é x", "é  x", "word " * 5_000, "word" * 5_000, "b a"] + ["same text"] * 50


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        out += [(m[2], members[0][2], len(members), i == 0, hashlib.sha256(text.encode()).hexdigest()) for i, m in enumerate(members)]
    return sorted(out, key=str)


def frame(spark, rows):
    """Documents with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, size int, best int")


def test_every_row_has_its_group_and_one_row_stays(spark):
    rows = [*enumerate(TEXTS), (3, "a b"), (3, "a b"), (None, "a b"), (None, "only without id"), (None, "only without id")]
    found = sorted((tuple(r) for r in exact_copies(frame(spark, rows)).collect()), key=str)
    assert found == expected(rows)


def test_texts_that_share_a_digest_are_told_apart(spark):
    rows = list(enumerate(TEXTS))
    weak = exact_copies(frame(spark, rows), digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))
    assert sorted((tuple(r)[:4] for r in weak.collect()), key=str) == [r[:4] for r in expected(rows)]


def test_no_rows(spark):
    assert exact_copies(frame(spark, [(1, "a")]).limit(0)).count() == 0
