"""Quality rules: counts that any text can be judged by, and likeness to trusted text.

Likeness is the log-likelihood ratio of a text's hashed words and word pairs
between two multinomials, one of trusted documents and one of the whole corpus,
divided by their number. A document is dropped when it fails a base rule or is
less like the trusted ones than nearly all of them are. All of it is SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import Workspace, id_and_text
from farebox.operators.quantiles import exact_quantiles

BUCKETS = 1 << 13
SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A document is unlike trusted text below this quantile of the trusted ones of about its length.
TRUSTED_QUANTILE = 0.005
LENGTH_BANDS = 8


def words_of(text: Column) -> Column:
    """Runs of characters other than blank, tab, line feed, vertical tab, form feed and carriage return."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def with_grams(rows: DataFrame) -> DataFrame:
    """``rows`` with the hashes of their ``words`` (``hashes``) and of each word with the next one (``pairs``).

    The last word is paired with the end of the text. Each step is a column of its
    own, so that Spark works it out once however often later ones name it.
    """
    return (rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
            .withColumn("pairs", F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1)))))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n_repeat_words``: words inside five-word windows that occur at least twice, each counted once."""
    count = F.greatest(F.size("pairs") - (REPEAT_WIDTH - 1), F.lit(0))
    # Words i and i+1, i+2 and i+3, i+3 and i+4.
    windows = F.transform(F.slice("pairs", F.lit(1), count), lambda p, i: F.xxhash64(p, F.get("pairs", i + 2), F.get("pairs", i + 3)))
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.sort_array(F.transform("windows", lambda g, i: F.struct(g.alias("gram"), i.alias("at")))))
    twice = F.filter("placed", lambda x, i: F.get("placed", i + 1).gram.eqNullSafe(x.gram) | F.get("placed", i - 1).gram.eqNullSafe(x.gram))
    # Each window adds the words up to the next one's start, at most its width.
    step = lambda at, i: F.least(F.lit(REPEAT_WIDTH), F.get("places", i + 1) - at)
    covered = F.aggregate(F.transform("places", step), F.lit(0), lambda a, b: a + b)
    return (rows.withColumn("windows", windows).withColumn("placed", placed).drop("windows")
            .withColumn("places", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("placed")
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places"))


def bucket_of(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all trusted documents, each once."""
    return labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()


def fit_likeness(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Log ratio of trusted to raw frequency for every bucket, both smoothed by one count.

    Trusted are documents that a label calls good; raw are all documents.
    """
    good = trusted_ids(labels).withColumn("trusted", F.lit(1))
    # Joined before the grams are worked out, which take more room than the text. The ids grow with
    # the documents, so they are dealt out and not broadcast; hashing them spares sorting the texts.
    texts = (id_and_text(docs).where("text is not null").join(good.hint("shuffle_hash"), "doc_id", "left")
             .select("trusted", words_of(F.col("text")).alias("words")))
    counts = (with_grams(texts).select("trusted", F.explode(F.concat("hashes", "pairs")).alias("gram"))
              .groupBy(bucket_of(F.col("gram")).alias("bucket")).agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted")).collect())
    raw, trusted = [1] * BUCKETS, [1] * BUCKETS
    for r in counts:
        raw[r.bucket] += r.raw
        trusted[r.bucket] += r.trusted
    gap = math.log(sum(raw)) - math.log(sum(trusted))
    return [math.log(t) - math.log(r) + gap for t, r in zip(trusted, raw)]


def with_likeness(rows: DataFrame, ratios: list[float]) -> DataFrame:
    """``rows`` with the mean log ratio of their words and pairs as ``likeness``; 0 for a text without words.

    The grams of a row are summed up where they are, so one short row for each document is shuffled.
    """
    listed = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    table = rows.sparkSession.range(1).select(F.posexplode(listed).alias("bucket", "ratio"))
    measures = [c for c in rows.columns if c not in ("hashes", "pairs")]
    # Rows are numbered before they are spread over their grams.
    return (rows.select(F.monotonically_increasing_id().alias("row"), *measures, F.concat("hashes", "pairs").alias("grams"))
            .select("row", *measures, F.explode_outer("grams").alias("gram")).withColumn("bucket", bucket_of(F.col("gram")))
            .join(F.broadcast(table), "bucket", "left")  # one row for each bucket
            .groupBy("row", *measures).agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("likeness")).drop("row"))


def likeness_limit(trusted: DataFrame) -> Column:
    """Least likeness of a text of ``n_words`` words: a low quantile of the trusted documents of about its length.

    ``trusted`` has the ``n_words`` and ``likeness`` of each. The driver gets a number or two for each band of lengths.
    """
    starts = exact_quantiles(trusted, [], "n_words", {f"band_{i}": i / LENGTH_BANDS for i in range(LENGTH_BANDS)}, width=64.0).first()
    if starts is None:
        return F.lit(float("-inf"))
    starts = sorted({starts[f"band_{i}"] for i in range(LENGTH_BANDS)})
    band = sum(((F.col("n_words") >= start).cast("int") for start in starts[1:]), F.lit(0))
    least = exact_quantiles(trusted.withColumn("band", band), ["band"], "likeness", {"least": TRUSTED_QUANTILE}, width=0.01).collect()
    # The first band holds for shorter texts as well.
    return F.element_at(F.create_map(*[F.lit(x) for r in least for x in (r.band, r.least)]), band)


def measure(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, likeness, has_text) of every row.

    A null text counts as empty, with ``has_text`` false. Repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = (id_and_text(docs)
            .select("doc_id", F.col("text").isNotNull().alias("has_text"), words_of(text).alias("words"), lines.alias("lines"),
                    (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
            .select("doc_id", "has_text", "words", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")))
    return (with_likeness(with_repeated_words(with_grams(rows)), ratios)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness", "has_text"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures of every row with ``base_failed`` and ``kept``.

    The threshold is fixed by the trusted documents alone, so a document's verdict does
    not depend on how the table is split.
    """
    # The limit comes from trusted documents that the ratios have not seen, as new text would be.
    half = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(1)), F.lit(2))
    work = Workspace(docs.sparkSession, "quality")
    rows = work.keep(measure(docs, fit_likeness(docs, labels.where(half == 0))), "measures")
    trusted = rows.where("has_text").join(trusted_ids(labels.where(half == 1)), "doc_id").select("n_words", "likeness")
    limit = likeness_limit(work.keep(trusted, "trusted"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (rows.drop("has_text").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= limit)))
