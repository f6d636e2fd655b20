"""Toxic passages as maximum-scoring segments of word log-odds.

Fitting compares toxic with clean labelled documents. The log-odds of a word have
a Dirichlet prior centred on its stem, and those of a stem one centred on the base
rate, so that a rare or unseen form of an insult inherits what its stem tells.
Estimates are drawn towards zero by their standard error, and a small cost per
word makes ordinary text score below zero.

Scoring finds in one linear scan all maximal segments whose words add up to more
than any extension would. The best segment of clean text follows an extreme-value
distribution that shifts with the logarithm of the length; against it each passage
gets a p-value, and a document's passages add up to its evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm import words as W
from farebox.llm.frames import Workspace, id_and_text

# Most labelled documents the classifier is fitted on: those with the smallest id hashes.
FIT_DOCUMENTS = 40_000
STEM_CHARS = 4
# Orders under which near copies among them are told.
COPY_KEYS = 4
PRIOR = 10.0
WORD_COST = 0.2
FOLDS = 5
_EULER = 0.5772156649015329


class Weights(NamedTuple):
    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray


class Calibration(NamedTuple):
    """Extreme-value scale and location of clean documents, and the logistic curve over the evidence."""

    scale: float
    location: float
    slope: float
    offset: float


def log_odds(toxic: Column, documents: Column, prior_share: Column, base: float) -> Column:
    """Log-odds of the toxic class against its base share, drawn towards zero by two standard errors."""
    up = toxic + PRIOR * prior_share
    down = documents - toxic + PRIOR * (1 - prior_share)
    raw = F.log(up / down) - float(np.log(base / (1 - base)))
    return F.signum(raw) * F.greatest(F.abs(raw) - 2 * F.sqrt(1 / up + 1 / down), F.lit(0.0))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum) of a sequence, in linear time.

    Each segment's sum beats that of every part of it and cannot grow by joining its
    neighbours. Equal scores are settled to the left.
    """
    total = 0.0
    # Start, end, sum before, sum after, and the nearest earlier segment with a lower sum before it.
    found: list[tuple[int, int, float, float, int]] = []
    for at, score in enumerate(scores.tolist()):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, link = at, before, len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= low:
                link = found[link][4]
            if link < 0 or found[link][3] >= total:
                break
            # Joined with that segment and all between, this one grows.
            start, _, low, _, earlier = found[link]
            del found[link:]
            link = earlier
        found.append((start, at + 1, low, total, link))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def word_scores(words: W.Words, weights: Weights) -> np.ndarray:
    """Score of every word: its own weight, else its stem's, less the cost of a word."""
    own = W.look_up(weights.words, weights.word_scores, words.hashes, np.nan)
    lost = np.flatnonzero(np.isnan(own))
    own[lost] = W.look_up(weights.stems, weights.stem_scores, W.stem_hashes(words, STEM_CHARS)[lost], 0.0)
    return own - WORD_COST


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Maximal segments of one document; runs of words without a gain are scanned as one step."""
    gains = np.flatnonzero(scores > 0)
    if not len(gains):
        return []
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    edges = np.unique(np.concatenate((gains, gains + 1, [0, len(scores)])))
    return [(int(edges[a]), int(edges[b]), s) for a, b, s in maximal_segments(np.diff(sums[edges]))]


def evidence(sums: list[float], length: int, fit: Calibration) -> float:
    """Negative log p-values of a document's passages against clean text, added up."""
    location = fit.location + fit.scale * np.log(max(length, 1))
    out = 0.0
    for value in sums:
        z = min((value - location) / fit.scale, 700.0)
        # -log(1 - exp(-exp(-z))) is close to z for large z.
        out += z if z > 30 else -np.log(-np.expm1(-np.exp(-max(z, -5.0))))
    return out


def _score(value: float, fit: Calibration) -> float:
    return float(1 / (1 + np.exp(-np.clip(fit.slope * np.log1p(value) + fit.offset, -40, 40))))


def _segments_of(column: pa.Array, weights: Weights) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """(word count, passages) for every row."""
    for low, high, words in W.word_slices(column, W.ALNUM_WORDS):
        scores = word_scores(words, weights)
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            yield int(b - a), passages(scores[a:b])


def fold_of(id_col: str = "doc_id"):
    """Fold of a document from its id: 0 is held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic, fold) of the documents to fit on; held-out ones are never among them.

    Labels that are null are left out; of several labels of a document the toxic one
    counts. Of near copies about one stays: otherwise every word of a toxic text with a
    hundred copies would look toxic. Copies are told by their smallest five-word hash
    under each of a few orders, so some may stay and unrelated texts hardly ever go.
    """
    wanted = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where("doc_id is not null and toxic is not null").withColumn("fold", fold_of()).where("fold <> 0")
              .groupBy("doc_id", "fold").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS))
    keys = [f"key_{i}" for i in range(COPY_KEYS)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.zeros((batch.num_rows, COPY_KEYS), np.uint64)
            for low, high, words in W.word_slices(batch.column("text"), W.SPACED_WORDS):
                for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                    grams = W.gram_hashes(words.hashes[a:b], int(max(1, min(5, b - a))))
                    for k in range(COPY_KEYS if len(grams) else 0):
                        least[low + i, k] = W.mix(grams + np.uint64(k)).min()
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "toxic", "fold")] + [pa.array(least[:, k].view(np.int64)) for k in range(COPY_KEYS)],
                names=["doc_id", "toxic", "fold", *keys])

    # At most FIT_DOCUMENTS rows of three numbers.
    texts = id_and_text(docs).join(F.broadcast(wanted), "doc_id")
    signed = texts.mapInArrow(sign, "doc_id long, toxic int, fold long, " + ", ".join(f"{k} long" for k in keys))
    for key in keys:
        signed = signed.groupBy(key).agg(F.min(F.struct("doc_id", "toxic", "fold", *keys)).alias("one")).select("one.*")
    chosen = Workspace(docs.sparkSession, "toxicity-sample").keep(signed.select("doc_id", "toxic", "fold"), "chosen")
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id")


def fit_weights(sample: DataFrame) -> Weights:
    """Word and stem weights from the documents of a labelled sample; a document counts a word once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            keys, stems, marks = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for low, _, words in W.word_slices(batch.column("text"), W.ALNUM_WORDS):
                stem = W.stem_hashes(words, STEM_CHARS)
                for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                    own, first = np.unique(words.hashes[a:b], return_index=True)
                    shared = np.unique(stem[a:b])
                    keys += [own, shared]
                    stems += [stem[a:b][first], np.zeros(len(shared), np.uint64)]
                    marks.append(np.full(len(own) + len(shared), toxic[low + i]))
            table = pd.DataFrame({"word": np.concatenate(keys).view(np.int64), "stem": np.concatenate(stems).view(np.int64),
                                  "toxic": np.concatenate(marks), "documents": 1})
            table = table.groupby(["word", "stem"], as_index=False).sum()
            yield pa.RecordBatch.from_pandas(table, preserve_index=False)

    size = sample.groupBy().agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")).first()
    base = (size["t"] + 1) / (size["n"] + 2)
    counts = (sample.select("text", "toxic").mapInArrow(count, "word long, stem long, toxic long, documents long")
              .groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")))
    counts = Workspace(sample.sparkSession, "toxicity-words").keep(counts, "counts")
    # Stems have no stem of their own. A word that is not listed has the weight of its stem, a stem that is not listed none.
    stems = counts.where("stem = 0").select(
        F.col("word").alias("stem"), ((F.col("toxic") + PRIOR * base) / (F.col("documents") + PRIOR)).alias("share"),
        log_odds(F.col("toxic"), F.col("documents"), F.lit(base), base).alias("stem_score"))
    own = (counts.where("stem <> 0").join(stems, "stem")
           .select("word", log_odds(F.col("toxic"), F.col("documents"), F.col("share"), base).alias("score"), "stem_score").where("score <> stem_score"))

    def table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes with their scores. They come from the words of at most FIT_DOCUMENTS documents."""
        frame = rows.toDF("key", "score").toPandas()
        keys = frame.key.to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], frame.score.to_numpy(float)[order]

    return Weights(*table(own.select("word", "score")), *table(stems.where("stem_score <> 0").select("stem", "stem_score")))


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """(slope, offset) of a logistic regression of one variable.

    Newton steps, each halved until the loss falls, as a full step can overshoot
    where the classes are nearly apart. The ridge keeps the slope finite there.
    """
    design, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    loss = lambda b: np.logaddexp(0, design @ b).sum() - y @ (design @ b) + ridge * (b @ b) / 2
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -40, 40)))
        slope = design.T @ (p - y) + ridge * beta
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2), slope)
        size = 1.0
        while size > 1e-6 and loss(beta - size * step) > loss(beta):
            size /= 2
        beta = beta - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return beta


def fit_calibration(sample: DataFrame, weights: Weights) -> Calibration:
    """Extreme-value and logistic curves from documents that the weights have not seen."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_segments_of(batch.column("text"), weights))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for *_, s in p] for _, p in found], pa.list_(pa.float64()))],
                names=["toxic", "length", "sums"])

    rows = sample.select("text", "toxic").mapInArrow(collect, "toxic int, length long, sums array<double>").toPandas()
    best = np.array([max(s, default=0.0) for s in rows.sums], dtype=float)
    toxic = rows.toxic.to_numpy(float)
    clean = toxic == 0
    scale = max(0.1, float(best[clean].std()) * np.sqrt(6) / np.pi) if clean.any() else 0.1
    location = float((best - scale * np.log(np.maximum(rows.length.to_numpy(float), 1)))[clean].mean()) - _EULER * scale \
        if clean.any() else 0.0
    fit = Calibration(scale, location, 1.0, 0.0)
    x = np.log1p([evidence(list(s), n, fit) for s, n in zip(rows.sums, rows.length)]) if len(rows) else np.zeros(0)
    beta = logistic_fit(x, toxic)
    return Calibration(scale, location, float(beta[0]), float(beta[1]))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Weights, Calibration]:
    """Fit word weights on folds 2 and up, and the calibration on fold 1."""
    sample = labelled_sample(docs, labels)
    weights = fit_weights(sample.where("fold > 1"))
    return weights, fit_calibration(sample.where("fold = 1"), weights)


SCORE_SCHEMA = "doc_id long, score double, passages array<struct<first_word:long,end_word:long,sum:double>>"


def score_documents(docs: DataFrame, weights: Weights, calibration: Calibration) -> DataFrame:
    """(doc_id, score, passages) of every row: the chance of label 1 and the toxic passages, as word ranges.

    Empty and null texts get the score of a text without any passage. Repeated rows
    stay repeated; an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_segments_of(batch.column("text"), weights))
            scores = [_score(evidence([s for *_, s in p], n, calibration), calibration) for n, p in found]
            spans = [[{"first_word": a, "end_word": b, "sum": s} for a, b, s in p] for _, p in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("sum", pa.float64())])))],
                names=["doc_id", "score", "passages"])

    return id_and_text(docs).mapInArrow(score, SCORE_SCHEMA)


def drop_toxic(docs: DataFrame, weights: Weights, calibration: Calibration) -> DataFrame:
    """The documents whose score is below one half, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _segments_of(batch.column(batch.schema.get_field_index("text")), weights)
            yield batch.filter(pa.array([_score(evidence([s for *_, s in p], n, calibration), calibration) < 0.5 for n, p in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
