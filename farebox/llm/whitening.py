"""Embeddings turned onto their main axes and scaled to unit variance.

Entries are rounded to whole numbers first, so that sums over any number of vectors, in
any order and on any machine, are exact. The scatter matrix of the whole table is
gathered in one pass; its leading axes come from the exact characteristic polynomial.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import Workspace
from farebox.llm.spectrum import leading_eigenpairs

# Whole steps per unit of an entry; a power of two, so that scaling a double does not round.
STEPS = 1024
COMPONENTS = 8
# Sums of products below this are exact in doubles; whole numbers below the second fit a long.
_EXACT, _LONG = 1 << 53, 1 << 62


def _usable(batches: Iterator[pa.RecordBatch], width: int, steps: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(ids, entries in whole steps) of the vectors without null, non-finite or oversized entries."""
    for batch in batches:
        # Every list has ``width`` entries, so the flat values are a table.
        values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
        with np.errstate(invalid="ignore", over="ignore"):
            whole = np.floor(values * steps)
            good = (np.abs(whole) < _LONG).all(axis=1)
        yield batch.column("vec_id").filter(pa.array(good)), whole[good].astype(np.int64)


def _products(whole: np.ndarray) -> np.ndarray:
    """Exact sum over rows of each product of two entries, the first entry being a constant 1."""
    rows = np.concatenate([np.ones((len(whole), 1), np.int64), whole], axis=1)
    limit = int(np.abs(rows).max(initial=1)) ** 2
    if limit >= _EXACT:
        return rows.T.astype(object) @ rows.astype(object)
    total, step = np.zeros((rows.shape[1],) * 2, object), _EXACT // limit
    for i in range(0, len(rows), step):
        part = rows[i:i + step].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter_sums(vectors: DataFrame, width: int, steps: int) -> np.ndarray:
    """Square table of exact sums over all vectors: their number, entries and products of entries."""
    size = width + 1
    upper = np.triu_indices(size)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for _, whole in _usable(batches, width, steps):
            total += _products(whole)
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array([decimal.Decimal(int(v)) for v in total[upper]], pa.decimal128(38, 0))],
            names=["i", "j", "total"])

    sums = np.zeros((size, size), object)
    # One row for each pair of entries, however many vectors there are.
    for r in vectors.mapInArrow(gather, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[r.i, r.j] = sums[r.j, r.i] = int(r.total)
    return sums


def _from_mean(whole: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times each entry less the entry's sum, exactly."""
    fits = count * int(np.abs(whole).max(initial=0)) + max(abs(int(s)) for s in sums) < _LONG
    return whole * count - sums.astype(np.int64) if fits else whole.astype(object) * count - sums


def _square_sums(gaps: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row."""
    if gaps.dtype != object and int(np.abs(gaps).max(initial=0)) ** 2 * gaps.shape[1] < _LONG:
        return pa.array((gaps * gaps).sum(axis=1)).cast(pa.decimal128(38, 0))
    wide = gaps.astype(object)
    return pa.array([decimal.Decimal(int(v)) for v in (wide * wide).sum(axis=1)], pa.decimal128(38, 0))


WHITENED_SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = COMPONENTS, steps: int = STEPS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every vector and component.

    Entries are taken in whole ``steps`` (rounded down). Components are the axes of largest
    variance, from 1 on; ``whitened`` is the distance from the mean along one, over its
    standard deviation, and ``explained`` its share of the whole variance. ``n`` vectors
    were used; ``deviation`` is the squared distance from the mean, times ``n`` squared, in
    steps. ``identity_error`` tells how far the covariance of the result is from the identity.

    Left out are null vectors, those with a null, infinite, NaN or oversized entry, and
    those whose length is not the table's most frequent one (the longest of several).
    Repeated rows stay repeated. Axes without variance have no rows, so equal vectors, a
    single one or none give an empty result.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(F.size("vector") > 0)
    lengths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    empty = spark.createDataFrame([], WHITENED_SCHEMA)
    if lengths is None:
        return empty
    width = lengths["width"]
    vectors = vectors.where(F.size("vector") == width)
    totals = scatter_sums(vectors, width, steps)
    count, sums = int(totals[0, 0]), totals[0, 1:]
    scatter = count * totals[1:, 1:] - np.outer(sums, sums)
    pairs = leading_eigenpairs(spark, scatter, components)
    if not pairs:
        return empty
    # The scatter matrix is the covariance times the squared count.
    scale = np.array([1 / float(Fraction(p.value)) ** 0.5 for p in pairs])
    axes, trace = np.stack([p.vector for p in pairs], axis=1) * scale, int(np.trace(scatter))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole in _usable(batches, width, steps):
            gaps = _from_mean(whole, count, sums)
            yield pa.RecordBatch.from_arrays([ids, _square_sums(gaps), *(pa.array(c) for c in (gaps.astype(float) @ axes).T)],
                                             names=["vec_id", "deviation", *names])

    names = [f"c{i}" for i in range(1, len(pairs) + 1)]
    placed = Workspace(spark, "whitening").keep(
        vectors.mapInArrow(project, "vec_id long, deviation decimal(38,0), " + ", ".join(f"{c} double" for c in names)), "projected")
    error = placed.agg(F.greatest(F.lit(0.0), *[F.abs(F.covar_pop(a, b) - float(a == b)) for i, a in enumerate(names) for b in names[i:]])).first()[0]
    listed = F.array(*[F.struct(F.lit(i).alias("component"), F.col(c).alias("whitened"), F.lit(float(p.value / trace)).alias("explained"))
                       for i, (c, p) in enumerate(zip(names, pairs), 1)])
    return (placed.select("vec_id", "deviation", F.inline(listed))
            .select("vec_id", "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")))
