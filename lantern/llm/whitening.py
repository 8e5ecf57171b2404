"""Whiten embeddings: turn them into uncorrelated components of equal variance.

Entries are rounded down to a grid, so that sums over any number of vectors are exact in
whole numbers, in whatever order the tasks deliver them. Spark sums the covariance, which
has as many numbers as a vector has entries, squared. Its greatest eigenpairs come from
contour integration, and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.eigen import greatest_eigenpairs
from lantern.llm.storage import saved
from lantern.llm.vectors import matrices

#: Entries are counted in parts of one.
GRID = 64
#: Vectors with an entry beyond this would not fit the grid, and are left out.
MAX_ENTRY = 2.0**40


@dataclass
class Whitening:
    """A fitted whitening of vectors with ``len(totals)`` entries."""

    n: int
    totals: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray


def _gridded(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows, vectors in matrices(column):
        fits = (np.abs(vectors) <= MAX_ENTRY).all(1)
        if size in (None, vectors.shape[1]) and fits.any():
            yield rows[fits], np.floor(GRID * vectors[fits]).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors and the sum of each entry, by length; the number stands first."""
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _gridded(batch.column(0)):
            held[x.shape[1]] = held.get(x.shape[1], 0) + np.append(len(x), x.sum(0))
    for size, totals in held.items():
        yield pa.record_batch({"size": np.full(size + 1, size), "place": np.arange(size + 1), "total": totals})


def _products(centred: Callable[[pa.Array], Iterator[np.ndarray]]) -> Callable:
    """The summed products of all pairs of centred entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + sum(y.T @ y for y in centred(batch.column(0)))
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel()})

    return run


def _covariance(column: DataFrame, centred: Callable, n: int) -> np.ndarray:
    sums = column.mapInArrow(_products(centred), "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = sums.toPandas().sort_values("place")["total"].to_numpy() / n
    return found.reshape(round(len(found) ** 0.5), -1)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the ``components`` strongest components of the column ``embedding``.

    Every usable vector counts, repeated rows too: null vectors and those with null, non-finite
    or huge entries are left out. If lengths differ, the most frequent one is used, the greater
    one of a tie. Returns None without usable vectors. Components without variance are left out.
    """
    column = vectors.select("embedding")
    sums = column.mapInArrow(_sums, "size long, place long, total long").groupBy("size", "place").agg(F.sum("total").alias("total"))
    numbers = sums.where("place = 0").orderBy(F.desc("total"), F.desc("size")).first()
    if numbers is None:
        return None
    totals = sums.where((F.col("size") == numbers["size"]) & (F.col("place") > 0)).orderBy("place").toPandas()["total"].to_numpy()
    n, size = numbers["total"], numbers["size"]
    covariance = _covariance(column, lambda x: (y - totals / n for _, y in _gridded(x, size)), n)
    return Whitening(n, totals, float(np.trace(covariance)), *greatest_eigenpairs(covariance, components))


def _whitened(model: Whitening) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _gridded(batch.column("embedding"), len(model.totals)):
                # whole numbers of Python, which cannot overflow
                apart = ((model.n * x.astype(object) - model.totals) ** 2).sum(1)
                found = (x - model.totals / model.n) @ model.vectors / np.sqrt(model.values)
                yield pa.record_batch({"vec_id": batch.column("vec_id").take(pa.array(rows)), "deviation": pa.array(map(str, apart), pa.string()), "whitened": pa.array(list(found), pa.list_(pa.float64()))})

    return run


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Project every usable vector on the components, each scaled to a variance of one.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors that
    ``fit_whitening`` leaves out have no row; repeated rows have one each.

    Returns ``vec_id``, ``whitened`` (one number for each component) and ``deviation``: the squared
    distance from the mean, times n squared, on the grid. It is exact up to 38 digits and
    null beyond.
    """
    found = vectors.select("vec_id", "embedding").mapInArrow(_whitened(model), "vec_id long, deviation string, whitened array<double>")
    return found.select("vec_id", F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "whitened")


def whitening_report(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten the vectors and measure the result.

    Returns a row for each usable vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors learned from), ``deviation`` (null if it does not fit a long),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``, the
    greatest difference between the covariance of all whitened vectors and the identity.
    """
    model = fit_whitening(vectors, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = saved(whitened(vectors, model), "whitened")
    # these have a mean of zero, as the vectors were centred before
    covariance = _covariance(rows.select("whitened"), lambda x: (y for _, y in matrices(x)), model.n)
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    shares = F.array(*map(F.lit, (model.values / model.trace).tolist()))
    return rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")
    )


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``embeddings`` table on its 32 strongest components."""
    return whitening_report(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
