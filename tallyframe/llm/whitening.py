"""Whitening of embeddings from polarised covariances.

Vectors are read as whole numbers, so sums are exact in any order.  For every dimension and
every sum of two dimensions the squared distances from the centre are added up; since
2 cov(a, b) = var(a + b) - var(a) - var(b), the differences of these variances give the whole
covariance matrix.  Its eigenvectors turn vectors into uncorrelated components of variance 1.

Tasks hand on one number per pair of dimensions, however many vectors they read, so only the
square of the dimension reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this have no exact whole number in a double and make a vector unusable.
LARGEST = float(1 << 42)
ROWS = 4096


class Whitening(NamedTuple):
    """``centre`` is the whole number next to each mean, ``rest`` what the sums exceed n centres by."""

    n: int
    centre: np.ndarray
    rest: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of whole-number vectors."""
        offset = np.array([r / self.n for r in self.rest])
        return (x - self.centre - offset) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squared distances from the mean, times n squared."""
        z = exact(x - self.centre)
        squares, mixed = (z * z).sum(axis=1), z.astype(object) @ np.array(self.rest, object)
        fixed = sum(r * r for r in self.rest)
        return [self.n * self.n * int(a) - 2 * self.n * int(b) + fixed for a, b in zip(squares, mixed, strict=True)]


def exact(z: np.ndarray) -> np.ndarray:
    """The same numbers, as Python's where squares of sums over ROWS rows could exceed 64 bits."""
    return z if not z.size or np.abs(z).max() < 1 << 24 else z.astype(object)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has numbers only and the length that most vectors have (of equally common ones the longest)."""
    number = lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)) & ~F.isnan(c)
    rows = vectors.filter(F.col(column).isNotNull() & F.forall(column, number) & (F.size(column) > 0))
    length = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(column) == (length["length"] if length else 0))


def whole_numbers(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors as whole numbers, one row each."""
    for at in range(0, batch.num_rows, ROWS):
        part = batch.slice(at, ROWS)
        entries = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
        yield part, np.floor(SCALE * entries).astype(np.int64).reshape(part.num_rows, -1) + SHIFT


def totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "decimal(38,0)") -> list:
    """Sum over all slices of what ``measure`` returns for one, in its order."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in whole_numbers(batch):
                mine = measure(x)
                total = mine if total is None else total + mine
        if total is not None:
            if kind == "double":
                values = pa.array(total.astype(float))
            else:
                values = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(np.arange(len(total))), values], ["at", "total"])

    summed = vectors.select("embedding").mapInArrow(add, f"at long, total {kind}").groupBy("at").agg(F.sum("total").alias("total"))
    return [float(r["total"]) if kind == "double" else int(r["total"]) for r in summed.orderBy("at").collect()]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Centre and leading components of usable vectors; None without any vector.

    Components whose variance is not above rounding error are left out.
    """
    n, *sums = totals(vectors, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]).astype(object)) or [0]
    if not n:
        return None
    size = len(sums)
    centre = np.array([round(s / n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]

    def squares(x: np.ndarray) -> np.ndarray:
        z = exact(x - centre)
        pairs = [np.square(z[:, i, None] + z[:, i + 1 :]).sum(axis=0) for i in range(size)]
        return np.concatenate([np.square(z).sum(axis=0), *pairs]).astype(object)

    found = totals(vectors, squares)
    # n squared times the variance: n times the squares around the whole-number centre, less the squared rest.
    single = [n * found[i] - rest[i] ** 2 for i in range(size)]
    covariance = np.diag([v / n**2 for v in single])
    for (i, j), square in zip(zip(*np.triu_indices(size, 1), strict=True), found[size:], strict=True):
        both = n * square - (rest[i] + rest[j]) ** 2
        covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    leading = [k for k in range(size - 1, -1, -1) if values[k] > size * np.finfo(float).eps * values[-1]][:components]
    return Whitening(n, centre, rest, values[leading], axes[:, leading], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors misses the identity, measured over all of them."""

    def products(x: np.ndarray) -> np.ndarray:
        w = model(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    k = len(model.values)
    found = np.array(totals(vectors, products, "double")) / model.n
    mean = found[:k]
    return float(np.abs(found[k:].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of (vec_id, embedding) rows.

    Each usable vector has one row per component, numbered from 1 by falling variance.
    ``deviation`` is its exact squared distance from the mean times n squared, null where that
    exceeds a long.  Vectors that are null or empty, hold nulls, infinite or huge entries, or
    have another length than most are left out.  Repeated rows count and stay; null ids stay.
    A table without usable vectors, or of equal ones only, gives no rows.
    """
    rows = usable(vectors.select("vec_id", "embedding"))
    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, deviation decimal(38,0), whitened double, explained double"
    model = fit(rows, components)
    error = identity_error(rows, model) if model and len(model.values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            for part, x in whole_numbers(batch):
                row = np.repeat(np.arange(len(x)), k)
                deviation = pa.array([Decimal(d) for d in model.deviations(x)], pa.decimal128(38, 0))
                number = np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))
                share = np.tile(model.values / model.trace, len(x))
                columns = [part.column("vec_id").take(pa.array(row)), pa.array(number), deviation.take(pa.array(row)), pa.array(model(x).ravel()), pa.array(share)]
                yield pa.record_batch(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    found = rows.mapInArrow(project, kind) if model and len(model.values) else rows.sparkSession.createDataFrame([], kind)
    fits = F.when(F.col("deviation") < F.lit(Decimal(1 << 63)), F.col("deviation")).cast("long")
    return found.select("vec_id", "component", F.lit(model.n if model else 0).cast("long").alias("n"), fits.alias("deviation"), "whitened", "explained", F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
