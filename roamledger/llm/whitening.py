"""Whitening of embeddings: centred, projected on their main components and scaled to unit variance.

Vectors are rounded to whole multiples of a step, so that every sum over them is exact and doesn't depend on the
order of rows or tasks. Components come from the exact characteristic polynomial of their scatter matrix (see
``charpoly``). Spark does all the work on vectors; only sums, whose size is that of a vector squared, are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamledger.llm.charpoly import top_components
from roamledger.sources.store import new_run_dir

STEPS = 256
#: Sums are sent as parts of so many bits, so that a column of longs holds numbers of any size.
PART = 40


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learns. Vectors are in steps; ``shares``: each component's part of the variance."""

    steps: int
    rows: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    shares: list[float]
    identity_error: float


def in_steps(vector: Column, steps: int = STEPS) -> Column:
    """The vector as whole multiples of 1 / ``steps``, rounded down; null if it or an entry is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is greatest
    return F.when(sound, F.transform(entries, lambda c: F.floor(c * float(steps))))


def _exact(x: np.ndarray, rows: int) -> np.ndarray:
    """``x`` in a type that holds sums of ``rows`` products of its entries exactly: float64 if it can, else int."""
    most = max(abs(int(x.max())), abs(int(x.min()))) if x.size else 0
    return x.astype(float) if most * most * rows < 1 << 53 else x.astype(object)


def _sums(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """(rows, sum of each entry, sum of each product of two entries) over the column ``x`` of equally long arrays."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for b in batches:
            for at in range(0, len(b), 4096):
                part = b.x[at: at + 4096]
                x = np.vstack([np.append(np.asarray(v, np.int64), 1) for v in part])  # the 1 gives rows and sums
                x = _exact(x, len(x))
                found = (x.T @ x).astype(np.int64 if x.dtype == float else object).astype(object)
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(len(total))
            values = total[i, j]
            for part in range(5):
                yield pd.DataFrame({"i": i, "j": j, "part": part, "value": (
                    values if part == 4 else values & ((1 << PART) - 1)).astype(np.int64)})
                values = values >> PART

    parts = vectors.select("x").mapInPandas(add, "i int, j int, part int, value long")
    found = parts.groupBy("i", "j", "part").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    d = max((r.i for r in found), default=0)
    total = [[0] * (d + 1) for _ in range(d + 1)]
    for r in found:
        value = int(r.value) << (PART * r.part)
        total[r.i][r.j] += value
        if r.i != r.j:
            total[r.j][r.i] += value
    return total[d][d], total[d][:d], [row[:d] for row in total[:d]]


def _projected(model: Whitening, x: np.ndarray) -> np.ndarray:
    """Whitened coordinates of the rows of ``x``, one column for each component."""
    # centred exactly before anything is rounded
    centred = (x * model.rows - np.array(model.sums, x.dtype)).astype(float) / model.rows
    return centred @ model.components.T / np.sqrt(model.variances)


def _rows_of(model: Whitening, vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of a type in which no product with the number of rows overflows."""
    x = np.vstack([np.asarray(v, np.int64) for v in vectors])
    most = max(abs(int(x.max())), abs(int(x.min())), 1) * model.rows + max(map(abs, model.sums))
    return x if most * most * x.shape[1] < 1 << 62 else x.astype(object)


def _length(vectors: DataFrame) -> int:
    """The commonest length of the arrays ``x``, the greatest on ties; 0 without rows."""
    sizes = vectors.groupBy(F.size("x").alias("n")).count().where("n > 0").orderBy(F.desc("count"), F.desc("n")).first()
    return sizes.n if sizes else 0


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 4, steps: int = STEPS) -> Whitening:
    """The main ``components`` of the distinct vectors, to double precision.

    Left out are vectors that are null or empty, hold a null or an entry that isn't finite, or have another length
    than most. A vector that repeats counts once. Components without variance aren't returned, so there can be
    fewer than asked for, and none if all vectors are equal or there is none.
    """
    spark = vectors.sparkSession
    x = vectors.select(in_steps(F.col(vector_col), steps).alias("x")).where("x is not null")
    length = _length(x)
    folder = new_run_dir(spark, "whitening")
    x.where(F.size("x") == length).distinct().write.parquet(folder)
    fit = spark.read.schema("x array<long>").parquet(folder)
    n, sums, products = _sums(fit)
    scatter = [[n * p - a * b for p, b in zip(row, sums)] for row, a in zip(products, sums)]  # n^2 x covariance
    trace = sum(scatter[i][i] for i in range(len(scatter)))
    shares, found = top_components(spark, scatter, components)
    variances = [s * (trace / n / n) for s in shares]
    model = Whitening(steps, n, sums, found, variances, shares, 0.0)
    return Whitening(steps, n, sums, found, variances, shares, _identity_error(model, fit))


def _identity_error(model: Whitening, fit: DataFrame) -> float:
    """By how much the covariance of the whitened vectors differs from the identity at most, measured on them."""
    k = len(model.shares)
    if not k:
        return 0.0

    @F.pandas_udf("array<double>")
    def whiten(x: pd.Series) -> pd.Series:
        return pd.Series(list(_projected(model, _rows_of(model, x)))) if len(x) else pd.Series([], dtype=object)

    w = fit.select(whiten("x").alias("w")).select(*[F.col("w")[i].alias(f"w{i}") for i in range(k)])
    off = [F.abs(F.covar_pop(f"w{i}", f"w{j}") - float(i == j)) for i in range(k) for j in range(i, k)]
    return w.agg((F.greatest(*off) if len(off) > 1 else off[0]).alias("e")).first().e


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """One row per vector and component: the id, ``component`` from 1, its ``whitened`` coordinate, ``explained``
    (the component's share of the variance) and ``deviation``.

    ``deviation`` is the sum over all entries of (n x - s)^2, with n vectors of sum s fitted, all in steps: the exact
    squared distance from the mean, times n^2. Vectors that ``fit_whitening`` leaves out have no rows; repeated
    ones have theirs each time.
    """
    d = len(model.sums)
    kind = vectors.schema[id_col].dataType
    schema = f"id {kind.simpleString()}, component int, whitened double, explained double, deviation decimal(38,0)"
    count = len(model.shares)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = _rows_of(model, b.x)
                centred = x * model.rows - np.array(model.sums, x.dtype)
                deviation = [Decimal(v) for v in (centred * centred).sum(1).tolist()]
                yield pd.DataFrame({
                    "id": np.repeat(b["id"].to_numpy(), count), "component": np.tile(np.arange(1, count + 1), len(b)),
                    "whitened": _projected(model, x).ravel(), "explained": np.tile(model.shares, len(b)),
                    "deviation": np.repeat(np.array(deviation, object), count)})

    x = vectors.select(F.col(id_col).alias("id"), in_steps(F.col(vector_col), model.steps).alias("x"))
    x = x.where((F.size("x") == d) & F.lit(count > 0))
    return x.mapInPandas(apply, schema).withColumnRenamed("id", id_col)
