"""Whitening of embeddings: uncorrelated components of variance one.

Many rows share one vector. Vectors are made whole numbers first, so that
equal ones can be grouped exactly. Each distinct vector then enters the
covariance once, weighted by its number of rows, is whitened once, and is
joined back to its rows.

Vectors are centred before they are multiplied. Sums are taken around the
whole number next to each mean, so they stay exact in doubles up to 2**53 and
do not depend on the order of the rows. The fraction left is taken off in
the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masquerade.llm.store import stored
from masquerade.operators.joins import skew_join

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Whole numbers are held within this bound.
LARGEST = 1 << 40
#: Vectors of a larger share of the rows are joined in several tasks; there are at most as many as fit in one.
HOT_SHARE = 0.001


def whole(vector: Column, scale: float = SCALE, shift: int = SHIFT) -> Column:
    """floor(scale * entry) + shift for each entry; null for vectors that are null, empty or not finite throughout."""

    def entry(c: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(scale * c.cast("double"), F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
        return (scaled + shift).cast("long")

    def usable(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    return F.when((F.size(vector) > 0) & F.forall(vector, usable), F.transform(vector, entry))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moments(groups: DataFrame, vector: str, centre: np.ndarray) -> np.ndarray:
    """Weighted sum of (1, v - centre) times itself, a matrix, over the groups (weight and vector)."""
    size = len(centre) + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            moved = np.insert(_matrix(batch.column(1)) - centre, 0, 1, axis=1).astype(float)
            total += (moved * batch.column(0).to_numpy()[:, None]).T @ moved
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["at", "sum"])

    sums = groups.select("weight", vector).mapInArrow(partial, "at int, sum double")
    found = np.zeros(size * size)
    for at, total in sums.groupBy("at").agg(F.sum("sum")).collect():  # one row for each entry of the matrix
        found[at] = total
    return found.reshape(size, size)


def totals(groups: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and exact sum of each entry over the groups (weight, x)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, x = batch.column(0).to_numpy(), _matrix(batch.column(1))
            # Halves of 20 bits, so that no sum overflows.
            halves = [weight @ np.insert(half, 0, one, axis=1) for half, one in ((x >> 20, 0), (x & (1 << 20) - 1, 1))]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(halves[0])), pa.int32()), *map(pa.array, halves)], ["at", "high", "low"])

    sums = groups.select("weight", "x").mapInArrow(partial, "at int, high bigint, low bigint").groupBy("at")
    found = sorted(sums.agg(F.sum("high"), F.sum("low")).collect())
    n, *entries = [(high << 20) + low for _, high, low in found] or [0]
    return n, entries


@dataclass(frozen=True)
class Whitening:
    """n and sums describe the rows; directions holds one column for each component, variance its eigenvalue."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        centre = [total // self.n for total in self.sums]
        rest = [total % self.n / self.n for total in self.sums]
        return (x - np.array(centre) - np.array(rest)) @ self.directions / np.sqrt(self.variance)

    def deviation(self, x: np.ndarray) -> list[int]:
        """Exact sum of (n * x - sums)**2 for each vector."""
        away = self.n * x.astype(object) - np.array(self.sums, dtype=object)
        return (away**2).sum(axis=1).tolist()


def fit(groups: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on distinct vectors (weight, x). Components without variance are left out."""
    n, sums = totals(groups)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    products = moments(groups, "x", np.array([total // n for total in sums]))[1:, 1:]
    rest = np.array([total % n / n for total in sums])
    values, vectors = np.linalg.eigh(products / n - np.outer(rest, rest))
    values, vectors = values[::-1], vectors[:, ::-1]
    some = values[:components] > max(values[0], 0) * len(sums) * np.finfo(float).eps
    count = int(some.sum())
    return Whitening(n, sums, vectors[:, :count], values[:count], values[:count] / values.sum())


def whitened(rows: DataFrame, vector: str = "x", components: int = COMPONENTS, by_count: bool = True) -> DataFrame:
    """rows with n, deviation, whitened, explained and identity_error.

    vector names an array of whole numbers. Rows where it is null are left
    out, as are those whose vector is not as long as most (of equally common
    lengths the greatest counts). Each distinct vector weighs as many rows
    as it has, or 1 unless by_count. deviation is the exact squared distance
    from the mean, times n**2 (null above 38 digits); whitened and explained
    hold one entry for each component; identity_error is the largest entry
    of the whitened covariance minus the identity. Columns of rows named
    like the new ones are replaced.
    """
    new = ("n", "deviation", "whitened", "explained", "identity_error")
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.drop(*new).columns]).alias("row")
    x = F.col(f"`{vector}`").cast("array<bigint>")
    rows = rows.where(x.isNotNull()).select(kept, F.sha2(F.array_join(x.cast("array<string>"), ","), 256).alias("key"), x.alias("x"))
    groups = stored(rows.groupBy("key").agg(F.count("*").alias("rows"), F.any_value("x").alias("x")))
    common = groups.groupBy(F.size("x").alias("size")).agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    groups = groups.where(F.size("x") == (common.size if common else 0)).withColumn("weight", F.col("rows") if by_count else F.lit(1).cast("long"))
    model = fit(groups, components)

    @F.pandas_udf("deviation decimal(38, 0), whitened array<double>")
    def applied(batch: pd.Series) -> pd.DataFrame:
        matrix = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, len(model.sums)), dtype=int)
        deviation = [Decimal(d) if d < 10**38 else None for d in model.deviation(matrix)]
        return pd.DataFrame({"deviation": deviation, "whitened": list(model.apply(matrix))})

    done = stored(groups.select("key", "rows", "weight", applied("x").alias("found")).select("key", "rows", "weight", "found.*"))
    error = 0.0
    if len(model.variance):
        sums = moments(done, "whitened", np.zeros(len(model.variance))) / model.n
        error = float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(len(model.variance))).max())
    total = done.agg(F.sum("rows")).first()[0] or 0
    hot = [r.key for r in done.where(F.col("rows") > HOT_SHARE * total).select("key").collect()]
    joined = skew_join(rows.select("key", "row"), done.select("key", "deviation", "whitened"), "key", hot=hot)
    return joined.select(
        "row.*",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
