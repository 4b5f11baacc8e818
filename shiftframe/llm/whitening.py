"""Whitening of embedding vectors by exactly computed covariances.

A covariance follows from variances alone: Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b).
So every task sums the squares of all dimensions and of all sums of two
dimensions, in whole numbers; Spark adds the sums up, and the driver gets one
number per pair of dimensions, whatever the number of vectors.

Entries are rounded to a grid first, which makes all sums exact: they don't
depend on the order of rows, and no digits cancel.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftframe.session import materialize

#: Entries beyond this can't be placed on the grid exactly.
LARGEST_ENTRY = 2.0 ** 31
ROWS_AT_ONCE = 4096
DIGITS = 38


def on_grid(vector: Column, scale: int, offset: int) -> Column:
    """A vector's entries as whole numbers: ``floor(scale * entry) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(scale)).cast("long") + F.lit(offset).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers within the grid."""
    within = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(LARGEST_ENTRY), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & within, F.lit(False))


def _matrices(batches, dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        rows = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
        for start in range(0, len(rows), ROWS_AT_ONCE):
            yield rows[start:start + ROWS_AT_ONCE]


def _room_for_squares(values: np.ndarray, terms: int, factor: int = 1) -> np.ndarray:
    """``values``, as Python's unbounded numbers where ``terms`` squares of ``factor`` times them could overflow."""
    most = factor * (int(np.abs(values).max(initial=0)) + 1)
    return values.astype(object) if terms * most * most >= 2 ** 63 else values


def _sums(vectors: DataFrame, dims: int, of_block, indexes: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Exact totals over all vectors of what ``of_block`` sums up, one for each of ``indexes``."""
    def per_task(batches):
        total = np.zeros(len(indexes), dtype=object)
        for block in _matrices(batches, dims):
            total = total + of_block(block).astype(object)
        first, second = zip(*indexes)
        yield pa.record_batch([pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                               pa.array([Decimal(int(t)) for t in total], pa.decimal128(DIGITS, 0))], ["i", "j", "total"])

    parts = vectors.select("x").mapInArrow(per_task, f"i int, j int, total decimal({DIGITS},0)")
    return {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}


def covariances(vectors: DataFrame, dims: int, n: int) -> tuple[list[int], np.ndarray]:
    """The sum of each dimension of ``x``, and the covariance matrix (divisor ``n``).

    Squares are taken of values less the whole part of their mean; what is left of
    the mean is then taken off exactly: with u such a value and r the sum of all u,
    the sum of (n u - r)^2 is n (n sum(u^2) - r^2).
    """
    totals = _sums(vectors, dims, lambda x: _room_for_sum(x).sum(axis=0), [(i, i) for i in range(dims)])
    sums = [totals[i, i] for i in range(dims)]
    centre = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s % n for s in sums]

    def squares(x):
        u = x - centre
        u = _room_for_squares(u, len(u), factor=2)
        found = []
        for i in range(dims):
            both = u[:, i:] + u[:, i:i + 1]
            both[:, 0] = u[:, i]
            found.append((both * both).sum(axis=0))
        return np.concatenate(found)

    pairs = [(i, j) for i in range(dims) for j in range(i, dims)]
    raw = _sums(vectors, dims, squares, pairs)
    centred = {(i, j): n * raw[i, j] - (rest[i] if i == j else rest[i] + rest[j]) ** 2 for i, j in pairs}
    matrix = np.empty((dims, dims))
    for i, j in pairs:
        twice = 2 * centred[i, i] if i == j else centred[i, j] - centred[i, i] - centred[j, j]
        matrix[i, j] = matrix[j, i] = twice / (2 * n * n)
    return sums, matrix


def _room_for_sum(x: np.ndarray) -> np.ndarray:
    return x.astype(object) if len(x) * (int(np.abs(x).max(initial=0)) + 1) >= 2 ** 63 else x


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance matrix, largest first, and their unit vectors as columns.

    Of the two signs a vector can have, the one that makes its largest entry positive is taken.
    """
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1], axes[:, ::-1]
    return values, axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])


def whiten(rows: DataFrame, vector: str = "embedding", keep: list[str] = ("vec_id",), components: int = 8,
           scale: int = 1024, offset: int = 0) -> DataFrame:
    """Each vector's coordinates on the main axes of all vectors, scaled to variance 1.

    Returns the columns ``keep`` with ``component`` (from 1, by falling variance),
    ``n`` (vectors that count), ``deviation`` (squared distance of n times the
    gridded vector from the sum of all, exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    covariances of the result, measured, are from those of independent values of
    variance 1).

    Vectors that are null or empty, or hold null, NaN, infinite or huge entries
    (from 2^31 on) don't count and have no result; nor have those whose length
    isn't the most frequent one.  Repeated rows count as often as they occur.
    ``whitened`` is null on an axis without variance, as when all vectors are
    equal, and ``deviation`` where it has over 38 digits.  Without any usable
    vector the result is empty.
    """
    found = (rows.filter(usable(F.col(vector)))
             .select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), on_grid(F.col(vector), scale, offset).alias("x")))
    lengths = found.groupBy(F.size("x").alias("dims")).count()
    dims, n = lengths.orderBy(F.desc("count"), F.desc("dims")).first() or (0, 0)
    vectors = found.filter(F.size("x") == dims)
    placed_schema = T.StructType([found.schema["row"], T.StructField("deviation", T.DecimalType(DIGITS, 0)),
                                  T.StructField("coordinates", T.ArrayType(T.DoubleType()))])
    if not n:
        placed, identity_error, explained = rows.sparkSession.createDataFrame([], placed_schema), 0.0, [0.0]
    else:
        sums, matrix = covariances(vectors, dims, n)
        values, axes = principal_axes(matrix)
        trace = float(matrix.trace())
        count = min(components, dims)
        # Variance within the rounding errors of the eigenvalues is none.
        varied = [k for k in range(count) if values[k] > trace * dims * 1e-15]
        weights = axes[:, varied] / np.sqrt(values[varied])
        placed = materialize(vectors.mapInArrow(_placing(sums, n, weights, count), placed_schema))
        identity_error = _distance_from_identity(placed, len(varied))
        explained = [float(v) / trace if trace else 0.0 for v in values[:count]]
    return (placed.select("row.*", "deviation", F.posexplode("coordinates").alias("at", "whitened"))
            .select(*[F.col(f"`{c}`") for c in keep], (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(F.array(*map(F.lit, explained)), F.col("at")).alias("explained"),
                    F.lit(identity_error).alias("identity_error")))


def _placing(sums: list[int], n: int, weights: np.ndarray, count: int):
    """The function that gives each vector of a batch its exact deviation and its coordinates."""
    dims = len(sums)
    centre, rest = (np.array([f(s, n) for s in sums], dtype=np.int64) for f in (int.__floordiv__, int.__mod__))

    def place(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                u = next(_matrices([part], dims)) - centre
                wide = _room_for_squares(u, dims, factor=n) * n - rest
                deviation = [Decimal(int(d)) if d < 10 ** DIGITS else None for d in (wide * wide).sum(axis=1)]
                coordinates = np.full((len(u), count), np.nan)
                coordinates[:, :weights.shape[1]] = (u - rest / n) @ weights
                yield pa.record_batch([
                    part.column(0), pa.array(deviation, pa.decimal128(DIGITS, 0)),
                    pa.ListArray.from_arrays(np.arange(0, len(u) * count + 1, count, dtype=np.int32),
                                             pa.array(coordinates.ravel(), from_pandas=True))],
                    ["row", "deviation", "coordinates"])
    return place


def _distance_from_identity(placed: DataFrame, count: int) -> float:
    """Largest difference between the coordinates' covariances and the identity matrix."""
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    at = [F.get("coordinates", F.lit(i)) for i in range(count)]
    if not pairs:
        return 0.0
    found = placed.agg(*[F.covar_pop(at[i], at[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
