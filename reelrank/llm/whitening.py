"""Whiten embeddings: project them on their principal components, each with variance one.

Tasks reduce the vectors to their sums and then to their centred scatter
matrix, whose size depends on the dimension alone. Its pivoted Cholesky
factor ``L`` is a triangle with ``L L' = V``; one-sided Jacobi rotations make the
factor's columns orthogonal without forming ``V`` again, which keeps small
eigenvalues exact. The squared lengths of the rotated columns are then the eigenvalues,
and the columns, brought to length one, the components.

Entries are taken as whole numbers, ``floor(1024 c) + 100000``, so sums and
deviations are exact and don't depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Rows that a task unpacks together.
ROWS = 4096
#: A pivot or eigenvalue below this share of the largest is rounding, not variance.
NEGLIGIBLE = 1e-13


@dataclass
class Whitening:
    """What the fit learns: ``components`` has one column for each of the falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be whitened.

    Null vectors and those with null, infinite or NaN entries are left out,
    and so are those whose length isn't the most frequent one (the longest of equally frequent ones).
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite)
    lengths = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("embedding") == (lengths["length"] if lengths else 0))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and whole-numbered entries of the batches' vectors, a matrix at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            flat = part["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part["vec_id"], np.floor(SCALE * flat).astype(np.int64).reshape(len(part), -1) + SHIFT


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``measure`` adds up for a matrix of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(measure(x).ravel() for _, x in _entries(batches))
        if np.ndim(sums):
            yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    rows = vectors.mapInArrow(partial, f"place long, amount {kind}").groupBy("place").agg(F.sum("amount")).collect()
    return np.array([amount for _, amount in sorted(rows)])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L L' = matrix``, its largest pivots first, with as many columns as the matrix has rank.

    Rows keep the matrix's order, so ``L`` is a triangle up to their permutation.
    """
    rest, columns = matrix.copy(), []
    least = NEGLIGIBLE * max(matrix.diagonal().max(initial=0), 0)
    for _ in range(len(matrix)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        # What is left of a used row and column is rounding.
        rest[pivot], rest[:, pivot] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal to rounding.

    Each step rotates disjoint pairs of columns at once; a sweep's steps
    meet every pair, as in a round-robin tournament.
    """
    columns = factor.copy()
    if columns.shape[1] % 2:
        columns = np.column_stack([columns, np.zeros(len(columns))])
    size = columns.shape[1]
    seats = np.arange(size)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(size - 1):
            left, right = seats[: size // 2], seats[size // 2 :][::-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            lengths = np.sqrt(aa * bb)
            skewed = np.abs(ab) > 1e-16 * lengths
            worst = max(worst, (np.abs(ab[skewed]) / lengths[skewed]).max(initial=0))
            ratio = np.where(skewed, (bb - aa) / np.where(skewed, 2 * ab, 1), np.inf)
            tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-15 * len(columns):
            break
    return columns


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The components of all ``usable`` vectors; fewer than asked for where the vectors vary in fewer directions."""
    sums = _total(vectors, lambda x: np.append(x.sum(0), len(x)), "long")
    if not len(sums):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = int(sums[-1]), sums[:-1]
    # Whole numbers next to the means keep the products exact; the remainders come off afterwards.
    centre = np.round(sums / n).astype(np.int64)
    rest = (sums - n * centre) / n

    def scatter(x: np.ndarray) -> np.ndarray:
        off = (x - centre).astype(np.float64)
        return off.T @ off

    covariance = _total(vectors, scatter, "double").reshape(len(sums), -1) / n - np.outer(rest, rest)
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (rotated * rotated).sum(0)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > NEGLIGIBLE * variances.max(initial=0)]
    return Whitening(n, sums, rotated[:, order] / np.sqrt(variances[order]), variances[order], float(np.trace(covariance)))


def _whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    centre = model.sums // model.n
    off = (x - centre) - (model.sums - model.n * centre) / model.n
    return off @ model.components / np.sqrt(model.variances)


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of all whitened vectors is from the identity, at its worst entry."""
    size = len(model.variances)

    def scatter(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([_whitened(x, model), np.ones(len(x))])
        return white.T @ white

    if not size:
        return None
    sums = _total(vectors, scatter, "double").reshape(size + 1, -1) / model.n
    return float(np.abs(sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(size)).max())


def _square_sums(x: np.ndarray) -> list[Decimal]:
    """The exact sum of squares of every row, in halves of 26 bits that can't overflow."""
    high, low = x >> 26, x & ((1 << 26) - 1)
    parts = zip(*((a * b).sum(1).tolist() for a, b in ((high, high), (high, low), (low, low))))
    return [Decimal((hh << 52) + (hl << 27) + ll) for hh, hl, ll in parts]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every vector.

    ``deviation`` is the exact sum of ``(n x - sums)^2`` over the dimensions,
    a decimal, and ``whitened`` an array with one number a component.
    """

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _entries(batches):
            yield pa.record_batch({
                "vec_id": ids, "deviation": pa.array(_square_sums(model.n * x - model.sums), pa.decimal128(38, 0)),
                "whitened": pa.array(list(_whitened(x, model)), pa.list_(pa.float64())),
            })

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(projected, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, with the quality of the fit.

    Columns: ``vec_id, component`` (from 1, by falling variance), ``n`` (the
    vectors of the fit), ``deviation`` (null beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``. Rows that repeat a
    vector or an id count each time. Without vectors, or where all are
    equal, no direction varies and there are no rows.
    """
    vectors = usable(vectors)
    model = fit(vectors, components)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(vectors, model)).cast("double").alias("identity_error"),
    )
