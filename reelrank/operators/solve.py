"""Least-squares half-steps of alternating least squares, and fixed-start sweeps.

For every user u with training rows whose item has factors y_i, the user
half-step solves

    (sum_i y_i y_i^T + lambda * n_u * I) x_u = sum_i r_ui y_i

and the item half-step is the mirror image. The normal equations are built
by Spark: each training row contributes the upper triangle of y y^T and the
vector r*y, and a hash aggregate keyed on the user sums them. That aggregate
is partial per task before the shuffle, so a user with a tenth of all rows
still sends one row per task. Only the final rank x rank solve runs in
Python: a vectorised pandas UDF solving a whole Arrow batch of systems with
one ``numpy.linalg.solve`` call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _solver(rank: int):
    upper = np.triu_indices(rank)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(gram: pd.Series, rhs: pd.Series, reg: pd.Series) -> pd.Series:
        g = np.stack(gram.to_numpy()).astype(np.float64)
        b = np.stack(rhs.to_numpy()).astype(np.float64)
        a = np.zeros((len(g), rank, rank))
        a[:, upper[0], upper[1]] = g
        a[:, upper[1], upper[0]] = g
        diag = np.arange(rank)
        a[:, diag, diag] += reg.to_numpy().astype(np.float64)[:, None]
        x = np.linalg.solve(a, b[..., None])[..., 0]
        return pd.Series(list(x))

    return solve


def solve_side(rows: DataFrame, key: str, other_key: str, other_factors: DataFrame, lam: float, rank: int) -> DataFrame:
    """Solve one side's factors from ``rows`` (``key, other_key, rating``) and the other side's factors.

    ``other_factors`` holds ``id, features``. Rows whose other side has no
    factors are left out; a key left with no rows gets no factors. Returns
    ``<key>, n, features`` with ``n`` the number of rows used.
    """
    other = other_factors.select(F.col("id").alias("_oid"), F.col("features").alias("_f"))
    joined = rows.join(other, rows[other_key] == other["_oid"], "inner")
    f = [F.col("_f")[i].cast("double") for i in range(rank)]
    r = F.col("rating").cast("double")
    gram_terms = [(f[i] * f[j]).alias(f"_g{i}_{j}") for i in range(rank) for j in range(i, rank)]
    rhs_terms = [(r * f[i]).alias(f"_b{i}") for i in range(rank)]
    terms = joined.select(F.col(key), *gram_terms, *rhs_terms)
    sums = terms.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"_g{i}_{j}").alias(f"_g{i}_{j}") for i in range(rank) for j in range(i, rank)],
        *[F.sum(f"_b{i}").alias(f"_b{i}") for i in range(rank)],
    )
    gram = F.array(*[F.col(f"_g{i}_{j}") for i in range(rank) for j in range(i, rank)])
    rhs = F.array(*[F.col(f"_b{i}") for i in range(rank)])
    reg = F.lit(float(lam)) * F.col("n").cast("double")
    return sums.select(
        F.col(key).cast("int").alias(key),
        F.col("n").cast("bigint").alias("n"),
        _solver(rank)(gram, rhs, reg).alias("features"),
    )


def fold_in_users(training: DataFrame, item_factors: DataFrame, lam: float = 0.1, rank: int = 8) -> DataFrame:
    """User factors given fixed item factors: ``user_id, n_u, features``."""
    solved = solve_side(training, "user_id", "item_id", item_factors, lam, rank)
    return solved.withColumnRenamed("n", "n_u")


def fold_in_items(training: DataFrame, user_factors: DataFrame, lam: float = 0.1, rank: int = 8) -> DataFrame:
    """Item factors given fixed user factors: ``item_id, n_i, features``."""
    solved = solve_side(training, "item_id", "user_id", user_factors, lam, rank)
    return solved.withColumnRenamed("n", "n_i")


def als_sweeps(
    training: DataFrame,
    item_factors: DataFrame,
    lam: float = 0.1,
    sweeps: int = 3,
    rank: int = 8,
) -> DataFrame:
    """Alternate user and item half-steps ``sweeps`` times from the given item factors.

    Each half-step's factors are checkpointed into the session's checkpoint
    folder, which cuts the lineage (it would otherwise grow by two joins and
    two aggregates per sweep) and lets a lost executor resume from the last
    half-step instead of the first. Returns ``side, id, features``.
    """
    rows = training.select("user_id", "item_id", "rating").persist()
    try:
        items = item_factors.select(F.col("id").cast("int").alias("id"), "features")
        users = None
        for _ in range(sweeps):
            users = fold_in_users(rows, items, lam, rank).select(
                F.col("user_id").alias("id"), "features"
            ).checkpoint()
            items = fold_in_items(rows, users, lam, rank).select(
                F.col("item_id").alias("id"), "features"
            ).checkpoint()
        if users is None:
            users = rows.sparkSession.createDataFrame([], "id int, features array<double>")
        return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
            items.select(F.lit("item").alias("side"), "id", F.col("features").cast("array<double>"))
        )
    finally:
        rows.unpersist()
