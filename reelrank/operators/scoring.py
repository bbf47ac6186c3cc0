"""Scoring with latent factors and top-k selection.

Two paths produce the same rows:

- ``score_pairs`` / ``top_k``: explicit (user, item) pairs scored by joins and
  a built-in dot product, ranked with a per-user window that Spark plans as
  a ``WindowGroupLimit`` (a partial top-k before the shuffle). Used for one
  user or a handful of pairs; it never leaves the JVM.
- ``top_k_for_users``: many users at once. Pairs are never materialised as
  rows: the candidate item factors are shipped to every task once (their
  number is bounded by the catalog and checked before shipping), and each
  task multiplies a block of user factors by the item matrix with numpy and
  keeps the k best per user. The users table is scanned in place, so the
  job has no shuffle. Beyond the size cap the items are cut into several
  blocks scored in turn, and a per-user top-k over the block winners merges
  them exactly.

Ties are always broken by the smaller ``item_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import dot
from reelrank.plans.storage import stored

TOP_K_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

# Largest item matrix shipped to tasks in one piece (bytes of float64 values).
DEFAULT_ITEM_BLOCK_BYTES = 64 * 1024 * 1024
# Score-matrix cells computed per numpy call inside a task.
_CELLS_PER_CHUNK = 4_000_000
# Items compared with each other at one time when near-identical ones are passed over.
_COMPARED = 128


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Score ``(user_id, item_id)`` pairs: the dot product of both factor vectors.

    Pairs with no factors on either side are dropped (inner joins). Ids
    compare as integers. Returns ``user_id, item_id, score``.
    """
    users = user_factors.select(F.col("id").alias("_uid"), F.col("features").alias("_uf"))
    items = item_factors.select(F.col("id").alias("_iid"), F.col("features").alias("_if"))
    joined = pairs.join(users, pairs["user_id"] == users["_uid"], "inner").join(
        items, pairs["item_id"] == items["_iid"], "inner"
    )
    return joined.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        dot("_uf", "_if").alias("score"),
    )


def score_user(user_id: int, candidates: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Score every candidate item for one user; no rows if the user has no factors.

    The user's factor row is fetched with a point lookup that reaches the
    Parquet scan as a pushed filter (one row of rank numbers), and enters the
    plan as a literal vector: the candidates are then scored by one
    projection after an equi-join with the item factors, with no join on the
    user side at all.
    """
    spark = candidates.sparkSession
    row = user_factors.where(F.col("id") == F.lit(user_id)).select("features").first()
    if row is None:
        return spark.createDataFrame([], "user_id int, item_id int, score double")
    user_vector = F.array(*[F.lit(float(x)) for x in row["features"]])
    items = item_factors.select(F.col("id").alias("_iid"), F.col("features").alias("_if"))
    scored_items = candidates.select("item_id").join(items, F.col("item_id") == F.col("_iid"), "inner")
    return scored_items.select(
        F.lit(user_id).cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        dot(user_vector, "_if").alias("score"),
    )


def rank_within_user(scored: DataFrame, k: int) -> DataFrame:
    """Keep each user's k best rows by score (ties by item id) with ``rank`` 1..k."""
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score"
    )


def top_k(scored: DataFrame, k: int = 50) -> DataFrame:
    """Top k of already scored ``user_id, item_id, score`` rows, per user."""
    return rank_within_user(scored, k)


# ---------------------------------------------------------------- many users


def _top_k_block(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row-wise top k of a score matrix whose columns are in ascending item order.

    Cells set to ``-inf`` (excluded items) are never returned. Returns
    ``(row, column, rank)`` arrays ordered by row, then score descending,
    then column ascending; exact ties at the cut go to the smaller column.
    """
    n_rows, n_cols = scores.shape
    kk = min(k, n_cols)
    if kk < n_cols:
        top = np.argpartition(-scores, kk - 1, axis=1)[:, :kk]
        kth = np.take_along_axis(scores, top, axis=1).min(axis=1)
        keep_cell = (scores >= kth[:, None]) & (scores > -np.inf)
    else:
        keep_cell = scores > -np.inf
    rows, cols = np.nonzero(keep_cell)
    vals = scores[rows, cols]
    order = np.lexsort((cols, -vals, rows))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(rows, np.arange(n_rows))
    rank = np.arange(rows.size) - starts[rows] + 1
    keep = rank <= kk
    return rows[keep], cols[keep], rank[keep]


def _scorer(item_ids_bc, item_matrix_bc, k: int, decimals: int | None):
    def score_partitions(batches):
        item_ids = item_ids_bc.value
        matrix = item_matrix_bc.value
        step = max(1, _CELLS_PER_CHUNK // max(1, matrix.shape[0]))
        for pdf in batches:
            if pdf.empty:
                continue
            users = pdf["user_id"].to_numpy()
            factors = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            excluded = pdf["exclude"].to_numpy() if "exclude" in pdf.columns else None
            for start in range(0, len(users), step):
                block = factors[start : start + step]
                scores = block @ matrix.T
                if decimals is not None:
                    scores = scores.round(decimals)
                if excluded is not None:
                    _mask_excluded(scores, excluded[start : start + step], item_ids)
                rows, cols, rank = _top_k_block(scores, k)
                yield pd.DataFrame(
                    {
                        "user_id": users[start : start + step][rows].astype(np.int32),
                        "rank": rank.astype(np.int32),
                        "item_id": item_ids[cols],
                        "score": scores[rows, cols],
                    }
                )

    return score_partitions


def _mask_excluded(scores: np.ndarray, excluded, item_ids: np.ndarray) -> None:
    """Set each row's excluded items (ids in ``excluded[row]``) to ``-inf``."""
    for row, ids in enumerate(excluded):
        if ids is None or len(ids) == 0:
            continue
        ids = np.asarray(ids, dtype=item_ids.dtype)
        pos = np.searchsorted(item_ids, ids)
        inside = pos < item_ids.size
        pos, ids = pos[inside], ids[inside]
        scores[row, pos[item_ids[pos] == ids]] = -np.inf


def item_ranges(items: DataFrame, max_block_bytes: int = DEFAULT_ITEM_BLOCK_BYTES) -> list[DataFrame]:
    """Cut items (``item_id, features``) into ranges of ids whose factors take ``max_block_bytes`` at most, about."""
    stats = items.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("r")).first()
    n_items, rank = int(stats["n"]), int(stats["r"] or 0)
    if n_items == 0:
        return []
    n_blocks = max(1, math.ceil(n_items * (rank + 1) * 8 / max_block_bytes))
    keyed = items.select(F.col("item_id").cast("int").alias("item_id"), "features")
    # Block edges need only be near even: the blocks are merged exactly, so
    # a small rank error keeps the quantile sketch small on a large catalog.
    probs = [i / n_blocks for i in range(1, n_blocks)]
    bounds = sorted(set(keyed.approxQuantile("item_id", probs, 0.001))) if n_blocks > 1 else []
    lows = [F.lit(True), *(F.col("item_id") > int(b) for b in bounds)]
    highs = [*(F.col("item_id") <= int(b) for b in bounds), F.lit(True)]
    return [keyed.where(low & high) for low, high in zip(lows, highs)]


def ship_items(items: DataFrame) -> tuple[Broadcast, Broadcast]:
    """Send one range of items to the executors: their ids in order, and a matrix of their factors."""
    local = items.orderBy("item_id").toPandas()
    ids = local["item_id"].to_numpy().astype(np.int32)
    matrix = np.array(local["features"].tolist(), np.float64).reshape(len(ids), -1)
    sc = items.sparkSession.sparkContext
    return sc.broadcast(ids), sc.broadcast(matrix)


def item_blocks(items: DataFrame, max_block_bytes: int = DEFAULT_ITEM_BLOCK_BYTES) -> list:
    """All items on the executors in bounded blocks, ``(ids, matrix)`` each, to be reused by many scoring runs."""
    return [ship_items(part) for part in item_ranges(items, max_block_bytes)]


def top_k_in_turn(
    users: DataFrame, items: DataFrame, k: int = 50, decimals: int | None = None, max_block_bytes: int = DEFAULT_ITEM_BLOCK_BYTES
) -> DataFrame:
    """As ``top_k_with_blocks``, but with one block of ``items`` in memory at a time.

    Each block's winners are stored before the next block is sent. Merging them is
    exact, because every overall winner is a winner of its block.
    """
    parts = item_ranges(items, max_block_bytes)
    if len(parts) <= 1:
        return top_k_with_blocks(users, [ship_items(part) for part in parts], k, decimals)
    winners = []
    for part in parts:
        block = ship_items(part)
        winners.append(stored(top_k_with_blocks(users, [block], k, decimals), "block-winners"))
        for sent in block:
            sent.destroy()
    return rank_within_user(reduce(DataFrame.union, winners).drop("rank"), k)


def top_k_with_blocks(users: DataFrame, blocks: list, k: int = 50, decimals: int | None = None) -> DataFrame:
    """Top k per user (``id, features``) against prepared item blocks; see ``item_blocks``.

    When ``users`` has a column ``exclude`` (array of item ids), those items
    are left out of that user's ranking. With ``decimals``, scores are rounded
    before they are ranked, so that equal ones tie whatever the order of summing.
    """
    spark = users.sparkSession
    if not blocks:
        return spark.createDataFrame([], TOP_K_SCHEMA)
    exclude = [F.col("exclude").cast("array<int>").alias("exclude")] if "exclude" in users.columns else []
    user_rows = users.select(F.col("id").cast("int").alias("user_id"), F.col("features"), *exclude)
    # Scoring costs (#items x rank) multiply-adds per user, far more than
    # moving a user's factor row, so hash the users over all shuffle partitions
    # (a given number, which adaptive execution doesn't merge for their small size).
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    user_rows = user_rows.repartition(tasks, "user_id")
    parts = [user_rows.mapInPandas(_scorer(ids, matrix, k, decimals), TOP_K_SCHEMA) for ids, matrix in blocks]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    if len(parts) == 1:
        return merged
    return rank_within_user(merged.drop("rank"), k)


def similar_items(items: DataFrame, k: int = 50, decimals: int = 12) -> DataFrame:
    """The k items nearest to each item by the cosine of their factors: ``item_id, rank, similar_id, similarity``.

    Items (``item_id, features``) whose factors are all zero have no
    direction: they get no rows and are in no other item's list. An item is
    never similar to itself, and ties go to the smaller ``similar_id``.
    """
    # Dividing by the largest factor first keeps the squares of very small and very large ones exact.
    largest = F.array_max(F.transform("features", lambda x: F.abs(x.cast("double"))))
    scaled = items.where(largest > 0).select("item_id", F.transform("features", lambda x: x / largest).alias("features"))
    length = F.sqrt(dot("features", "features"))
    unit = scaled.select("item_id", F.transform("features", lambda x: x / length).alias("features"))
    queries = unit.select(F.col("item_id").alias("id"), "features", F.array("item_id").alias("exclude"))
    return top_k_in_turn(queries, unit, k, decimals).select(
        F.col("user_id").alias("item_id"), "rank", F.col("item_id").alias("similar_id"), F.col("score").alias("similarity")
    )


def _pick_diverse(order: Iterator[np.ndarray], unit: np.ndarray, k: int, limit: float) -> list[int]:
    """Items taken from ``order``, best first, each unlike all taken before it."""
    taken: list[int] = []
    for items in order:
        # What the earlier steps took rules out most of this one at once.
        if taken:
            items = items[((unit[items] @ unit[taken].T).round(12) <= limit).all(axis=1)]
        before = len(taken)
        for start in range(0, len(items), _COMPARED):
            some = items[start : start + _COMPARED]
            if len(taken) > before:
                some = some[((unit[some] @ unit[taken[before:]].T).round(12) <= limit).all(axis=1)]
            fits = (unit[some] @ unit[some].T).round(12) <= limit
            left = np.ones(len(some), bool)
            while left.any():
                best = int(left.argmax())
                taken.append(int(some[best]))
                if len(taken) == k:
                    return taken
                left &= fits[best]
                left[best] = False
    return taken


def _by_score(scores: np.ndarray, first: int) -> Iterator[np.ndarray]:
    """All columns by falling score, then column, a few at first and ever more."""
    done, size = 0, first
    while done < len(scores):
        if size < len(scores):
            least = np.partition(scores, len(scores) - size)[len(scores) - size]
            found = np.flatnonzero(scores >= least)
        else:
            found = np.arange(len(scores))
        found = found[np.argsort(-scores[found], kind="stable")]
        yield found[done:]
        done, size = len(found), 8 * size


def diverse_top_k(users: DataFrame, items: DataFrame, k: int = 50, limit: float = 0.99) -> DataFrame:
    """Each user's k best items, none more similar than ``limit`` to a better one in the list.

    Columns as in ``top_k_for_users``. Similarity is the cosine of the items' factors, rounded to 12
    decimals; items whose factors are all zero are like no other. Every task holds
    all items, whose number the catalog bounds.
    """
    blocks = item_blocks(items)
    if not blocks:
        return users.sparkSession.createDataFrame([], TOP_K_SCHEMA)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = np.concatenate([ids.value for ids, _ in blocks])
        matrix = np.concatenate([matrix.value for _, matrix in blocks])
        scaled = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), np.finfo(float).tiny)
        unit = scaled / np.maximum(np.sqrt((scaled * scaled).sum(axis=1, keepdims=True)), np.finfo(float).tiny)
        for batch in batches:
            lists, found = [], []
            for features in batch["features"]:
                scores = matrix @ np.asarray(features, np.float64)
                lists.append(_pick_diverse(_by_score(scores, 4 * k), unit, k, limit))
                found.append(scores[lists[-1]])
            if lists:
                sizes = [len(taken) for taken in lists]
                yield pd.DataFrame({
                    "user_id": np.repeat(batch["id"].to_numpy().astype(np.int32), sizes),
                    "rank": np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in sizes]),
                    "item_id": ids[np.concatenate(lists)], "score": np.concatenate(found),
                })

    tasks = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return users.select("id", "features").repartition(tasks, "id").mapInPandas(pick, TOP_K_SCHEMA)


def top_k_for_users(
    users: DataFrame,
    items: DataFrame,
    k: int = 50,
    max_block_bytes: int = DEFAULT_ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Top k items for every user in ``users`` (``id, features``) among ``items`` (``item_id, features``).

    Returns ``user_id, rank, item_id, score`` with ranks 1..min(k, #items)
    and no gaps.
    """
    return top_k_in_turn(users, items, k, max_block_bytes=max_block_bytes)
