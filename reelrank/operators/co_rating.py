"""Items rated by the same users more often than chance would have it.

Pairs of items are never written out user by user, which a heavy user would
make explode. Items are dealt into groups. For each two groups one task counts
in a square matrix how many users rated both items of a pair, and keeps each
item's best companions there. An entry of a user's list is sent once for every
group, so what is sent grows with the ratings, however many items a user
rated, and the counts themselves never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.plans.storage import stored

#: Items in a group, at most: a task's matrix has this many rows and columns.
BLOCK = 4096
#: Pairs that a task counts at one time, about.
ENTRIES = 2_000_000
#: Users whose lists are sent together; times ``BLOCK`` it must fit in 32 bits.
USERS = 10_000

SCHEMA = "item_id int, rank int, other_id int, n_both long, score double"


def _log_ratio(both: np.ndarray, one: int, other: np.ndarray, users: int) -> np.ndarray:
    """Twice the log-likelihood ratio of the 2x2 tables of users by whether they rated each item."""

    def part(count: np.ndarray, row: np.ndarray | int, column: np.ndarray | int) -> np.ndarray:
        held = count > 0
        share = count * float(users) / np.where(held, np.asarray(row, float) * column, 1)
        return np.where(held, count * np.log(np.where(held, share, 1)), 0.0)

    neither = users - one - other + both
    mixed = part(one - both, one, users - other) + part(other - both, users - one, other)
    return 2 * (part(both, one, other) + mixed + part(neither, users - one, users - other))


def _count(matrix: np.ndarray, ones: np.ndarray, others: np.ndarray, entries: int) -> None:
    """Add each user's pairs of an item in ``ones`` and one in ``others``; both hold user * width + item, users in order."""
    width = len(matrix)
    (user, row), (other_user, column) = np.divmod(ones.astype(np.int64), width), np.divmod(others.astype(np.int64), width)
    first = np.searchsorted(other_user, user)
    n = np.searchsorted(other_user, user, "right") - first
    before = np.concatenate([[0], np.cumsum(n)])
    start = 0
    while start < len(row):
        stop = max(start + 1, int(np.searchsorted(before, before[start] + entries, "right")) - 1)
        size = n[start:stop]
        at = np.repeat(first[start:stop] - before[start:stop], size) + np.arange(before[start], before[stop])
        np.add.at(matrix.reshape(-1), np.repeat(row[start:stop] * width, size) + column[at], np.int32(1))
        start = stop


def co_rated(ratings: DataFrame, catalog: DataFrame, k: int = 50, block: int = BLOCK, entries: int = ENTRIES) -> DataFrame:
    """``item_id, rank, other_id, n_both, score``: each catalog item's k most significant companions.

    ``ratings`` has ``user_id, item_id``; repeated rows count once. Items
    must share two users at least, and more than chance would give
    them. Ties go to the smaller ``other_id``.
    """
    spark = ratings.sparkSession
    users = ratings.select("user_id").distinct().count()
    pairs = stored(ratings.join(catalog.select("item_id"), "item_id", "left_semi").select("user_id", "item_id").distinct(), "rated-pairs")
    # The catalog bounds the number of items, so their counts fit every task.
    items = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).orderBy("item_id").toArrow()
    ids, raters = items["item_id"].to_numpy(), items["n"].to_numpy()
    if not len(ids):
        return spark.createDataFrame([], SCHEMA)
    shared = spark.sparkContext.broadcast((ids, raters))
    groups = -(-len(ids) // block)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lists of many users, cut by group, once for every two groups."""
        for batch in batches:
            for start in range(0, len(batch), USERS):
                lists = batch["items"].slice(start, USERS)
                places = np.searchsorted(shared.value[0], lists.flatten().to_numpy())
                user = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                codes = (user * block + places // groups).astype(np.int32)
                parts = [codes[places % groups == group] for group in range(groups)]
                for one in range(groups):
                    for other in range(one, groups):
                        if len(parts[one]) and len(parts[other]):
                            yield pa.record_batch({
                                "one": pa.array([one], pa.int32()), "other": pa.array([other], pa.int32()),
                                "ones": pa.array([parts[one]], pa.list_(pa.int32())),
                                "others": pa.array([parts[other] if other != one else []], pa.list_(pa.int32())),
                            })

    def best(one: int, other: int, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The k best companions in group ``other`` of each item in group ``one``."""
        ids, raters = (values[other::groups] for values in shared.value)
        for row, (item, n) in enumerate(zip(*(values[one::groups] for values in shared.value))):
            both = matrix[row, : len(ids)].astype(np.int64)
            places = np.flatnonzero((both >= 2) & (both * float(users) > float(n) * raters) & (ids != item))
            score = _log_ratio(both[places], int(n), raters[places], users)
            order = np.lexsort((places, -score))[:k]
            if len(order):
                found = places[order]
                yield pa.record_batch({
                    "item_id": pa.array(np.full(len(order), item), pa.int32()), "other_id": pa.array(ids[found], pa.int32()),
                    "n_both": pa.array(both[found], pa.int64()), "score": score[order],
                })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by their groups; a matrix is settled when the next groups begin."""
        now, matrix = None, np.zeros((block, block), np.int32)

        def settled() -> Iterator[pa.RecordBatch]:
            if now is not None:
                yield from best(*now, matrix)
                if now[0] != now[1]:
                    yield from best(now[1], now[0], np.ascontiguousarray(matrix.T))

        for batch in batches:
            for one, other, ones, others in zip(batch["one"].to_pylist(), batch["other"].to_pylist(), batch["ones"], batch["others"]):
                if (one, other) != now:
                    yield from joined(settled())
                    now = one, other
                    matrix[:] = 0
                ones = ones.values.to_numpy()
                _count(matrix, ones, others.values.to_numpy() if other != one else ones, entries)
        yield from joined(settled())

    def joined(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Few large batches instead of many small ones."""
        while some := list(islice(rows, 1000)):
            yield from pa.Table.from_batches(some).combine_chunks().to_batches()

    lists = pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("items")).select("items")
    sent = lists.mapInArrow(deal, "one int, other int, ones array<int>, others array<int>")
    # A given number of tasks, which adaptive execution doesn't merge for their small size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = sent.repartition(tasks, "one", "other").sortWithinPartitions("one", "other").mapInArrow(
        count, "item_id int, other_id int, n_both long, score double"
    )
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "other_id")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "other_id", "n_both", "score")


#: Reference SQL (DuckDB dialect) over the ``ratings`` of the items in ``catalog``; it writes out all pairs.
CO_RATED_SQL = """
WITH every AS (SELECT DISTINCT user_id, item_id FROM ratings),
pairs AS (SELECT * FROM every WHERE item_id IN (SELECT item_id FROM ({catalog}))),
total AS (SELECT CAST(count(DISTINCT user_id) AS DOUBLE) AS users FROM every),
raters AS (SELECT item_id, CAST(count(*) AS DOUBLE) AS n FROM pairs GROUP BY item_id),
shared AS (
  SELECT a.item_id, b.item_id AS other_id, count(*) AS n_both
  FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL HAVING count(*) >= 2
), cells AS (
  SELECT item_id, other_id, n_both, users, a.n AS a, b.n AS b, unnest([
    [n_both, a.n, b.n], [a.n - n_both, a.n, users - b.n], [b.n - n_both, users - a.n, b.n],
    [users - a.n - b.n + n_both, users - a.n, users - b.n]]) AS c
  FROM shared JOIN raters a USING (item_id) JOIN raters b ON b.item_id = other_id, total
  WHERE n_both > a.n * b.n / users
), scored AS (
  SELECT item_id, other_id, n_both, 2 * sum(CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * users / (c[2] * c[3])) ELSE 0 END) AS score
  FROM cells GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_id, n_both, score
FROM scored WINDOW w AS (PARTITION BY item_id ORDER BY round(score, 9) DESC, other_id) QUALIFY row_number() OVER w <= 50
"""
