"""Diverse lists against a plain walk through all items."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.operators import scoring


def plainly(user: np.ndarray, items: np.ndarray, k: int, limit: float) -> list[int]:
    lengths = np.sqrt((items * items).sum(axis=1))
    taken: list[int] = []
    for item in sorted(range(len(items)), key=lambda i: (-(items[i] @ user), i)):
        alike = [round(items[item] @ items[t] / (lengths[item] * lengths[t]), 12) if lengths[item] * lengths[t] else 0 for t in taken]
        if len(taken) < k and all(a <= limit for a in alike):
            taken.append(item)
    return taken


@pytest.mark.parametrize("limit", [0.6, 0.99, 1.0])
def test_lists_equal_a_plain_walk(spark, limit):
    rnd = np.random.default_rng(8)
    # Made-up factors in whole 64ths, with copies, multiples and items without direction.
    items = rnd.integers(-40, 40, (400, 4)) / 64
    items[100:200], items[200:230], items[5] = items[:100], items[:30] * 2, 0
    users = np.vstack([rnd.integers(-40, 40, (12, 4)) / 64, np.zeros((1, 4))])
    item_rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "item_id int, features array<double>")
    user_rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "id bigint, features array<double>")
    found = scoring.diverse_top_k(user_rows, item_rows, 9, limit).toPandas().sort_values(["user_id", "rank"])
    for i, user in enumerate(users):
        rows = found[found["user_id"] == i]
        assert rows["item_id"].tolist() == plainly(user, items, 9, limit)
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1))
    assert scoring.diverse_top_k(user_rows, item_rows.limit(0)).count() == 0


def test_similar_items_run_out(spark):
    items = spark.createDataFrame([(i, [1.0 + i, 1.0 + i]) for i in range(500)], "item_id int, features array<double>")
    users = spark.createDataFrame([(1, [1.0, 0.0])], "id bigint, features array<double>")
    assert [r.item_id for r in scoring.diverse_top_k(users, items, 5).collect()] == [499]


def test_the_lists_of_many_users_leave_a_task_together(spark):
    items = spark.createDataFrame([(i, [1.0 + i, 5.0 - i]) for i in range(5)], "item_id int, features array<double>")
    users = spark.createDataFrame([(u, [1.0, u / 64]) for u in range(64)], "id bigint, features array<double>")
    frames = []

    class Users:
        """Stands for a table of users and hands the task function one batch of them."""

        sparkSession = spark

        def select(self, *_):
            return self

        repartition = select

        def mapInPandas(self, pick, _):
            frames.extend(pick(iter([users.toPandas()])))

    scoring.diverse_top_k(Users(), items, 3)
    assert len(frames) == 1 and frames[0]["user_id"].nunique() == 64
