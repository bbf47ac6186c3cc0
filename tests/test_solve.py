"""Least-squares half-steps against a direct numpy solve per user."""

from __future__ import annotations

import numpy as np

from reelrank.operators import solve


def test_fold_in_users_solves_the_normal_equations(spark):
    rng = np.random.default_rng(1)
    item_f = {i: rng.normal(size=3) for i in range(1, 8)}
    rows = [(1, 1, 4.0), (1, 2, 3.0), (1, 2, 3.0), (1, 9, 5.0), (2, 3, 1.0), (2, 4, 2.5), (3, 99, 2.0)]
    training = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    itf = spark.createDataFrame([(i, v.tolist()) for i, v in item_f.items()], "id bigint, features array<double>")
    got = {r.user_id: (r.n_u, np.array(r.features)) for r in solve.fold_in_users(training, itf, 0.1, 3).collect()}
    # User 3 rated only an item without factors; item 9 has none either.
    assert sorted(got) == [1, 2]
    for user in (1, 2):
        used = [(i, r) for u, i, r in rows if u == user and i in item_f]
        y = np.array([item_f[i] for i, _ in used])
        b = np.array([r for _, r in used]) @ y
        expected = np.linalg.solve(y.T @ y + 0.1 * len(used) * np.eye(3), b)
        assert got[user][0] == len(used)
        np.testing.assert_allclose(got[user][1], expected, rtol=1e-9)


def test_fold_in_items_mirrors_users(spark):
    user_f = {1: [1.0, 0.5], 2: [0.0, 2.0]}
    rows = [(1, 10, 4.0), (2, 10, 2.0), (3, 10, 5.0), (1, 11, 1.0)]
    training = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    uf = spark.createDataFrame(list(user_f.items()), "id bigint, features array<double>")
    got = {r.item_id: (r.n_i, r.features) for r in solve.fold_in_items(training, uf, 0.5, 2).collect()}
    x = np.array([user_f[1], user_f[2]])
    expected = np.linalg.solve(x.T @ x + 0.5 * 2 * np.eye(2), np.array([4.0, 2.0]) @ x)
    assert got[10][0] == 2
    np.testing.assert_allclose(got[10][1], expected, rtol=1e-9)


def test_sweeps_match_a_direct_alternation(spark):
    rng = np.random.default_rng(5)
    rows = [(int(u), int(i), float(rng.integers(1, 6))) for u in range(6) for i in range(5) if rng.random() < 0.7]
    rows.append((9, 99, 4.0))  # item 99 has no start factors, so user 9 never gets any
    start = {i: rng.normal(size=2) for i in range(5)}
    training = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    itf = spark.createDataFrame([(i, v.tolist()) for i, v in start.items()], "id bigint, features array<double>")
    got = {(r.side, r.id): np.array(r.features) for r in solve.als_sweeps(training, itf, 0.2, 2, 2).collect()}

    items = dict(start)
    for _ in range(2):
        users = {}
        for u in {r[0] for r in rows}:
            used = [(i, r) for uu, i, r in rows if uu == u and i in items]
            if used:
                y = np.array([items[i] for i, _ in used])
                users[u] = np.linalg.solve(y.T @ y + 0.2 * len(used) * np.eye(2), np.array([r for _, r in used]) @ y)
        items = {}
        for i in {r[1] for r in rows}:
            used = [(u, r) for u, ii, r in rows if ii == i and u in users]
            if used:
                x = np.array([users[u] for u, _ in used])
                items[i] = np.linalg.solve(x.T @ x + 0.2 * len(used) * np.eye(2), np.array([r for _, r in used]) @ x)
    expected = {("user", u): v for u, v in users.items()} | {("item", i): v for i, v in items.items()}
    assert sorted(got) == sorted(expected)
    for key, value in expected.items():
        np.testing.assert_allclose(got[key], value, rtol=1e-8)
