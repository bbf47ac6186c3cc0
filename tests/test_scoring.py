"""Bulk top-k scoring against the per-user window path, ties included."""

from __future__ import annotations

import random

from reelrank.operators import scoring


def factors(spark, rows):
    return spark.createDataFrame(rows, "id bigint, features array<double>")


def test_bulk_top_k_matches_window_path_with_ties(spark):
    rng = random.Random(7)
    # Multiples of 1/4 make many exact ties.
    users = [(u, [rng.randint(-4, 4) / 4 for _ in range(3)]) for u in range(40)]
    users.append((99, [0.0, 0.0, 0.0]))  # every score ties
    items = [(i, [rng.randint(-4, 4) / 4 for _ in range(3)]) for i in range(300, 0, -3)]
    uf, itf = factors(spark, users), factors(spark, items)
    item_rows = itf.selectExpr("CAST(id AS INT) AS item_id", "features")

    bulk = scoring.top_k_for_users(uf, item_rows, k=7)
    pairs = uf.selectExpr("CAST(id AS INT) AS user_id").crossJoin(item_rows.select("item_id"))
    brute = scoring.top_k(scoring.score_pairs(pairs, uf, itf), 7)

    def rows(df):
        return sorted(tuple(r) for r in df.select("user_id", "rank", "item_id", "score").collect())

    assert rows(bulk) == rows(brute)
    tied = [r for r in bulk.collect() if r.user_id == 99]
    assert [r.item_id for r in sorted(tied, key=lambda r: r.rank)] == [3, 6, 9, 12, 15, 18, 21]


def test_several_item_blocks_merge_exactly(spark):
    rng = random.Random(3)
    users = [(u, [rng.randint(-8, 8) / 8 for _ in range(4)]) for u in range(25)]
    items = [(i, [rng.randint(-8, 8) / 8 for _ in range(4)]) for i in range(1, 400)]
    uf = factors(spark, users)
    item_rows = factors(spark, items).selectExpr("CAST(id AS INT) AS item_id", "features")
    one = scoring.top_k_for_users(uf, item_rows, k=10)
    # 399 items of 5 values take about 16 KB: cut into four blocks.
    many = scoring.top_k_for_users(uf, item_rows, k=10, max_block_bytes=4000)
    assert len(scoring.item_blocks(item_rows, 4000)) == 4
    assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in many.collect())


def test_fewer_items_than_k_and_no_items(spark):
    uf = factors(spark, [(1, [1.0, 0.0])])
    items = spark.createDataFrame([(5, [1.0, 1.0]), (4, [2.0, 0.0])], "item_id int, features array<double>")
    got = [tuple(r) for r in scoring.top_k_for_users(uf, items, k=50).orderBy("rank").collect()]
    assert got == [(1, 1, 4, 2.0), (1, 2, 5, 1.0)]
    assert scoring.top_k_for_users(uf, items.limit(0), k=50).count() == 0


def test_excluded_items_never_ranked(spark):
    rng = random.Random(11)
    users = [(u, [rng.randint(-4, 4) / 4 for _ in range(3)]) for u in range(12)]
    items = [(i, [rng.randint(-4, 4) / 4 for _ in range(3)]) for i in range(1, 40)]
    exclusions = {u: sorted(rng.sample(range(1, 60), 25)) for u in range(0, 12, 2)}  # ids 40..59 are unknown
    exclusions[3] = list(range(1, 40))  # everything: no rows for user 3
    uf = spark.createDataFrame(
        [(u, f, exclusions.get(u)) for u, f in users], "id bigint, features array<double>, exclude array<int>"
    )
    item_rows = factors(spark, items).selectExpr("CAST(id AS INT) AS item_id", "features")
    got = sorted(tuple(r) for r in scoring.top_k_for_users(uf, item_rows, k=5).collect())

    expected = []
    for u, f in users:
        scored = [
            (sum(a * b for a, b in zip(f, g)), i) for i, g in items if i not in set(exclusions.get(u) or [])
        ]
        scored.sort(key=lambda t: (-t[0], t[1]))
        expected += [(u, r + 1, i, s) for r, (s, i) in enumerate(scored[:5])]
    assert got == sorted(expected)
