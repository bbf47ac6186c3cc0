"""As-of joins, submitted ratings and genre audiences."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from conftest import duck
from reelrank.operators import co_rating
from reelrank.operators.asof import latest_before
from reelrank.plans import activity, catalog, storage
from reelrank.sources import tables


def test_every_event_gets_the_latest_earlier_mark(spark):
    rnd = random.Random(3)
    marks = [(rnd.randrange(4), rnd.randrange(-50, 300), i) for i in range(120)]
    events = [(rnd.randrange(5), rnd.randrange(-60, 320), i) for i in range(400)]
    found = latest_before(
        spark.createDataFrame(events, "who int, at long, event int"), spark.createDataFrame(marks, "who int, at long, mark long"), "who", "mark", 30
    )
    expected = {e: max([(t, m) for w, t, m in marks if w == who and t <= at], default=(0, None))[1] for who, at, e in events}
    assert {r.event: r.mark for r in found.collect()} == expected and found.count() == 400


def test_submissions_are_dated_when_stored(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0, 5, 0.0), (2, 7, 5, float("nan")), (3, 7, 5, 4.0)], "event_id long, user_id int, item_id int, rating double")
    start = time.time_ns() // 1_000_000
    stored = {r.event_id: r for r in activity.store_submissions(rows, str(tmp_path)).collect()}
    activity.store_submissions(rows.where("event_id = 3").withColumn("event_id", rows.event_id + 1), str(tmp_path))
    end = time.time_ns() // 1_000_000
    assert (stored[1].target, stored[1].ts_ms) == ("seed", None)
    assert stored[2].target == "ratings" and start <= stored[2].ts_ms <= end
    ratings = spark.read.parquet(f"{tmp_path}/ratings")
    assert ratings.count() == 3 and ratings.where("split_key = ts_ms AND split_key >= 8").count() == 3
    assert spark.read.parquet(f"{tmp_path}/seed").columns == ["event_id", "user_id", "item_id", "rating"]


def test_audiences_are_near_and_grow_by_summaries(spark, small, tmp_path):
    exact = {(r[0], r[1] and str(r[1])[:10]): r[2:] for r in duck(small).execute(catalog.GENRE_AUDIENCE_SQL).fetchall()}
    found = {(r.genre, r.month and str(r.month)): (r.n_ratings, r.n_users) for r in catalog.genre_audience(spark, small).collect()}
    assert found.keys() == exact.keys()
    assert all(found[key][0] == n for key, (n, _) in exact.items())
    off = np.array([(found[key][1], users) for key, (_, users) in exact.items()], float)
    assert (np.abs(off[:, 0] - off[:, 1]) <= np.maximum(2, 0.1 * off[:, 1])).all()

    ratings, genres = tables.ratings(spark, small), catalog.item_genres(tables.movie_lines(spark, small))
    for part in (ratings.where("user_id < 50"), ratings.where("user_id >= 50"), ratings.where("user_id < 0")):
        catalog.add_to_audience(part, genres, f"{tmp_path}/summary")
    again = {(r.genre, r.month and str(r.month)): (r.n_ratings, r.n_users) for r in catalog.audience(spark.read.parquet(f"{tmp_path}/summary")).collect()}
    assert again.keys() == found.keys() and all(abs(again[key][1] - found[key][1]) <= max(2, 0.1 * found[key][1]) for key in found)


def test_shared_blocks_count_as_one(spark):
    rnd = random.Random(2)
    # Made-up ratings, some of them repeated; one user rates everything.
    rows = [(u, rnd.choice(range(0, 90, 3))) for u in range(60) for _ in range(rnd.randrange(12))] * 2 + [(99, i) for i in range(0, 90, 3)]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int").repartition(3)
    items = ratings.select("item_id").distinct().where("item_id != 6")
    whole = co_rating.co_rated(ratings, items, 5)
    split = co_rating.co_rated(ratings, items, 5, block=4, entries=40)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect())) != []
    scores = {(r.item_id, r.other_id): r.score for r in whole.collect()}
    assert all(scores.get((b, a), s) == s for (a, b), s in scores.items())
    assert co_rating.co_rated(ratings.limit(0), items).count() == 0


def test_what_is_stored_grows_with_the_ratings(spark, monkeypatch):
    # Made-up ratings: one user rates 400 items.
    ratings = spark.createDataFrame([(u, i) for u in (1, 2) for i in range(400)], "user_id int, item_id int")
    kept, store = [], co_rating.stored
    monkeypatch.setattr(co_rating, "stored", lambda df, name: kept.append(store(df, name)) or kept[-1])
    co_rating.co_rated(ratings, ratings.select("item_id").distinct(), 5, block=4)
    entries = [F.size(c) if kind.startswith("array") else F.lit(1) for table in kept for c, kind in table.dtypes[-1:]]
    assert sum(table.agg(F.sum(n)).first()[0] for table, n in zip(kept, entries)) <= 2 * ratings.count()
