"""New ratings: one application per event, routed by user."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from reelrank.operators import appends
from reelrank.plans.appending import apply_events

EVENT_SCHEMA = "event_id bigint, user_id int, item_id int, rating double, ts_ms bigint, received_at timestamp"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def sample(spark):
    return events(
        spark,
        [
            (1, 0, 10, 0.0, 1_700_000_000_123, T0),  # the seed user's zero rating stays
            (1, 0, 10, 0.0, 1_700_000_000_123, T0 + dt.timedelta(minutes=3)),  # redelivery
            (2, 5, 11, float("nan"), 1_700_000_000_124, T0),
            (3, 5, 11, 4.0, 1_700_000_000_125, T0 + dt.timedelta(days=2)),  # re-rating adds a row
        ],
    )


def test_route_events_once_each(spark):
    routed = {r.event_id: r for r in appends.route_events(sample(spark)).collect()}
    assert sorted(routed) == [1, 2, 3]
    assert routed[1].target == "seed" and routed[2].target == "ratings"
    assert routed[3].split_key == 1_700_000_000_125
    digit = {r.event_id: r.split_key for r in appends.route_events(sample(spark), "digit").collect()}
    assert digit[3] == 5


def test_apply_events_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="applied-")
    seed_path, ratings_path = os.path.join(out, "seed"), os.path.join(out, "ratings")
    apply_events(sample(spark), seed_path, ratings_path)
    apply_events(sample(spark), seed_path, ratings_path)
    assert spark.read.parquet(seed_path).count() == 1
    assert spark.read.parquet(ratings_path).count() == 2
    later = events(spark, [(4, 8, 12, 3.0, 1_700_000_000_126, T0)])
    apply_events(later, seed_path, ratings_path)
    assert spark.read.parquet(ratings_path).count() == 3
