"""Properties of splits and appends over generated rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelrank.operators import appends, splits

TS = st.one_of(
    st.integers(min_value=-(10**12), max_value=10**12),  # seconds, milliseconds and negatives
    st.sampled_from([-13, -10, -1, 0, 6, 7, 8, 17, 2**62]),
)
ROWS = st.lists(
    st.tuples(st.integers(0, 20), st.integers(1, 30), st.sampled_from([0.0, 0.5, 3.0, 5.0]), TS),
    min_size=0,
    max_size=40,
)


def truncated_digit(ts: int) -> int:
    return int(math.fmod(ts, 10))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_splits_are_disjoint_and_complete(spark, rows):
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double, ts bigint")
    labeled = splits.assign_splits(df).collect()
    assert len(labeled) == len(rows)
    for r in labeled:
        assert r.split_key == truncated_digit(r.ts)
        expected = "train" if r.split_key < 6 else "validation" if r.split_key < 8 else "test"
        assert r.split == expected
    sizes = [splits.train_split(df).count(), splits.validation_split(df).count(), splits.test_split(df).count()]
    assert sum(sizes) == len(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    events=st.lists(
        st.tuples(st.integers(1, 15), st.integers(0, 3), st.integers(1, 9), st.sampled_from([0.0, 4.0, float("nan")])),
        max_size=30,
    )
)
def test_appends_conserve_rows(spark, events):
    import datetime as dt

    # The same event id always carries the same content, as redeliveries do.
    first = {}
    for eid, user, item, rating in events:
        first.setdefault(eid, (user, item, rating))
    rows = [(eid, *first[eid], 1_700_000_000_000 + eid, dt.datetime(2024, 1, 1, 0, i)) for i, (eid, *_r) in enumerate(events)]
    ev = spark.createDataFrame(rows, "event_id bigint, user_id int, item_id int, rating double, ts_ms bigint, received_at timestamp")
    routed = appends.route_events(ev)
    assert routed.count() == len(first)
    seed = spark.createDataFrame([(0, 1, 4.0)], "user_id int, item_id int, rating double")
    ratings = spark.createDataFrame([(5, 1, 3.0, 17)], "user_id int, item_id int, rating double, ts bigint")
    n_seed_events = sum(1 for u, _, _ in first.values() if u == 0)
    assert appends.append_seed_ratings(seed, routed).count() == 1 + n_seed_events
    grown = appends.append_ratings(ratings, routed)
    assert grown.count() == 1 + len(first) - n_seed_events
    assert grown.where("ts = split_key OR ts = 17").count() == grown.count()
