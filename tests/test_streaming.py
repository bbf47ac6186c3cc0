"""Streaming jobs survive a stop and restart without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from reelrank.streaming import jobs

EVENT_SCHEMA = "event_id bigint, user_id int, item_id int, rating double, ts_ms bigint, received_at timestamp"
T0 = dt.datetime(2024, 1, 1)


def test_event_stream_restart_applies_each_event_once(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    first = [
        (1, 0, 10, 4.0, 1, T0),
        (2, 3, 11, 3.0, 2, T0 + dt.timedelta(seconds=5)),
        (1, 0, 10, 4.0, 1, T0 + dt.timedelta(minutes=4)),  # redelivered
    ]
    second = [
        (2, 3, 11, 3.0, 2, T0 + dt.timedelta(minutes=6)),  # redelivered after the restart
        (3, 4, 12, 5.0, 3, T0 + dt.timedelta(minutes=7)),
        (4, 5, 13, 1.0, -86_400_000, T0 + dt.timedelta(minutes=8)),  # days late in event time
        (3, 4, 12, 5.0, 3, T0 + dt.timedelta(days=10)),  # redelivered after ten days
    ]
    late = [(5, 6, 14, 2.0, 4, T0 - dt.timedelta(days=10)), (1, 0, 10, 4.0, 1, T0 + dt.timedelta(days=20))]
    stream = lambda: spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    spark.createDataFrame(first, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.apply_event_stream(stream(), out, ckpt).awaitTermination()
    spark.createDataFrame(second, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.apply_event_stream(stream(), out, ckpt).awaitTermination()
    jobs.apply_event_stream(stream(), out, ckpt).awaitTermination()  # nothing new: a no-op
    spark.createDataFrame(late, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.apply_event_stream(stream(), out, ckpt).awaitTermination()
    got = sorted((r.event_id, r.target) for r in spark.read.parquet(out).collect())
    assert got == [(1, "seed"), (2, "ratings"), (3, "ratings"), (4, "ratings"), (5, "ratings")]


def test_file_stream_parses_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="files-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    schema = "line_id bigint, source_file string, line_no bigint, line string"
    a = [(1, "a.dat", 1, "1::2::3::14"), (2, "a.dat", 2, "bad")]
    b = [(3, "b.dat", 1, "5::6::4.5::-7")]
    stream = lambda: spark.readStream.schema(schema).parquet(landing)
    spark.createDataFrame(a, schema).coalesce(1).write.mode("append").parquet(landing)
    jobs.ingest_rating_stream(stream(), out, ckpt).awaitTermination()
    spark.createDataFrame(b, schema).coalesce(1).write.mode("append").parquet(landing)
    jobs.ingest_rating_stream(stream(), out, ckpt).awaitTermination()
    stored = spark.read.parquet(out)
    assert sorted(tuple(r) for r in jobs.parsed_ratings(stored).collect()) == [
        (1, 1, 2, 3.0, 14, 4),
        (3, 5, 6, 4.5, -7, -7),
    ]
    assert [r.line for r in jobs.quarantined_lines(stored).collect()] == ["bad"]


def test_trending_lists_do_not_depend_on_batches(spark):
    base = tempfile.mkdtemp(prefix="trending-")
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    millis = lambda at: round((at - T0).total_seconds() * 1000) + 1_704_067_200_000
    # Made-up events as (id, item, own time, delay); the third delivery of event 1 would be late by itself.
    made = [(1, 5, T0, hour), (2, 5, T0 + 3 * day, hour), (3, 9, T0 + 3 * day, hour), (1, 5, T0, 2 * day), (4, 9, T0, 25 * hour), (4, 9, T0, 30 * hour), (5, 9, T0 + 8 * day, 24 * hour)]
    rows = [(i, 7, item, 0.0, millis(at), at + delay) for i, item, at, delay in made]
    found = []
    for name, cuts in (("one", [7]), ("many", [1, 3, 4, 6, 7])):
        landing, out, ckpt = (os.path.join(base, name, p) for p in ("landing", "out", "ckpt"))
        for low, high in zip([0, *cuts], cuts):
            spark.createDataFrame(rows[low:high], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            jobs.trending_stream(spark.readStream.schema(EVENT_SCHEMA).parquet(landing), out, ckpt).awaitTermination()
        assert [r.event_id for r in jobs.late_events(spark, out).collect()] == [4]
        lists = spark.read.parquet(f"{out}/trending").select("window_start", "rank", "item_id", "n_ratings")
        found.append(sorted((str(r.window_start), *r[1:]) for r in lists.collect()))
    assert found[0] == found[1]
    assert [r for r in found[0] if r[0] == "2024-01-01"] == [("2024-01-01", 1, 5, 2), ("2024-01-01", 2, 9, 1)]
    assert [r for r in found[0] if r[0] == "2024-01-03"] == [("2024-01-03", 1, 9, 2), ("2024-01-03", 2, 5, 1)]
    assert len(found[0]) == 3 + 2 * 4 + 2 + 2 * 2 + 5


def test_sessions_do_not_depend_on_batches(spark):
    base = tempfile.mkdtemp(prefix="sessions-")
    minute, day = dt.timedelta(minutes=1), dt.timedelta(days=1)
    millis = lambda at: round((at - T0).total_seconds() * 1000) + 1_704_067_200_000
    # Made-up events as (id, user, rating, own time, delay): two ratings in one go that a delayed third joins to
    # a fourth, one exactly a pause later, a redelivery, one after a longer pause with a late event in it, another
    # user, and one that ends the sessions.
    made = [
        (1, 7, 1.0, T0, minute), (2, 7, 2.0, T0 + 20 * minute, minute), (4, 7, 4.0, T0 + 70 * minute, minute), (5, 7, 5.0, T0 + 100 * minute, minute),
        (3, 7, 3.0, T0 + 45 * minute, 600 * minute), (1, 7, 1.0, T0, 700 * minute), (6, 8, 2.0, T0 + 30 * minute, 23 * 60 * minute),
        (9, 7, 5.0, T0 + 131 * minute, 22 * 60 * minute), (7, 7, 0.5, T0 + 125 * minute, 25 * 60 * minute), (8, 8, 3.0, T0 + 3 * day, minute),
    ]
    rows = [(i, user, 1, rating, millis(at), at + delay) for i, user, rating, at, delay in made]
    found = []
    for name, cuts in (("one", [10]), ("many", [2, 4, 5, 7, 10])):
        landing, out, ckpt = (os.path.join(base, name, p) for p in ("landing", "out", "ckpt"))
        for low, high in zip([0, *cuts], cuts):
            spark.createDataFrame(rows[low:high], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            jobs.session_stream(spark.readStream.schema(EVENT_SCHEMA).parquet(landing), out, ckpt).awaitTermination()
        found.append(sorted((r.user_id, r.started_at, r.last_at, r.n_ratings, r.mean_rating) for r in spark.read.parquet(out).collect()))
    first = [(7, T0, T0 + 100 * minute, 5, 3.0), (7, T0 + 131 * minute, T0 + 131 * minute, 1, 5.0), (8, T0 + 30 * minute, T0 + 30 * minute, 1, 2.0)]
    assert found == [first, first]


def test_sessions_read_state_once_for_each_event(spark, tmp_path):
    landing, out, ckpt = (f"{tmp_path}/{p}" for p in ("landing", "out", "ckpt"))
    rows = [(i, i % 50, 1, 3.0, 1_704_067_200_000 + i, T0 + dt.timedelta(seconds=1)) for i in range(200)]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(landing)
    query = jobs.session_stream(spark.readStream.schema(EVENT_SCHEMA).parquet(landing), out, ckpt)
    query.awaitTermination()
    (first,) = [p for p in query.recentProgress if p.numInputRows]
    reads = {s.operatorName: s.customMetrics["rocksdbGetCount"] for s in first.stateOperators}
    assert reads["dedupeWithinWatermark"] == 200
