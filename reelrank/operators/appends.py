"""New ratings: routing delivered rating events into the seed and ratings tables.

An event may be delivered more than once (same ``event_id`` and content), so
events are reduced to one row per ``event_id`` before they are applied. The
reduction is a hash aggregate on ``event_id`` with partial aggregation;
``event_id`` is unique per event, so no key is hot.

User 0's events join the seed table unchecked (zero, negative and NaN
ratings stay). Everyone else's join the ratings table keyed by their raw
millisecond clock: with the default ``split='test'`` the key is the clock
itself, so appended rows always land in the test split; ``split='digit'``
applies the usual last-digit rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import split_key
from reelrank.operators.splits import with_split_key

EVENT_COLUMNS = ("event_id", "user_id", "item_id", "rating", "ts_ms")
SEED, RATINGS = "seed", "ratings"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (the earliest delivery), ``event_id, user_id, item_id, rating, ts_ms``."""
    first = events.groupBy("event_id").agg(
        F.min_by(F.struct("user_id", "item_id", "rating", "ts_ms"), "received_at").alias("_e")
    )
    return first.select("event_id", "_e.user_id", "_e.item_id", "_e.rating", "_e.ts_ms")


def appended_split_key(ts_ms: str = "ts_ms", split: str = "test"):
    """Split key of an appended rating: the raw clock ('test') or its last digit ('digit')."""
    if split == "test":
        return F.col(ts_ms).cast("bigint")
    if split == "digit":
        return split_key(ts_ms)
    raise ValueError(f"split must be 'test' or 'digit', not {split!r}")


def route_events(events: DataFrame, split: str = "test") -> DataFrame:
    """Each distinct event with its ``target`` table and ``split_key``.

    Returns ``event_id, user_id, item_id, rating, ts_ms, target, split_key``.
    """
    return distinct_events(events).select(
        *EVENT_COLUMNS,
        F.when(F.col("user_id") == 0, F.lit(SEED)).otherwise(F.lit(RATINGS)).alias("target"),
        appended_split_key("ts_ms", split).alias("split_key"),
    )


def seed_appends(routed: DataFrame) -> DataFrame:
    """Routed events that go to the seed table, as ``user_id, item_id, rating``."""
    return routed.where(F.col("target") == SEED).select("user_id", "item_id", "rating")


def ratings_appends(routed: DataFrame) -> DataFrame:
    """Routed events that go to the ratings table, as ``user_id, item_id, rating, ts, split_key``."""
    return routed.where(F.col("target") == RATINGS).select(
        "user_id", "item_id", "rating", F.col("ts_ms").alias("ts"), "split_key"
    )


def append_seed_ratings(seed: DataFrame, routed: DataFrame) -> DataFrame:
    """The seed table followed by the seed user's new ratings (bag union)."""
    return seed.select("user_id", "item_id", "rating").unionByName(seed_appends(routed))


def append_ratings(ratings: DataFrame, routed: DataFrame) -> DataFrame:
    """The ratings table (with its split key) followed by other users' new ratings."""
    base = with_split_key(ratings).select("user_id", "item_id", "rating", "ts", "split_key")
    return base.unionByName(ratings_appends(routed))
