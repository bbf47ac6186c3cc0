"""Candidate items: the catalog minus what the seed user (or a user) has rated.

All sets here are tables. The catalog is bounded by the number of items, so
anti joins against it are broadcast by adaptive execution when small; the
seed table is tiny and always broadcast-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.text import catalog_items


def rated_items(seed: DataFrame) -> DataFrame:
    """Distinct items of the seed table (``item_id``)."""
    return seed.select("item_id").distinct()


def candidate_items(catalog_lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """Catalog item ids (from ``::`` catalog lines) not present in ``excluded.item_id``.

    The same candidates apply to every user: only the seed user's ratings
    exclude items, exactly as the original service did.
    """
    items = catalog_items(catalog_lines)
    return items.join(excluded.select("item_id").distinct(), "item_id", "left_anti")


def candidate_pairs(candidates: DataFrame, user_id: int) -> DataFrame:
    """One ``(user_id, item_id)`` row per candidate for one requested user."""
    return candidates.select(F.lit(user_id).cast("int").alias("user_id"), "item_id")


def user_history(ratings: DataFrame, seed: DataFrame, user_id: int) -> DataFrame:
    """A user's ratings: the seed table for user 0, the ratings table for anyone else.

    The filter on ``user_id`` reaches the Parquet scan as a pushed predicate.
    """
    if user_id == 0:
        return seed.select("user_id", "item_id", "rating")
    return ratings.where(F.col("user_id") == F.lit(user_id)).select("user_id", "item_id", "rating")


def histories(ratings: DataFrame, seed: DataFrame, users: DataFrame) -> DataFrame:
    """Histories of many users at once (``users.user_id``), same rule per user.

    User 0 reads only the seed table and every other user only the ratings
    table. The ratings side is a left-semi join on ``user_id``. Repeated users
    do no harm there, and without a ``distinct`` adaptive execution can split
    a heavy user's ratings over several tasks.
    """
    wanted = users.select("user_id")
    others = ratings.where(F.col("user_id") != 0).select("user_id", "item_id", "rating")
    from_ratings = others.join(wanted.where(F.col("user_id") != 0), "user_id", "left_semi")
    seed_rows = seed.select("user_id", "item_id", "rating").join(
        wanted.where(F.col("user_id") == 0), "user_id", "left_semi"
    )
    return from_ratings.unionByName(seed_rows)
