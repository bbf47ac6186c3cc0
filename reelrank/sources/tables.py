"""Access to the stored Parquet tables of a data folder.

Every table lives at ``<folder>/<name>.parquet``. Reads are lazy: filters
and column selections applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Main ratings: ``user_id INT, item_id INT, rating DOUBLE, ts BIGINT``, and ``split_key`` where it is stored."""
    stored = table(spark, folder, "ratings")
    return stored.select(*RATING_COLUMNS, *(c for c in stored.columns if c == "split_key"))


def personal_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The seed user's ratings, as stored (unfiltered)."""
    return table(spark, folder, "personal_ratings").select(*RATING_COLUMNS)


def user_factors(spark: SparkSession, folder: str) -> DataFrame:
    """User factors ``id, features``; the id keeps its stored integer type.

    Joins against INT rating ids widen the INT side, which is lossless, and a
    filter on a literal id still reaches the Parquet scan.
    """
    return table(spark, folder, "user_factors").select("id", "features")


def item_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Item factors ``id, features``."""
    return table(spark, folder, "item_factors").select("id", "features")


def movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "movie_lines")


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "rating_lines")


def movie_meta(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "movie_meta")


def meta_json(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "meta_json")


def rating_events(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "rating_events")


def rec_requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "rec_requests")
