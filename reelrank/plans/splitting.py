"""Split jobs: train, validation and test rows by the last digit of the timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import splits
from reelrank.sources import tables


def positive_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal ratings greater than zero, all four columns."""
    return splits.positive_ratings(tables.personal_ratings(spark, folder))


def split_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with its ``split_key`` and ``split`` label."""
    return splits.assign_splits(tables.ratings(spark, folder))


def train_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.train_split(tables.ratings(spark, folder))


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.validation_split(tables.ratings(spark, folder))


def test_split(spark: SparkSession, folder: str) -> DataFrame:
    return splits.test_split(tables.ratings(spark, folder))


def seed(spark: SparkSession, folder: str) -> DataFrame:
    return splits.seed_table(tables.personal_ratings(spark, folder))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Train split plus every positive seed rating."""
    return splits.training_set(tables.ratings(spark, folder), seed(spark, folder))


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``n_train, n_validation, n_test`` in one pass."""
    return splits.split_counts(tables.ratings(spark, folder), seed(spark, folder))


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what each split query returns. ``%`` keeps the sign of the
# dividend, as in Spark; NaN must be excluded explicitly because NaN > 0 is
# true in both engines.
POSITIVE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM personal_ratings
WHERE rating > 0 AND NOT isnan(rating)
"""

SEED_TABLE_SQL = """
SELECT user_id, item_id, rating FROM personal_ratings
WHERE rating > 0 AND NOT isnan(rating)
"""

SPLIT_ASSIGNMENT_SQL = """
SELECT user_id, item_id, rating, ts, ts % 10 AS split_key,
       CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'validation' ELSE 'test' END AS split
FROM ratings
"""

TRAIN_SPLIT_SQL = "SELECT user_id, item_id, rating FROM ratings WHERE ts % 10 < 6"
VALIDATION_SPLIT_SQL = "SELECT user_id, item_id, rating FROM ratings WHERE ts % 10 IN (6, 7)"
TEST_SPLIT_SQL = "SELECT user_id, item_id, rating FROM ratings WHERE ts % 10 >= 8"

TRAINING_SET_SQL = f"""
{TRAIN_SPLIT_SQL}
UNION ALL
{SEED_TABLE_SQL}
"""

SPLIT_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({TRAINING_SET_SQL})) AS n_train,
       (SELECT count(*) FROM ({VALIDATION_SPLIT_SQL})) AS n_validation,
       (SELECT count(*) FROM ({TEST_SPLIT_SQL})) AS n_test
"""
