"""Train / validation / test splits by the last digit of the timestamp, and the seed table.

The split is a pure projection and filter of each row, so it needs no
shuffle and is recomputed by every consumer rather than materialised three
times. When ratings are stored with ``split_key`` (see the split-table job),
the filters become Parquet predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import (
    is_positive,
    is_test,
    is_train,
    is_validation,
    split_key,
    split_label,
)

TRIPLE = ("user_id", "item_id", "rating")


def with_split_key(ratings: DataFrame) -> DataFrame:
    """Add ``split_key`` (last digit of ``ts``, sign kept) unless already present."""
    if "split_key" in ratings.columns:
        return ratings
    return ratings.withColumn("split_key", split_key("ts"))


def assign_splits(ratings: DataFrame) -> DataFrame:
    """Every rating with ``split_key`` and ``split`` ('train', 'validation', 'test')."""
    keyed = with_split_key(ratings)
    return keyed.withColumn("split", split_label("split_key"))


def train_split(ratings: DataFrame) -> DataFrame:
    return with_split_key(ratings).where(is_train("split_key")).select(*TRIPLE)


def validation_split(ratings: DataFrame) -> DataFrame:
    return with_split_key(ratings).where(is_validation("split_key")).select(*TRIPLE)


def test_split(ratings: DataFrame) -> DataFrame:
    return with_split_key(ratings).where(is_test("split_key")).select(*TRIPLE)


def split_rows(ratings: DataFrame, split: str) -> DataFrame:
    """Rows of one split by name: 'train', 'validation' or 'test'."""
    return {"train": train_split, "validation": validation_split, "test": test_split}[split](ratings)


def positive_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with ``rating > 0``; NaN, null, zero and negative ratings are dropped."""
    return ratings.where(is_positive("rating"))


def seed_table(personal: DataFrame) -> DataFrame:
    """The seed user's positive ratings as ``user_id, item_id, rating``."""
    return positive_ratings(personal).select(*TRIPLE)


def training_set(ratings: DataFrame, seed: DataFrame) -> DataFrame:
    """Train split plus every seed row, whatever its timestamp; a bag union."""
    return train_split(ratings).unionByName(seed.select(*TRIPLE))


def split_counts(ratings: DataFrame, seed: DataFrame) -> DataFrame:
    """One row ``n_train, n_validation, n_test``; the training count includes seed rows.

    One pass over the ratings and seed rows with three conditional counts
    (partial aggregation per task, a single-row final merge). Empty splits
    count 0.
    """
    keyed = with_split_key(ratings).select("split_key", F.lit(False).alias("_seed"))
    seeds = seed.select(F.lit(None).cast("bigint").alias("split_key"), F.lit(True).alias("_seed"))
    rows = keyed.unionByName(seeds)
    return rows.agg(
        F.count_if(F.col("_seed") | is_train("split_key")).cast("bigint").alias("n_train"),
        F.count_if(is_validation("split_key")).cast("bigint").alias("n_validation"),
        F.count_if(is_test("split_key")).cast("bigint").alias("n_test"),
    )


def count_columns(counts) -> list:
    """A collected ``split_counts`` row as three BIGINT literal columns.

    Used to put the split sizes beside another one-row result without
    joining two single-row tables.
    """
    return [F.lit(int(counts[c])).cast("bigint").alias(c) for c in ("n_train", "n_validation", "n_test")]
