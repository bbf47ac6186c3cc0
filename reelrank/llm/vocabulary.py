"""The frequent words of a corpus, to be worked on once and shared by all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.plans import storage

#: Words in a shared table, at most, and the bytes of its longest word.
TABLE_WORDS = 1 << 18
LONGEST = 64


def frequent_words(docs: DataFrame, cut: str, size: int = TABLE_WORDS) -> DataFrame:
    """``word``: the most frequent words in ``text``, ``size`` at most, where texts are split at the pattern ``cut``."""
    return most_frequent(docs.select(F.explode(F.split("text", cut)).alias("word"), F.lit(1).alias("count")), size)


def most_frequent(counts: DataFrame, size: int = TABLE_WORDS) -> DataFrame:
    """``word``: those with the largest sums of ``count``, ``size`` at most.

    Words that occur once are not worth a place. Equally frequent words are
    in the table together or not at all, and so are words whose counts
    differ by less than a tenth, so it may hold fewer than ``size``.
    """
    counts = counts.where(F.octet_length("word").between(1, LONGEST)).groupBy("word").agg(F.sum("count").alias("count"))
    level = F.floor(F.log2("count") * 8).alias("level")
    counts = storage.stored(counts.where("count > 1").select("word", level), "word-counts")
    levels = sorted(counts.groupBy("level").count().collect(), reverse=True)
    fitting = np.cumsum([n for _, n in levels]) <= size
    least = levels[int(fitting.sum()) - 1][0] if fitting.any() else 1 << 10
    return counts.where(F.col("level") >= least).select("word")
