"""From raw documents to piece ids for training, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the
tables ``documents``, ``labels`` and ``benchmark``, and its result is written
before the next stage reads it, so a lost executor never costs more than one
stage. All stages but the last return the columns of ``documents``.

Null text counts as empty text in every stage, repeated rows are judged each
by itself unless a stage says otherwise, and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontaminate, jobs, line_dedup, quality, sentencepiece, simhash
from reelrank.plans import storage


def drop_bad_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Only documents that the quality classifier accepts go on; without labels all have the same score."""
    return quality.keep_good(docs, jobs.quality_labels(spark, folder))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that an earlier document holds are cut out of the text.

    Rows that repeat an id count as one document, and documents without an id keep all lines.
    """
    kept = line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies goes on, the one with the smallest id.

    Texts without words are near copies of each other.
    """
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item are left out."""
    return decontaminate.remove_leaks(docs, jobs.table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every remaining document's piece ids; empty texts have none."""
    return sentencepiece.encode_documents(docs, jobs.piece_table(spark))


STAGES = [
    ("quality classifier", drop_bad_text),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the table ``documents``; what a stage stores on the way is deleted once its result is written."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        result = storage.new_folder(spark, name.replace(" ", "-"))
        with storage.temporary_tables(spark):
            docs = storage.write_table(stage(spark, docs, folder), result)
    return docs
