"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A new
batch is reduced to one row per digest, anti-joined with the index on the
digest (the index side is read in its buckets) and what is new is appended;
earlier files are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans import storage

SLOTS = 64


def open_index(spark: SparkSession, table: str, location: str, buckets: int = 32) -> str:
    """The digest index stored at ``location`` as ``table``, empty if nothing is there yet.

    ``buckets`` is fixed when the index is first made: choose it so that one
    bucket of the full index fits a task.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT) USING PARQUET "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return table


def add_documents(docs: DataFrame, index: str, buckets: int = 32) -> DataFrame:
    """Deduplicate a batch by whole text and add its new texts to the index.

    Returns one row per document: ``doc_id``, ``keep_id`` (the document that
    stays for this text), ``group_size`` (documents of this batch with the
    text), ``kept`` and ``text_sha256``. A text that the index already holds
    stays with its earlier document; otherwise the largest ``doc_id`` of the
    batch stays. Null text counts as empty text. Rows that repeat a
    ``doc_id`` share its fate; a document without an id stays only where no
    document of its group has one. Running the same batch again changes
    nothing.

    Groups of copies of any size are spread: a document meets its group's row
    in one of 64 slots picked by its id, and a group has a row only in the
    slots that its documents use, so there are never more such rows than
    documents.
    """
    spark = docs.sparkSession
    digests = storage.stored(
        docs.select(
            "doc_id",
            F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot"),
        ),
        "digests",
    )
    groups = digests.groupBy("text_sha256").agg(
        F.max("doc_id").alias("last_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, slot)")).alias("slots"),
    )
    new = groups.join(spark.table(index), "text_sha256", "left_anti")
    new.select("text_sha256", "last_id").repartition(buckets, "text_sha256").write.insertInto(index)

    slots = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda s: F.getbit("slots", s) == 1)
    decided = groups.join(spark.table(index), "text_sha256").select(
        "text_sha256", "keep_id", "group_size", F.explode(slots).alias("slot")
    )
    return digests.join(decided, ["text_sha256", "slot"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
