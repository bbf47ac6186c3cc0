"""Find benchmark items that leaked into training documents.

An item leaks into a document when at least ``threshold`` of the item's
distinct five-word shingles occur in it, however long the document is. The
search sketches each item by its smallest shingle hashes (a bottom-k MinHash
sketch). Items are partitioned by size, and each size class has its own
sketch length: one more than the number of shingles that a leaked item of
the class may lack, so a leaked item always has a sketched shingle in the
document and no leak is missed. Candidates are then verified by exact
containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.plans import storage

WORDS = 5
THRESHOLD = 0.8


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """64-bit hashes of the text's runs of ``words`` words, in order.

    Words are runs of letters and digits in lower case. A text of fewer words
    gives its whole sequence; a text without words or a null gives none.
    """
    split = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The outer transform binds the words, so that they are split once a text.
    return F.flatten(
        F.transform(
            F.filter(F.array(split), lambda w: F.size(w) > 0),
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1))),
                lambda i: F.xxhash64(F.array_join(F.slice(w, i, words), " ")),
            ),
        )
    )


def item_sketches(items: DataFrame, words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """Every distinct shingle of every item: ``item_id, n_shingles, shingle, sketched``.

    ``sketched`` marks the item's smallest hashes, as many as its size class needs.
    """
    shingles = items.select("item_id", F.explode(shingle_hashes(F.col("text"), words)).alias("shingle")).distinct()
    item = Window.partitionBy("item_id")
    largest = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    return shingles.select(
        "item_id",
        F.count(F.lit(1)).over(item).alias("n_shingles"),
        "shingle",
        F.row_number().over(item.orderBy(F.xxhash64("shingle"), "shingle")).alias("place"),
    ).select(
        "item_id", "n_shingles", "shingle",
        (F.col("place") <= F.floor((1 - threshold) * largest + 1e-9) + 1).alias("sketched"),
    )


def leaks(docs: DataFrame, items: DataFrame, words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document and item found in it: ``doc_id, item_id, n_shingles, n_found, containment``.

    Empty items and empty documents never match. An item of fewer than
    ``words`` words matches only documents that consist of just these words.
    Rows that repeat an id count as one document or item. How the documents'
    shingles meet the items' follows from the stored size of the items.
    """
    parts = storage.stored(item_sketches(items, words, threshold), "item-shingles")
    hashes = F.explode(shingle_hashes(F.col("text"), words)).alias("shingle")
    candidates = storage.stored(
        docs.select("doc_id", hashes)
        .join(parts.where("sketched").select("item_id", "shingle"), "shingle")
        .select("doc_id", "item_id")
        .distinct(),
        "leak-candidates",
    )
    suspects = docs.select("doc_id", "text").join(candidates.select("doc_id"), "doc_id", "left_semi")
    return (
        suspects.select("doc_id", hashes)
        .join(parts.drop("sketched"), "shingle")
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count_distinct("shingle").alias("n_found"))
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= threshold)
    )


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; documents without an id stay."""
    # As many as the corpus makes them, so they are never broadcast.
    leaked = leaks(docs, items).select("doc_id").hint("merge")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
