"""Bounded samples of labelled documents, and sums of tables that tasks make."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in a block of a summed table.
BLOCK = 1 << 14
#: Range of the hashes that order a sample.
HASHES = 1 << 40


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``doc_id, text, label, place`` of up to ``rows`` documents of each label, the same ones each time.

    ``labels`` has ``doc_id, label``; null labels are left out, and labels
    are few. ``place`` counts a label's documents from 1 in the order of
    their hashes. Of a frequent label only hashes low enough for about
    ``2 * rows`` documents are ranked, so no task sorts more than that.
    """
    known = labels.where("label IS NOT NULL").withColumn("_hash", F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)))
    low = F.lit(False)
    for label, count in known.groupBy("label").count().collect():
        low = low | ((F.col("label") == label) & (F.col("_hash") <= HASHES * min(1.0, (2 * rows + 100) / count)))
    place = F.row_number().over(Window.partitionBy("label").orderBy("_hash", "doc_id"))
    chosen = known.where(low).withColumn("place", place).where(F.col("place") <= rows).drop("_hash")
    return docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")


def summed(docs: DataFrame, fill: Callable[[Iterator[pa.RecordBatch], np.ndarray], None], size: int) -> np.ndarray:
    """The sum over all tasks of the ``size`` integers that ``fill`` counts in each task's batches.

    A task sends its table in blocks, which other tasks add up as they
    arrive, so no task holds more than two tables whatever the input's size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(-(-size // BLOCK) * BLOCK, np.int32)
        fill(batches, table)
        for number, block in enumerate(table.reshape(-1, BLOCK)):
            if block.any():
                yield pa.record_batch({"block": pa.array([number], pa.int32()), "counts": pa.array([block.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                block = totals.setdefault(number, np.zeros(BLOCK, np.int64))
                block += np.frombuffer(counts.as_buffer(), np.int32)
        for number, block in totals.items():
            yield pa.record_batch({"block": pa.array([number], pa.int32()), "counts": pa.array([block.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    result = np.zeros((-(-size // BLOCK), BLOCK), np.int64)
    for row in docs.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toLocalIterator():
        result[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return result.ravel()[:size]
