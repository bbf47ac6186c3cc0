"""Drop lines that an earlier document already holds.

Lines that occur in two or more documents are indexed in shards. Each shard
is one row: a minimal perfect hash over its line hashes, and arrays of
fingerprints, counts and first documents in the order of that hash. The
documents' line hashes are sent to the shards and probe the arrays in
batches; lines themselves are never joined or compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import perfect_hash
from reelrank.llm.words import slices
from reelrank.plans import storage

MIN_CHARS = 10
SHARD_LINES = 50_000
#: Fewest tasks that share a shard's probes, and how many probes of repeated lines make it more.
SPREAD, TASK_LINES = 8, 1_000_000


def _hash_lines(docs: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(docs):
        ids, numbers, hashes = [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            for number, line in enumerate((text.as_py() or "").encode().lower().split(b"\n")):
                key = line.strip()
                # A character has one to four bytes, so most lines need no decoding.
                if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                    ids.append(doc_id)
                    numbers.append(number)
                    hashes.append(xxhash.xxh3_128_digest(key))
        pairs = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        yield pa.record_batch({
            "doc_id": pa.array(ids, pa.int64()), "line_no": pa.array(numbers, pa.int32()),
            "address": pairs[:, 0], "fingerprint": pairs[:, 1],
        })


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, line_no, address, fingerprint`` of every line long enough to be deduplicated.

    A line's key has no ASCII white space at its ends and A-Z in lower case;
    ``address`` and ``fingerprint`` are the halves of its 128-bit hash.
    """
    schema = "doc_id long, line_no int, address long, fingerprint long"
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    return texts.mapInArrow(partial(_hash_lines, min_chars=min_chars), schema)


def _build_shard(lines: pd.DataFrame, task_lines: int) -> pd.DataFrame:
    address, fingerprint = (lines[c].to_numpy().view(np.uint64) for c in ("address", "fingerprint"))
    packed = perfect_hash.build(address, fingerprint)
    order = np.argsort(perfect_hash.index(packed, address, fingerprint))
    arrays = {c: [lines[c].to_numpy(np.int64)[order].tobytes()] for c in ("fingerprint", "copies", "first_id")}
    parts = max(SPREAD, -(-int(lines["copies"].sum()) // task_lines))
    return pd.DataFrame({"shard": lines["shard"].iloc[:1].to_numpy(), "parts": [parts], "perfect_hash": [packed]} | arrays)


def repeated_line_index(lines: DataFrame, shard_lines: int = SHARD_LINES, task_lines: int = TASK_LINES) -> DataFrame:
    """The shards over lines found in two or more documents, about ``shard_lines`` lines each.

    Columns: ``shard``, ``parts`` (the tasks that share its probes), ``perfect_hash`` and the packed int64
    arrays ``fingerprint``, ``copies`` and ``first_id``.
    """
    repeated = storage.stored(
        lines.groupBy("address", "fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("copies"))
        .where("first_id < last_id")
        .drop("last_id"),
        "repeated-lines",
    )
    shards = repeated.count() // shard_lines + 1
    shard = F.pmod("address", F.lit(shards)).alias("shard")
    schema = "shard long, parts int, perfect_hash binary, fingerprint binary, copies binary, first_id binary"
    return storage.stored(
        repeated.select(shard, "*").groupBy("shard").applyInPandas(lambda rows: _build_shard(rows, task_lines), schema), "line-index"
    ).withColumn("shards", F.lit(shards))


def _probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by shard, and in each shard the arrays come before the probes."""
    shard = packed = fingerprints = first_ids = None
    for batch in batches:
        for number, rows in batch.groupby("shard", sort=False):
            if rows["perfect_hash"].iloc[0] is not None:
                head, rows = rows.iloc[0], rows.iloc[1:]
                shard, packed = number, head["perfect_hash"]
                fingerprints, first_ids = (np.frombuffer(head[c], np.int64) for c in ("fingerprints", "first_ids"))
            if not len(rows) or number != shard:
                continue
            address, mark, doc = (rows[c].to_numpy(np.int64) for c in ("address", "fingerprint", "doc_id"))
            at = perfect_hash.index(packed, address.view(np.uint64), mark.view(np.uint64))
            drop = (at >= 0) & (fingerprints[at] == mark) & (first_ids[at] != doc)
            yield pd.DataFrame({"doc_id": doc[drop], "line_no": rows["line_no"].to_numpy(np.int32)[drop]})


def repeated_lines(lines: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id, line_no`` of every line that a document with a smaller id holds too.

    A shard's probes are spread over eight tasks or more by document, the more
    the more copies its lines have, and stream past the arrays. So a
    line that most documents share never lands in one task.
    """
    shards = index.select("shards").first()
    if shards is None:
        return lines.select("doc_id", "line_no").limit(0)
    # Few shards are busy: each has a million copies for each of its parts.
    busy = index.where(F.col("parts") > SPREAD).select("shard", "parts")
    probes = lines.withColumn("shard", F.pmod("address", F.lit(shards[0]))).join(F.broadcast(busy), "shard", "left").select(
        "shard", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(SPREAD))).alias("part"),
        "address", "fingerprint", "doc_id", "line_no",
    )
    arrays = index.select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1).cast("array<long>")).alias("part"),
        "perfect_hash", F.col("fingerprint").alias("fingerprints"), F.col("first_id").alias("first_ids"),
        # Filled in so that the columns stay integers in pandas.
        *(F.lit(0).cast("long").alias(c) for c in ("address", "fingerprint", "doc_id")), F.lit(0).alias("line_no"),
    )
    return (
        arrays.unionByName(probes, allowMissingColumns=True)
        .repartition("shard", "part")
        .sortWithinPartitions("part", "shard", F.col("perfect_hash").isNull())
        .withColumn("shard", F.shiftleft("shard", 24) + F.col("part"))
        .mapInPandas(_probe, "doc_id long, line_no int")
    )


def _cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column has the numbers of the lines to drop from ``text``."""
    for batch in slices(batches):
        texts, at = [], batch.schema.get_field_index("text")
        for text, numbers in zip(batch.column(at), batch.column(batch.num_columns - 1)):
            if numbers.is_valid:
                drop = set(numbers.as_py())
                texts.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in drop))
            else:
                texts.append(text.as_py())
        kept = batch.select(range(batch.num_columns - 1))
        yield kept.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and ``n_lines`` and ``n_dropped`` added.

    A line of at least ``min_chars`` characters stays only in the document
    with the smallest id among those that hold it, there as often as it
    occurs. Null text becomes one empty line. Documents without an id keep
    all their lines and take none from others; rows that repeat an id count as one document.
    """
    lines = storage.stored(line_hashes(docs, min_chars), "line-hashes")
    dropped = repeated_lines(lines, repeated_line_index(lines))
    # Names that no column of the documents has.
    owner, numbers = (f"{name}_{uuid.uuid4().hex}" for name in ("owner", "numbers"))
    gone = storage.stored(dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("lines")), "dropped-lines").toDF(owner, numbers)
    text = F.coalesce("text", F.lit(""))
    # Documents with repeated lines are as many as the corpus makes them, so they are never broadcast.
    docs = docs.drop("n_lines", "n_dropped")
    joined = docs.withColumn("text", text).join(gone.hint("merge"), F.col("doc_id") == F.col(owner), "left")
    counted = joined.select(
        *docs.columns,
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size(numbers), F.lit(0)).cast("long").alias("n_dropped"),
        numbers,
    )
    return counted.mapInArrow(_cut_lines, counted.drop(numbers).schema)
