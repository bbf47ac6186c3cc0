"""Near duplicates by SimHash fingerprints a few bits apart.

A 64-bit fingerprint is embedded as the bit counts of its 32 two-bit
segments. The Manhattan distance of two such vectors never exceeds the
number of differing bits, so a range join on the vectors finds every pair.
The join runs on a grid: the segments form blocks, and vectors within
distance ``d`` agree on all but ``d`` blocks, so they share a cell in one of
the projections that leave ``d`` blocks out. What shares a cell is verified
on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.words import slices
from reelrank.plans import storage

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6
CELL_PART = 10_000
HASHES_AT_ONCE = 1 << 17

#: Row ``256 * k + v`` has the bits that byte ``k`` of a hash sets when its value is ``v``.
_BITS = np.kron(np.eye(8, dtype=np.int64), (np.arange(256)[:, None] >> np.arange(8)) & 1)
_BYTE = np.arange(8) * 256


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit integer.

    Words are split at ASCII white space, A-Z count as a-z, and every run of
    ``words`` words (the whole sequence if there are fewer) votes on each bit
    with its XXH64 hash, seed 42; a bit is set by more than half of the votes.
    A text without words has fingerprint zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    count, votes = max(1, len(tokens) - words + 1), 0
    for start in range(0, count, HASHES_AT_ONCE):
        runs = range(start, min(count, start + HASHES_AT_ONCE))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(tokens[i : i + words]), 42) for i in runs], "<u8")
        values = hashes.view(np.uint8).reshape(-1, 8) + _BYTE
        votes = votes + np.bincount(values.ravel(), minlength=2048) @ _BITS
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = pa.array([fingerprint(t.as_py(), words) for t in batch["text"]], pa.int64())
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": prints})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {id_type}, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """The bit counts of the 32 two-bit segments, two bits each, packed into a long."""
    odd = F.lit(0x5555555555555555)
    left, right = F.shiftrightunsigned(bits, 1).bitwiseAND(odd), bits.bitwiseAND(odd)
    return left.bitwiseXOR(right).bitwiseOR(F.shiftleft(left.bitwiseAND(right), 1))


def grid_cells(bits: Column, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> Column:
    """An array of cells, one for each choice of blocks that ``max_bits`` differing bits can leave alone."""
    edges = [32 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << 2 * b) - (1 << 2 * a) for a, b in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(masks, blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    counts = segment_counts(bits)
    return F.array(*(F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(m)).alias("counts")) for i, m in enumerate(signed)))


def _spanning_links(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect all that such links connect, one less than a group's size."""
    links, reached = [], []
    while len(bits):
        if not reached:
            reached, bits = [bits[0]], bits[1:]
        head = reached.pop()
        # Of a negative number numpy counts the absolute value's bits.
        near = np.bitwise_count((bits ^ head).view(np.uint64)) <= max_bits
        links += [(head, x) for x in bits[near]]
        reached += list(bits[near])
        bits = bits[~near]
    return links


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, part: int = CELL_PART) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect every two within ``max_bits`` bits.

    Each cell gives as many links as are needed to connect what belongs
    together, not all pairs. A cell of more than ``part`` fingerprints is cut
    into parts of about half that size, and every two parts are compared in a task of their own.
    """
    cells = distinct.select("fingerprint", F.explode(grid_cells(F.col("fingerprint"), max_bits, blocks)).alias("cell"))
    cells = cells.select("cell.*", "fingerprint")
    crowded = cells.groupBy("grid", "counts").count().where(F.col("count") > part)
    parts = crowded.select("grid", "counts", F.ceil(F.col("count") * 2 / part).alias("parts"))
    groups = storage.stored(
        cells.join(parts, ["grid", "counts"], "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))))
        .groupBy("grid", "counts", "part")
        .agg(F.collect_list("fingerprint").alias("members"), F.first("parts").alias("parts"))
        .where("parts IS NOT NULL OR size(members) > 1"),
        "grid-cells",
    )
    cut = groups.where("parts IS NOT NULL")
    others = cut.select("grid", "counts", F.col("part").alias("other"), F.col("members").alias("more"))
    pairs = cut.join(others, ["grid", "counts"]).where("part < other").select(F.concat("members", "more").alias("members"))

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [x for members in batch["members"] for x in _spanning_links(members, max_bits)]
            yield pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])

    return groups.where("parts IS NULL").select("members").union(pairs).mapInPandas(verified, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (a long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``doc_id`` that links
    reach. Null and empty texts share fingerprint zero and are linked like
    any others. Rows that repeat a ``doc_id`` count as several documents of
    that id. A component in which no document has an id gets null.
    """
    prints = storage.stored(fingerprints(docs, words), "fingerprints")
    distinct = storage.stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = storage.stored(rooted, "rooted-fingerprints")
    linked = rooted.where("root != fingerprint").select("root").distinct()
    # Only components of several fingerprints need their smallest id looked up.
    several = rooted.join(linked, "root", "left_semi")
    least = several.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = storage.stored(
        rooted.join(least, "root", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
        "fingerprint-classes",
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Documents without an id stay only when their whole component has none.
    """
    classes = near_duplicates(docs, words, max_bits)
    dropped = classes.where("component_id IS NOT NULL AND doc_id IS DISTINCT FROM component_id").select("doc_id").distinct()
    # As many as the corpus makes them, so they are never broadcast.
    dropped = dropped.hint("merge")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")
