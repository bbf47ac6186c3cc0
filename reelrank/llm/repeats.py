"""Cut passages that an earlier document holds, to the byte.

Every string of ``LENGTH`` bytes has an anchor: the start of its 12-byte part
with the smallest hash. Equal strings have equal anchors wherever they stand,
and neighbouring strings mostly share one, so a document sends one row for
about twenty bytes instead of one a byte. A row has the anchor's hash and
the 64-bit hash of the whole stretch that its strings cover. Where an earlier
document has the same stretch, all of it is a repeat. Only where documents
share an anchor but not the stretch, at the edges of a repeated passage, are
single strings compared, and of these only where the shared part is at least
19 bytes longer than the anchor on one side, as every shared string makes it.

What a document shares with an earlier one of the same batch is settled
there, so a passage that most documents hold sends few rows under its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm import words
from reelrank.plans import storage

LENGTH = 50
PART = 12
#: A string has this many bytes before or after its anchor, at the least.
SIDE = (LENGTH - PART) // 2
#: Bytes of text that are hashed together, and what each step sees of its surroundings.
STEP, AROUND = 1 << 21, 2 * LENGTH


def _settled(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same key in this batch."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.diff(keys[order].view(np.int64), prepend=~keys[order][:1].view(np.int64)) != 0)
    least = np.minimum.reduceat(docs[order], firsts) if len(keys) else docs
    settled = np.zeros(len(keys), bool)
    settled[order] = docs[order] > np.repeat(least, np.diff(firsts, append=len(keys)))
    return settled


def _spread(keys: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """The keys, with row numbers in place of settled ones so that those rows go to all tasks."""
    return np.where(settled, np.arange(len(keys)), keys.view(np.int64))


def _steps(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int, int]]:
    """The texts' bytes with where each text begins and its number, step by step.

    Strings that start in the given range of a step are its own. A text that
    began before the step has a negative beginning.
    """
    for data, begins, owners in words.pieces(texts, 1 << 40):
        for start in range(0, len(data), STEP):
            low = max(0, start - AROUND)
            first, last = np.searchsorted(begins, [low, start + STEP + AROUND], "right")
            seen = slice(max(0, first - 1), last)
            yield data[low : start + STEP + AROUND], begins[seen] - low, owners[seen], start - low, min(start + STEP, len(data)) - low


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    low_bits = np.uint64((1 << 28) - 1)
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for data, begins, owners, low, high in _steps(batch["text"]):
            if len(data) < LENGTH:
                continue
            hashes, at = words.Hashes(data), np.arange(len(data) - PART + 1)
            parts = hashes.of(at, at + PART)
            # The smallest hash wins, and of equal ones the first; its place is kept in the low bits.
            least, span = (parts & ~low_bits) | at.astype(np.uint64), LENGTH - PART + 1
            for gap in (1, 2, 4, 8, 16, span - 32):
                least = np.minimum(least[:-gap], least[gap:])
            ends = np.append(begins[1:], len(data))
            room = np.repeat(ends, ends - np.maximum(begins, 0))[: len(least)] - at[: len(least)]
            starts = np.flatnonzero(room >= LENGTH)
            starts = starts[(starts >= low) & (starts < high)]
            if not len(starts):
                continue
            anchors = (least[starts] & low_bits).astype(np.int64)
            firsts = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
            count, begin, anchor = np.diff(firsts, append=len(starts)), starts[firsts], anchors[firsts]
            piece, end = np.searchsorted(begins, begin, "right") - 1, begin + count + LENGTH - 1
            stretch = hashes.of(begin, end)
            docs = doc_ids[owners[piece]]
            settled = _settled(stretch, docs)
            before = hashes.of(np.maximum(anchor - SIDE, np.maximum(begins[piece], 0)), anchor)
            after = hashes.of(anchor, np.minimum(anchor + PART + SIDE, ends[piece]))
            # Nothing compares the hashes of settled rows, and zeros take no room in a shuffle.
            stretch, before, after = (np.where(settled, np.uint64(0), h) for h in (stretch, before, after))
            # Anchors only bring rows together, so half their hash will do; stretches decide.
            yield pa.record_batch({
                "anchor": _spread(parts[anchor], settled).astype(np.int32), "stretch": stretch.view(np.int64),
                "before": before.astype(np.uint16).view(np.int16), "after": after.astype(np.uint16).view(np.int16),
                "doc_id": docs, "start": (begin - begins[piece]).astype(np.int32), "span": ((anchor - begin) * 64 + count).astype(np.int16), "settled": settled,
            })


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the stretches in ``edges`` by its hash."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        lengths = np.concatenate([[0], np.cumsum(batch["edges"].value_lengths().to_numpy())])
        edges = batch["edges"].flatten()
        first, count = (edges.field(f).to_numpy().astype(np.int64) for f in ("start", "strings"))
        for data, begins, owners, low, high in _steps(batch["text"]):
            rows = np.concatenate([np.arange(lengths[o], lengths[o + 1]) for o in owners])
            base = np.repeat(begins, lengths[owners + 1] - lengths[owners])
            docs = np.repeat(doc_ids[owners], lengths[owners + 1] - lengths[owners])
            # The texts' strings as places in this step's bytes.
            inside = (first[rows] + base < high) & (first[rows] + count[rows] + base > low)
            rows, base, docs = rows[inside], base[inside], docs[inside]
            nth = np.arange(count[rows].sum()) - np.repeat(np.cumsum(count[rows]) - count[rows], count[rows])
            base, docs = np.repeat(base, count[rows]), np.repeat(docs, count[rows])
            starts = np.repeat(first[rows], count[rows]) + nth
            own = (starts + base >= low) & (starts + base < high)
            starts, base, docs = starts[own], base[own], docs[own]
            strings = words.Hashes(data).of(starts + base, starts + base + LENGTH)
            settled = _settled(strings, docs)
            yield pa.record_batch({"string": _spread(strings, settled), "doc_id": docs, "start": starts.astype(np.int32), "settled": settled})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            data = memoryview(text.as_buffer() if text.is_valid else b"")
            found = ranges.values if ranges.is_valid else None
            if found is None:
                kept.append(bytes(data)), removed.append(0), spans.append(0)
                continue
            starts = found.field("start").to_numpy()
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate((starts + found.field("strings").to_numpy() + LENGTH - 1)[order])
            # Ranges that touch are one run.
            apart = np.flatnonzero(starts[1:] > ends[:-1])
            begin, end = starts[np.append(0, apart + 1)], ends[np.append(apart, len(ends) - 1)]
            kept.append(b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)])))
            removed.append(int((end - begin).sum()))
            spans.append(len(begin))
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
        })


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id, start, strings``: runs of string starts whose strings an earlier document holds too."""
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = rows.mapInArrow(
        _stretches, "anchor int, stretch long, before short, after short, doc_id long, start int, span short, settled boolean"
    )
    anchor, stretch = Window.partitionBy("anchor"), Window.partitionBy("anchor", "stretch", "span")

    def several(side: str) -> Column:
        same = Window.partitionBy("anchor", "whole", side)
        return F.min("doc_id").over(same) < F.max("doc_id").over(same)

    # A span is the anchor's place in the stretch and the number of strings, packed to keep the shuffle small.
    # Where only one side of the anchor is shared, so are only strings that lie mostly on that side.
    place, strings = F.floor(F.col("span") / 64).cast("int"), F.col("span") % 64
    first = F.when(F.col("whole") | F.col("same_before"), 0).otherwise(F.greatest(F.lit(0), place - SIDE + 1))
    end = F.when(F.col("whole") | F.col("same_after"), strings).otherwise(F.least(strings, place - (LENGTH - PART - SIDE)))
    shared = storage.stored(
        found.withColumn("whole", F.col("settled") | (F.min("doc_id").over(stretch) < F.col("doc_id")))
        .withColumn("kinds", F.min("stretch").over(anchor) != F.max("stretch").over(anchor))
        .where("whole OR kinds")
        .withColumns({"same_before": several("before"), "same_after": several("after")})
        .where("whole OR same_before OR same_after")
        .select("doc_id", (F.col("start") + first).alias("start"), (end - first).cast("int").alias("strings"), "whole")
        .where("strings > 0"),
        "shared-stretches",
    )
    edges = shared.where("NOT whole").groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("edges"))
    listed = rows.join(edges.hint("merge"), "doc_id").mapInArrow(_strings, "string long, doc_id long, start int, settled boolean")
    first_id = F.min("doc_id").over(Window.partitionBy("string"))
    single = listed.withColumn("first_id", first_id).where("settled OR first_id < doc_id")
    return shared.where("whole").select("doc_id", "start", "strings").union(single.select("doc_id", "start", F.lit(1).alias("strings")))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_removed, n_spans`` of every document's UTF-8 bytes.

    A byte goes if a string of 50 bytes around it also starts in a document
    with a smaller id; all strings are judged on the texts as they came.
    ``kept`` is binary, since a cut may fall inside a character, and
    ``n_spans`` counts the removed runs. Null text counts as empty, and
    documents without an id stay whole and take nothing from others.
    """
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("ranges"))
    return docs.select("doc_id", "text").join(ranges.hint("merge"), "doc_id", "left").mapInArrow(
        _cut, "doc_id long, kept binary, n_removed long, n_spans long"
    )
