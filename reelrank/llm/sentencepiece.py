"""SentencePiece encoding and decoding with a unigram lattice.

A text is cut into words, each with the spaces in front of it; no piece
reaches over such a cut, so a word's pieces are the same wherever it occurs.
The corpus's frequent words are encoded once, as Spark rows: their substrings
of bounded length are joined to the piece table, which gives the edges of each
word's lattice, and a fold over the edges keeps the best-scored path. The
result is a table of bounded size that all tasks share. The other words, each
too rare to send through a shuffle and back to its place, get the same best
path inside the task that reads them. What no piece covers is spelled in single
bytes, so decoding returns the exact text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelrank.llm import vocabulary, words

SPACE = "▁"
#: Bytes of distinct words that are encoded together; a word of more than ``LONG`` bytes is encoded alone.
TOGETHER = 1 << 15
LONG = 256
UNKNOWN_PENALTY = 10.0
#: Scores are multiples of a fraction this small, so that sums are exact and all ways to add them agree.
STEPS = 1024


@dataclass
class Pieces:
    """The pieces that encode text, sorted by hash, and the bytes of every id.

    ``leading`` tells which leading 20 bits some piece's hash has; most
    substrings are ruled out by it without a search.
    """

    hashes: np.ndarray
    leading: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    byte_score: float
    spelled: pa.Array


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """``id, piece, score, kind`` of a model file; kind is ``text``, ``byte`` or ``control``.

    Models trained by merging have no probabilities but ranks, kept as
    negative integers. By Zipf's law a piece's probability falls as its rank
    grows, so the score of rank ``r`` is ``-log(1 + r)``; other scores stay.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    ranked = all(model.get_score(i) <= 0 and model.get_score(i).is_integer() for i in ids)
    rows = []
    for i in ids:
        kind = "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "text"
        score = model.get_score(i)
        rows.append((i, model.id_to_piece(i), float(-np.log1p(-score)) if ranked else score, kind))
    return spark.createDataFrame(rows, "id int, piece string, score double, kind string")


def load_pieces(table: DataFrame) -> Pieces:
    """The lattice's side of the join, from a piece table with all 256 byte pieces."""
    rows = sorted(table.select("id", "piece", "score", "kind").collect())
    spelled, byte_ids, text = [b""] * (rows[-1].id + 1), np.full(256, -1, np.int32), []
    for row in rows:
        if row.kind == "byte":
            value = int(row.piece[3:5], 16)
            spelled[row.id], byte_ids[value] = bytes([value]), row.id
        elif row.kind == "text":
            spelled[row.id] = row.piece.replace(SPACE, " ").encode()
            text.append((spelled[row.id], row.id, row.score))
    if (byte_ids < 0).any():
        raise ValueError("the piece table lacks byte pieces, so it can't encode every text")
    data = np.frombuffer(b"".join(t[0] for t in text), np.uint8)
    ends = np.cumsum([len(t[0]) for t in text])
    hashes = words.Hashes(data).of(np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    ids, scores = np.array([t[1] for t in text], np.int32)[order], np.round(np.array([t[2] for t in text]) * STEPS)[order] / STEPS
    leading = np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=1 << 20) > 0
    return Pieces(hashes[order], leading, ids, scores, max(len(t[0]) for t in text), byte_ids, scores.min() - UNKNOWN_PENALTY, pa.array(spelled, pa.binary()))


def _encode_words(data: np.ndarray, begins: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the words that begin at ``begins``, one after another, and how many each word has."""
    size, ends = len(data), np.append(begins[1:], len(data))
    left = np.repeat(ends, ends - begins) - np.arange(size)
    hashes = words.Hashes(data)
    longest = min(pieces.longest, int((ends - begins).max()))
    # Edges by length and first byte; a single byte always is one, a last resort.
    edge_id = np.full((longest + 1, size), -1, np.int32)
    edge_score = np.full((longest + 1, size), -np.inf, np.float32)
    edge_id[1], edge_score[1] = pieces.byte_ids[data], pieces.byte_score
    room = np.arange(size)
    for length in range(1, longest + 1):
        room = room[left[room] >= length]
        wanted = hashes.of(room, room + length)
        likely = np.flatnonzero(pieces.leading[wanted >> np.uint64(44)])
        starts, wanted = room[likely], wanted[likely]
        place = np.searchsorted(pieces.hashes, wanted).clip(max=len(pieces.hashes) - 1)
        hit = pieces.hashes[place] == wanted
        edge_id[length, starts[hit]], edge_score[length, starts[hit]] = pieces.ids[place[hit]], pieces.scores[place[hit]]

    # best[b] is the best score of a path from its word's first byte to byte b; words end in a place of their own.
    order = np.argsort(begins - ends, kind="stable")
    first, lengths = begins[order] + order, (ends - begins)[order]
    best, back = np.full(size + len(begins), -np.inf), np.zeros(size + len(begins), np.int32)
    best[first] = 0
    for at in range(1, int(lengths[0]) + 1):
        active = np.searchsorted(-lengths, -at, "right")
        steps = np.arange(min(at, longest), 0, -1)
        origin = (first[:active] + at)[:, None] - steps
        found = best[origin] + edge_score[steps, origin - order[:active, None]]
        choice = found.argmax(axis=1)
        best[first[:active] + at] = found[np.arange(active), choice]
        back[first[:active] + at] = steps[choice]

    # Walk back from every word's end, all words at once, and mark where the kept edges begin.
    kept = np.zeros(size, np.int32)
    word, position = order, first + lengths
    while len(word):
        step = back[position]
        position = position - step
        kept[position - word] = step
        more = position > begins[word] + word
        word, position = word[more], position[more]
    edges = np.flatnonzero(kept)
    return edge_id[kept[edges], edges], np.add.reduceat((kept > 0).astype(np.int64), begins)


def _encode_long(data: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Piece ids of one long word, whose lattice is built ``TOGETHER`` bytes at a time."""
    steps, ids = np.zeros(len(data) + 1, np.int32), np.zeros(len(data) + 1, np.int32)
    recent = [0.0]
    for begin in range(0, len(data), TOGETHER):
        # Edges that end in this part; the first may begin in the part before.
        low, high = max(0, begin - pieces.longest), min(begin + TOGETHER, len(data))
        hashes, found = words.Hashes(data[low:high]), []
        for length in range(min(pieces.longest, high - low), 0, -1):
            starts = np.arange(max(begin - low - length + 1, 0), high - low - length + 1)
            wanted = hashes.of(starts, starts + length)
            starts = starts[pieces.leading[wanted >> np.uint64(44)]]
            wanted = hashes.of(starts, starts + length)
            place = np.searchsorted(pieces.hashes, wanted).clip(max=len(pieces.hashes) - 1)
            hit = pieces.hashes[place] == wanted
            found.append((starts[hit] + length, np.full(hit.sum(), length), pieces.ids[place[hit]], pieces.scores[place[hit]]))
        single = np.arange(begin - low, high - low)
        found.append((single + 1, np.ones(len(single), np.int64), pieces.byte_ids[data[begin:high]], np.full(len(single), pieces.byte_score)))
        ends, lengths, edge_ids, scores = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(ends, kind="stable")
        best = recent[-(begin - low) - 1 :] + [-np.inf] * (high - begin)
        chosen = [0] * len(best)
        for edge, end, length, score in zip(order.tolist(), ends[order].tolist(), lengths[order].tolist(), scores[order].tolist()):
            total = best[end - length] + score
            if total > best[end]:
                best[end], chosen[end] = total, edge
        chosen = np.array(chosen[begin - low + 1 :])
        steps[begin + 1 : high + 1], ids[begin + 1 : high + 1] = lengths[chosen], edge_ids[chosen]
        recent = best
    path, at, back = [], len(data), steps.tolist()
    while at:
        path.append(at)
        at -= back[at]
    return ids[path[::-1]]


def _encode_distinct(found: pa.Array, pieces: Pieces) -> pa.LargeListArray:
    """The piece ids of every word in ``found``."""
    sizes = pc.binary_length(found).to_numpy()
    order = np.argsort(sizes > LONG, kind="stable")
    short = int((sizes <= LONG).sum())
    lists = [pa.array([], pa.large_list(pa.int32()))]
    for low, high in _cuts(sizes[order[:short]]):
        joined = found.take(pa.array(order[low:high]))
        size = sizes[order[low:high]]
        ids, counts = _encode_words(np.frombuffer(joined.buffers()[2], np.uint8)[: size.sum()], np.cumsum(size) - size, pieces)
        lists.append(pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), ids))
    for place in order[short:].tolist():
        ids = _encode_long(np.frombuffer(found[place].as_buffer(), np.uint8), pieces)
        lists.append(pa.LargeListArray.from_arrays([0, len(ids)], ids))
    return pa.concat_arrays(lists).take(pa.array(np.argsort(order)))


def edge_table(spark: SparkSession, pieces: Pieces) -> DataFrame:
    """``spelled, id, score`` of everything an edge can be: the pieces, and the single bytes that are none."""
    edges = {bytes([b]): (i, float(pieces.byte_score)) for b, i in enumerate(pieces.byte_ids.tolist())}
    edges |= {pieces.spelled[i].as_py(): (i, score) for i, score in zip(pieces.ids.tolist(), pieces.scores.tolist())}
    return spark.createDataFrame([(spelled, *edge) for spelled, edge in edges.items()], "spelled binary, id int, score double")


def encode_words(found: DataFrame, pieces: Pieces) -> DataFrame:
    """``word, ids`` of the distinct words in ``found``, a binary column; of equal paths, the one with the longest last pieces.

    Words stay in the task they are sent to, so their edges need no shuffle.
    """
    spark = found.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ends = found.select("word").repartition(tasks, "word").select("word", F.explode(F.sequence(F.lit(1), F.octet_length("word"))).alias("end"))
    spans = ends.select("*", F.explode(F.sequence(F.lit(1), F.least("end", F.lit(pieces.longest)))).alias("length"))
    spelled = F.substring("word", F.col("end") - F.col("length") + 1, F.col("length")).alias("spelled")
    # The piece table has the size of a vocabulary file, whatever the corpus.
    edges = spans.select("*", spelled).join(F.broadcast(edge_table(spark, pieces)), "spelled")
    edge = F.struct("end", (F.col("end") - F.col("length")).alias("start"), "id", "score")
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    def extend(paths: Column, edge: Column) -> Column:
        """``paths`` has the best path to every byte so far; edges come by end, longest first."""
        before = F.element_at(paths, edge["start"] + 1)
        total = before["score"] + edge["score"]
        path = F.array(F.struct(total.alias("score"), F.concat(before["ids"], F.array(edge["id"])).alias("ids")))
        return (
            F.when(F.size(paths) <= edge["end"], F.concat(paths, path))
            .when(total > F.element_at(paths, -1)["score"], F.concat(F.slice(paths, 1, edge["end"]), path))
            .otherwise(paths)
        )

    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))
    return lattice.select("word", F.aggregate("edges", start, extend, lambda paths: F.element_at(paths, -1)["ids"]).alias("ids"))


def encode(texts: pa.Array, pieces: Pieces, known: pa.Table) -> pa.Array:
    """The piece ids of every text, as lists; a null or empty text has none. ``known`` has ``word, ids`` of frequent words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    lists, lengths = [], np.zeros(len(texts), np.int64)
    for data, begins, owners in words.pieces(texts, 1 << 40, 1 << 21):
        # Every text that isn't empty gets the space that begins its first word.
        full = np.diff(begins, append=len(data)) > 0
        begins, owners = begins[full], owners[full]
        if not len(begins):
            continue
        data = np.insert(data, begins, 32)
        begins = begins + np.arange(len(begins))
        space = data == 32
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[begins] = True
        starts = np.flatnonzero(cut)
        offsets = pa.py_buffer(np.append(starts, len(data)))
        found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        place = pc.index_in(found.dictionary, value_set=known["word"].combine_chunks())
        rare = pc.is_null(place)
        table = pa.concat_arrays([known["ids"].combine_chunks(), _encode_distinct(found.dictionary.filter(rare), pieces)])
        place, rare = place.fill_null(0).to_numpy().astype(np.int64), rare.to_numpy(zero_copy_only=False)
        place[rare] = len(known) + np.arange(rare.sum())
        of_words = table.take(pa.array(place[found.indices.to_numpy()]))
        lists.append(of_words.flatten())
        np.add.at(lengths, owners[np.searchsorted(begins, starts, "right") - 1], pc.list_value_length(of_words).to_numpy())
    ids = pa.concat_arrays(lists) if lists else pa.array([], pa.int32())
    return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), ids).cast(pa.list_(pa.int32()))


def _cuts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of words of about ``TOGETHER`` bytes."""
    group = np.cumsum(sizes) // TOGETHER
    lows = np.flatnonzero(np.diff(group, prepend=-1))
    yield from zip(lows, [*lows[1:], len(sizes)])


def decode(ids: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of every list of piece ids; a null list gives empty text."""
    ids = ids.cast(pa.large_list(pa.int32())).fill_null([])
    flat = pieces.spelled.take(ids.flatten()).cast(pa.large_binary())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset :] if len(flat) else np.zeros(1, np.int64)
    ends = offsets[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)[: ends[-1]]
    keep = np.ones(len(data), bool)
    keep[ends[:-1][np.diff(ends) > 0]] = False
    moved = np.concatenate([[0], np.cumsum(keep)])[ends]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(moved.astype(np.int64)), pa.py_buffer(data[keep])]).cast(pa.large_string())


def encode_documents(docs: DataFrame, table: DataFrame) -> DataFrame:
    """``doc_id, piece_ids, n_pieces`` of every document's whole text.

    Null and empty texts have no pieces. Every row gives a row, also where
    ids are null or repeated; other columns are left out.
    """
    pieces = load_pieces(table)
    frequent = vocabulary.frequent_words(docs, " ").select(F.concat(F.lit(" "), "word").cast("binary").alias("word"))
    known = encode_words(frequent, pieces).toArrow()
    known = pa.table({"word": known["word"].cast(pa.large_binary()), "ids": known["ids"].cast(pa.large_list(pa.int32()))})
    shared = docs.sparkSession.sparkContext.broadcast((pieces, known.combine_chunks()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "piece_ids": encode(batch["text"], *shared.value)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ids = docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {id_type}, piece_ids array<int>")
    return ids.withColumn("n_pieces", F.size("piece_ids"))


def decode_documents(encoded: DataFrame, table: DataFrame) -> DataFrame:
    """``encoded`` with ``text`` rebuilt from its ``piece_ids``."""
    pieces = encoded.sparkSession.sparkContext.broadcast(load_pieces(table))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield batch.append_column("text", decode(batch["piece_ids"], pieces.value).cast(pa.string()))

    encoded = encoded.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{schema}, text string")
