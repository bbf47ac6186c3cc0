"""Score documents by cross-entropy difference of two word models.

A target model counts the words and word pairs of the texts that one wants
more of, a background model those of the whole corpus. Both are interpolated
bigram models over one shared vocabulary. A document's score is its loss per
word under the target model less that under the background model: the lower,
the more it reads like the target texts.

Every word and pair has a count of its own, under a key of 64 bits, however
many the corpus has. Documents are dealt into groups of bounded size. A group
sends its distinct keys and their counts to shards of the key space; each
shard adds up what all groups sent and answers every group with the sums of
just its keys, in the order in which they came.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import words
from reelrank.plans import storage

#: Bytes of text in a group of documents, about.
GROUP_BYTES = 1 << 23
#: Fewest shards; beyond four times as many groups their number follows that of the groups.
SHARDS = 256
PAIR_WEIGHT = 0.6


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, the lowest bytes of all first, so that small numbers take little room."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * count, codec="zstd"), np.uint8).reshape(8, count)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word key, pair key and text number of every word; a text's first word follows a mark of its own.

    Keys of words are odd and those of pairs even.
    """
    hashes, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for data, begins, owners in words.pieces(texts.cast(pa.large_binary()).combine_chunks(), 1 << 40):
        for start, end in words.gaps(data, words.LETTERS):
            edges = np.union1d([0], begins[(begins > start) & (begins < end)] - start)
            found, _, first, _ = words.words(data[start:end], edges, words.LETTERS)
            hashes.append(found)
            owner.append(owners[np.searchsorted(begins, first + start, "right") - 1])
    single, owner = np.concatenate(hashes), np.concatenate(owner)
    before = np.roll(single, 1)
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = 0
    pair = (single ^ (before * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return single | np.uint64(1), pair & ~np.uint64(1), owner


def _own(places: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """How often each word's key, one of ``size``, occurs in its own text."""
    _, inverse, counts = np.unique(owner * size + places, return_inverse=True, return_counts=True)
    return counts[inverse]


def _wanted(docs: pa.Table, marks: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(docs["doc_id"], value_set=marks.drop_null().combine_chunks()).to_numpy().astype(bool)


def _added(sent: pa.Table) -> pa.Table:
    """One shard's answers: for each group the sums of its keys, and the shard's share of all words."""
    sizes = sent["size"].to_numpy()
    ends = np.cumsum(sizes)
    keys = np.concatenate([np.cumsum(_unpack(k.as_py(), n), dtype=np.uint64) for k, n in zip(sent["keys"], sizes)])
    distinct, place = np.unique(keys, return_inverse=True)
    answer = {"group": sent["group"], "shard": sent["shard"], "size": sent["size"]}
    is_word = distinct % np.uint64(2) == 1
    answer["vocabulary"] = np.full(len(sizes), is_word.sum())
    for name in ("corpus", "target"):
        counts = np.concatenate([_unpack(c.as_py(), n) for c, n in zip(sent[name], sizes)])
        sums = np.bincount(place, counts, len(distinct)).astype(np.int64)
        answer[name] = pa.array([_pack(sums[place[end - n : end]]) for n, end in zip(sizes, ends)], pa.binary())
        answer[f"{name}_words"] = np.full(len(sizes), sums[is_word].sum())
    return pa.table(answer)


def cross_entropy_difference(docs: DataFrame, target: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` of every document.

    ``target`` holds the ``doc_id`` of the documents to resemble; ids that
    ``docs`` lacks don't matter. Losses are bits per word. Every document is
    scored with its own words taken out of both models' counts, so a target
    document gains nothing from having been counted, whatever its length. A text without words,
    null text too, has loss and score 0. Rows that repeat an id are scored each by itself. Without targets, or with all
    documents as targets, both models say the same or nothing, and scores tell nothing.
    """
    groups = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes
    shards = max(SHARDS, groups // 4)
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    id_type = docs.schema["doc_id"].dataType
    # Documents without an id are never targets, so their texts can deal them out.
    dealt = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(groups)).alias("group")
    texts = docs.select(dealt, "doc_id", "text")
    marks = target.select(F.col("doc_id").try_cast(id_type).alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    marks = marks.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"), "doc_id")

    def counted(key: tuple[pa.Scalar, ...], docs: pa.Table, marks: pa.Table) -> pa.Table:
        single, pair, owner = _tokens(docs["text"])
        chosen = _wanted(docs, marks["doc_id"])[owner]
        keys, corpus = np.unique(np.concatenate([single, pair]), return_counts=True)
        some, counts = np.unique(np.concatenate([single[chosen], pair[chosen]]), return_counts=True)
        of_target = np.zeros(len(keys), np.int64)
        of_target[np.searchsorted(keys, some)] = counts
        cuts = np.array([0, *np.searchsorted(keys, edges), len(keys)])
        used = np.flatnonzero(np.diff(cuts))
        parts = [slice(a, b) for a, b in zip(cuts[used], cuts[used + 1])]
        return pa.table({
            "group": pa.array([key[0].as_py()] * len(used), pa.int64()),
            "shard": used,
            "size": np.diff(cuts)[used],
            "keys": pa.array([_pack(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "corpus": pa.array([_pack(corpus[p]) for p in parts], pa.binary()),
            "target": pa.array([_pack(of_target[p]) for p in parts], pa.binary()),
        })

    def losses(docs: pa.Table, known: pa.Table) -> pa.Table:
        wanted = _wanted(docs, known["doc_id"])
        answers = known.filter(pc.is_valid(known["shard"])).sort_by("shard")
        sums, size = np.zeros((2, len(docs))), np.zeros(len(docs), np.int64)
        single, pair, owner = _tokens(docs["text"])
        if len(owner):
            keys = np.unique(np.concatenate([single, pair]))
            single, pair = np.searchsorted(keys, single), np.searchsorted(keys, pair)
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            length = np.diff(firsts, append=len(owner))
            own_single, own_pair = _own(single, owner, len(keys)), _own(pair, owner, len(keys))
            # What came before a word: the word in front of it, or the text's beginning.
            context, own_context = np.roll(single, 1), np.roll(own_single, 1)
            for side, (name, counted) in enumerate((("target", wanted[owner]), ("corpus", True))):
                counts = np.concatenate([_unpack(c.as_py(), n.as_py()) for c, n in zip(answers[name], answers["size"])]).astype(np.int64)
                others = np.maximum(totals[f"{name}_words"] - np.repeat(length, length) * counted, 0)
                alone = (np.maximum(counts[single] - own_single * counted, 0) + 0.5) / (others + 0.5 * totals["vocabulary"])
                seen = np.maximum(counts[context] - own_context * counted, 0)
                joint = np.maximum(counts[pair] - own_pair * counted, 0)
                seen[firsts] = 0
                follows = np.minimum(joint, seen) / np.maximum(seen, 1)
                weight = PAIR_WEIGHT * seen / (seen + 5)
                sums[side, owner[firsts]] = np.add.reduceat(-np.log2(weight * follows + (1 - weight) * alone), firsts)
            size[owner[firsts]] = length
        mean = sums / np.maximum(size, 1)
        return pa.table({"doc_id": docs["doc_id"], "n_words": size, "target_loss": mean[0], "background_loss": mean[1], "score": mean[0] - mean[1]})

    sent = texts.groupBy("group").cogroup(marks.groupBy("group")).applyInArrow(
        counted, "group long, shard long, size long, keys binary, corpus binary, target binary"
    )
    answers = storage.stored(sent.groupBy("shard").applyInArrow(
        _added, "group long, shard long, size long, vocabulary long, corpus binary, corpus_words long, target binary, target_words long"
    ), "word-sums")
    shares = answers.groupBy("shard").agg(*(F.first(c).alias(c) for c in ("vocabulary", "corpus_words", "target_words")))
    totals = shares.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in shares.columns[1:])).first().asDict()
    known = answers.drop(*shares.columns[1:]).unionByName(marks, allowMissingColumns=True)
    schema = f"doc_id {id_type.simpleString()}, n_words long, target_loss double, background_loss double, score double"
    return texts.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(losses, schema)
