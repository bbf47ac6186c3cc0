"""Mine phrases whose words stand together more often than their parts would.

Every word of a text begins a suffix, of which the first four words matter.
Suffixes are routed to tasks by their leading words, and each task sorts its
own with a multikey three-way quicksort: at each depth the part equal to the
pivot is one phrase, and its size the phrase's count. Parts below the least count
are abandoned.

Most words and word pairs are rare, and no phrase that holds one can be
frequent. They are counted first, by hashed keys, and a bit table of the frequent ones
tells where a suffix may end before it is sent. Equal keys only add counts
up, so a suffix may be cut too late but never too early.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm import words
from reelrank.plans import storage

WORDS = 4
LEAST = 30
TOP = 2000
#: A phrase goes if a longer one around it has at least this share of its count.
CONTAINED = 0.8
#: Bytes of text that are read together.
TOGETHER = 1 << 20
#: Suffixes in one task's sort, about.
SORTED = 200_000
#: Bits of the table for each frequent word or pair, and its most bits.
BITS_EACH, MOST_BITS = 16, 1 << 29

BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = np.isin(np.arange(256), list(BREAKS))
# A-Z count as a-z, so their codes are free; one of them stands for the byte 0, which is part of words.
_KINDS = np.array([0 if b in BREAKS + b" \t" else ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
_KINDS[0] = ord("A")
_GAP = re.compile(rb"[ \t" + BREAKS + rb"]")
_NEXT_WORDS = re.compile(rb"(?:[ \t%b]*+[^ \t%b]++){0,%d}" % (BREAKS, BREAKS, WORDS - 1))


class _Words(NamedTuple):
    """A few megabytes of text in lower case, and arrays over its words.

    The last few words are borrowed from what follows, for the suffixes
    before them; their language is -1.
    """

    text: bytes
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    #: The place of the language in the batch's list of languages.
    lang: np.ndarray
    #: Whether the next word continues the phrase.
    joined: np.ndarray
    #: Keys of the word, and of it and the next one, within the language.
    single: np.ndarray
    pair: np.ndarray


def _read(batch: pa.RecordBatch) -> Iterator[tuple[list[str], _Words]]:
    """The batch's languages with its words, step by step."""
    langs = batch["lang"].fill_null("und").dictionary_encode()
    names, numbers = langs.dictionary.to_pylist(), langs.indices.to_numpy()
    marks = np.array([crc32(name.encode()) for name in names], np.uint64)
    for data, begins, owners in words.pieces(batch["text"], 1 << 40, TOGETHER):
        start = 0
        while start < len(data):
            gap = _GAP.search(data, start + TOGETHER)
            end = gap.start() if gap else len(data)
            part = data[start : _NEXT_WORDS.match(data, end).end()]
            edges = np.union1d([0], begins[(begins > start) & (begins < start + len(part))] - start)
            hashes, piece, first, last = words.words(part, edges, _KINDS)
            breaks = np.cumsum(_BREAK[part])
            joined = np.zeros(len(first), bool)
            joined[:-1] = (piece[1:] == piece[:-1]) & (breaks[first[1:]] == breaks[last[:-1] - 1])
            lang = numbers[owners[np.searchsorted(begins, first + start, "right") - 1]].astype(np.int64)
            single = (hashes ^ marks[lang]) * np.uint64(0x9E3779B97F4A7C15)
            pair = ((single ^ (single >> np.uint64(29))) + np.roll(hashes, -1)) * np.uint64(0xD6E8FEB86659FD93)
            single, pair = ((k ^ (k >> np.uint64(32))).view(np.int64) for k in (single, pair))
            lang[first >= end - start] = -1
            yield names, _Words(part.tobytes().lower(), first, last, hashes, lang, joined, single, pair)
            start = end


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, found in _read(batch):
            own = found.lang >= 0
            keys, counts = np.unique(np.concatenate([found.single[own], found.pair[own & found.joined]]), return_counts=True)
            yield pa.record_batch({"key": keys, "n": counts})


def frequent_keys(docs: DataFrame, least: int) -> np.ndarray:
    """A table of bits, those of frequent words and pairs set, as 64-bit words; its length is a power of two."""
    counts = docs.mapInArrow(_count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    keys = storage.stored(counts.where(F.col("n") >= least).select("key"), "frequent-keys")
    bits = min(MOST_BITS, 1 << max(16, (BITS_EACH * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    filled = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("word"))
    filled = filled.toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[filled["at"].to_numpy()] = filled["word"].to_numpy()
    return table


def _likely(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & (64 * len(table) - 1)
    return (table[place >> 6] >> (place & 63)) & 1 == 1


def suffixes(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n``: distinct suffixes up to their first rare pair, ``WORDS`` words at most.

    The empty phrase counts all words of a language.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_keys(docs, least))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, w in _read(batch):
                follows = w.joined & _likely(table.value, w.pair)
                size, key, going = np.ones(len(w.first), np.int64), w.hashes.copy(), follows
                for step in range(1, WORDS):
                    size += going
                    longer = (key ^ (key >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + np.roll(w.hashes, -step)
                    key, going = np.where(going, longer, key), going & np.roll(follows, -step)
                likely = _likely(table.value, w.single)
                for number in np.unique(w.lang[w.lang >= 0]):
                    own = w.lang == number
                    chosen = np.flatnonzero(own & likely)
                    _, example, counts = np.unique(key[chosen] + size[chosen].astype(np.uint64), return_index=True, return_counts=True)
                    example = chosen[example]
                    ends = w.last[example + size[example] - 1]
                    phrases = [b" ".join(w.text[a:b].split()).decode() for a, b in zip(w.first[example], ends)]
                    yield pa.record_batch({
                        "lang": pa.array([names[number]] * (len(phrases) + 1), pa.string()),
                        "phrase": pa.array([*phrases, ""], pa.string()), "n": np.append(counts, own.sum()),
                    })

    rows = docs.mapInArrow(found, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def sorted_counts(suffix: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``row, depth, count`` of every phrase: the first ``depth`` words of that row of ``suffix``.

    ``suffix`` has a row of word numbers for each suffix, -1 after its end,
    and ``n`` tells how often it occurs. A multikey quicksort splits the rows
    by one word in three parts; the equal part goes on to the next word.
    Suffixes that share two words may be in other tasks too, so only
    longer phrases are abandoned for their count.
    """
    parts = [(np.arange(len(suffix)), 0)]
    while parts:
        rows, depth = parts.pop()
        word = suffix[rows, depth]
        pivot = word[len(word) // 2]
        equal = rows[word == pivot]
        if len(equal) < len(rows):
            parts += [(side, depth) for side in (rows[word < pivot], rows[word > pivot]) if len(side) and (depth < 2 or n[side].sum() >= least)]
        if pivot < 0:
            continue
        count = int(n[equal].sum())
        if depth < 2 or count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < suffix.shape[1]:
                parts.append((equal, depth + 1))


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, phrase, n``: phrases of up to four words that occur at least ``least`` times, and each language's empty phrase."""
    found = storage.stored(suffixes(docs.select("lang", "text"), least), "suffixes")
    tasks = found.count() // SORTED + 1
    leading = F.substring_index("phrase", " ", WORDS - 1)
    routed = found.where("phrase != ''").withColumn("task", F.pmod(F.xxhash64("lang", leading), F.lit(tasks)))

    def sort(rows: pa.Table) -> pa.Table:
        phrases = [p.split(" ") for p in rows["phrase"].to_pylist()]
        langs = rows["lang"].to_pylist()
        numbers: dict[str, int] = {}
        # A language's name in front of the first word keeps languages apart.
        suffix = np.full((len(phrases), WORDS), -1, np.int64)
        for row, (lang, phrase) in enumerate(zip(langs, phrases)):
            for depth, word in enumerate(phrase):
                suffix[row, depth] = numbers.setdefault(word if depth else f"{lang} {word}", len(numbers))
        counted = list(sorted_counts(suffix, rows["n"].to_numpy(), least))
        return pa.table({
            "lang": pa.array([langs[row] for row, _, _ in counted], pa.string()),
            "phrase": pa.array([" ".join(phrases[row][:depth]) for row, depth, _ in counted], pa.string()),
            "n": pa.array([n for _, _, n in counted], pa.int64()),
        })

    counts = routed.groupBy("task").applyInArrow(sort, "lang string, phrase string, n long")
    total = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return total.unionByName(found.where("phrase = ''"))


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two to four words: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are in lower case (A-Z only), phrases end at ``.,;:!?`` and line
    ends, and null languages count as ``und``. ``a`` is the phrase's count, at least ``least``,
    and ``n`` the language's number of words. Cut in two, a phrase scores two million times ``a``
    over the sum of its parts' counts ``l`` and ``r``, rounded down; its lowest-scoring
    cut counts, the first of equal ones. Phrases that mostly occur inside
    one longer phrase are left out. Equal scores go by count, then phrase.
    Null and empty texts add nothing; repeated rows count each time.
    """
    counts = storage.stored(phrase_counts(docs, least), "phrase-counts")
    length = F.size(F.split("phrase", " "))
    phrases = counts.where("phrase != ''").withColumn("words", length)
    candidates = phrases.where("words > 1").withColumnRenamed("n", "a")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', k) AS first", "substring_index(phrase, ' ', k - words) AS rest")
    parts = phrases.select("lang", "phrase", "n")
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Every phrase inside a longer one, with the longer one's count.
    inner = candidates.where("words > 2").select(
        "lang", "a", "words", F.split("phrase", " ").alias("list"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    )
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.groupBy("lang", F.array_join(F.slice("list", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("around"))
    share = F.lit(round(100 * CONTAINED)).cast("decimal(20,0)")
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < share * F.col("a").cast("decimal(20,0)"))
    )

    # Ranked in parts first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
