"""Language identification by cross-parsing.

A suffix automaton of labelled text recognises every string that occurs in
it. A document is parsed greedily: each phrase is the longest match that
begins where the last phrase ended. The language whose text parses the
document into the fewest phrases, weighed by what it costs to point into that
text, wins.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import samples, words

PASSAGES = 100
PASSAGE_CHARS = 800
#: Documents are parsed in stretches of this many bytes, many side by side.
STRETCH = 1 << 11
UNKNOWN = "und"


def suffix_automaton(codes: list[int], letters: int) -> array:
    """The next state for each state and letter, -1 where there is none; state 0 is the start."""
    none = array("i", [-1]) * letters
    edges, length, link, last = array("i", none), [0], [-1], 0
    for code in codes:
        state, at = len(length), last
        edges.extend(none)
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and edges[at * letters + code] < 0:
            edges[at * letters + code] = state
            at = link[at]
        if at >= 0:
            target = edges[at * letters + code]
            if length[target] != length[at] + 1:
                copy = len(length)
                edges.extend(edges[target * letters : (target + 1) * letters])
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and edges[at * letters + code] == target:
                    edges[at * letters + code] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return edges


@dataclass
class Parser:
    """All languages' automata in one table of steps.

    A step's value is twice the next state, plus one if a phrase ends before
    the letter. Letter 0 is skipped, letter 1 stands for all that is no
    letter, and the last one for letters that no labelled text has.
    """

    languages: list[str]
    letter_of: np.ndarray
    letters: int
    steps: np.ndarray
    roots: np.ndarray
    phrase_cost: np.ndarray


def fit(sample: list[tuple[str, str]]) -> Parser:
    """A parser from pairs of language and passage."""
    texts: dict[str, bytes] = {}
    for language, text in sorted(sample):
        texts[language] = texts.get(language, b"") + b" " + text.encode()
    seen = sorted({int(b) for text in texts.values() for b in words.LETTERS[np.frombuffer(text, np.uint8)]} - {0})
    letters = len(seen) + 3
    code_of = np.full(256, letters - 1, np.uint8)
    code_of[seen] = np.arange(2, letters - 1)
    code_of[0] = 1
    letter_of, tables, roots = code_of[words.LETTERS], [], []
    for text in texts.values():
        codes = letter_of[np.frombuffer(text, np.uint8)]
        codes = codes[~((codes == 1) & (np.roll(codes, 1) == 1))]
        edges = np.frombuffer(suffix_automaton(codes.tolist(), letters), np.int32).reshape(-1, letters)
        root = sum(map(len, tables))
        restart = 2 * (np.maximum(edges[0], 0) + root) + 1
        steps = np.where(edges >= 0, 2 * (edges + root), restart)
        steps[:, 0] = 2 * (np.arange(len(edges)) + root)
        tables.append(steps.astype(np.int32))
        roots.append(root)
    cost = np.log2([len(t) + 1 for t in texts.values()])
    steps = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
    return Parser(list(texts), letter_of, letters, steps, np.array(roots, np.int64), cost)


def phrase_counts(texts: pa.Array, parser: Parser) -> np.ndarray:
    """The phrases of every text in every language's parse."""
    total = np.zeros((len(texts), len(parser.languages)), np.int64)
    for data, begins, owners in words.pieces(texts, STRETCH, 1 << 21):
        codes = parser.letter_of[data]
        again = codes == 1
        again[1:] &= codes[:-1] == 1
        again[:1] = False
        again[begins[begins < len(data)]] = False
        codes[again] = 0
        lengths = np.diff(begins, append=len(data))
        side = np.zeros((len(begins), max(1, lengths.max())), np.uint8)
        side[np.arange(side.shape[1]) < lengths[:, None]] = codes
        state = np.repeat(parser.roots[:, None], len(begins), axis=1)
        phrases = np.ones(state.shape, np.int32)
        for letter in np.ascontiguousarray(side.T):
            step = parser.steps[state * parser.letters + letter]
            phrases += step & 1
            state = step.astype(np.int64) >> 1
        np.add.at(total, owners, phrases.T)
    return total


def identify(docs: DataFrame, labelled: DataFrame, passages: int = PASSAGES) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document.

    The languages are those of ``labelled`` (``doc_id, text, lang``): up to
    ``passages`` of its documents a language give one passage each, from a
    place that depends on the document's id. Whole texts are then parsed. A
    null text or one without letters is ``und`` with score 0, as is every
    text if nothing is labelled; otherwise ``score`` is the winner's share of the probability that the parses give.
    """
    lettered = labelled.where(F.col("text").rlike(r"\p{L}")).select("doc_id", F.col("lang").alias("label"))
    room = F.greatest(F.char_length("text") - F.lit(PASSAGE_CHARS - 1), F.lit(1))
    start = F.pmod(F.xxhash64("doc_id", "label"), room).cast("int") + 1
    chosen = samples.labelled_sample(labelled, lettered, passages)
    parser = fit([(r[0], r[1]) for r in chosen.select("label", F.substr("text", start, F.lit(PASSAGE_CHARS))).collect()])
    shared = docs.sparkSession.sparkContext.broadcast(parser)
    names = [*parser.languages, UNKNOWN]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shared.value
        for batch in batches:
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            if parser.languages:
                bits = phrase_counts(batch["text"], parser) * parser.phrase_cost
                gap = bits - bits.min(axis=1, keepdims=True)
                known = batch["lettered"].to_numpy(zero_copy_only=False).astype(bool)
                best[known], score[known] = gap.argmin(axis=1)[known], 1 / np.exp2(-gap).sum(axis=1)[known]
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names).take(pa.array(best)), "score": score})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", lettered).mapInArrow(parse, f"doc_id {id_type}, lang_pred string, score double")
