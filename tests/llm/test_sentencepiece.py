"""Piece encoding: exact round trips, and the best path against a plain search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import sentencepiece

TEXTS = [
    "the cat sat on the mat", "  two  spaces ", "", None, "\n\tline\r\n", "▁ already marked", "naïve façade 東京 🙂", "\x00\x7f", "a" * 5000, "thethethe",
]


@pytest.fixture(scope="module")
def pieces(spark):
    """A made-up vocabulary of a few pieces and all single bytes."""
    text = [("▁the", -2.0), ("▁", -3.0), ("the", -2.5), ("th", -3.5), ("e", -3.0), ("▁cat", -4.0), ("c", -5.0), ("at", -3.0), ("a", -4.0), ("t", -4.0), ("aa", -4.5), ("ï", -6.0)]
    rows = [(i, f"<0x{i:02X}>", 0.0, "byte") for i in range(256)]
    rows += [(256 + i, piece, score, "text") for i, (piece, score) in enumerate(text)] + [(256 + len(text), "<s>", 0.0, "control")]
    return spark.createDataFrame(rows, "id int, piece string, score double, kind string")


def test_every_text_comes_back(spark, pieces):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "no id", 7)], "doc_id long, text string, n_pieces int")
    encoded = sentencepiece.encode_documents(docs, pieces)
    decoded = {r.doc_id: (r.text, r.n_pieces == len(r.piece_ids)) for r in sentencepiece.decode_documents(encoded, pieces).collect()}
    assert decoded == {i: (t or "", True) for i, t in enumerate(TEXTS)} | {None: ("no id", True)}
    assert sentencepiece.encode_documents(docs.limit(0), pieces).count() == 0


def test_paths_have_the_best_score(spark, pieces):
    rows = pieces.collect()
    score = {r.piece.replace("▁", " ").encode(): r.score for r in rows if r.kind == "text"}
    last_resort = min(score.values()) - sentencepiece.UNKNOWN_PENALTY
    cost = {r.id: score[r.piece.replace("▁", " ").encode()] if r.kind == "text" else last_resort for r in rows}

    def best(data: bytes) -> float:
        total = [0.0]
        for end in range(1, len(data) + 1):
            steps = [total[end - 1] + last_resort]
            steps += [total[start] + score[data[start:end]] for start in range(max(0, end - 12), end) if data[start:end] in score]
            total.append(max(steps))
        return total[-1]

    texts = [t for t in TEXTS if t]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in sentencepiece.encode_documents(docs, pieces).collect():
        data = (" " + texts[row.doc_id]).encode()
        # Pieces do not reach over the start of a word, and none of these would.
        assert sum(cost[i] for i in row.piece_ids) == pytest.approx(best(data), abs=1e-3 * len(data))


def test_rows_and_tasks_find_the_same_paths(spark, pieces):
    """Frequent words are encoded as rows and the others inside tasks, long ones alone; all ways agree, ties included."""
    loaded = sentencepiece.load_pieces(pieces)
    found = [" the", " cat", " thethe", "  the", " aaaaa", " naïve", " 東京", " \x00\x7f", " tat", " ", " catthecatat"]
    rows = spark.createDataFrame([(bytearray(w.encode()),) for w in found], "word binary")
    by_rows = {bytes(r.word).decode(): r.ids for r in sentencepiece.encode_words(rows, loaded).collect()}
    inside = sentencepiece._encode_distinct(pa.array([w.encode() for w in found], pa.large_binary()), loaded).to_pylist()
    alone = [sentencepiece._encode_long(np.frombuffer(w.encode(), np.uint8), loaded).tolist() for w in found]
    assert by_rows == dict(zip(found, inside)) == dict(zip(found, alone))


def test_long_words_are_encoded_in_parts(pieces, monkeypatch):
    loaded = sentencepiece.load_pieces(pieces)
    data = np.frombuffer((" " + "thecataaatathe" * 40).encode(), np.uint8)
    whole = sentencepiece._encode_long(data, loaded).tolist()
    monkeypatch.setattr(sentencepiece, "TOGETHER", 7)
    assert sentencepiece._encode_long(data, loaded).tolist() == whole


def test_a_table_without_all_bytes_is_refused(pieces):
    with pytest.raises(ValueError, match="byte pieces"):
        sentencepiece.load_pieces(pieces.where("id != 65"))
