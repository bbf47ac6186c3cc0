"""Byte-pair encoding word by word against the tokenizers library on whole texts."""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelrank.llm import byte_pairs, jobs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [
    "word", "Word", " ", "  ", "\n", "\t", "\r\n", " ", "　", " ", "\u0085", ".", ",", "'s", "'ll", "it's", "1234", "é", "ß.", "×.", "÷ ", "漢字",
    "\U0001f600", "<|endoftext|>", "á", "\x00", "\x1f", "\x7f", "-", "!?", "İ", "٣", "ǆ", "_", ";",
]


def test_ids_and_texts_equal_those_of_the_library(spark):
    # Texts made up from pieces where a wrong cut would show.
    rnd = random.Random(5)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randrange(1, 40))) for _ in range(3000)]
    texts += [None, "", " ", "\n\n ", "x" * 300_000, "ab " * 100_000, " " * 50_000] + texts[:5]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string").repartition(3)
    library = Tokenizer.from_file(FILE)
    encoded = byte_pairs.encode_documents(docs, FILE)
    found = byte_pairs.decode_documents(encoded, FILE).collect()
    assert len(found) == len(texts)
    for row in found:
        if row.doc_id is not None:
            ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert row.token_ids == ids, repr(texts[row.doc_id])[:200]
            assert row.text == library.decode(ids, skip_special_tokens=False)


def test_broken_characters_decode_as_the_library_does(spark):
    library = Tokenizer.from_file(FILE)
    halves = [library.encode("漢").ids[:1], library.encode("\U0001f600 x").ids[1:], [], None]
    encoded = spark.createDataFrame([(i, ids) for i, ids in enumerate(halves)], "doc_id long, token_ids array<int>")
    found = {r.doc_id: r.text for r in byte_pairs.decode_documents(encoded, FILE).collect()}
    assert found == {i: library.decode(ids or [], skip_special_tokens=False) for i, ids in enumerate(halves)}


def test_frequent_words_share_one_table(spark):
    docs = spark.createDataFrame([("to be or not to be",), ("to do",), (None,)], "text string")
    definition = byte_pairs.read_tokenizer(FILE)
    assert {r.word for r in byte_pairs.word_table(docs, definition).collect()} == {"to", " be"}
    assert byte_pairs.word_table(docs, definition, size=1).count() == 0
    assert byte_pairs.encode_documents(docs.selectExpr("1 AS doc_id", "text").limit(0), FILE).count() == 0


def test_words_reach_the_tokenizer_strung_together(monkeypatch):
    library, asked = Tokenizer.from_file(FILE), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

        def get_vocab(self, **options):
            return library.get_vocab(**options)

    monkeypatch.setattr(byte_pairs, "_tokenizer", lambda definition: Counting())
    # Made-up words, so that few are tokens; some must not follow on the word before them.
    rnd = random.Random(3)
    found = [rnd.choice(["", " ", "\n", " ", " "]) + "".join(rnd.choices("etaoinshrdéß漢'1", k=8)) + rnd.choice(["", "", "", " "]) for _ in range(9000)]
    found += ["<|endoftext|>", ".", " <|endoftext|>", "x" * 100_000, " y"]
    ids = byte_pairs._encode_words(pa.array(found), byte_pairs.read_tokenizer(FILE))
    assert "".join(asked) == "".join(found) and len(asked) < len(found) * 0.7
    assert ids.to_pylist() == [library.encode(w, add_special_tokens=False).ids for w in found]


def test_bytes_without_a_token_are_left_out_as_the_library_does(tmp_path):
    with open(FILE, encoding="utf-8") as f:
        parts = json.load(f)
    del parts["model"]["vocab"]["Ā"]  # stands for the byte 0
    file = tmp_path / "tokenizer.json"
    file.write_text(json.dumps(parts), encoding="utf-8")
    found = ["a\0b", " cd\0", " e"]
    ids = byte_pairs._encode_words(pa.array(found), byte_pairs.read_tokenizer(str(file)))
    assert ids.to_pylist() == [Tokenizer.from_file(str(file)).encode(w, add_special_tokens=False).ids for w in found]


def test_encoding_has_ended_when_decoding_begins(spark, tmp_path):
    spark.createDataFrame([(1, "to be or not"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.token_encoding(spark, str(tmp_path), FILE)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {1: 4, 2: 0}


def test_files_that_need_whole_texts_are_refused():
    with pytest.raises(ValueError, match="word by word"):
        byte_pairs.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
