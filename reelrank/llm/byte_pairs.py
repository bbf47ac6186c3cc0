"""Byte-level BPE encoding and decoding with a table of distinct words.

Texts are cut into words where no token can reach over: before white space
that follows a visible character, and between a letter and a punctuation
mark. So every word can be encoded by itself, and the ids of a text are those
of its words in order. The corpus's frequent words are encoded once, in a table
of bounded size that all tasks share; of the others, each is encoded once for
every few megabytes of text. Ids return to the places of their words, and
decoding looks up the bytes of every id.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelrank.llm import vocabulary, words

#: Bytes of text that are encoded together; a longer text is encoded alone.
TOGETHER = 1 << 22
#: Bytes of words handed to the tokenizer at once, whose answers take far more room than the ids in them.
CALL = 1 << 15

# What a byte can be, as bits: white space, visible ASCII, a letter, a punctuation mark, a byte of a
# longer character, and the first byte of a character from U+00C0 to U+07FF, none of which is white space.
_SPACE, _VISIBLE, _LETTER, _MARK, _HIGH, _LEADS_TWO = (1 << i for i in range(6))
_KINDS = np.array([
    _SPACE * (b in b" \t\n\x0b\f\r") | _VISIBLE * (32 < b < 127) | _LETTER * (b < 128 and chr(b).isalpha())
    | _MARK * (b in b".,;:!?") | _HIGH * (b > 127) | _LEADS_TWO * (0xC3 <= b < 0xE0)
    for b in range(256)
], np.uint8)


def read_tokenizer(file: str) -> str:
    """The definition in a tokenizer file, if its texts can be encoded word by word."""
    with open(file, encoding="utf-8") as f:
        definition = f.read()
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    whole = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & set(" \t\n\x0b\f\r.,;:!?")) for t in parts["added_tokens"])
    if parts["normalizer"] or not (plain and whole):
        raise ValueError("only byte-level BPE without normalisation or added spaces can be encoded word by word")
    return definition


@cache
def _tokenizer(definition: str) -> Tokenizer:
    # Tasks share the machine's cores already; threads in each of them cost time and memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _token_sizes(definition: str) -> np.ndarray | None:
    """How many bytes of text every id stands for; None if the tokenizer has no token for some bytes and leaves them out."""
    spelled = token_bytes(definition).to_pylist()
    if not {bytes([b]) for b in range(256)} <= set(spelled):
        return None
    sizes = np.array([len(s) for s in spelled])
    for token in json.loads(definition)["added_tokens"]:
        sizes[token["id"]] = len(token["content"].encode())
    return sizes


def _cuts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where words begin: at every text's first byte and at the cuts inside the texts."""
    kinds = _KINDS[data]
    before, after = kinds[:-1], kinds[1:]
    visible = before & _VISIBLE > 0
    visible[1:] |= (before[1:] & _HIGH > 0) & (before[:-1] & _LEADS_TWO > 0)
    first = np.zeros(len(data), bool)
    first[1:] = visible & (after & _SPACE > 0) | (before & _LETTER > 0) & (after & _MARK > 0)
    first[begins[begins < len(data)]] = True
    return np.flatnonzero(first)


def _words(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])


def _encode_words(found: pa.Array, definition: str) -> pa.LargeListArray:
    """Token ids of every word.

    Every text handed to the tokenizer costs about as much as a word in it, so
    words are strung together where the text would be cut between them anyway.
    """
    sizes = _token_sizes(definition)
    lists = [pa.array([], pa.large_list(pa.int32()))]
    for data, begins, _ in words.pieces(found, 1 << 40, CALL):
        apart = begins if sizes is None else np.union1d(begins[:1], np.setdiff1d(begins, _cuts(data, begins[:1])))
        texts = _words(data, apart).cast(pa.large_string()).to_pylist()
        encoded = [np.array(e.ids, np.int32) for e in _tokenizer(definition).encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(encoded)
        if sizes is None:
            bounds = np.cumsum([0, *map(len, encoded)])
        else:
            bounds = np.searchsorted(np.cumsum(sizes[ids]), np.append(begins, len(data)), "right")
        lists.append(pa.LargeListArray.from_arrays(bounds, ids))
    return pa.concat_arrays(lists)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, begins, _ in words.pieces(batch["text"], 1 << 40, TOGETHER):
            found = _words(data, _cuts(data, begins)).value_counts()
            yield pa.record_batch({"word": found.field("values").cast(pa.large_string()), "count": found.field("counts")})


def word_table(docs: DataFrame, definition: str, size: int = vocabulary.TABLE_WORDS) -> DataFrame:
    """``word, ids`` of the most frequent words in ``text``, ``size`` at most."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"word": batch["word"], "ids": _encode_words(batch["word"], definition).cast(pa.list_(pa.int32()))})

    counts = docs.select("text").mapInArrow(_word_counts, "word string, count long")
    return vocabulary.most_frequent(counts, size).mapInArrow(encoded, "word string, ids array<int>")


def encode(data: np.ndarray, begins: np.ndarray, table: pa.Table, definition: str) -> pa.LargeListArray:
    """Token ids of the texts that begin at ``begins`` in ``data``; empty texts have none."""
    if not len(data):
        return pa.array([[]] * len(begins), pa.large_list(pa.int32()))
    starts = _cuts(data, begins)
    found = _words(data, starts).dictionary_encode()
    place = pc.index_in(found.dictionary, value_set=table["word"].combine_chunks())
    rare = pc.is_null(place)
    ids = pa.concat_arrays([table["ids"].combine_chunks(), _encode_words(found.dictionary.filter(rare), definition)])
    place, rare = place.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), rare.to_numpy(zero_copy_only=False)
    place[rare] = len(table) + np.arange(rare.sum())
    of_words = ids.take(pa.array(place[found.indices.to_numpy()]))
    counts = np.concatenate([[0], np.cumsum(pc.list_value_length(of_words).to_numpy())])
    bounds = np.append(np.searchsorted(starts, begins), len(starts))
    return pa.LargeListArray.from_arrays(counts[bounds], of_words.flatten())


def encode_documents(docs: DataFrame, file: str) -> DataFrame:
    """``doc_id, token_ids`` of every document's whole text, as the tokenizer in ``file`` encodes it.

    Strings of special tokens count as those tokens. Null and empty texts
    have no ids. Every row gives a row, also where ids are null or repeated;
    other columns are left out.
    """
    definition = read_tokenizer(file)
    known = word_table(docs, definition).toArrow()
    known = pa.table({"word": known["word"].cast(pa.large_binary()), "ids": known["ids"].cast(pa.large_list(pa.int32()))})
    table = docs.sparkSession.sparkContext.broadcast(known.combine_chunks())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, begins, owners in words.pieces(batch["text"], 1 << 40, TOGETHER):
                ids = encode(data, begins, table.value, definition)
                yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(owners)), "token_ids": ids.cast(pa.list_(pa.int32()))})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {id_type}, token_ids array<int>")


def token_bytes(definition: str) -> pa.Array:
    """The bytes of every id; ids without a token have none.

    Token files spell bytes as characters: printable Latin-1 ones stand for
    themselves, and the others are numbered from 256.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = _tokenizer(definition).get_vocab(with_added_tokens=True)
    spelled = [b""] * (1 + max(vocabulary.values()))
    for token, number in vocabulary.items():
        spelled[number] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    return pa.array(spelled, pa.large_binary())


def decode(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """The text of every list of ids; a null list gives empty text, and bytes that are no text give U+FFFD."""
    ids = ids.cast(pa.large_list(pa.int32())).fill_null([])
    flat = pieces.take(ids.flatten())
    ends = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset :] if len(flat) else np.zeros(1, np.int64)
    offsets = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
    texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(offsets)), flat.buffers()[2]])
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.large_string())


def decode_documents(encoded: DataFrame, file: str) -> DataFrame:
    """``encoded`` with ``text`` rebuilt from its ``token_ids``, special tokens included."""
    pieces = encoded.sparkSession.sparkContext.broadcast(token_bytes(read_tokenizer(file)))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices([batch]):
                yield part.append_column("text", decode(part["token_ids"], pieces.value).cast(pa.string()))

    encoded = encoded.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{schema}, text string")
