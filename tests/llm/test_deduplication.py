"""Deduplication operators against brute force, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm import exact_dedup, line_dedup, repeats, simhash, words
from reelrank.llm.components import components
from reelrank.plans import storage

SCHEMA = "doc_id long, text string"


def sample_texts(seed: int, count: int = 120) -> list[tuple[int | None, str | None]]:
    """Passages of one long text in changing company, with copies, nulls, empty and very long texts."""
    rnd = random.Random(seed)
    base = "".join(rnd.choice("abcdé \n") for _ in range(3000))
    rows: list[tuple[int | None, str | None]] = []
    for i in range(count):
        start, size = rnd.randrange(2500), rnd.randrange(10, 300)
        before = "".join(rnd.choice("abcdé ") for _ in range(rnd.randrange(200)))
        rows.append((i, before + base[start : start + size] + "".join(rnd.choice("xyz") for _ in range(rnd.randrange(90)))))
    rows += [(count, None), (count + 1, ""), (count + 2, rows[5][1]), (count + 3, "a" * 700), (count + 4, "a" * 300)]
    return rows + [(count + 5, (rows[7][1] or "") * 3), (count + 6, "word and more words\n" * 5000)]


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.mark.parametrize("step", [1 << 21, 170])
def test_repeated_passages_are_cut_to_the_byte(spark, monkeypatch, step):
    monkeypatch.setattr(repeats, "STEP", step)
    rows = sample_texts(1)
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for start in range(len(data) - 49):
            first.setdefault(data[start : start + 50], doc_id)
    wanted = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 49):
            if first[data[start : start + 50]] < doc_id:
                gone[start : start + 50] = [True] * 50
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        wanted[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), spans)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.cut_repeats(frame(spark, rows)).collect()}
    assert found == wanted


def test_different_texts_around_one_anchor_stay(spark):
    parts = np.random.default_rng(6).integers(97, 123, 12 * 500_000).astype(np.uint8)
    at = np.arange(0, len(parts), 12)
    least = at[words.Hashes(parts).of(at, at + 12).argmin()]
    anchor = parts[least : least + 12].tobytes().decode()
    ends = [F.substring(F.md5(F.concat(F.lit(side), F.col("id").cast("string"))), 1, 19) for side in "ab"]
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), F.concat(ends[0], F.lit(anchor), ends[1]).alias("text"))
    assert repeats.cut_repeats(docs).where("n_removed > 0 OR octet_length(kept) != 50").count() == 0


def test_a_very_long_text_is_cut_in_steps(spark):
    rnd = random.Random(7)
    long = "".join(rnd.choices("abcdefghij ", k=1 << 20)) * 20
    rows = [(1, long[5000:900_000]), (2, long), (3, "x" + long[: 1 << 20])]
    found = {r.doc_id: (r.n_removed, r.n_spans, len(r.kept)) for r in repeats.cut_repeats(frame(spark, rows)).collect()}
    gap = (1 << 20) - 895_000
    assert found == {1: (0, 0, 895_000), 2: (895_000 * 20, 20, gap * 20), 3: (1 << 20, 1, 1)}


def test_passages_of_documents_without_an_id_stay_whole(spark):
    text = "one passage that is longer than fifty bytes and stands in every row"
    found = repeats.cut_repeats(frame(spark, [(None, text), (1, text), (2, text), (2, text)]))
    assert sorted((r.doc_id or 0, r.n_removed) for r in found.collect()) == [(0, 0), (1, 0), (2, len(text)), (2, len(text))]
    assert repeats.cut_repeats(frame(spark, [])).count() == 0


def test_lines_stay_in_the_first_document_that_holds_them(spark):
    rnd = random.Random(3)
    lines = ["Ein längerer Satz", "short", "ten chars!", " ten CHARS!\t", "", "é" * 9, "é" * 10, " ten chars!", *(f"line number {i}" for i in range(30))]
    rows = [(i, "\n".join(rnd.choice(lines) for _ in range(rnd.randrange(12)))) for i in range(60)] + [(60, None), (61, "\r\nten chars!\r\n")]

    def key(line: str) -> str:
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    owner: dict[str, int] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), doc_id)
    wanted = {}
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if len(key(line)) < 10 or owner[key(line)] == doc_id]
        wanted[doc_id] = ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    docs = frame(spark, [(*r, "x", 1) for r in rows], f"{SCHEMA}, fingerprint string, n_lines int")
    found = line_dedup.drop_repeated_lines(docs)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == wanted
    assert found.columns == ["doc_id", "text", "fingerprint", "n_lines", "n_dropped"]


def test_a_line_of_most_documents_is_shared_by_many_tasks(spark):
    # Made-up documents with columns named like helpers.
    rows = [(i, f"the same long line\nline number {i} alone", "x", i) for i in range(3000)] + [(9000, "word " * 300_000 + "\nthe same long line", "x", 0)]
    docs = frame(spark, rows, "doc_id long, text string, _dropped string, shard long").withColumn("_doc_id", F.lit(1))
    lines = storage.stored(line_dedup.line_hashes(docs), "lines")
    index = line_dedup.repeated_line_index(lines, task_lines=100)
    assert index.first().parts == 31
    assert line_dedup.repeated_lines(lines, index).count() == 3000
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert found.where("n_dropped = 1 AND n_lines = 2").count() == 3000 and found.where("doc_id = 5").first().text == "line number 5 alone"


def test_line_dedup_without_repeats_or_rows(spark):
    assert line_dedup.drop_repeated_lines(frame(spark, [])).count() == 0
    only = line_dedup.drop_repeated_lines(frame(spark, [(1, "a single line of text"), (None, "a single line of text")]))
    assert {r.n_dropped for r in only.collect()} == {0}


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_are_linked_by_fingerprint(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    rows: list[tuple[int, str | None]] = []
    for i in range(0, 90, 3):
        text = [rnd.choice(words) for _ in range(150)]
        rows.append((i, " ".join(text)))
        rows.append((i + 1, " ".join(text).upper().replace(" ", "\t ", 5)))
        text[70] = "changed"
        rows.append((i + 2, " ".join(text)))
    rows += [(100, None), (101, " \n"), (102, "two words"), (103, "TWO words")]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    assert found == {i: (prints[i], root[i]) for i in prints}
    kept = simhash.keep_one(frame(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_crowded_cells_lose_no_link(spark):
    rnd = random.Random(5)
    centre = rnd.getrandbits(63)
    prints = sorted({centre ^ (1 << rnd.randrange(12)) ^ (1 << rnd.randrange(12)) for _ in range(60)})
    distinct = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.near_links(distinct, part=10)
    roots = {r.root for r in components(links).collect()}
    assert roots == {prints[0]}
    assert components(links).count() == len(prints) - 1


def test_links_count_every_bit_of_a_fingerprint(spark):
    rnd = random.Random(6)
    centres = [rnd.getrandbits(64) for _ in range(150)]
    # Every other copy differs in the highest bit and up to three more; four differing bits are one too many.
    copies = [c ^ sum(1 << b for b in {63 - i % 2, *rnd.sample(range(62), i % 4)}) for i, c in enumerate(centres)]
    prints = [p - (1 << 64) if p >> 63 else p for p in [*centres, *copies, centres[0] ^ (0xF << 60)]]
    near = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert {(min(r), max(r)) for r in links.collect()} == near


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (101, 102), (102, 101)], "a long, b long")
    assert {(r.node, r.root) for r in components(chain).collect()} == {(i, 0) for i in range(1, 41)} | {(102, 101)}


def test_exact_copies_keep_the_largest_id_and_the_index_remembers(spark):
    index = exact_dedup.open_index(spark, "test_digest_index", storage.new_folder(spark, "test-index"), buckets=4)
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, "A"), (6, "A"), (None, "b"), (None, "only here")]
    found = exact_dedup.add_documents(frame(spark, rows), index, buckets=4).collect()
    assert len(found) == len(rows)
    by_text = {"a": (2, 2), "b": (3, 2), "": (5, 2), "A": (6, 2), "only here": (None, 1)}
    wanted = sorted(
        (str(i), str(by_text[t or ""][0]), by_text[t or ""][1], i == by_text[t or ""][0], hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in found) == wanted
    later = exact_dedup.add_documents(frame(spark, [(9, "a"), (10, "new")]), index, buckets=4).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in later} == {(9, 2, False), (10, 10, True)}
    assert exact_dedup.add_documents(frame(spark, []), index, buckets=4).count() == 0
    spark.sql("DROP TABLE test_digest_index")
