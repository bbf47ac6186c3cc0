"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import collocations


def plainly(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang, lowered = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    kept = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        kept[lang, *words] = (lang, " ".join(words), a, counts[lang, *words[:k]], counts[lang, *words[k:]], totals[lang], score)
    inside = Counter()
    for (lang, *words), row in kept.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inside[lang, *words[i : i + size]] = max(inside[lang, *words[i : i + size]], row[2])
    rows = sorted((r for key, r in kept.items() if 100 * inside[key] < 80 * r[2]), key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranked, rank = [], Counter()
    for r in rows:
        rank[r[0]] += 1
        if rank[r[0]] <= top:
            ranked.append((r[0], rank[r[0]], *r[1:]))
    return ranked


def made_up_texts() -> list[tuple[str | None, str | None]]:
    rnd = random.Random(4)
    words = ["the", "The", "of", "é", "zu", "in\x00", "\x1cq", "tail", "HEAD", "x" * 50, "\U0001f600", "！"]
    gaps = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", " ; "]
    texts = ["".join(w for _ in range(rnd.randrange(60)) for w in (rnd.choice(words), rnd.choice(gaps))) for _ in range(400)]
    texts += ["all rights reserved by us"] * 90 + ["rare words once only"] + [None, "", "  ", "...", "end"]
    return [(rnd.choice(["aa", "aa", "bb", None, "und"]), t) for t in texts]


@pytest.mark.parametrize("together", [1 << 22, 300])
def test_phrases_equal_a_plain_count(spark, monkeypatch, together):
    monkeypatch.setattr(collocations, "TOGETHER", together)
    monkeypatch.setattr(collocations, "SORTED", 500)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for least, top in ((5, 100_000), (40, 7)):
        found = collocations.collocations(docs, least, top).collect()
        assert sorted(map(tuple, found)) == sorted(plainly(rows, least, top))


def test_long_text_hot_pair_and_no_text(spark):
    rnd = random.Random(9)
    long = " ".join(f"of the {rnd.randrange(50)}" for _ in range(300_000))
    docs = spark.createDataFrame([("en", long), ("en", "of the")], "lang string, text string")
    found = {r.phrase: r for r in collocations.collocations(docs).collect()}
    assert found["of the"].a == 300_001 and found["of the"].n == 900_002
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_sort_counts_every_prefix():
    rnd = np.random.default_rng(2)
    rows, n = rnd.integers(0, 4, (500, 4)), rnd.integers(1, 5, 500)
    rows[rnd.random(500) < 0.2, 3] = -1
    expected = Counter()
    for row, count in zip(rows.tolist(), n.tolist()):
        for depth in range(1, 5):
            if row[depth - 1] >= 0:
                expected[tuple(row[:depth])] += count
    found = {tuple(rows[row, :depth].tolist()): count for row, depth, count in collocations.sorted_counts(rows, n, 10)}
    assert found == {k: c for k, c in expected.items() if len(k) < 3 or c >= 10}
