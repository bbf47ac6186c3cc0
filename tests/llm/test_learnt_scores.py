"""Models learnt from labelled text: accuracy on documents they did not learn from.

All texts are made up for these tests from invented words.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import language_id, language_model, quality, toxicity

ODD_TEXTS = [None, "", " \n ", "12345 ?!", "long " * 40_000]


def invented_words(seed: int, letters: str, count: int = 120) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(letters) for _ in range(rnd.randrange(2, 9))) for _ in range(count)]


def prose(rnd: random.Random, words: list[str], size: int = 60) -> str:
    return " ".join(rnd.choice(words) for _ in range(size))


def frame(spark, rows, schema="doc_id long, text string, label int, lang string"):
    return spark.createDataFrame(rows, schema).repartition(4)


def test_languages_are_told_apart(spark):
    rnd = random.Random(1)
    tongues = {"aa": invented_words(1, "abcdefgh"), "bb": invented_words(2, "aeioubdg"), "cc": invented_words(3, "éüßaertn")}
    rows = [(i, prose(rnd, tongues[lang]), 0, lang) for i, lang in enumerate(list(tongues) * 40)]
    odd = [(1000 + i, t, 0, None) for i, t in enumerate(ODD_TEXTS)]
    found = {r.doc_id: r for r in language_id.identify(frame(spark, rows + odd), frame(spark, rows[:60])).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, _, lang in rows[60:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [(found[1000 + i].lang_pred, found[1000 + i].score) for i in range(4)] == [("und", 0.0)] * 4
    nothing = language_id.identify(frame(spark, rows[:3]), frame(spark, []))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def labelled(spark, texts_of):
    rnd = random.Random(2)
    rows = [(i, texts_of(rnd, i % 2), i % 2, None) for i in range(240)]
    docs = frame(spark, rows + [(1000 + i, t, 0, None) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 1, None)])
    labels = frame(spark, rows[:160] + [(1, None, 1, None), (5000, None, 1, None), (3, None, None, None)]).select("doc_id", "label")
    return docs, labels, rows[160:]


@pytest.mark.parametrize("method", [quality.score, toxicity.score])
def test_labels_are_predicted_for_unseen_documents(spark, method):
    common, rude, junk = invented_words(4, "abcdefgh"), invented_words(5, "klmnop", 12), invented_words(6, "xyzqj", 60)

    def text(rnd: random.Random, label: int) -> str:
        if method is quality.score:
            return prose(rnd, common if label else junk)
        return prose(rnd, common) + (f" you {rnd.choice(rude).upper()} {rnd.choice(rude)}! " if label else " ") + prose(rnd, common, 9)

    docs, labels, unseen = labelled(spark, text)
    found = method(docs, labels).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (label == 1) for i, _, label, _ in unseen]) > 0.9
    assert scores[1000] == scores[1001] == scores[1002]


@pytest.mark.parametrize("method", [quality.score, toxicity.score])
def test_without_labels_scores_say_nothing(spark, method):
    docs = frame(spark, [(1, "a b c", 0, None), (2, None, 0, None)])
    assert len({r.score for r in method(docs, docs.limit(0).select("doc_id", "label")).collect()}) == 1


def test_rejected_documents_go_and_columns_stay(spark):
    common, junk = invented_words(4, "abcdefgh"), invented_words(6, "xyzqj", 60)
    docs, labels, unseen = labelled(spark, lambda rnd, label: prose(rnd, common if label else junk))
    kept = quality.keep_good(docs, labels)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert np.mean([(i in ids) == (label == 1) for i, _, label, _ in unseen]) > 0.9


def test_documents_like_the_target_lose_less(spark):
    rnd = random.Random(3)
    wanted, other = invented_words(7, "abcdefgh"), invented_words(8, "abcdefgh")
    rows = [(i, prose(rnd, wanted if i % 4 == 0 else other), i % 4 == 0) for i in range(200)] + [(1000 + i, t, False) for i, t in enumerate(ODD_TEXTS)]
    docs = frame(spark, rows, "doc_id long, text string, target boolean")
    target = frame(spark, [(i,) for i in range(0, 100, 4)] + [(None,), (0,), (7777,)], "doc_id long")
    found = {r.doc_id: r for r in language_model.cross_entropy_difference(docs, target).collect()}
    assert len(found) == len(rows)
    unseen = [i for i in range(100, 200)]
    assert max(found[i].score for i in unseen if i % 4 == 0) < min(found[i].score for i in unseen if i % 4)
    assert all(found[i].score == found[i].target_loss - found[i].background_loss for i in unseen)
    assert [(found[1000 + i].n_words, found[1000 + i].score) for i in range(4)] == [(0, 0.0)] * 4
    assert found[1004].n_words == 40_000


def test_every_word_and_pair_has_its_own_count(spark):
    rnd = random.Random(9)
    vocabulary = invented_words(9, "abcdefghijklmnop", 40_000)
    frequent = vocabulary[:50]
    texts = {i: [rnd.choice(rnd.choice([frequent, vocabulary])) for _ in range(3000 if i else 500_000)] for i in range(80)}
    chosen = range(0, 80, 3)
    pairs = {i: list(zip(text, text[1:])) for i, text in texts.items()}

    def loss(doc: int, counted: list[int]) -> float:
        """Bits per word of one text under the counts of the other ``counted`` texts."""
        own = doc in counted
        words, total = Counter(texts[doc]), sum(len(texts[i]) for i in counted) - own * len(texts[doc])
        before, joint = Counter(pairs[doc]), 0.0
        for n, word in enumerate(texts[doc]):
            alone = (single[len(counted)][word] - own * words[word] + 0.5) / (total + 0.5 * len(single[len(texts)]))
            pair = (texts[doc][n - 1], word)
            seen = single[len(counted)][pair[0]] - own * words[pair[0]] if n else 0
            follows = (double[len(counted)][pair] - own * before[pair]) / max(seen, 1) if n else 0
            weight = language_model.PAIR_WEIGHT * seen / (seen + 5)
            joint -= math.log2(weight * follows + (1 - weight) * alone)
        return joint / len(texts[doc])

    single = {len(c): Counter(w for i in c for w in texts[i]) for c in (chosen, texts)}
    double = {len(c): Counter(p for i in c for p in pairs[i]) for c in (chosen, texts)}
    docs = frame(spark, [(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    target = frame(spark, [(i,) for i in chosen], "doc_id int")
    found = language_model.cross_entropy_difference(docs, target, group_bytes=200_000).collect()
    assert len(found) == len(texts) and len(" ".join(texts[0])) > 2_500_000
    assert language_model.cross_entropy_difference(docs.limit(0), target).count() == 0
    for r in found:
        assert (r.target_loss, r.background_loss) == pytest.approx((loss(r.doc_id, list(chosen)), loss(r.doc_id, list(texts))), abs=1e-9)
