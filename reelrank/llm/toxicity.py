"""A toxicity classifier: boosted trees on a few dense features.

The lexicon is learnt: words that labelled toxic documents hold far more
often than others. Features are how densely lexicon words occur, how near
they stand to words of the second person, and the rates of capitals,
exclamation marks and words with digits or symbols among their letters. The
trees' margin becomes a probability by isotonic regression on documents kept aside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import samples, words
from reelrank.plans import storage

SAMPLE = 4000
LEXICON = 400
#: Words must stand in this many sampled documents to enter the lexicon.
SUPPORT = 5
#: With fewer documents of either label there is too little to learn from.
LEAST = 8
NEAR = 8
SECOND_PERSON = "you your yours u tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch eu usted ustedes ti tus su"

#: Letters in lower case, and the digits and symbols that are often put in their place.
DISGUISED = words.LETTERS.copy()
DISGUISED[[ord(c) for c in "013457@$"]] = [ord(c) for c in "oieastas"]
_SYMBOL = (DISGUISED > 0) & (words.LETTERS == 0)
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_SHOUT = np.array([b in (33, 63) for b in range(256)])

FEATURES = ("log_words", "lexicon_share", "lexicon_words", "lexicon_weight", "near_you", "capitals", "shouts", "disguised")


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words.words(data, np.zeros(1, np.int64), DISGUISED)[0]


def learn_lexicon(sample: DataFrame, size: int = LEXICON) -> dict[int, float]:
    """Up to ``size`` word hashes with the log of how much more often toxic documents hold them."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for data, begins, owners in words.pieces(batch["text"]):
                hashes, piece, _, _ = words.words(data, begins, DISGUISED)
                pairs = np.unique(np.stack([owners[piece], hashes.view(np.int64)]), axis=1)
                yield pa.record_batch({"word": pairs[1], "label": labels[pairs[0]].astype(np.int32)})

    totals = dict(sample.groupBy("label").count().collect())
    toxic, clean = F.sum("label"), F.count(F.lit(1)) - F.sum("label")
    weight = F.log((toxic + 0.5) / (totals.get(1, 0) + 1)) - F.log((clean + 0.5) / (totals.get(0, 0) + 1))
    found = sample.mapInArrow(held, "word long, label int").groupBy("word").agg(weight.alias("weight"), toxic.alias("toxic"))
    best = found.where((F.col("toxic") >= SUPPORT) & (F.col("weight") > 1.5)).orderBy(F.desc("weight"), "word").limit(size)
    return {r["word"]: r["weight"] for r in best.collect()}


def features(texts: pa.Array, lexicon: np.ndarray, weights: np.ndarray, persons: np.ndarray) -> np.ndarray:
    """The features of every text in the order of ``FEATURES``; ``lexicon`` and ``persons`` are sorted hashes."""
    sums = np.zeros((len(texts), 8))
    for data, begins, owners in words.pieces(texts):
        hashes, piece, starts, ends = words.words(data, begins, DISGUISED)
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        inner = symbols[ends] - symbols[starts]
        owner = owners[piece]
        place = np.searchsorted(lexicon, hashes).clip(max=max(0, len(lexicon) - 1))
        hit = lexicon[place] == hashes if len(lexicon) else np.zeros(len(hashes), bool)
        spots, person = np.flatnonzero(hit), np.flatnonzero(np.isin(hashes, persons))
        near = np.zeros(len(spots))
        if len(person):
            after = np.searchsorted(person, spots)
            for side in (person[after.clip(max=len(person) - 1)], person[(after - 1).clip(min=0)]):
                near = np.maximum(near, (1 - np.abs(side - spots) / NEAR).clip(min=0) * (owner[side] == owner[spots]))
        owner_of_byte = np.repeat(owners, np.diff(begins, append=len(data)))
        for column, where, value in (
            (0, owner, 1.0), (1, owner[spots], 1.0), (2, owner[spots], weights[place[spots]] if len(spots) else 0.0), (3, owner[spots], near),
            (4, owner_of_byte[_CAPITAL[data]], 1.0), (5, owner_of_byte[_SHOUT[data]], 1.0), (6, owner_of_byte, 1.0),
            (7, owner, (inner > 0) & (inner < ends - starts)),
        ):
            np.add.at(sums[:, column], where, value)
    count, hits, weight, near, capitals, shouts, size, disguised = sums.T
    count, size = np.maximum(count, 1), np.maximum(size, 1)
    return np.stack([np.log(count), hits / count, hits, weight, near, capitals / size, shouts / size, disguised / count], axis=1)


def score(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """``doc_id, score`` of every document: the probability of label 1.

    ``labels`` has ``doc_id, label`` (0 or 1); lexicon and trees learn from
    up to ``rows`` documents of each label, and every fourth of them is kept
    aside for the calibration, where a label counts by its share among all
    labels. Null and empty texts get the score of a text without words. With
    fewer than eight documents of either label every score is the share of label 1.
    """
    spark = docs.sparkSession
    shares = dict(labels.where("label IS NOT NULL").groupBy("label").count().collect())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = storage.stored(samples.labelled_sample(docs, labels, rows), "toxicity-sample")
    sampled = dict(sample.groupBy("label").count().collect())
    if min(sampled.get(0, 0), sampled.get(1, 0)) < LEAST:
        return docs.select("doc_id", F.lit(shares.get(1, 0) / max(1, sum(shares.values()))).alias("score"))
    lexicon = learn_lexicon(sample)
    hashes = np.array(sorted(lexicon), np.int64)
    weights = np.array([lexicon[h] for h in hashes.tolist()])
    order = np.argsort(hashes.view(np.uint64))
    persons = np.concatenate([_word_hashes(w) for w in SECOND_PERSON.split()])
    shared = spark.sparkContext.broadcast((hashes.view(np.uint64)[order], weights[order], persons))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch["text"], *shared.value)
            values = pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "values": values})

    def vectors(texts: DataFrame) -> DataFrame:
        found = texts.select("doc_id", "text").mapInArrow(measured, f"doc_id {id_type}, values array<double>")
        return found.select("doc_id", array_to_vector("values").alias("features"))

    learnt = storage.stored(vectors(sample).join(sample.select("doc_id", F.col("label").cast("double").alias("label"), "place"), "doc_id"), "toxicity-features")
    aside = F.col("place") % 4 == 0
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(learnt.where(~aside).coalesce(1))

    def margins(found: DataFrame) -> DataFrame:
        return trees.transform(found).withColumn("margin", vector_to_array("rawPrediction")[1])

    weight = F.when(F.col("label") == 1, shares[1] / sampled[1]).otherwise(shares[0] / sampled[0])
    curve = IsotonicRegression(featuresCol="margin", weightCol="weight", predictionCol="score").fit(
        margins(learnt.where(aside)).select("margin", "label", weight.alias("weight"))
    )
    return curve.transform(margins(vectors(docs))).select("doc_id", "score")
