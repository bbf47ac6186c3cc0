"""A text quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector, and a word's meaning is the sum
of its neighbours' random vectors over the whole corpus. A document is the
pool of its words' vectors; a small two-layer network, fitted on a bounded
sample of labelled documents, turns the pool into a probability, and a
temperature fitted on documents kept aside calibrates it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm import samples, words

BINS = 1 << 15
SIZE = 32
NEIGHBOURS = (1, 2)
SAMPLE = 4000
HIDDEN = 24
STEPS = 600


def _random_vectors(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two places and signs where a word's random vector isn't zero."""
    for shift in (20, 40):
        bits = (hashes >> np.uint64(shift)).astype(np.int64)
        yield bits % SIZE, 1 - 2 * (bits >> 10 & 1)


def _context_counts(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> None:
    for batch in batches:
        for data, begins, _ in words.pieces(batch["text"]):
            hashes, piece, _, _ = words.words(data, begins)
            rows = (hashes % np.uint64(BINS)).astype(np.int64) * SIZE
            for place, sign in _random_vectors(hashes):
                for gap in NEIGHBOURS:
                    same = piece[gap:] == piece[:-gap]
                    for word, other in ((slice(gap, None), slice(None, -gap)), (slice(None, -gap), slice(gap, None))):
                        np.add.at(table, (rows[word] + place[other])[same], sign[other][same].astype(np.int32))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length 1 for each of ``BINS`` word bins, from every document's whole text."""
    sums = samples.summed(docs.select("text"), _context_counts, BINS * SIZE).reshape(BINS, SIZE).astype(np.float32)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector, its length, and how alike neighbouring words are; zeros without words."""
    total, count = np.zeros((len(texts), SIZE + 1)), np.zeros(len(texts))
    for data, begins, owners in words.pieces(texts):
        hashes, piece, _, _ = words.words(data, begins)
        if not len(hashes):
            continue
        found = vectors[(hashes % np.uint64(BINS)).astype(np.int64)]
        alike = np.einsum("ij,ij->i", found, np.roll(found, 1, axis=0))[:, None]
        firsts = np.flatnonzero(np.diff(piece, prepend=-1))
        np.add.at(total, owners[piece[firsts]], np.add.reduceat(np.hstack([found, alike]), firsts, axis=0))
        np.add.at(count, owners[piece[firsts]], np.diff(firsts, append=len(piece)))
    mean = total / np.maximum(count, 1)[:, None]
    return np.hstack([mean, np.linalg.norm(mean[:, :SIZE], axis=1, keepdims=True)])


@dataclass
class Network:
    """Two layers with a tanh between them, and the temperature that divides the result."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, label: np.ndarray) -> Network:
    """Fit on four of five rows, each label weighing the same, and calibrate on the fifth."""
    random = np.random.default_rng(7)
    aside = np.arange(len(x)) % 5 == 4
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, [
        random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
    ])
    inputs, wanted = (x[~aside] - net.centre) / net.scale, label[~aside]
    weight = np.where(wanted == 1, 0.5 / max(1, (wanted == 1).sum()), 0.5 / max(1, (wanted == 0).sum()))
    mean, square = ([np.zeros_like(p) for p in net.layers] for _ in range(2))
    for step in range(1, STEPS + 1):
        hidden = np.tanh(inputs @ net.layers[0] + net.layers[1])
        error = weight * (1 / (1 + np.exp(-np.clip(hidden @ net.layers[2] + net.layers[3], -30, 30))) - wanted)
        back = np.outer(error, net.layers[2]) * (1 - hidden**2)
        slopes = [inputs.T @ back + 1e-4 * net.layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * net.layers[2], error.sum(keepdims=True)]
        for p, m, s, g in zip(net.layers, mean, square, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    if len(set(label[aside])) > 1:
        margin, truth = net.margin(x[aside]), 2 * label[aside] - 1
        heats = np.geomspace(0.25, 16, 61)
        net.temperature = float(heats[np.argmin([np.logaddexp(0, -truth * margin / t).mean() for t in heats])])
    return net


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> Callable[[pa.Array], np.ndarray]:
    """A function for tasks that gives every text of an Arrow column its probability of label 1.

    ``labels`` has ``doc_id, label`` (0 or 1); the network learns from up to
    ``rows`` documents of each label. Texts without words, null texts too,
    all get the score of an empty pool. Without documents of both labels
    there is nothing to learn, and every score is 0.5.
    """
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(docs))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pools = pa.array(list(pool(batch["text"], vectors.value)), pa.list_(pa.float64()))
            yield pa.record_batch({"hash": batch["hash"], "label": batch["label"].cast(pa.int32()), "pool": pools})

    sample = samples.labelled_sample(docs, labels, rows).select(F.xxhash64("doc_id").alias("hash"), "label", "text")
    learnt = sample.mapInArrow(pooled, "hash long, label int, pool array<double>").toPandas().sort_values("hash")
    known = learnt["label"].nunique() == 2
    net = context.broadcast(fit_network(np.stack(learnt["pool"]), learnt["label"].to_numpy()) if known else None)
    return lambda texts: net.value.probability(pool(texts, vectors.value)) if net.value else np.full(len(texts), 0.5)


def score(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """``doc_id, score`` of every document, by what :func:`learn` makes of ``labels``."""
    probability = learn(docs, labels, rows)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": probability(batch["text"])})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score below ``least``; all columns stay as they are."""
    probability = learn(docs, labels)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield batch.filter(pa.array(probability(batch["text"]) >= least))

    return docs.mapInArrow(kept, docs.schema)
