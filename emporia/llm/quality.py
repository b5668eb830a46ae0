"""Document quality from random-indexing word vectors and a small neural network.

Every unit of text (a word in lower case, its shape, or the mark of a word
repeated at once) has a fixed sparse random index vector.  A unit's word vector
is the sum of the index vectors of its neighbours over the whole corpus.  A
document is the mean of its units' word vectors; a two-layer network, fitted on
a bounded sample of labelled documents and calibrated by a temperature, turns
it into a probability.

Units are hashed to a fixed number of slots, so the table of word vectors has
the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.labels import SAMPLE_ROWS, labelled_sample
from emporia.llm.texts import coded, slices, stored, strings, words

SLOTS = 1 << 14
WIDTH = 32
#: Non-zero entries of an index vector.
SIGNS = 4
#: Slot of the mark that a word repeats the one before it.
REPEAT = 0
HIDDEN = 24
#: How runs of letters and digits show in a word's shape.
SHAPES = ((r"\p{Lu}{2,}", "XX"), (r"\p{Lu}", "X"), (r"[\p{Ll}\p{Lo}\p{Lm}]+", "x"), (r"\p{N}+", "9"))


def units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's first word (and the end), and the slots of every word and of its shape or repeat mark."""
    firsts, flat = words(texts)
    codes, distinct = coded(flat)
    shape = distinct
    for pattern, sign in SHAPES:
        shape = pc.replace_substring_regex(shape, pattern, sign)
    shape_codes, shapes = coded(shape)
    slot = lambda names, kind: np.array([1 + crc32(n.encode(), kind) % (SLOTS - 1) for n in strings(names)] or [0], np.int64)
    word = slot(pc.utf8_lower(distinct), 1)[codes]
    form = slot(shapes, 2)[shape_codes][codes] if len(distinct) else word
    again = np.flatnonzero(codes[1:] == codes[:-1]) + 1
    form[np.setdiff1d(again, firsts)] = REPEAT
    return firsts, word, form


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of every slot's index vector."""
    random = np.random.default_rng(0)
    return random.integers(0, WIDTH, (SLOTS, SIGNS)), random.choice([-1.0, 1.0], (SLOTS, SIGNS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of unit length for all slots, from every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        total = np.zeros(SLOTS * WIDTH)
        for batch in slices(batches):
            firsts, word, form = units(batch.column("text"))
            inside = np.ones(max(0, len(word) - 1), bool)
            cuts = firsts[1:-1]
            inside[cuts[(cuts > 0) & (cuts < len(word))] - 1] = False  # no neighbours across documents
            for here, near in ((word[:-1], form[1:]), (word[1:], form[:-1]), (form[:-1], form[1:]), (form[1:], form[:-1])):
                here, near = here[inside], near[inside]
                for k in range(SIGNS):
                    total += np.bincount(here * WIDTH + places[near, k], signs[near, k], SLOTS * WIDTH)
        seen = np.flatnonzero(total.reshape(SLOTS, WIDTH).any(axis=1))
        columns = [pa.array(seen), *(pa.array(x) for x in total.reshape(SLOTS, WIDTH)[seen].T.copy())]
        yield pa.record_batch(columns, ["slot", *(f"v{k}" for k in range(WIDTH))])

    parts = docs.select("text").mapInArrow(run, "slot long, " + ", ".join(f"v{k} double" for k in range(WIDTH)))
    vectors = np.zeros((SLOTS, WIDTH))
    for row in parts.groupBy("slot").agg(*(F.sum(f"v{k}") for k in range(WIDTH))).collect():  # at most SLOTS rows
        vectors[row[0]] = row[1:]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id, features``: means of the word vectors of a document's words and of its forms, and its repeats."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = shared.value
        for batch in slices(batches):
            firsts, word, form = units(batch.column("text"))
            out = np.zeros((batch.num_rows, 2 * WIDTH + 2), np.float32)
            for k, (a, b) in enumerate(zip(firsts, firsts[1:])):
                if a < b:
                    out[k, :WIDTH] = vectors[word[a:b]].mean(axis=0)
                    out[k, WIDTH : 2 * WIDTH] = vectors[form[a:b]].mean(axis=0)
                    out[k, -2:] = (form[a:b] == REPEAT).mean(), 1
            lists = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), out.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.record_batch([batch.column("doc_id"), lists], ["doc_id", "features"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, features array<float>")


class Network:
    """Two layers with a temperature: features to the probability of label 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, rounds: int = 40):
        random = np.random.default_rng(0)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        self.weights = [random.normal(0, 1 / np.sqrt(features.shape[1]), (features.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.2, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        order = random.permutation(len(labels))
        kept, fitted = order[: len(order) // 5], order[len(order) // 5 :]  # a fifth is kept to calibrate on
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(rounds):
            random.shuffle(fitted)
            for part in np.array_split(fitted, max(1, len(fitted) // 64)):
                step += 1
                for w, (m, v), g in zip(self.weights, moments, self.gradients(features[part], labels[part])):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(kept):
            logits = self.logits(features[kept])
            loss = lambda t: np.logaddexp(0, np.where(labels[kept] == 1, -logits, logits) / t).mean()
            self.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, bias, second, shift = self.weights
        return np.tanh((features - self.mean) / self.scale @ first + bias) @ second + shift[0]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        first, bias, second, shift = self.weights
        inputs = (features - self.mean) / self.scale
        hidden = np.tanh(inputs @ first + bias)
        error = (1 / (1 + np.exp(-np.clip(hidden @ second + shift[0], -30, 30))) - labels) / len(labels)
        back = np.outer(error, second) * (1 - hidden**2)
        return [inputs.T @ back + 1e-4 * first, back.sum(axis=0), hidden.T @ error + 1e-4 * second, np.array([error.sum()])]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document's whole text.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, label`` (1: good)
    for some of them.  Returns ``doc_id, score`` (chance of label 1), one row
    for each input row.  A null, empty or blank text has features of zeros and
    gets the network's score for those; without usable labels every score is
    0.5.  At most ``sample_rows`` labelled documents are learned from.  Other
    columns are ignored.
    """
    features = stored(pooled(docs, word_vectors(docs)), "features")
    sample = features.join(F.broadcast(labelled_sample(labels, sample_rows)), "doc_id").orderBy("doc_id").collect()
    network = Network(np.array([r.features for r in sample], float), np.array([r.label for r in sample], float)) if sample else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = network.score(rows) if network and len(rows) else np.full(len(rows), 0.5)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores.astype(float))], ["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(run, f"doc_id {key}, score double")
