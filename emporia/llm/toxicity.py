"""Toxicity scores from the nearest labelled examples.

Documents become TF-IDF vectors over the terms that the labels single out: a
likelihood-ratio test on a bounded sample of labelled documents picks them, and
their document frequencies are counted over all documents.  The nearest
examples by exact cosine are found with a block-max inverted index: postings
are cut into blocks of examples, each with its largest weight per term, and
blocks that cannot reach the current k-th similarity are never opened.  The
neighbours vote with weights that fall with their distance; the votes are
calibrated on the examples themselves, each scored without itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.labels import SAMPLE_ROWS, labelled_sample
from emporia.llm.texts import coded, map_texts, stored, strings, words

#: Words longer than this also count as their first letters, so that new compounds are recognised.
STEM = 5
#: At most this many terms are told apart.
MOST_TERMS = 4096
NEIGHBOURS = 15
BLOCK = 64
#: A term must point to label 1 in at least this share of its documents.
LEAST_SHARE = 0.6
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„’‘…¿¡"


def terms_of(word: str) -> list[str]:
    """The terms that a word counts as: itself in lower case without marks around it, and its stem."""
    plain = word.lower().strip(MARKS)
    return [plain, plain[:STEM] + "*"] if len(plain) > STEM else [plain] if plain else []


def telling_terms(sample: DataFrame) -> list[str]:
    """Terms whose documents are labelled 1 more often than chance allows; ``sample`` has ``text, label``."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        firsts, flat = words(batch.column("text"))
        codes, distinct = coded(flat)
        names: dict[str, int] = {}
        own = [[names.setdefault(t, len(names)) for t in terms_of(w)] for w in strings(distinct)]
        document = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
        label = batch.column("label").to_numpy()
        found = []
        for k in range(2):
            code = np.array([x[k] if len(x) > k else -1 for x in own], np.int64)[codes] if own else codes.astype(np.int64)
            found.append((document[code >= 0] * len(names) + code[code >= 0]))
        pairs = np.unique(np.concatenate(found))
        term, row = pairs % max(1, len(names)), pairs // max(1, len(names))
        n = np.bincount(term, minlength=len(names))
        ones = np.bincount(term, label[row], len(names)).astype(np.int64)
        return pa.record_batch([pa.array(list(names), pa.string()), pa.array(n), pa.array(ones)], ["term", "n", "ones"])

    counts = map_texts(sample.select("text", "label"), count, "term string, n long, ones long")
    counts = stored(counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")), "terms")
    total = sample.agg(F.count("*").alias("n"), F.sum("label").alias("ones"), F.lit(0)).first()
    if not total["ones"] or total["ones"] == total["n"]:
        return []
    rate = total["ones"] / total["n"]
    zero = F.col("n") - F.col("ones")
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (F.col("n") * share))).otherwise(0.0)
    ratio = 2 * (part(F.col("ones"), rate) + part(zero, 1 - rate))
    chance = 2 * np.log(max(2, counts.count())) + 4  # what the most extreme of so many terms reaches by chance
    told = counts.where(ratio > F.lit(float(chance))).where(F.col("ones") >= LEAST_SHARE * F.col("n")).orderBy(ratio.desc(), "term").limit(MOST_TERMS)
    return sorted(r.term for r in told.select("term").collect())


def term_vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id, terms, counts``: which of ``terms`` each document has, and how often."""
    index = {t: k for k, t in enumerate(terms)}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        firsts, flat = words(batch.column("text"))
        codes, distinct = coded(flat)
        own = [[index[t] for t in terms_of(w) if t in index] for w in strings(distinct)]
        document, found = np.repeat(np.arange(batch.num_rows), np.diff(firsts)), []
        for k in range(2):
            code = np.array([x[k] if len(x) > k else -1 for x in own] or [-1], np.int64)[codes]
            found.append(document[code >= 0] * len(index) + code[code >= 0])
        pairs, counts = np.unique(np.concatenate(found), return_counts=True)
        row = pairs // max(1, len(index))
        starts = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32))) for x in (pairs % max(1, len(index)), counts)]
        return pa.record_batch([batch.column("doc_id"), *lists], ["doc_id", "terms", "counts"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {key}, terms array<int>, counts array<int>")


class BlockMaxIndex:
    """Exact nearest examples by cosine over sparse vectors."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: list, idf: np.ndarray):
        self.idf = idf
        # Alike examples share blocks, which keeps the blocks' bounds tight.
        order = sorted(range(len(vectors)), key=lambda k: (vectors[k][0][np.argsort(-idf[vectors[k][0]], kind="stable")].tolist(), k))
        self.labels, self.ids = labels[order], [ids[k] for k in order]
        self.vectors = [vectors[k] for k in order]
        n = len(order)
        self.blocks = -(-n // BLOCK)
        postings: dict[int, list] = {}
        for example, (terms, counts) in enumerate(self.vectors):
            for term, weight in zip(terms.tolist(), self.weights(terms, counts).tolist()):
                postings.setdefault(term, []).append((example, weight))
        self.postings, self.largest = {}, {}
        for term, found in postings.items():
            examples, weights = np.array([e for e, _ in found]), np.array([w for _, w in found])
            cuts = np.searchsorted(examples, np.arange(self.blocks + 1) * BLOCK)
            top = np.zeros(self.blocks)
            np.maximum.at(top, examples // BLOCK, weights)
            self.postings[term], self.largest[term] = (examples, weights, cuts), top

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of unit length."""
        raw = (1 + np.log(counts)) * self.idf[terms]
        return raw / np.sqrt((raw * raw).sum())

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples that share a term, nearest first, and their cosines; ties to the earlier example."""
        query = [(t, w) for t, w in zip(terms.tolist(), self.weights(terms, counts).tolist()) if t in self.postings]
        if not query:
            return np.zeros(0, int), np.zeros(0)
        bound = sum(w * self.largest[t] for t, w in query)
        best, scores = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(scores) == k and bound[block] < scores[-1] - 1e-12:
                break
            total = np.zeros(BLOCK)
            for term, weight in query:
                examples, weights, cuts = self.postings[term]
                a, b = cuts[block], cuts[block + 1]
                total[examples[a:b] - block * BLOCK] += weight * weights[a:b]
            hits = np.flatnonzero(total > 0)
            hits = hits[hits + block * BLOCK != skip]
            best, scores = np.concatenate((best, hits + block * BLOCK)), np.concatenate((scores, total[hits]))
            keep = np.lexsort((best, -scores.round(12)))[:k]
            best, scores = best[keep], scores[keep]
        return best, scores


class Votes:
    """Calibrated votes of the nearest examples."""

    def __init__(self, index: BlockMaxIndex, rate: float, silent: float):
        """``rate``: share of label 1 among the examples; ``silent``: among those without any term."""
        self.index, self.rate, self.silent = index, rate, silent
        own = [self.raw(*index.nearest(*v, NEIGHBOURS, skip=k)) for k, v in enumerate(index.vectors)]
        self.edges = np.linspace(0, 1, 11)
        bins = np.clip((np.array(own) * 10).astype(int), 0, 9) if own else np.zeros(0, int)
        seen, ones = np.bincount(bins, minlength=10), np.bincount(bins, index.labels, 10)
        middle = (self.edges[1:] + self.edges[:-1]) / 2
        self.levels, self.middle = np.maximum.accumulate((ones + 2 * middle) / (seen + 2)), middle

    def raw(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        weight = 1 / (1.05 - np.minimum(cosines, 1.0))  # falls with the distance 1 - cosine
        return float(((weight * self.index.labels[examples]).sum() + self.rate) / (weight.sum() + 1))

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """Chance of label 1, and the examples that say so."""
        examples, cosines = self.index.nearest(terms, counts, NEIGHBOURS) if len(terms) else ((), ())
        if not len(examples):
            return self.silent, []
        score = float(np.interp(self.raw(examples, cosines), self.middle, self.levels))
        return score, [(self.index.ids[e], int(self.index.labels[e]), float(c)) for e, c in zip(examples, cosines)]


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document's whole text.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, label`` (1: toxic)
    for some of them.  Returns ``doc_id, score`` (chance of label 1) and
    ``evidence`` (nearest examples: ``doc_id, label, cosine``), one row for
    each input row.  A document without any telling term, such as a null or
    empty text, gets the rate of label 1 among such examples and no evidence;
    without usable labels every score is 0.5.  At most ``sample_rows`` labelled
    documents are learned from.  Other columns are ignored.
    """
    sample = labelled_sample(labels, sample_rows)
    small = F.broadcast(sample)  # bounded by sample_rows
    terms = telling_terms(stored(docs.select("doc_id", "text").join(small, "doc_id"), "examples"))
    vectors = stored(term_vectors(docs, terms), "vectors")
    rows = vectors.count()
    frequency = np.zeros(len(terms) + 1)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most MOST_TERMS rows
        frequency[r["term"]] = r["count"]
    idf = np.log(1 + rows / np.maximum(frequency, 1))
    examples = vectors.join(small, "doc_id").orderBy("doc_id").collect()
    told = [r for r in examples if r.terms]
    label = np.array([r.label for r in told], float)
    index = BlockMaxIndex([(np.array(r.terms), np.array(r.counts)) for r in told], label, [r.doc_id for r in told], idf)
    silent = [r.label for r in examples if not r.terms]
    rate = (sum(r.label for r in examples) + 0.5) / (len(examples) + 1)
    votes = Votes(index, rate, (sum(silent) + rate) / (len(silent) + 1))
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict = {}
            scores, evidence = [], []
            for t, c in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
                vector = (*t, -1, *c)
                if vector not in known:
                    known[vector] = votes.score(np.array(t, int), np.array(c, int))
                scores.append(known[vector][0])
                evidence.append([{"doc_id": d, "label": y, "cosine": s} for d, y, s in known[vector][1]])
            kind = pa.list_(pa.struct([("doc_id", batch.schema.field("doc_id").type), ("label", pa.int32()), ("cosine", pa.float64())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["doc_id", "score", "evidence"])

    return vectors.mapInArrow(run, f"doc_id {key}, score double, evidence array<struct<doc_id: {key}, label: int, cosine: double>>")
