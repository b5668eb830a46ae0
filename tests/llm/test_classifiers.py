"""Classifiers: held-out accuracy on made-up documents, and exact neighbours against brute force."""

import random

import numpy as np
import pytest

from emporia.llm import toxicity
from emporia.llm.quality import score_quality
from emporia.llm.toxicity import BlockMaxIndex, score_toxicity


def made_up(random, kind):
    words = ["".join(random.choices("aeioulnrst", k=random.randint(2, 8))) for _ in range(random.randint(20, 80))]
    if kind == "rude":
        for _ in range(3):
            words[random.randrange(len(words))] = random.choice(["Blockhead!", "nitwit", "dunce,"])
    if kind == "junk":
        words = [w.upper() + "!!" if random.random() < 0.7 else "|" for w in words]
    return " ".join(words)


def scored(spark, score, bad, good_label):
    picker = random.Random(6)
    kinds = [bad if picker.random() < 0.3 else "plain" for _ in range(700)]
    rows = [(k, made_up(picker, kind), "x", 0.0) for k, kind in enumerate(kinds)] + [(800, None, "x", 0.0), (801, "", "x", 0.0), (802, "w " * 200_000, "x", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, features string, label double")
    labels = [(k, int((kind == bad) != good_label)) for k, kind in enumerate(kinds) if k % 4] + [(900, 1), (3, None), (5, 7)]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    got = {r.doc_id: r.score for r in score(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    held = [k for k in range(0, 700, 4)]
    right = sum((got[k] >= 0.5) == ((kinds[k] == bad) != good_label) for k in held)
    assert right >= 0.95 * len(held)
    return docs, labels


def test_toxicity_on_held_out_documents(spark):
    docs, labels = scored(spark, score_toxicity, "rude", False)
    row = score_toxicity(docs, labels).where("size(evidence) > 0").orderBy("doc_id").first()
    assert 1 <= len(row.evidence) <= toxicity.NEIGHBOURS and 0 < row.evidence[0].cosine <= 1 + 1e-9


def test_quality_on_held_out_documents(spark):
    scored(spark, score_quality, "junk", True)


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_without_labels_or_documents(spark, score):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in score(docs, none).collect()] == [0.5, 0.5]
    assert score(docs.limit(0), none).count() == 0


def test_index_finds_exactly_the_nearest():
    draw = np.random.default_rng(1)
    vectors = [(np.sort(draw.choice(40, draw.integers(1, 9), replace=False)),) for _ in range(700)]
    vectors = [(t, draw.integers(1, 5, len(t))) for (t,) in vectors]
    idf = draw.uniform(0.5, 4, 40)
    index = BlockMaxIndex(vectors, np.zeros(700), list(range(700)), idf)
    dense = np.zeros((700, 40))
    for k, (t, c) in enumerate(index.vectors):
        dense[k, t] = index.weights(t, c)
    for t, c in vectors[:60]:
        query = np.zeros(40)
        query[t] = index.weights(t, c)
        cosines = dense @ query
        wanted = np.lexsort((np.arange(700), -cosines.round(12)))[:15]
        found, scores = index.nearest(t, c, 15)
        count = min(15, int((cosines > 0).sum()))
        assert found.tolist() == wanted[:count].tolist()
        assert np.allclose(scores, cosines[found])
