"""Passage removal against a brute-force version."""

import random
from collections import Counter

import pytest

from emporia.llm import substrings
from emporia.llm.substrings import drop_repeated_passages


def brute(texts, window):
    lists = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k : k + window]) for w in lists for k in range(len(w) - window + 1))
    out = []
    for w in lists:
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


def made_up_texts():
    random.seed(8)
    word = lambda: f"w{random.randrange(4000)}"
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 50, 90)]
    texts = [None, "", " \n ", "short text", "same " * 100, "é　 " * 80]
    for k in range(60):
        parts = [[word() for _ in range(random.randrange(60))], random.choice(passages), [word() for _ in range(random.randrange(60))], random.choice(passages)[:-1]]
        texts.append((" " if k % 3 else "\n").join(w for p in parts for w in p))
    return texts + [texts[9], texts[9], texts[10]]


@pytest.mark.parametrize("most", [4000, 3])
def test_matches_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(substrings, "MOST_ANCHORS", most)  # 3: the groups of frequent anchors are split
    monkeypatch.setattr(substrings, "TREE_SUFFIXES", 300)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    assert drop_repeated_passages(docs).where("spans = 'x'").count() == len(texts)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(docs, respace=True).collect()}
    wanted = dict(enumerate(brute(texts, 35)))
    assert any(n for _, n, _ in wanted.values())
    assert got == wanted
    plain = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert plain == {k: (w[2] if w[1] else texts[k]) for k, w in wanted.items()}


def test_repeated_rows_and_an_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(40))
    twice = spark.createDataFrame([(1, text), (1, text), (None, "a b")], "doc_id long, text string")
    assert sorted(r.n_removed for r in drop_repeated_passages(twice).collect()) == [0, 40, 40]
    assert drop_repeated_passages(twice.limit(0)).count() == 0


def test_single_short_documents(spark):
    texts = [" ".join(f"w{n}-{k}" for k in range(n)) for n in range(41)]
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), len(texts))  # each document is a batch of its own
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs).collect()} == {n: (t, n, 0) for n, t in enumerate(texts)}
