"""Packing: nothing lost, no overlap or gap, and close to the least number of sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest

from emporia.llm.packing import pack_documents, place, plan
from emporia.llm.vocabulary import read_vocabulary


@pytest.mark.parametrize("count", [1, 40, 3000])
def test_plan_uses_up_the_histogram_in_few_sequences(count):
    random = np.random.default_rng(count)
    lengths = np.minimum(512, 1 + random.lognormal(4.5, 1, count).astype(int))
    histogram = np.bincount(lengths, minlength=513)
    made, sequences = np.zeros(513, int), 0
    for pattern, repeats in plan(histogram):
        assert sum(pattern) <= 512
        sequences += repeats
        for length in pattern:
            made[length] += repeats
    assert (made == histogram).all()
    assert sequences <= 1.02 * lengths.sum() / 512 + 1


def check(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_fill_sequences_without_gaps(spark):
    random = np.random.default_rng(5)
    rows = [(k, int(x)) for k, x in enumerate(random.integers(1, 65, 900))] + [(900, 64)] * 30  # with repeated rows
    pieces = spark.createDataFrame(rows, "id long, length long")
    placed = place(pieces, 64, ["id"]).collect()
    assert sorted((r.id, r.length) for r in placed) == sorted(rows)
    assert check(placed, 64) <= 1.03 * sum(x for _, x in rows) / 64 + 1


def test_documents_are_cut_and_packed(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a b c", "a b c", " a" * 200, " a" * 63, " a" * 64]  # made-up texts of known token counts
    docs = spark.createDataFrame([(k, t, 3) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, vocabulary, capacity=64).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id].append((r.start, r.length))
    assert dict(found) == {
        0: [(0, 1)], 1: [(0, 1)], 2: [(0, 4)], 3: [(0, 4)], 4: [(0, 9), (9, 64), (73, 64), (137, 64)], 5: [(0, 64)], 6: [(0, 1), (1, 64)],
    }
    assert check(rows, 64) == 6
    assert pack_documents(docs.limit(0), vocabulary).count() == 0
