"""SimHash groups against all pairs of brute-force fingerprints."""

import random

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from emporia.llm import simhash
from emporia.llm.components import components
from emporia.llm.simhash import BKTree, near_duplicates


def brute_fingerprint(text, shingle=3):
    tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(tokens[k : k + shingle]) for k in range(max(1, len(tokens) - shingle + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def brute_groups(prints, distance=3):
    lead = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and lead[b] < lead[a]:
                    lead[a], changed = lead[b], True
    return lead


def made_up_texts():
    random.seed(3)
    vocabulary = [f"Word{k}" for k in range(500)]
    texts = [None, "", "  \n", "one", "one two", "ONE two", "É a b", "é a b"]
    for _ in range(12):
        base = random.choices(vocabulary, k=400)
        for _ in range(6):
            copy = base[:]
            for _ in range(random.randint(0, 3)):
                copy[random.randrange(400)] = random.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts + texts[-3:]


def test_groups_match_all_pairs(spark, monkeypatch):
    texts = dict(enumerate(made_up_texts()))
    prints = {k: brute_fingerprint(t) for k, t in texts.items()}
    wanted = brute_groups(prints)
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, fingerprint string")
    assert len(set(wanted.values())) < len(set(prints.values()))  # some links are not between equal fingerprints
    for nodes in (2000, 2):  # whole shards, and shards searched in parts
        monkeypatch.setattr(simhash, "SHARD_NODES", nodes)
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
        assert got == {k: (f"{prints[k]:016x}", wanted[k]) for k in texts}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 255), max_size=60), st.integers(0, 255), st.integers(0, 4))
def test_tree_finds_all_within_the_radius(values, asked, radius):
    tree = BKTree()
    for v in values:
        tree.add(v)
    assert sorted(tree.within(asked, radius)) == sorted({v for v in values if (v ^ asked).bit_count() <= radius})


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 299), (299, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 160)} | {299: 299, 300: 299}
