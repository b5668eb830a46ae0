"""Vector searches against brute force."""

import numpy as np
import pytest

from emporia.llm import vectors
from emporia.llm.approximate_search import chi_square_quantile, nearest
from emporia.llm.exact_search import top_k


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    # Several shards and blocks even for the tests' few rows.
    monkeypatch.setattr(vectors, "SHARD_ROWS", 500)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vectors, "LEAST_SHARDS", 3)


def brute(queries, rows, k):
    out = {}
    for q, v in queries.items():
        scored = sorted((-float(np.dot(v, w)), i) for i, w in rows.items() if i != q and len(w) == len(v))[:k]
        out[q] = [(i, -s) for s, i in scored]
    return out


def collected(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [float(x) for x in v], "x") for i, v in rows.items()], "vec_id long, vector array<double>, score string")


def test_exact_search_with_ties_and_odd_rows(spark):
    random = np.random.default_rng(2)
    rows = {k: random.integers(-3, 4, 6) for k in range(1500)}  # few distinct scores: many ties
    odd = {2000: None, 2001: [], 2002: [float("nan")] * 6, 2003: [float("inf")] * 6, 2004: [0] * 6, 2005: [1, 2]}
    usable = {k: np.array(v, float) for k, v in (rows | {2004: odd[2004], 2005: odd[2005]}).items()}
    all_rows = table(spark, rows | odd)
    got = collected(top_k(all_rows.where("vec_id % 20 = 0 or vec_id > 1990"), all_rows, 7))
    wanted = brute({k: v for k, v in usable.items() if k % 20 == 0 or k > 1990}, usable, 7)
    assert got == {k: v for k, v in wanted.items() if v}


def test_approximate_search_finds_nine_of_ten(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(8, 24))
    rows = {k: (centres[k % 16] if k % 16 < 8 else 0) + random.normal(size=24) for k in range(4000)}
    rows[5000] = np.zeros(24)  # takes no part
    all_rows = table(spark, rows)
    got = collected(nearest(all_rows.where("vec_id % 20 = 0"), all_rows, 20))
    wanted = brute({k: v for k, v in rows.items() if k % 20 == 0 and k < 5000}, {k: v for k, v in rows.items() if k < 5000}, 20)
    assert got.keys() == wanted.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.9 * 20 * len(wanted)
    for q, found in got.items():
        assert all(abs(score - np.dot(rows[q], rows[i])) < 1e-9 for i, score in found)


def test_a_new_score_sorts_only_its_own_query_again(monkeypatch):
    best = vectors.Best(np.arange(1000), 5, np.full(1000, -np.inf))
    scores = np.random.default_rng(4).normal(size=(1000, 30))
    best.offer(np.arange(1000), np.arange(2000, 2030), scores)
    sorted_rows, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorted_rows.append(len(keys[0])) or lexsort(keys))
    best.offer(np.array([7]), np.array([3000]), np.array([[99.0]]))
    assert sorted_rows == [6]
    queries, ids, found = best.found()
    assert len(queries) == 5000 and ids[queries == 7][0] == 3000
    assert np.array_equal(found[queries == 8], np.sort(scores[8])[::-1][:5])


def test_few_and_no_vectors(spark):
    few = table(spark, {1: [1, 2], 2: [2, 1], 3: [0, 1]})
    for find in (top_k, nearest):
        assert {q: len(v) for q, v in collected(find(few, few, 20)).items()} == {1: 2, 2: 2, 3: 2}
        assert find(few.limit(0), few.limit(0), 20).count() == 0


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 10) - 18.307) < 0.001
