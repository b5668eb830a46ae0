"""Skew-safe ordered scans, top-k and tree walks against plain-Python versions."""

import random

import pytest
from pyspark.sql import functions as F

from emporia.operators.ranking import top_k_per_group
from emporia.operators.sequence import range_bucket, scan_within_key
from emporia.operators.trees import tree_paths, walk_to_root


def _brute(rows, how):
    by = {}
    for k, o, v in rows:
        by.setdefault(k, []).append((o, v))
    want = {}
    for k, lst in by.items():
        lst.sort()
        for i, (o, v) in enumerate(lst):
            if how == "next":
                r = lst[i + 1][1] if i + 1 < len(lst) else None
            elif how == "prev":
                r = lst[i - 1][1] if i > 0 else None
            elif how == "last_non_null":
                r = next((x for _, x in reversed(lst[: i + 1]) if x is not None), None)
            else:
                r = next((x for _, x in lst[i:] if x is not None), None)
            want[(k, o)] = r
    return want


@pytest.mark.parametrize("how", ["next", "prev", "last_non_null", "next_non_null"])
@pytest.mark.parametrize("buckets", [1, 7, 400])
def test_scan_matches_brute_force_with_a_hot_key(spark, how, buckets):
    rnd = random.Random(7)
    rows = []
    for i in range(500):
        # One key holds about half the rows; a null key is its own group.
        k = rnd.choice(["hot", "hot", "hot", "b", "c", None])
        rows.append((k, i * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(0, 99)])))
    df = spark.createDataFrame(rows, "k string, o bigint, v int")
    out = scan_within_key(df, ["k"], ["o"], range_bucket(F.col("o"), 0, 1500, buckets), "v", "out", how)
    got = {(r.k, r.o): r.out for r in out.collect()}
    assert got == _brute(rows, how)


def test_top_k_per_group_is_exact(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c"]), i, rnd.randint(0, 20)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, id int, score int")
    got = {(r.g, r.rank): r.id for r in top_k_per_group(
        df, ["g"], [F.col("score").desc(), F.col("id")], 5, F.col("id"), salt=8).collect()}
    want = {}
    for g in "abc":
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        for i, r in enumerate(ranked, 1):
            want[(g, i)] = r[1]
    assert got == want


def _walk(parents, x):
    seen, walk = set(), []
    cur = x
    while True:
        walk.append(cur)
        seen.add(cur)
        p = parents[cur]
        if p == 0:
            return walk, "root"
        if p not in parents:
            return walk, "broken"
        if p in seen:
            return walk, "cycle"
        cur = p


def test_tree_walk_handles_roots_broken_links_cycles_and_depth(spark):
    parents = {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9,
               20: 99, 21: 20, 30: 30, 31: 32, 32: 31, 33: 31, 40: 0, 41: 40, 42: 41}
    df = spark.createDataFrame(list(parents.items()), "catId bigint, parentId bigint")
    got = {r.catId: (r.path, r.depth, r.root_id, r.status)
           for r in tree_paths(walk_to_root(df, "catId", "parentId")).collect()}
    for x in parents:
        walk, status = _walk(parents, x)
        path = "_".join(str(n) for n in reversed(walk)) + "_"
        assert got[x] == (path, len(walk), walk[-1], status), x
