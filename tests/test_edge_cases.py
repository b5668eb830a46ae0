"""Hand-built change histories and values at the edges of the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.functions.numbers import parse_decimal, parse_integer
from emporia.plans import dimensions, order_lines
from emporia.schemas import DIM_GOODS, DIM_GOODS_CATS, DIM_ORG, DIM_SHOPS

T0 = dt.datetime(2026, 9, 1)
CHANGE_DDL = "seq BIGINT, tableName STRING, eventType STRING, executeTime TIMESTAMP_NTZ, columns MAP<STRING,STRING>"


def _goods(gid, name, shop="7", cat="30101", price="9.5"):
    return {"goodsId": gid, "goodsName": name, "shopId": shop, "goodsCatId": cat, "shopPrice": price}


def _changes(spark, rows, table="goods"):
    return spark.createDataFrame(
        [(seq, table, ev, T0 + dt.timedelta(minutes=seq), cols) for seq, ev, cols in rows], CHANGE_DDL)


SEQUENCES = [
    # (changes as (seq, event, name), dimension row after replay,
    #  order-line state after replay as (name, event type of the last put))
    ([(1, "insert", "A"), (2, "update", "B")], "B", ("B", "update")),
    ([(1, "insert", "A"), (2, "delete", None)], None, None),
    ([(1, "insert", "A"), (2, "delete", None), (3, "insert", "C")], "C", ("C", "insert")),
    ([(2, "update", "B")], "B", ("B", "update")),
    ([(2, "delete", None)], None, None),
    ([(1, "insert", "A"), (2, "truncate", "D")], "A", ("D", "truncate")),
    # Arrival order is not change order; a repeated delivery counts once.
    ([(3, "update", "C"), (1, "insert", "A"), (3, "update", "C")], "C", ("C", "update")),
]


@pytest.mark.parametrize("history,dim_state,_", SEQUENCES)
def test_dimension_replay_per_key(spark, history, dim_state, _):
    rows = [(seq, ev, {"goodsId": "5"} if ev == "delete" else _goods("5", name)) for seq, ev, name in history]
    snapshot = spark.createDataFrame([], "goodsId BIGINT, goodsName STRING, shopId BIGINT, goodsCatId INT, shopPrice DOUBLE")
    out = dimensions.synced(snapshot, _changes(spark, rows), DIM_GOODS).collect()
    assert [r.goodsName for r in out] == ([] if dim_state is None else [dim_state])


def _dims(spark):
    goods = spark.createDataFrame([(5, "G", 7, 30101, 9.5)], "goodsId BIGINT, goodsName STRING, shopId BIGINT, goodsCatId INT, shopPrice DOUBLE")
    cats = spark.createDataFrame(
        [("30101", "301", "leaf", "3"), ("301", "3", None, "2"), ("3", "0", "top", "1")],
        "catId STRING, parentId STRING, catName STRING, cat_level STRING")
    shops = spark.createDataFrame([(7, 101, "S", "Co")], "shopId INT, areaId INT, shopName STRING, shopCompany STRING")
    org = spark.createDataFrame([(101, 1, "City", 2)], "orgId INT, parentId INT, orgName STRING, orgLevel INT")
    return order_lines.goods_context(goods, cats, shops, org)


def _line(og, name):
    return {"ogId": og, "orderId": "1", "goodsId": "5", "goodsNum": "2", "goodsPrice": "3.5", "goodsName": name}


@pytest.mark.parametrize("history,_,line_state", SEQUENCES)
def test_order_line_state_per_key(spark, history, _, line_state):
    rows = [(seq, ev, {"ogId": "9"} if ev == "delete" else _line("9", name)) for seq, ev, name in history]
    state = order_lines.order_line_state(_changes(spark, rows, "order_goods"), _dims(spark)).collect()
    if line_state is None:
        assert state == []
    else:
        (row,) = state
        last_put = max(seq for seq, ev, _name in history if ev != "delete")
        assert (row.ogId, row.goodsName, row.seq, row.eventType) == (9, "G", last_put, line_state[1])


def test_wide_line_defaults_and_kept_nulls(spark):
    changes = _changes(spark, [(1, "insert", _line("9", "x"))], "order_goods")
    (row,) = order_lines.order_lines_wide(changes, _dims(spark)).collect()
    # The second-level name is null in the found category row and stays null.
    assert row.goodsSecondCatName is None and row.goodsSecondCatId == 301
    # The city's parent organisation is missing: region defaults, city is kept.
    assert (row.cityId, row.cityName, row.regionId, row.regionName) == (101, "City", 0, "")


def test_unknown_goods_is_rejected_not_dropped(spark):
    bad = _line("9", "x")
    bad["goodsId"] = "6"
    changes = _changes(spark, [(1, "insert", bad), (2, "insert", _line("10", "y"))], "order_goods")
    assert order_lines.order_lines_wide(changes, _dims(spark)).count() == 1
    (rej,) = order_lines.order_line_rejects(changes, _dims(spark)).collect()
    assert (rej.seq, rej.ogId) == (1, "9")


@pytest.mark.parametrize("text,int_value,dec_value", [
    ("0042", 42, 42.0), (" 42", None, 42.0), ("", None, None), ("n/a", None, None),
    ("-7", -7, -7.0), ("+7", None, 7.0), (" 7.50 ", None, 7.5), ("1e3", None, None),
    ("99999999999", None, 99999999999.0), (None, None, None),
])
def test_number_rules(spark, text, int_value, dec_value):
    df = spark.createDataFrame([(text,)], "t STRING")
    r = df.select(parse_integer(F.col("t"), "int").alias("i"), parse_decimal(F.col("t")).alias("d")).first()
    assert (r.i, r.d) == (int_value, dec_value)


def test_category_and_org_dimensions_keep_text_and_integers(spark):
    changes = _changes(spark, [
        (1, "insert", {"catId": "007", "parentId": " 3", "catName": "x", "cat_level": "3"}),
        (2, "update", {"parentId": "1"}),
    ], "goods_cats")
    snap = spark.createDataFrame([], "catId STRING, parentId STRING, catName STRING, cat_level STRING")
    rows = dimensions.synced(snap, changes, DIM_GOODS_CATS).collect()
    assert [(r.catId, r.parentId) for r in rows] == [("007", " 3")]
    org_changes = _changes(spark, [(1, "insert", {"orgId": "5", "parentId": "x", "orgName": "n", "orgLevel": "2"})], "org")
    org_snap = spark.createDataFrame([], "orgId INT, parentId INT, orgName STRING, orgLevel INT")
    assert dimensions.synced(org_snap, org_changes, DIM_ORG).count() == 0
    assert dimensions.dimension_rejects(org_changes, DIM_ORG).first().reason == "invalid parentId"
    assert DIM_SHOPS.key == "shopId"


def test_shared_replay_equals_separate_replays(spark, odd_dir):
    from tests.compare import spark_rows
    from emporia.plans.dimensions import Dimensions
    from emporia.schemas import DIMENSIONS
    from emporia.sources.tables import Tables
    dims = Dimensions(Tables(spark, odd_dir))
    for spec, shared in zip(DIMENSIONS, dims.synced(*DIMENSIONS)):
        assert spark_rows(dims.synced(spec)) == spark_rows(shared), spec.name


def test_fail_fast_mode_raises_on_the_first_reject(spark, odd_dir):
    from emporia import jobs
    from emporia.operators.changes import RejectedInput, fail_on_rejects
    with pytest.raises(RejectedInput):
        fail_on_rejects(jobs.change_rejects(spark, odd_dir), "change log")
    fail_on_rejects(jobs.change_rejects(spark, odd_dir).limit(0), "change log")
