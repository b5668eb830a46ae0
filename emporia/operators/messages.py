"""JSON messages (cart adds, reviews) to typed rows, with a rejects side.

Values are parsed with an explicit all-text schema, so a number sent as a
string ("3") and one sent as a number (3) read the same, as a lenient JSON
reader would.  Typing then applies each field's rule.  A value that is not one
complete JSON object, or lacks a required field, is set aside with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.numbers import integer_text_of, parse_integer

CART_FIELDS = ("goodsId", "userId", "count", "guid", "addTime", "ip")
REVIEW_FIELDS = (
    "userId", "userName", "orderGoodsId", "starScore", "comments", "assetsViedoJSON", "goodsId",
    "timestamp",
)


def one_object(value: Column, schema: str) -> Column:
    """``value`` read by ``schema`` if it is exactly one JSON object, with white space around it allowed; else null.

    The value is read as the only element of an array with a mark behind it: a
    value that goes on after its first object gives a second element or hides
    the mark.
    """
    options = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    framed = F.concat(F.lit('{"all":['), value, F.lit('],"end":1}'))
    read = F.from_json(framed, f"all array<struct<{schema}>>, end int", options)
    return F.when(value.rlike(r"^\s*\{") & (F.size(read["all"]) == 1) & (read["end"] == 1), read["all"][0])


def _parsed(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``_p``: the fields' texts of a message that is one complete JSON object, else null."""
    return messages.withColumn("_p", one_object(F.col("value"), ", ".join(f"`{f}`: string" for f in fields)))


def cart_events(messages: DataFrame) -> DataFrame:
    """Cart messages typed, with ``reason`` null for kept rows.

    Kept: a complete object whose addTime is an integer or a string of ASCII
    digits (epoch milliseconds).  count is an integer or integer text, else null.
    """
    p = _parsed(messages, CART_FIELDS)
    add_time_text = F.col("_p.addTime")
    number = one_object(F.col("value"), "`addTime`: bigint")["addTime"]  # only a JSON integer reads as a number
    add_time = F.coalesce(integer_text_of(add_time_text), number)
    reason = (
        F.when(F.col("_p").isNull(), F.lit("malformed JSON"))
        .when(add_time_text.isNull(), F.lit("missing addTime"))
        .when(add_time.isNull(), F.lit("addTime is not epoch milliseconds"))
    )
    return p.select(
        "msg_id", "ts",
        F.col("_p.goodsId").alias("goodsId"),
        F.col("_p.userId").alias("userId"),
        parse_integer(F.col("_p.count"), "int").alias("count"),
        F.col("_p.guid").alias("guid"),
        add_time.alias("addTime"),
        F.col("_p.ip").alias("ip"),
        "value",
        reason.alias("reason"),
    )


def review_events(messages: DataFrame) -> DataFrame:
    """Review messages typed, with ``reason`` null for kept rows.

    Kept: a complete object whose starScore and timestamp are integers or
    integer text.
    """
    p = _parsed(messages, REVIEW_FIELDS)
    star_text = F.col("_p.starScore")
    ts_text = F.col("_p.timestamp")
    star = parse_integer(star_text, "int")
    stamp = parse_integer(ts_text, "bigint")
    reason = (
        F.when(F.col("_p").isNull(), F.lit("malformed JSON"))
        .when(star_text.isNull(), F.lit("missing starScore"))
        .when(star.isNull(), F.lit("starScore is not an integer"))
        .when(ts_text.isNull(), F.lit("missing timestamp"))
        .when(stamp.isNull(), F.lit("timestamp is not an integer"))
    )
    return p.select(
        "msg_id", "ts",
        *[F.col(f"_p.{f}").alias(f) for f in ("userId", "userName", "orderGoodsId")],
        star.alias("starScore"),
        *[F.col(f"_p.{f}").alias(f) for f in ("comments", "assetsViedoJSON", "goodsId")],
        stamp.alias("timestamp"),
        "value",
        reason.alias("reason"),
    )


CART_EVENT_COLUMNS = ["msg_id", "ts", "goodsId", "userId", "count", "guid", "addTime", "ip"]
REVIEW_EVENT_COLUMNS = [
    "msg_id", "ts", "userId", "userName", "orderGoodsId", "starScore", "comments", "assetsViedoJSON",
    "goodsId", "timestamp",
]


def kept(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    return events.where(F.col("reason").isNull()).select(*columns)


def rejects(events: DataFrame, source: str) -> DataFrame:
    return events.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "msg_id", "value", "reason")

