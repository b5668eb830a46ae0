"""Text helpers: location split, URL pieces and query parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of a Chinese place name: province, then city.
PROVINCE_MARK = "省"
CITY_MARK = "市"


def _pieces(text: Column, mark: str) -> Column:
    # Split like a JVM String.split: trailing empty pieces are dropped.
    return F.split(F.regexp_replace(text, f"{mark}+$", ""), mark)


def split_location(location: Column) -> tuple[Column, Column]:
    """(province, city) of a location text.

    Split on the province mark; two or more pieces give the first piece plus
    the mark and the second piece.  Otherwise split on the city mark the same
    way.  Otherwise the province is the text without trailing city marks and
    the city is empty.
    """
    by_province = _pieces(location, PROVINCE_MARK)
    by_city = _pieces(location, CITY_MARK)
    province = (
        F.when(F.size(by_province) >= 2, F.concat(F.get(by_province, 0), F.lit(PROVINCE_MARK)))
        .when(F.size(by_city) >= 2, F.concat(F.get(by_city, 0), F.lit(CITY_MARK)))
        .otherwise(F.coalesce(F.get(by_city, 0), F.lit("")))
    )
    city = (
        F.when(F.size(by_province) >= 2, F.get(by_province, 1))
        .when(F.size(by_city) >= 2, F.get(by_city, 1))
        .otherwise(F.lit(""))
    )
    return province, city


def url_path(url: Column) -> Column:
    """The URL up to the first '?'."""
    return F.substring_index(url, "?", 1)


def url_query(url: Column) -> Column:
    """The text after the first '?', null when there is none."""
    pos = F.instr(url, "?")
    return F.when(pos > 0, F.substring(url, pos + 1, 1 << 30))


def decode_component(text: Column) -> Column:
    """Percent-decode as UTF-8 with '+' as space; text that does not decode is kept."""
    return F.coalesce(F.try_url_decode(text), text)


def query_params(query: Column) -> Column:
    """Map of decoded query parameters; the first value of a repeated name wins.

    Pieces are split on '&', empty pieces skipped, each piece split at its first
    '='; a piece without '=' has the value "".
    """
    pieces = F.filter(F.split(query, "&"), lambda p: p != "")
    pairs = F.transform(
        pieces,
        lambda p: F.struct(
            decode_component(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0, decode_component(F.substring(p, F.instr(p, "=") + 1, 1 << 30)))
            .otherwise(F.lit("")).alias("v"),
        ),
    )
    names = F.transform(pairs, lambda e: e["k"])
    first_only = F.filter(pairs, lambda e, i: F.array_position(names, e["k"]) == i + 1)
    return F.when(query.isNotNull(), F.map_from_entries(first_only))
