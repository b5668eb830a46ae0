"""Access logs: parsed table, rejects, details, IP location and the widened click log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.text import query_params, split_location, url_path, url_query
from emporia.functions.times import in_zone, render, render_log_time
from emporia.operators.access_log import (
    ACCESS_LOG_COLUMNS, access_log_rows, dash_to_null, parse_lines, rejected_lines,
)
from emporia.operators.geo import locate, with_province_city

CLICK_LOG_COLUMNS = [*ACCESS_LOG_COLUMNS, "province", "city", "requestDateTime"]


def access_log_table(lines: DataFrame) -> DataFrame:
    return access_log_rows(parse_lines(lines)).select(*ACCESS_LOG_COLUMNS)


def access_log_rejects(lines: DataFrame) -> DataFrame:
    return rejected_lines(parse_lines(lines))


def click_log_rows(lines: DataFrame, blocks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Widened click rows plus ``_utc``, the request instant as a UTC TIMESTAMP_NTZ.

    ``requestDateTime`` is rendered in ``zone``.
    """
    rows = access_log_rows(parse_lines(lines))
    located = locate(rows, F.col("ip"), blocks, out="_location")
    located = with_province_city(located, "_location")
    return located.withColumn("requestDateTime", render(in_zone(F.col("_utc"), zone)))


def click_rows_unlocated(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """The click-log rows without the IP lookup, for reports that never use the location.

    Same rows as :func:`click_log_rows` (one per kept line), so the range join
    is skipped where nothing reads province or city.
    """
    rows = access_log_rows(parse_lines(lines))
    return rows.withColumn("requestDateTime", render(in_zone(F.col("_utc"), zone)))


def click_log_wide(lines: DataFrame, blocks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each kept line with client province and city and the request time in ``zone``."""
    return click_log_rows(lines, blocks, zone).select(*CLICK_LOG_COLUMNS)


def access_log_details(lines: DataFrame) -> DataFrame:
    """Query string, decoded parameters, cookie, address and logged day, hour and month."""
    parsed = parse_lines(lines).where("has_extras")
    url = F.col("_f_url")
    time_text = F.col("_f_time")
    query = url_query(url)
    return parsed.select(
        F.col("_f_ip").alias("ip"),
        dash_to_null(F.col("_f_user")).alias("uid"),
        dash_to_null(F.col("_f_logname")).alias("logname"),
        url_path(url).alias("path"),
        query.alias("query"),
        query_params(query).alias("params"),
        dash_to_null(F.col("_f_cookie")).alias("cookie"),
        dash_to_null(F.col("_f_addr")).alias("addr"),
        F.substring(time_text, 1, 2).cast("int").alias("day"),
        F.substring(time_text, 13, 2).cast("int").alias("hour"),
        F.substring(time_text, 4, 3).alias("month"),
    )


def normalize_log_time(lines: DataFrame) -> DataFrame:
    """Each distinct bracketed time text rendered in UTC and Asia/Shanghai (null if not an instant)."""
    line = F.col("line")
    open_at = F.instr(line, "[")
    after = F.substring(line, open_at + 1, 1 << 30)
    close_at = F.instr(after, "]")
    text = F.when((open_at > 0) & (close_at > 0), F.substring(after, 1, close_at - 1))
    times = lines.select(text.alias("time_text")).where(F.col("time_text").isNotNull()).distinct()
    return times.select(
        "time_text",
        render_log_time(F.col("time_text"), "UTC").alias("utc"),
        render_log_time(F.col("time_text"), "Asia/Shanghai").alias("shanghai"),
    )


def split_locations(ranges: DataFrame) -> DataFrame:
    """Each distinct location of the IP table split into province and city."""
    locs = ranges.select("location").distinct()
    p, c = split_location(F.col("location"))
    return locs.select("location", p.alias("province"), c.alias("city"))


def ip_geolocation(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each distinct client IP of the parsed log with its number and location."""
    ips = access_log_table(lines).select("ip").distinct()
    return locate(ips, F.col("ip"), blocks, out="location", number="ip_number").select(
        "ip", "ip_number", "location")


def file_accounts(lines: DataFrame) -> DataFrame:
    """Lines read, kept and rejected of each log file, with its first and last request."""
    request = F.when(F.col("kept"), render(F.col("_utc")))
    return parse_lines(lines).groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kept"), True)).alias("kept"),
        F.count(F.when(~F.col("kept"), True)).alias("rejected"),
        F.min(request).alias("first_request"),
        F.max(request).alias("last_request"),
    )
