"""Access-log lines to typed rows.

The layout is ``USER IP LOGNAME [TIME] "METHOD URL PROTOCOL" STATUS BYTES
"REFERER" "AGENT"``, optionally followed by ``"COOKIE" "ADDR"``.  One regular
expression checks the whole line and rewrites it to its groups with a mark
between them, so it runs once however many fields are read.  A line that does
not match, or whose time is not a real instant, is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.times import parse_log_time
from emporia.operators.changes import evaluated_once

LINE_LAYOUT = (
    r'^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"'
    r'(?: "([^"]*)" "([^"]*)")?\z'
)
# The same layout with the cookie and address fields required.
LINE_LAYOUT_WITH_EXTRAS = LINE_LAYOUT.replace(')?\\z', ')\\z')
GROUPS = {
    "user": 1, "ip": 2, "logname": 3, "time": 4, "method": 5, "url": 6, "protocol": 7,
    "status": 8, "bytes": 9, "referer": 10, "agent": 11, "cookie": 12, "addr": 13,
}
# A quote and a space never stand together inside a field, other than the time, which therefore comes last.
MARK = '" '
REWRITTEN = [name for name in GROUPS if name != "time"] + ["time"]
# Host of an absolute URL: scheme, optional user info, then the host up to a
# port, path, query or fragment.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"

ACCESS_LOG_COLUMNS = [
    "uid", "ip", "requestTime", "requestMethod", "requestUrl", "requestProtocol", "responseStatus",
    "responseBodyBytes", "referer", "userAgent", "referDomain",
]


def dash_to_null(c: Column) -> Column:
    return F.when(c != "-", c)


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, URL_HOST, 1)
    return F.when(host != "", host)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields, ``kept`` and ``has_extras`` flags.

    A line that does not match stays as it is when rewritten; one that matches
    always changes, as the first field is followed by a quote.
    """
    line = F.col("line")
    rewritten = F.regexp_replace(line, LINE_LAYOUT, MARK.join(f"${GROUPS[name]}" for name in REWRITTEN))
    once = evaluated_once(lines, lines.columns, rewritten, "_rewritten")
    parts = F.when(F.col("_rewritten") != line, F.split("_rewritten", MARK, len(REWRITTEN)))
    once = evaluated_once(once, lines.columns, parts, "_parts")
    out = once.select(
        *lines.columns, F.col("_parts").isNotNull().alias("_matched"),
        *[F.col("_parts")[k].alias(f"_f_{name}") for k, name in enumerate(REWRITTEN)])
    instant = parse_log_time(F.col("_f_time"))
    return out.withColumn("_utc", instant).withColumn(
        "kept", F.col("_matched") & F.col("_utc").isNotNull()
    ).withColumn(
        "has_extras", F.col("kept") & F.coalesce(line.rlike(LINE_LAYOUT_WITH_EXTRAS), F.lit(False))
    )


def access_log_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of kept lines (the published click-log columns)."""
    ref = dash_to_null(F.col("_f_referer"))
    return parsed.where("kept").select(
        dash_to_null(F.col("_f_user")).alias("uid"),
        F.col("_f_ip").alias("ip"),
        F.col("_f_time").alias("requestTime"),
        F.col("_f_method").alias("requestMethod"),
        F.col("_f_url").alias("requestUrl"),
        F.col("_f_protocol").alias("requestProtocol"),
        F.col("_f_status").cast("int").alias("responseStatus"),
        F.when(F.col("_f_bytes") == "-", F.lit("0")).otherwise(F.col("_f_bytes")).alias("responseBodyBytes"),
        ref.alias("referer"),
        dash_to_null(F.col("_f_agent")).alias("userAgent"),
        url_host(ref).alias("referDomain"),
        F.col("_utc").alias("_utc"),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("kept")).select("line", "log_file")
