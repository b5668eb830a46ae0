"""Time conversions that never depend on the session time zone.

Instants are carried as ``TIMESTAMP_NTZ`` holding UTC wall-clock time.  A zone
is applied with ``convert_timezone`` and rendering is a cast to text cut to
19 characters, which drops the fraction without rounding.  ``date_format`` is
avoided because it goes through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of access-log times: day/month-abbreviation/year:hour:minute:second offset.
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
RENDER_LENGTH = 19  # 'yyyy-MM-dd HH:mm:ss'
# Epoch milliseconds of the years 1 to 9999 in UTC.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_ms_to_utc(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP_NTZ holding the UTC wall clock; null outside the years 1 to 9999."""
    return F.when(ms.between(FIRST_MS, LAST_MS), F.timestamp_add("MILLISECOND", ms, _epoch()))


def epoch_seconds_to_utc(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, _epoch())


def utc_to_epoch_ms(utc: Column) -> Column:
    """Inverse of :func:`epoch_ms_to_utc` for a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_diff("MILLISECOND", _epoch(), utc)


def in_zone(utc: Column, zone: str = "UTC") -> Column:
    """Wall clock in ``zone`` of a UTC TIMESTAMP_NTZ; null if the offset leads out of the years 1 to 9999."""
    if zone.upper() in ("UTC", "Z", "ETC/UTC"):
        return utc
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.when(F.year(local).between(1, 9999), local)


def render(ntz: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a TIMESTAMP_NTZ, fraction dropped."""
    return F.substring(ntz.cast("string"), 1, RENDER_LENGTH)


def render_epoch_ms(ms: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds rendered as 'yyyy-MM-dd HH:mm:ss' in ``zone``."""
    return render(in_zone(epoch_ms_to_utc(ms), zone))


def parse_log_time(text: Column) -> Column:
    """UTC TIMESTAMP_NTZ of a logged 'dd/MMM/yyyy:HH:mm:ss +hhmm' time; null if not a real instant.

    The offset in the text fixes the instant, so the session zone plays no part.
    """
    instant = F.try_to_timestamp(text, F.lit(LOG_TIME_PATTERN))
    return epoch_seconds_to_utc(F.unix_seconds(instant))


def render_log_time(text: Column, zone: str = "UTC") -> Column:
    return render(in_zone(parse_log_time(text), zone))


def truncate(ntz: Column, unit: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the 'day', 'hour' or 'minute', staying zone-free.

    ``date_trunc`` would cast to a zoned TIMESTAMP and shift by the session zone.
    """
    zero = F.lit(0)
    if unit == "day":
        return F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), zero, zero, zero)
    if unit == "hour":
        return F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), zero, zero)
    if unit == "minute":
        return F.make_timestamp_ntz(
            F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz), zero)
    raise ValueError(f"unsupported unit {unit!r}")


def day_of(ntz: Column) -> Column:
    """Calendar date of a TIMESTAMP_NTZ."""
    return F.make_date(F.year(ntz), F.month(ntz), F.dayofmonth(ntz))
