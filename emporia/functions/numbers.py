"""Strict parsing of numbers carried as text in change maps and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional minus sign and ASCII digits only (leading zeros allowed,
# no spaces, no plus sign).  ``$`` would also match before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A decimal: optional sign, digits with an optional fraction, spaces around allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Integer value of ``text`` as ``type_name``; null if absent, malformed or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """Double value of ``text``; null if absent or not a plain decimal."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def parse_typed(text: Column, type_name: str) -> Column:
    """Parse map text into ``type_name`` ("bigint", "int", "double" or "string")."""
    if type_name == "string":
        return text
    if type_name == "double":
        return parse_decimal(text)
    return parse_integer(text, type_name)


def integer_text_of(text: Column) -> Column:
    """Integer value of a text made of ASCII digits only (no sign), else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
