"""Positional fields of delimited text lines, and checks on their values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional fraction.  "nan",
# "inf", "-", "" and "1.2.3" are not decimals.
DECIMAL_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INTEGER_SHAPE = r"^[+-]?\d+$"


def split_fields(line: Column, sep: str = ",") -> Column:
    """All fields of a line, trailing empty fields kept."""
    return F.split(line, sep, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(fields, index)


def trimmed(value: Column) -> Column:
    """Strip white space of any kind (spaces, tabs, CR, LF) from both ends."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def decimal_or_null(value: Column) -> Column:
    return F.when(value.rlike(DECIMAL_SHAPE), value.cast("double"))


def try_long(value: Column) -> Column:
    return F.when(value.rlike(INTEGER_SHAPE), value.try_cast("bigint"))


def empty_as_null(value: Column) -> Column:
    return F.when(value != F.lit(""), value)
