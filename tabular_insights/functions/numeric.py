"""Numeric column helpers that stay inside whole-stage code generation.

Spark 4 runs with ANSI mode on, where a bad cast raises. The helpers here
never raise on dirty data: text is checked against a pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as NaN or Infinity do not qualify.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer: optional minus sign, then digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"

_WHITESPACE_EDGES = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (``F.trim`` strips only blanks)."""
    return F.regexp_replace(_col(c), _WHITESPACE_EDGES, "")


def is_decimal_text(c: Column | str) -> Column:
    """True where the text is a decimal number as defined by ``DECIMAL_PATTERN``."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def parse_decimal(c: Column | str, trim: bool = True) -> Column:
    """Text to double; null where the (optionally trimmed) text is not a decimal number."""
    text = trim_space(c) if trim else _col(c)
    return F.when(is_decimal_text(text), text.try_cast("double"))


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Text to ``int``/``bigint``; null where it is not an integer or out of range."""
    text = _col(c)
    return F.when(is_integer_text(text), text.try_cast(type_name))


def missing_as_null(c: Column | str) -> Column:
    """NaN becomes null, so that averages and fills skip it."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(_col(c), places)
