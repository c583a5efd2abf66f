"""Column expressions built from Spark's own functions (no Python UDFs)."""

from tabular_insights.functions.numeric import (
    is_decimal_text,
    is_integer_text,
    missing_as_null,
    parse_decimal,
    parse_integer,
    round_half_away,
    trim_space,
)
from tabular_insights.functions.bands import ten_year_band, band_labels
from tabular_insights.functions.csvtext import split_csv_fields, strip_carriage_return

__all__ = [
    "band_labels",
    "is_decimal_text",
    "is_integer_text",
    "missing_as_null",
    "parse_decimal",
    "parse_integer",
    "round_half_away",
    "split_csv_fields",
    "strip_carriage_return",
    "ten_year_band",
    "trim_space",
]
