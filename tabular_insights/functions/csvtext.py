"""Splitting one CSV line held in a string column into its fields.

Landed files arrive as one row per physical line, so the fields are split with
Spark's regular-expression functions rather than the file-level CSV reader.
Rules: fields are separated by commas outside double quotes; a field that is
wholly quoted loses its quotes and reads a doubled quote as one; an empty
unquoted field is null; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, scanning left to right over the line with a comma put in
# front: the comma, then plain characters and quoted stretches, wherever they
# stand in the field; an unclosed quote runs to the end of the line. Every match
# consumes its comma, so an empty first field is never skipped. All repeats are
# possessive, so that the length of a field costs no stack.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def strip_carriage_return(line: Column | str) -> Column:
    """Drop one trailing carriage return, as left by files with CRLF line ends."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def raw_csv_tokens(line: Column | str) -> Column:
    """The fields of a line as written, quotes included (array<string>)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1)


def unquote_token(token: Column) -> Column:
    """The value of one field. It runs once per field of every line, so it compares
    the ends of the text; patterns took most of the time of splitting a line."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) > 1)
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return (
        F.when(token == "", F.lit(None).cast("string"))
        .when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def split_csv_fields(line: Column | str) -> Column:
    """The fields of a line as values: quotes removed, empty unquoted fields null."""
    return F.transform(raw_csv_tokens(line), unquote_token)
