"""Headed CSV folders: reading, inferring and writing.

The dialect quotes with ``"`` and doubles inner quotes, and never trims, so a
name such as ``Gum ""G"", Master. Gus`` or one with edge spaces survives a
write and read. Nulls are written as empty fields and empty strings as ``""``,
which keeps the two apart on the way back: the reader's null marker is a lone
NUL character, so only an empty unquoted field (or a field holding exactly
that character) reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE = {**_DIALECT, "emptyValue": '""'}
_READ = {**_DIALECT, "nullValue": "\u0000"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read headed CSV files. Without a schema every column is text unless
    ``infer`` asks for an extra inference scan. Files are split
    at line ends, so one large file is read by many tasks. ``multiline`` allows
    line breaks inside quotes; each file is then one task."""
    reader = spark.read.options(**_READ).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_parts(spark: SparkSession, folder: str, schema: StructType | str | None = None) -> DataFrame:
    """Read every ``part-*.csv`` file of a folder written by :func:`write_csv` as one table."""
    return read_csv(spark, f"{folder.rstrip('/')}/part-*.csv", schema=schema)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with a headed CSV folder.

    Tasks write their own part files in parallel; ``single_file`` funnels the
    rows through one task and is meant only for small outputs."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE).csv(path)
