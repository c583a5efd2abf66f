"""Exchanging the manifest as headed CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.numeric import parse_decimal, parse_integer
from tabular_insights.plans.passengers import PASSENGER_SCHEMA, labelled
from tabular_insights.sources.csv import read_csv, write_csv
from tabular_insights.sources.scratch import fresh_path


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def read_passenger_file(spark: SparkSession, path: str) -> DataFrame:
    """A passenger table from Parquet, or from headed CSV (a ``.csv`` file or a
    folder ending in ``.csv``) typed by the manifest schema for the columns
    it has: numbers that do not parse become null, text stays as written."""
    if not is_csv(path):
        return spark.read.parquet(path)
    text = read_csv(spark, path)
    types = {f.name: f.dataType.simpleString() for f in PASSENGER_SCHEMA.fields}
    cols = []
    for c in text.columns:
        kind = types.get(c, "string")
        if kind in ("int", "bigint"):
            cols.append(parse_integer(F.col(c), kind).alias(c))
        elif kind == "double":
            cols.append(parse_decimal(F.col(c), trim=False).alias(c))
        else:
            cols.append(F.col(c))
    return text.select(*cols)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """A label or prediction table from Parquet or headed CSV, every column as text."""
    if is_csv(path):
        return read_csv(spark, path)
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with a headed CSV folder of ``df`` and read it back with ``df``'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema=df.schema, multiline=True)


def passengers_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled manifest as a CSV folder and read it back with the
    declared passenger schema; nothing is lost (nulls, empty strings, quotes,
    commas and edge spaces survive)."""
    df = labelled(spark, folder).select(*[f.name for f in PASSENGER_SCHEMA.fields])
    out = write_and_read_back(df, fresh_path(spark, "passengers-csv"))
    return out.select(*[out[f.name].cast(f.dataType).alias(f.name) for f in PASSENGER_SCHEMA.fields])


def _passengers_as_csv(spark: SparkSession, folder: str) -> str:
    path = fresh_path(spark, "passengers-csv")
    write_csv(labelled(spark, folder), path)
    return path


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled manifest written as CSV and read back with type inference
    (an extra pass over the files decides each column's type)."""
    return read_csv(spark, _passengers_as_csv(spark, folder), infer=True)


def csv_scan_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled manifest written as CSV and read back with every column as text."""
    return read_csv(spark, _passengers_as_csv(spark, folder))
