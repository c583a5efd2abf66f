"""Combinations of passenger attributes whose survival stands out from all broader groups around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.bands import ten_year_band
from tabular_insights.plans.passengers import LABEL, labelled
from tabular_insights.plans.reports import AGE_GROUP, title
from tabular_insights.sources.scratch import reliable_checkpoint

ATTRIBUTES = ["Pclass", "Sex", "Embarked", AGE_GROUP, "FamilySize", "Title"]
SUPPORT, APART = 0.01, 0.1


def standing_out(df: DataFrame, attributes: list[str], outcome: str, support: float = SUPPORT, apart: float = APART) -> DataFrame:
    """Every segment (fixed values of one or more ``attributes``, null where open) that holds a share ``support`` of all rows and whose
    mean ``outcome`` differs by ``apart`` or more from every segment that leaves one more attribute open.

    A segment is never larger than its parts, so values that are rarer than ``support`` are dropped first. That leaves
    at most 1 / ``support`` values of each attribute, and counts of their combinations stand in for the rows."""
    cells = reliable_checkpoint(df.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.count(outcome).alias("known"), F.sum(F.col(outcome).cast("double")).alias("sum")))
    total = cells.agg(F.sum("n")).first()[0] or 0
    for a in attributes:
        frequent = [r[0] for r in cells.where(F.col(a).isNotNull()).groupBy(a).agg(F.sum("n").alias("n")).where(F.col("n") >= support * total).select(a).collect()]
        cells = cells.withColumn(a, F.when(F.col(a).isin(frequent), F.col(a)))
    open_ones = [F.grouping(a).alias(f"open_{a}") for a in attributes]
    segments = cells.groupBy(*attributes).agg(F.sum("n").alias("n"), F.sum("known").alias("known"), F.sum("sum").alias("sum")).cube(*attributes).agg(
        *open_ones, F.sum("n").alias("n_rows"), F.try_divide(F.sum("sum"), F.sum("known")).alias("survival")
    )
    for a in attributes:  # a null that isn't an open attribute is a missing or rare value
        segments = segments.where((F.col(f"open_{a}") == 1) | F.col(a).isNotNull())
    segments = reliable_checkpoint(segments.where(F.col("n_rows") >= support * total).select(*attributes, "n_rows", "survival"))
    name = lambda without=None: F.to_json(F.struct(*(F.col(a) for a in attributes if a != without))) if len(attributes) > 1 or without is None else F.lit("{}")
    parents = F.array(*(F.when(F.col(a).isNotNull(), name(a)) for a in attributes))
    children = segments.select("*", name().alias("segment"), F.explode(parents).alias("parent")).where("parent IS NOT NULL")
    compared = children.join(segments.select(name().alias("parent"), F.col("survival").alias("around")), "parent")
    nearest = compared.groupBy(*attributes, "n_rows", "survival").agg(F.min(F.abs(F.col("survival") - F.col("around"))).alias("nearest"))
    return nearest.where(F.col("nearest") >= apart - 1e-12).select(*attributes, "n_rows", "survival")


def unusual_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every combination of class, Sex, port, age group, family size and title whose survival stands out."""
    family = (F.col("SibSp") + F.col("Parch") + 1).alias("FamilySize")
    df = labelled(spark, folder).select(LABEL, "Pclass", "Sex", "Embarked", ten_year_band("Age").alias(AGE_GROUP), family, title("Name").alias("Title"))
    return standing_out(df, ATTRIBUTES, LABEL)
