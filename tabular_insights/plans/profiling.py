"""Profiles of the raw labelled manifest (before any filling), repeats included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_insights.operators import profile
from tabular_insights.plans.passengers import ID, labelled

DESCRIBED = ["Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]
QUARTILES = [0.25, 0.5, 0.75]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
# Deciles within a rank error of n/1000; a 10 000-accuracy sketch is ten times tighter.
DECILE_ACCURACY = 10_000

# grouping_id() of cube(Pclass, Sex): bit 1 = Pclass dropped, bit 0 = Sex dropped.
AGE_GROUPINGS = {3: "all", 1: "class", 2: "sex", 0: "class_sex"}


def passenger_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows as loaded (repeats included) and distinct passenger ids."""
    return profile.row_count(labelled(spark, folder), ID)


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the main columns, one row per column."""
    return profile.describe(labelled(spark, folder), DESCRIBED)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every column."""
    return profile.null_counts(labelled(spark, folder))


def age_fare_means(spark: SparkSession, folder: str) -> DataFrame:
    """The fill values: unrounded means of non-null ages and fares."""
    return profile.column_means(labelled(spark, folder), ["Age", "Fare"]).toDF("age_mean", "fare_mean")


def age_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, approximate median, sample stddev and skewness of the stored ages."""
    return profile.distribution(labelled(spark, folder), "Age")


def age_stats_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The age distribution within each ticket class, ordered by class."""
    return profile.distribution(labelled(spark, folder), "Age", by=["Pclass"])


def age_stats_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """The age distribution within each exact Sex string, ordered by it."""
    return profile.distribution(labelled(spark, folder), "Age", by=["Sex"])


def age_stats_by_class_sex(spark: SparkSession, folder: str) -> DataFrame:
    """The age distribution within each class and Sex string, ordered by both."""
    return profile.distribution(labelled(spark, folder), "Age", by=["Pclass", "Sex"])


def age_stats_all_groupings(spark: SparkSession, folder: str) -> DataFrame:
    """The four age distributions (all, by class, by Sex, by both) in one cube pass."""
    return profile.distribution_all_groupings(labelled(spark, folder), "Age", ["Pclass", "Sex"], AGE_GROUPINGS)


def age_quantiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower quartile, median and upper quartile of the stored ages."""
    return profile.exact_quantiles(labelled(spark, folder), "Age", QUARTILES)


def age_deciles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based age deciles per ticket class."""
    return profile.approx_quantiles(labelled(spark, folder), "Age", DECILES, by=["Pclass"], accuracy=DECILE_ACCURACY)
