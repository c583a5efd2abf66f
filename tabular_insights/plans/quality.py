"""Data-quality checks on the passenger manifests and their statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.operators.features import category_dictionary
from tabular_insights.operators.fills import fill_errors
from tabular_insights.plans.passengers import ID, PASSENGER_COLUMNS, labelled, unlabelled

EXPECTED_SEX = ["male", "female"]
EXPECTED_CLASS = [1, 2, 3]
EXPECTED_PORT = ["S", "C", "Q"]
AGE_LIMITS = (0.0, 100.0)


def distinct_rows_with_repeats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows (nulls equal) with ``repeats``, the number of extra copies."""
    return df.groupBy(*columns).agg((F.count(F.lit(1)) - 1).alias("repeats"))


def dedupe_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled manifest without repeated rows, each with its number of extra copies."""
    return distinct_rows_with_repeats(labelled(spark, folder), PASSENGER_COLUMNS)


def validation_rules() -> list[tuple[str, Column]]:
    """The value rules the jobs assume, as (name, column that is true when a row breaks it)."""
    age, fare = F.col("Age"), F.col("Fare")
    return [
        ("age_null", age.isNull()),
        ("age_out_of_range", (age < AGE_LIMITS[0]) | (age > AGE_LIMITS[1])),
        ("fare_null", fare.isNull()),
        ("fare_negative", fare < 0),
        ("sex_unexpected", F.col("Sex").isNull() | ~F.col("Sex").isin(*EXPECTED_SEX)),
        ("pclass_unexpected", F.col("Pclass").isNull() | ~F.col("Pclass").isin(*EXPECTED_CLASS)),
        ("embarked_null", F.col("Embarked").isNull()),
        ("embarked_unexpected", F.col("Embarked").isNotNull() & ~F.col("Embarked").isin(*EXPECTED_PORT)),
        ("family_counts_negative", (F.col("SibSp") < 0) | (F.col("Parch") < 0)),
    ]


def validation_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per rule with the number of rows breaking it; all rules always appear."""
    rules = validation_rules()
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    per_rule = counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("violations")) for i, (n, _) in enumerate(rules)]))
    )
    repeated = distinct_rows_with_repeats(df, columns).agg(
        F.lit("repeated_row").alias("rule"), F.coalesce(F.sum("repeats"), F.lit(0)).cast("long").alias("violations")
    )
    return per_rule.unionByName(repeated)


def passenger_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the labelled manifest breaking each value rule the jobs assume."""
    return validation_report(labelled(spark, folder), PASSENGER_COLUMNS)


def sex_index_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct Sex string with its row count and frequency rank."""
    return category_dictionary(labelled(spark, folder), "Sex", "SexIndex")


def preprocessing_statistics(df: DataFrame) -> DataFrame:
    """(statistic, value): the age and fare fill values and each Sex string's index."""
    means = df.agg(
        F.avg(F.when(~F.isnan(F.col("Age")), F.col("Age"))).alias("age_mean"),
        F.avg(F.when(~F.isnan(F.col("Fare")), F.col("Fare"))).alias("fare_mean"),
    ).select(F.inline(F.array(
        F.struct(F.lit("age_mean").alias("statistic"), F.col("age_mean").alias("value")),
        F.struct(F.lit("fare_mean").alias("statistic"), F.col("fare_mean").alias("value")),
    )))
    index = category_dictionary(df, "Sex", "SexIndex").select(
        F.concat(F.lit("sex_index:"), F.col("Sex")).alias("statistic"), F.col("SexIndex").alias("value")
    )
    return means.unionByName(index)


def train_score_stat_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Training and scoring preprocessing statistics side by side, and whether they agree."""
    train = preprocessing_statistics(labelled(spark, folder)).withColumnRenamed("value", "train_value")
    score = preprocessing_statistics(unlabelled(spark, folder)).withColumnRenamed("value", "score_value")
    both = train.join(score, "statistic", "full")
    same = F.coalesce(F.col("train_value") == F.col("score_value"), F.lit(False))
    return both.select("statistic", "train_value", "score_value", same.alias("same"))


def age_fill_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """How far off missing ages would be if filled by the overall mean, as the jobs do, or by the mean or median of class and Sex."""
    return fill_errors(labelled(spark, folder), "Age", ["Pclass", "Sex"], ID)
