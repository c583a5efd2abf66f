"""Passenger manifest vocabulary: table names, schemas, features and measures.

Everything that names a passenger column lives here or in the plan modules;
the operators underneath take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tabular_insights.functions.numeric import round_half_away
from tabular_insights.operators.features import add_total, as_double_columns, fill_with_means, fit_means
from tabular_insights.sources.tables import read_table

ID = "PassengerId"
LABEL = "Survived"
PREDICTION = "Survived_Prediction"
FEATURES = ["Pclass", "SexIndex", "Age", "Fare", "FamilySize"]
FILL_COLUMNS = ["Age", "Fare"]

LABELLED = "passengers"
UNLABELLED = "unlabelled_passengers"
OUTCOMES = "outcomes"
SUBMISSIONS = "submissions"
MANIFEST_LINES = "manifest_lines"

PASSENGER_SCHEMA = StructType(
    [
        StructField("PassengerId", LongType()),
        StructField("Survived", IntegerType()),
        StructField("Pclass", IntegerType()),
        StructField("Name", StringType()),
        StructField("Sex", StringType()),
        StructField("Age", DoubleType()),
        StructField("SibSp", IntegerType()),
        StructField("Parch", IntegerType()),
        StructField("Ticket", StringType()),
        StructField("Fare", DoubleType()),
        StructField("Cabin", StringType()),
        StructField("Embarked", StringType()),
    ]
)
PASSENGER_COLUMNS = [f.name for f in PASSENGER_SCHEMA.fields]
UNLABELLED_SCHEMA = StructType([f for f in PASSENGER_SCHEMA.fields if f.name != LABEL])
UNLABELLED_COLUMNS = [f.name for f in UNLABELLED_SCHEMA.fields]


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled manifest of a table folder."""
    return read_table(spark, folder, LABELLED)


def unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of passengers to score."""
    return read_table(spark, folder, UNLABELLED)


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered outcome labels, as text."""
    return read_table(spark, folder, OUTCOMES)


def submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions written by scoring runs, as text."""
    return read_table(spark, folder, SUBMISSIONS)


def manifest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed manifest CSV files, one row per physical line."""
    return read_table(spark, folder, MANIFEST_LINES)


def measure(name: str) -> Column:
    """The report measures by name: rounded average fare and survival
    percentage, head count, and the unrounded survival fraction."""
    if name == "AverageFare":
        return round_half_away(F.avg("Fare"))
    if name in ("SurvivalPercentage", "SurvivalRate"):
        return round_half_away(F.avg(F.col(LABEL).cast("double")) * 100)
    if name == "TotalPassengers":
        return F.count(F.lit(1))
    if name == "SurvivalFraction":
        return F.avg(F.col(LABEL).cast("double"))
    raise KeyError(name)


def measures(*names: str) -> dict[str, Column]:
    """Named report measures, in the given order."""
    return {n: measure(n) for n in names}


def report_input(df: DataFrame, fill: tuple[str, ...] = ()) -> DataFrame:
    """The table the reports run on: null or NaN values of the columns in ``fill``
    (those of ``Age`` and ``Fare`` that the report reads) filled with the table's
    means, ``Pclass`` as a double, ``FamilySize`` appended. Means cost a scan, so
    a report that reads neither column starts no job here. (The reports do not
    use the Sex index, so its dictionary is not fitted here.)"""
    filled = fill_with_means(df, fit_means(df, list(fill))) if fill else df
    return as_double_columns(add_total(filled, ["SibSp", "Parch"], "FamilySize"), ["Pclass"])
