"""The numbered passenger analyses and related segment reports.

Each report runs on the preprocessed labelled manifest (ages and fares filled,
``Pclass`` a double); every row counts, repeats included, and group keys are
the exact stored values, so ``female`` and ``female `` are separate groups.
Every function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.bands import ten_year_band
from tabular_insights.functions.numeric import missing_as_null, trim_space
from tabular_insights.operators.features import fit_preprocessing
from tabular_insights.operators.segments import (
    cohort_count,
    correlation_matrix as pairwise_correlations,
    correlations,
    cube_report,
    segment,
    top_segments,
    value_counts,
)
from tabular_insights.plans.passengers import LABEL, labelled, measures, report_input

AGE_GROUP = "AgeGroup"


def with_age_group(df: DataFrame) -> DataFrame:
    """Append the ten-year band of ``Age`` as ``AgeGroup``."""
    return df.withColumn(AGE_GROUP, ten_year_band("Age"))


# Analyses 1 and 2
def fare_by_class_report(df: DataFrame) -> DataFrame:
    """Average fare per ticket class of a raw manifest, ordered by class."""
    return segment(report_input(df, ("Fare",)), ["Pclass"], measures("AverageFare"), ordered=True)


def fare_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Average fare paid in each ticket class, ordered by class."""
    return fare_by_class_report(labelled(spark, folder))


def survival_pct_by_class_report(df: DataFrame) -> DataFrame:
    """Survival percentage per ticket class of a raw manifest, ordered by class."""
    return segment(report_input(df), ["Pclass"], measures("SurvivalPercentage"), ordered=True)


def survival_pct_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Survival percentage in each ticket class, ordered by class."""
    return survival_pct_by_class_report(labelled(spark, folder))


def top_survival_class_report(df: DataFrame) -> DataFrame:
    """The class with the highest rounded survival percentage of a raw manifest."""
    report = segment(report_input(df), ["Pclass"], measures("SurvivalPercentage"))
    return top_segments(report, "SurvivalPercentage", ["Pclass"], k=1)


def top_survival_class(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket class with the highest rounded survival percentage (ties: smaller class)."""
    return top_survival_class_report(labelled(spark, folder))


# Analyses 3 and 4: two cohorts, counted on filled and on stored ages
def cohort_counts(
    df: DataFrame, age_from: float, age_to: float, equals: dict[str, object], age_mean: float | None = None
) -> DataFrame:
    """``filled_count`` counts matches after null ages take the mean (so the
    null branch never fires); ``raw_count`` counts on the stored age. The mean
    is computed unless the caller already has it."""
    if age_mean is None:
        age_mean = df.agg(F.avg(missing_as_null(F.col("Age").cast("double")))).first()[0]
    raw_age = F.col("Age").cast("double")
    filled_age = F.coalesce(missing_as_null(raw_age), F.lit(age_mean).cast("double"))
    rest = F.lit(True)
    for c, v in equals.items():
        rest = rest & (F.col(c) == F.lit(v))

    def matches(age):
        return (age.isNull() | ((age >= age_from) & (age < age_to))) & rest

    return cohort_count(df, {"filled_count": matches(filled_age), "raw_count": matches(raw_age)})


def cohort_rose(spark: SparkSession, folder: str) -> DataFrame:
    """First-class surviving girls aged 17 travelling with one parent and no sibling or spouse."""
    return cohort_counts(
        labelled(spark, folder), 17, 18, {"Parch": 1, "SibSp": 0, "Sex": "female", "Pclass": 1, LABEL: 1}
    )


def cohort_jack(spark: SparkSession, folder: str) -> DataFrame:
    """Third-class men aged 19 or 20 travelling alone who died."""
    return cohort_counts(
        labelled(spark, folder), 19, 21, {"Parch": 0, "SibSp": 0, "Sex": "male", "Pclass": 3, LABEL: 0}
    )


# Analysis 5: ten-year age bands
def age_band_stats_report(df: DataFrame) -> DataFrame:
    """Average fare, survival percentage and head count per age band of a raw manifest."""
    banded = with_age_group(report_input(df, ("Age", "Fare")))
    return segment(banded, [AGE_GROUP], measures("AverageFare", "SurvivalPercentage", "TotalPassengers"), ordered=True)


def age_band_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Average fare, survival percentage and head count per age band of the filled age."""
    return age_band_stats_report(labelled(spark, folder))


def top_survival_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """The age band with the highest rounded survival percentage (ties: smaller label)."""
    banded = with_age_group(report_input(labelled(spark, folder), ("Age",)))
    report = segment(banded, [AGE_GROUP], measures("SurvivalPercentage"))
    return top_segments(report, "SurvivalPercentage", [AGE_GROUP], k=1)


def age_band_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger row with its age band from the stored (unfilled) age."""
    df = labelled(spark, folder)
    return df.select("PassengerId", "Age", ten_year_band("Age").alias(AGE_GROUP))


# Analysis 6: value counts
def value_counts_survived(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per survival label."""
    return value_counts(report_input(labelled(spark, folder)), LABEL)


def value_counts_class(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ticket class."""
    return value_counts(report_input(labelled(spark, folder)), "Pclass")


def value_counts_port(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per boarding port; an unknown (null) port is its own row."""
    return value_counts(report_input(labelled(spark, folder)), "Embarked")


# Analysis 7: correlations with survival, and all pairs
CORRELATED = ["Pclass", "Age", "SibSp", "Parch", "Fare", "FamilySize", "SexIndex"]
MATRIX_COLUMNS = ["Survived", "Pclass", "SexIndex", "Age", "Fare", "SibSp", "Parch", "FamilySize"]


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of survival with each numeric feature; null for a constant column."""
    raw = labelled(spark, folder)
    fitted = fit_preprocessing(raw)
    return correlations(fitted.transform(raw), LABEL, CORRELATED, centres=fitted.fill_values)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair among the label and the model's numeric columns."""
    raw = labelled(spark, folder)
    fitted = fit_preprocessing(raw)
    return pairwise_correlations(fitted.transform(raw), MATRIX_COLUMNS, fitted.fill_values, complete=True)


# Analyses 8 to 13
def survival_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate, head count and unrounded survival fraction per exact Sex string."""
    return segment(
        report_input(labelled(spark, folder)), ["Sex"], measures("SurvivalRate", "TotalPassengers", "SurvivalFraction")
    )


TITLES = ["Mr", "Mrs", "Miss", "Master"]


def title(name: str) -> Column:
    """The honorific in a name, which reads ``Surname, Title. Given names``: one of ``TITLES`` in any case, or ``Other``."""
    honorific = F.lower(trim_space(F.regexp_extract(name, r"(?s)^[^,]*,([^.]*)\.", 1)))
    return F.coalesce(*[F.when(honorific == t.lower(), t) for t in TITLES], F.lit("Other"))


def survival_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate and head count per honorific in the name."""
    titled = report_input(labelled(spark, folder)).withColumn("Title", title("Name"))
    return segment(titled, ["Title"], measures("SurvivalRate", "TotalPassengers"))


def survival_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate, average fare, head count and survival fraction per boarding port."""
    return segment(
        report_input(labelled(spark, folder), ("Fare",)),
        ["Embarked"],
        measures("SurvivalRate", "AverageFare", "TotalPassengers", "SurvivalFraction"),
    )


def survival_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate, head count and survival fraction per ticket class."""
    return segment(
        report_input(labelled(spark, folder)), ["Pclass"], measures("SurvivalRate", "TotalPassengers", "SurvivalFraction")
    )


def family_size_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Head count per family size aboard."""
    return segment(report_input(labelled(spark, folder)), ["FamilySize"], measures("TotalPassengers"))


def fare_by_class_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Average fare, head count and survival rate per class and Sex string."""
    return segment(
        report_input(labelled(spark, folder), ("Fare",)),
        ["Pclass", "Sex"],
        measures("AverageFare", "TotalPassengers", "SurvivalRate"),
    )


def fare_by_class_port(spark: SparkSession, folder: str) -> DataFrame:
    """Average fare, head count and survival rate per class and port, ordered by both."""
    return segment(
        report_input(labelled(spark, folder), ("Fare",)),
        ["Pclass", "Embarked"],
        measures("AverageFare", "TotalPassengers", "SurvivalRate"),
        ordered=True,
    )


def survival_cube_report(df: DataFrame) -> DataFrame:
    """Head count, survival fraction and average fare for every subset of (class, Sex, port)."""
    cube_measures = {
        "TotalPassengers": F.count(F.lit(1)),
        "SurvivalFraction": F.avg(F.col(LABEL).cast("double")),
        "AverageFare": F.avg("Fare"),
    }
    return cube_report(report_input(df, ("Fare",)), ["Pclass", "Sex", "Embarked"], cube_measures)


def survival_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Head count, survival fraction and average fare for every subset of
    (class, Sex, port) with all subtotals, in one pass."""
    return survival_cube_report(labelled(spark, folder))
