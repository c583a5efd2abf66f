"""Queries over a ten-row manifest whose expected values are worked out by hand.

The rows are invented for the test: nulls, a zero age, an age over 100, a
name with doubled quotes, a tie between two classes and between two bands.
"""

import math

import pytest
from pyspark.sql import functions as F

from tabular_insights.plans import modelling, profiling, quality, reports
from tabular_insights.plans.passengers import PASSENGER_SCHEMA

ROWS = [
    (1, 1, 1, "Ash, Miss. Ada", "female", 17.0, 0, 1, "PC 1", 80.0, "B1 B3", "C"),
    (2, 1, 1, "Birch, Miss. Bea", "female", None, 0, 1, "PC 2", 60.0, "B5", "C"),
    (3, 0, 3, "Cedar, Mr. Cal", "male", 19.0, 0, 0, "303", 8.0, None, "S"),
    (4, 0, 3, "Dale, Mr. Dan", "male", 20.5, 0, 0, "304", 8.0, None, "S"),
    (5, 0, 3, "Elm, Mr. Eli", "male", None, 0, 0, "305", None, None, "Q"),
    (6, 0, 3, "Fir, Mr. Fin", "male", 21.0, 0, 0, "306", 0.0, None, "S"),
    (7, 1, 2, 'Gum "G", Master. Gus', "male", 10.0, 1, 2, "A/4 7", 24.0, None, "S"),
    (8, 1, 2, "Holly, Miss. Hal", "female", 0.0, 1, 2, "A/4 7", 24.0, None, "S"),
    (9, 0, 1, "Ivy, Mr. Ian", "male", 100.5, 1, 0, "PC 9", 46.0, "C7", None),
    (10, 0, 2, "Juniper, Mrs. Jo", "female", 20.0, 1, 0, "310", 20.0, None, "Q"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("ten-rows")
    spark.createDataFrame(ROWS, PASSENGER_SCHEMA).coalesce(1).write.parquet(str(path / "passengers.parquet"))
    return str(path)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_null_counts(spark, folder):
    got = one(profiling.null_counts(spark, folder))
    assert got == {**{c: 0 for c in got}, "Age": 2, "Fare": 1, "Cabin": 7, "Embarked": 1}


def test_fill_means(spark, folder):
    assert one(profiling.age_fare_means(spark, folder)) == {"age_mean": 26.0, "fare_mean": 30.0}


def test_age_stats(spark, folder):
    assert one(profiling.age_stats(spark, folder)) == {
        "Count": 10, "Mean": 26.0, "Median": 19.0, "StdDev": 30.95, "Skewness": 2.01
    }


def test_sex_index(spark, folder):
    got = {r["Sex"]: r["SexIndex"] for r in quality.sex_index_dictionary(spark, folder).collect()}
    assert got == {"male": 0.0, "female": 1.0}


def test_cohorts(spark, folder):
    assert one(reports.cohort_rose(spark, folder)) == {"filled_count": 1, "raw_count": 2}
    assert one(reports.cohort_jack(spark, folder)) == {"filled_count": 2, "raw_count": 3}


def test_fare_and_survival_by_class(spark, folder):
    fares = [tuple(r) for r in reports.fare_by_class(spark, folder).collect()]
    assert fares == [(1.0, 62.0), (2.0, 22.67), (3.0, 11.5)]
    pct = [tuple(r) for r in reports.survival_pct_by_class(spark, folder).collect()]
    assert pct == [(1.0, 66.67), (2.0, 66.67), (3.0, 0.0)]


def test_age_bands(spark, folder):
    got = [tuple(r) for r in reports.age_band_stats(spark, folder).collect()]
    assert got == [
        (None, 24.0, 100.0, 1),
        ("0-10", 24.0, 100.0, 1),
        ("100+", 46.0, 0.0, 1),
        ("11-20", 36.0, 33.33, 3),
        ("21-30", 24.5, 25.0, 4),
    ]


def test_band_edges(spark, folder):
    bands = {r["PassengerId"]: r["AgeGroup"] for r in reports.age_band_assign(spark, folder).collect()}
    assert bands[7] == "0-10" and bands[8] is None and bands[9] == "100+" and bands[2] is None
    assert bands[4] == "21-30" and bands[1] == "11-20"


def test_target_correlations(spark, folder):
    got = one(reports.target_correlations(spark, folder))
    expected = [-0.589768, -0.402081, 0.166667, 0.918559, 0.581592, 0.745356, 0.583333]
    names = ["Pclass", "Age", "SibSp", "Parch", "Fare", "FamilySize", "SexIndex"]
    for name, value in zip(names, expected):
        assert round(got[f"Survived_{name}"], 6) == value


def test_top_segments_break_ties_by_key(spark, folder):
    assert tuple(reports.top_survival_class(spark, folder).first()) == (1.0, 66.67)
    assert tuple(reports.top_survival_age_band(spark, folder).first()) == ("0-10", 100.0)


def test_preprocessing_keeps_rows_and_fills(spark, folder):
    df = modelling.preprocess_passengers(spark, folder)
    assert df.count() == 10
    assert df.filter(F.col("Age").isNull() | F.col("Fare").isNull()).count() == 0
    means = one(df.agg(F.avg("Age").alias("a"), F.avg("Fare").alias("f")))
    assert math.isclose(means["a"], 26.0) and math.isclose(means["f"], 30.0)
    assert df.schema["Pclass"].dataType.simpleString() == "double"


def test_validation_rules(spark, folder):
    got = {r["rule"]: r["violations"] for r in quality.passenger_validation(spark, folder).collect()}
    assert got["age_null"] == 2 and got["age_out_of_range"] == 1 and got["embarked_null"] == 1
    assert got["repeated_row"] == 0 and len(got) == 10
