"""Operators on micro inputs built in the test."""

import math
from itertools import takewhile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.functions.csvtext import split_csv_fields
from tabular_insights.functions.numeric import parse_decimal
from tabular_insights.operators import profile
from tabular_insights.operators.evaluation import (
    attach_labels,
    classification_metrics,
    pair_counts,
)
from tabular_insights.operators.features import fit_category_index, fit_preprocessing
from tabular_insights.operators.ranking import cumulative_sum, ordinal_positions
from tabular_insights.operators.segments import correlation_matrix, correlations


def test_distribution_of_four_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "Age double")
    row = profile.distribution(df, "Age").first()
    assert row["Median"] == 2.0 and row["StdDev"] == 4.08 and row["Skewness"] == 1.02


def test_distribution_of_one_value_and_nan(spark):
    df = spark.createDataFrame([(5.0,), (float("nan"),), (None,)], "Age double")
    row = profile.distribution(df, "Age").first()
    assert row["Count"] == 3 and row["Mean"] == 5.0
    assert row["StdDev"] is None and row["Skewness"] is None


def test_complete_columns_correlate_like_any_others(spark):
    rows = [(float(i % 7), float(i * i % 11) + 1e6, 3.0) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    want, got = ({(r.column_a, r.column_b): r.pearson for r in correlation_matrix(df, ["a", "b", "c"], {"b": 1e6}, complete).collect()} for complete in (False, True))
    assert got["a", "b"] == pytest.approx(np.corrcoef([r[0] for r in rows], [r[1] for r in rows])[0, 1], abs=1e-12)
    assert got == pytest.approx(want) and got["a", "c"] is None


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (0.0, 3.0), (1.0, 3.0)], "Survived double, c double")
    assert correlations(df, "Survived", ["c"]).first()[0] is None


def test_category_ties_by_code_point(spark):
    df = spark.createDataFrame([("male",), ("female",)], "Sex string")
    index = fit_category_index(df, "Sex", "SexIndex")
    assert index.labels == ["female", "male"]
    out = {r["Sex"]: r["SexIndex"] for r in index.apply(df).collect()}
    assert out == {"female": 0.0, "male": 1.0}


def test_unseen_category_gets_next_index(spark):
    train = spark.createDataFrame([("male",), ("male",), ("female",)], "Sex string")
    prep = fit_preprocessing(
        train.withColumns({"Age": F.lit(1.0), "Fare": F.lit(1.0), "SibSp": F.lit(0), "Parch": F.lit(0), "Pclass": F.lit(1)})
    )
    score = spark.createDataFrame([("MALE", None, None, 0, 0, 1)], "Sex string, Age double, Fare double, SibSp int, Parch int, Pclass int")
    row = prep.transform(score).first()
    assert row["SexIndex"] == 2.0 and row["Age"] == 1.0 and row["FamilySize"] == 1.0


def test_large_dictionary_uses_distributed_path(spark):
    df = spark.createDataFrame([(f"v{i % 7}",) for i in range(30)] + [("v0",)], "Sex string")
    small = fit_category_index(df, "Sex", "idx")
    large = fit_category_index(df, "Sex", "idx", max_literal=2)
    assert large.labels is None and large.table is not None
    a = {r["Sex"]: r["idx"] for r in small.apply(df).collect()}
    b = {r["Sex"]: r["idx"] for r in large.apply(df).collect()}
    assert a == b


def test_running_totals_and_positions(spark):
    df = spark.range(0, 5000).withColumn("v", (F.col("id") % 13).cast("long"))
    order = [F.col("v").desc(), F.col("id").asc()]
    expected, total = {}, 0
    for i in sorted(range(5000), key=lambda i: (-(i % 13), i)):
        total += i % 13
        expected[i] = total
    assert {r["id"]: r["run"] for r in cumulative_sum(df, order, F.col("v"), "run").collect()} == expected
    positions = {r["id"]: r["pos"] for r in ordinal_positions(df, order, "pos").collect()}
    assert sorted(positions, key=positions.get) == list(expected)


def test_exact_quantiles_are_data_values(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10]] + [(None,)], "Age double")
    got = {r["q"]: r["value"] for r in profile.exact_quantiles(df, "Age", [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.0, 0.5: 2.0, 0.75: 3.0}


def test_join_drops_unmatched_and_multiplies(spark):
    labels = spark.createDataFrame([(1, "1"), (2, "0"), (3, "1")], "PassengerId long, Survived string")
    preds = spark.createDataFrame([(2, "1.0"), (2, "0.0"), (4, "1.0")], "PassengerId long, Survived_Prediction string")
    rows = attach_labels(labels, preds, "PassengerId").collect()
    assert [r["PassengerId"] for r in rows] == [2, 2]


def test_pair_counts_equal_materialised_pairs(spark):
    labels = spark.createDataFrame([(1, "1"), (1, "1"), (2, "0"), (3, " 1"), (3, "x")], "PassengerId long, Survived string")
    preds = spark.createDataFrame(
        [(7, 1, "1.0"), (7, 1, "0"), (7, 2, "0.0"), (8, 3, "1"), (8, 3, None), (8, 9, "1")],
        "run_id long, PassengerId long, Survived_Prediction string",
    )
    counted = pair_counts(labels, preds, "PassengerId", "Survived", "Survived_Prediction", ["run_id"])
    brute = labels.join(preds, "PassengerId").groupBy("run_id", "Survived", "Survived_Prediction").count()
    a = sorted(((r[0], r[1], r[2], r[3]) for r in counted.collect()), key=str)
    b = sorted(((r[0], r[1], r[2], r[3]) for r in brute.collect()), key=str)
    assert a == b


def test_metrics_of_tiny_confusion(spark):
    pairs = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (0.0, 2.0), (1.0, 0.0)], "label double, prediction double")
    conf = pairs.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n_pairs"))
    row = classification_metrics(conf).first()
    for k in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1"):
        assert math.isclose(row[k], 0.5)


@pytest.mark.parametrize(
    "tn,fp,fn,tp,expected",
    [
        (252, 14, 12, 140, (0.937799043062201, 0.9380165289256198, 0.937799043062201, 0.9378849538671958)),
        (471, 78, 97, 245, (0.8035914702581369, 0.8020835948549287, 0.803591470258137, 0.8024560737183835)),
    ],
)
def test_weighted_metrics_of_two_confusion_matrices(spark, tn, fp, fn, tp, expected):
    conf = spark.createDataFrame(
        [(0.0, 0.0, tn), (0.0, 1.0, fp), (1.0, 0.0, fn), (1.0, 1.0, tp)], "label double, prediction double, n_pairs long"
    )
    row = classification_metrics(conf).first()
    got = (row["accuracy"], row["weighted_precision"], row["weighted_recall"], row["weighted_f1"])
    for a, b in zip(got, expected):
        assert math.isclose(a, b, rel_tol=1e-12)


def test_no_pairs_gives_null_metrics(spark):
    conf = spark.createDataFrame([], "label double, prediction double, n_pairs long")
    row = classification_metrics(conf).first()
    assert row["n_pairs"] == 0 and row["accuracy"] is None


def test_parse_decimal_texts(spark):
    texts = ["1", "1.0", " 1", "0 ", "N/A", "unknown", "?", None, "1e0", "NaN", "+.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [1.0, 1.0, 1.0, 0.0, None, None, None, None, 1.0, None, 0.5]


def test_csv_fields_match_python_csv(spark):
    import csv

    # Lines made up for the test: quotes, doubled quotes, empty fields, trailing comma.
    lines = [
        '1,"Ash, Miss. Ada",female,,PC 1',
        '7,"Gum ""G"", Master. Gus",male,10,',
        ',,',
        ',a',
        '"",x,"a,b"',
        'a b , c',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_csv_fields("line")).collect()]
    for line, fields in zip(lines, got):
        expected = next(csv.reader([line]))
        raw = line.split(",")
        # Python's reader gives '' for both an empty field and "", ours keeps null apart.
        assert [f if f is not None else "" for f in fields] == expected
        assert len(fields) == len(expected)
        assert all((f is None) == (r == "") for f, r in zip(fields, raw)) or '"' in line


def test_training_names_a_column_it_cannot_fill(spark):
    from tabular_insights.plans.modelling import fit_model
    from tabular_insights.plans.passengers import PASSENGER_SCHEMA

    rows = [(1, 1, 1, "A, Mr. B", "male", None, 0, 0, "1", 5.0, None, "S"),
            (2, 0, 3, "C, Mr. D", "female", None, 0, 0, "2", 7.0, None, "S")]
    with pytest.raises(ValueError, match="Age"):
        fit_model(spark.createDataFrame(rows, PASSENGER_SCHEMA))


def test_hot_id_pairs_are_counted_not_built(spark):
    # One id holds most rows on both sides: 3000 x 3000 pairs, counted from per-side counts.
    labels = spark.range(3100).select(
        F.when(F.col("id") < 3000, F.lit(7)).otherwise(F.col("id")).cast("long").alias("PassengerId"),
        F.lit("1").alias("Survived"),
    )
    preds = spark.range(3100).select(
        F.lit(1).cast("long").alias("run_id"),
        F.when(F.col("id") < 3000, F.lit(7)).otherwise(F.col("id")).cast("long").alias("PassengerId"),
        F.when(F.col("id") % 2 == 0, F.lit("1.0")).otherwise(F.lit("0")).alias("Survived_Prediction"),
    )
    counted = pair_counts(labels, preds, "PassengerId", "Survived", "Survived_Prediction", ["run_id"])
    total = counted.agg(F.sum("n_pairs")).first()[0]
    assert total == 3000 * 3000 + 100
    plan = counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].split("\n")
    counts = [i for i, line in enumerate(plan) if "partial_count" in line]
    assert len(counts) == 2
    for i in counts:  # between a count and the rows that it reads, nothing is shuffled
        below = list(takewhile(lambda line: line.index("+-") > plan[i].index("+-") if "+-" in line else True, plan[i + 1 :]))
        assert not any("Exchange" in line for line in below), plan


def test_integer_column_gets_the_unrounded_mean(spark):
    from tabular_insights.operators.features import fill_with_means, fit_means

    df = spark.createDataFrame([(1,), (2,), (None,)], "n int")
    filled = fill_with_means(df, fit_means(df, ["n"]))
    assert [r["n"] for r in filled.collect()] == [1.0, 2.0, 1.5]


@pytest.mark.parametrize("handle_invalid", ["keep", "error"])
def test_null_category_raises(spark, handle_invalid):
    df = spark.createDataFrame([("male",), (None,)], "Sex string")
    with pytest.raises(Exception, match="null"):
        fit_category_index(df, "Sex", "SexIndex", handle_invalid).apply(df).collect()
    left = {r["Sex"]: r["SexIndex"] for r in fit_category_index(df, "Sex", "SexIndex", "null").apply(df).collect()}
    assert left == {"male": 0.0, None: None}


def test_fifty_thousand_categories(spark):
    df = spark.range(50_000).select(F.format_string("v%05d", "id").alias("Sex"), F.col("id").cast("double").alias("expected"))
    indexed = fit_category_index(df, "Sex", "SexIndex").apply(df)
    assert indexed.filter("SexIndex = expected").count() == 50_000


@pytest.mark.parametrize("max_literal", [10_000, 1])
def test_preprocessing_saves_and_loads(spark, tmp_path, max_literal):
    from tabular_insights.operators.features import Preprocessing, fit_means

    df = spark.createDataFrame(
        [("male", 20.0, 7.0, 0, 0, 3), ("female", None, 9.0, 1, 0, 1), ("male", 30.0, None, 0, 2, 2)],
        "Sex string, Age double, Fare double, SibSp int, Parch int, Pclass int",
    )
    prep = Preprocessing(fit_means(df, ["Age", "Fare"]), fit_category_index(df, "Sex", "SexIndex", max_literal=max_literal))
    prep.save(spark, str(tmp_path / "prep"))
    loaded = Preprocessing.load(spark, str(tmp_path / "prep"))
    assert (loaded.category.labels is None) == (max_literal == 1)
    a = sorted(map(tuple, prep.transform(df).collect()), key=str)
    b = sorted(map(tuple, loaded.transform(df).collect()), key=str)
    assert a == b


@pytest.mark.parametrize("max_literal", [10_000, 2])
def test_one_scan_fit_equals_separate_fits(spark, max_literal):
    from tabular_insights.operators.features import fit_means, fit_preprocessing

    df = spark.createDataFrame(
        [("male", 20.0, 7.0), ("female", None, float("nan")), ("male", 30.0, None), (None, 50.0, 3.0), ("x", 1.0, 1.0)],
        "Sex string, Age double, Fare double",
    )
    prep = fit_preprocessing(df, max_literal=max_literal)
    assert prep.fill_values == fit_means(df, ["Age", "Fare"])
    separate = fit_category_index(df, "Sex", "SexIndex")
    known = df.filter("Sex IS NOT NULL")
    a = {r["Sex"]: r["SexIndex"] for r in prep.category.apply(known).collect()}
    b = {r["Sex"]: r["SexIndex"] for r in separate.apply(known).collect()}
    assert a == b and prep.category.size == 3


def test_fit_on_an_empty_table(spark):
    from tabular_insights.operators.features import fit_preprocessing

    df = spark.createDataFrame([], "Sex string, Age double, Fare double, SibSp int, Parch int, Pclass int")
    prep = fit_preprocessing(df)
    assert prep.fill_values == {"Age": None, "Fare": None} and prep.category.labels == []
    assert prep.transform(df).count() == 0
