"""Plan shapes, invariants of the reports, and a property test of CSV field splitting."""

import csv
import io
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabular_insights.functions.csvtext import split_csv_fields
from tabular_insights.plans import modelling, profiling, reports, scoring_runs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_data_path(spark, sf001):
    for query in (reports.fare_by_class, reports.survival_cube, reports.correlation_matrix,
                  scoring_runs.evaluate_job, modelling.scoring_inputs, profiling.age_stats_all_groupings):
        plan = physical(query(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), query.__name__


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical(reports.fare_by_class(spark, sf001))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "Pclass" in scan and "Fare" in scan and "Name" not in scan and "Ticket" not in scan


def test_top_one_is_a_single_take_ordered(spark, sf001):
    plan = physical(reports.top_survival_class(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "limit=1" in plan


def test_cube_groupings_each_cover_every_row(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "passengers.parquet")).count()
    sums = reports.survival_cube(spark, sf001).groupBy("grouping").agg(F.sum("TotalPassengers").alias("n")).collect()
    assert len(sums) == 8 and all(r["n"] == rows for r in sums)


def test_filling_keeps_the_mean(spark, sf001):
    means = profiling.age_fare_means(spark, sf001).first()
    filled = modelling.preprocess_passengers(spark, sf001).agg(F.avg("Age"), F.avg("Fare")).first()
    assert abs(filled[0] - means["age_mean"]) < 1e-9 and abs(filled[1] - means["fare_mean"]) < 1e-9


def test_weighted_recall_is_accuracy_and_pairs_add_up(spark, sf001):
    metrics = {r["run_id"]: r for r in scoring_runs.evaluate_job(spark, sf001).collect()}
    confusion = scoring_runs.confusion_matrix(spark, sf001).groupBy("run_id").agg(F.sum("n_pairs").alias("n")).collect()
    for r in confusion:
        assert metrics[r["run_id"]]["n_pairs"] == r["n"]
    for m in metrics.values():
        assert abs(m["weighted_recall"] - m["accuracy"]) < 1e-12


def test_class_counts_sum_to_rows(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "passengers.parquet")).count()
    assert sum(r["count"] for r in reports.value_counts_class(spark, sf001).collect()) == rows
    assert sum(r["TotalPassengers"] for r in reports.age_band_stats(spark, sf001).collect()) == rows


_field = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(_field, min_size=1, max_size=6), min_size=1, max_size=8))
def test_split_matches_a_csv_writer(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_csv_fields("line").alias("f")).collect()}
    for i, fields in enumerate(rows):
        # The writer leaves an empty field unquoted, which reads back as null.
        expected = [f if f != "" else None for f in fields]
        if fields == [""]:
            # A single empty field is written as '""', an empty string.
            expected = [""]
        assert got[i] == expected, (lines[i], got[i], expected)
