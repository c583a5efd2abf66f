"""CSV round trip, approximate deciles and the exploration job."""

import math
import os

import pyarrow.parquet as pq
import pytest

from tabular_insights.plans import explore, profiling, reports
from tabular_insights.plans.exchange import passengers_csv_round_trip, write_and_read_back
from tabular_insights.plans.passengers import PASSENGER_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_round_trip_loses_nothing(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    back = passengers_csv_round_trip(spark, folder)
    original = spark.read.parquet(os.path.join(folder, "passengers.parquet"))
    assert back.schema == original.schema
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_round_trip_of_awkward_text(spark, tmp_path):
    # Names made up for the test: edge spaces, quotes, commas, a line break, empty and null text.
    names = ["  Ash, Miss. Ada ", 'Gum ""G"", Master', 'say "hi", then', "two\nlines", "", None, "Ærø, Mr. Åke"]
    rows = [(i, 1, 1, n, "female", None, 0, 0, "", float(i), None, "S") for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, PASSENGER_SCHEMA)
    back = write_and_read_back(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_deciles_are_within_the_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ages = {}
    for row in pq.read_table(os.path.join(folder, "passengers.parquet"), columns=["Pclass", "Age"]).to_pylist():
        if row["Age"] is not None and not math.isnan(row["Age"]):
            ages.setdefault(row["Pclass"], []).append(row["Age"])
    got = profiling.age_deciles_approx(spark, folder).collect()
    assert len(got) == 9 * len(ages)
    for r in got:
        values = sorted(ages[r["Pclass"]])
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= n / 1000 + 1e-9


def test_explore_job_matches_the_single_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    stacked = explore.explore_job(spark, folder)
    rows = stacked.filter("report = '1_fare_by_class'").collect()
    fares = {r["segment"]: r["value"] for r in rows}
    for r in reports.fare_by_class(spark, folder).collect():
        assert fares[f"Pclass={r['Pclass']}"] == r["AverageFare"]
    names = {r["report"] for r in stacked.select("report").distinct().collect()}
    assert {"row_count", "describe", "null_counts", "age_stats", "7_target_correlations", "13_fare_by_class_port"} <= names


@pytest.mark.parametrize(
    "report,query,keys",
    [
        ("2_survival_pct_by_class", reports.survival_pct_by_class, ["Pclass"]),
        ("5_age_band_stats", reports.age_band_stats, ["AgeGroup"]),
        ("6_value_counts_port", reports.value_counts_port, ["Embarked"]),
        ("9_survival_by_port", reports.survival_by_port, ["Embarked"]),
        ("12_fare_by_class_sex", reports.fare_by_class_sex, ["Pclass", "Sex"]),
        ("13_fare_by_class_port", reports.fare_by_class_port, ["Pclass", "Embarked"]),
    ],
)
def test_one_pass_segments_equal_the_single_reports(spark, data_root, report, query, keys):
    folder = os.path.join(data_root, "odd")
    one_pass = explore.explore(spark.read.parquet(os.path.join(folder, "passengers.parquet")))[report]
    single = query(spark, folder)
    assert one_pass.columns == single.columns
    assert sorted(map(tuple, one_pass.collect()), key=str) == sorted(map(tuple, single.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_correlations_and_cohorts_equal_the_single_reports(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = explore.explore(spark.read.parquet(os.path.join(folder, "passengers.parquet")))
    for name, query in {
        "row_count": profiling.passenger_row_count, "null_counts": profiling.null_counts, "describe": profiling.describe_columns,
        "3_cohort_rose": reports.cohort_rose, "4_cohort_jack": reports.cohort_jack, "7_target_correlations": reports.target_correlations,
    }.items():
        got, single = found[name], query(spark, folder)
        assert got.columns == single.columns
        for a, b in zip(sorted(map(tuple, got.collect()), key=str), sorted(map(tuple, single.collect()), key=str), strict=True):
            assert all(x == y or math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b)), name


def test_explore_reads_the_manifest_three_times(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "passengers.parquet"))
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        reads.add(1)
        yield from batches

    explored = explore.explore(raw.coalesce(1).mapInArrow(counted, raw.schema))
    for report in explored.values():
        report.collect()
    assert reads.value == 3


def test_csv_scans(spark, data_root):
    from tabular_insights.plans import exchange

    folder = os.path.join(data_root, "sf0.001")
    inferred = exchange.csv_scan_inferred(spark, folder)
    types = dict(inferred.dtypes)
    assert types["PassengerId"] == "int" and types["Age"] == "double" and types["Name"] == "string"
    text = exchange.csv_scan_strings(spark, folder)
    assert all(t == "string" for _, t in text.dtypes)
    original = spark.read.parquet(os.path.join(folder, "passengers.parquet"))
    assert text.count() == original.count() == inferred.count()
    as_text = original.select([original[c].cast("string").alias(c) for c in original.columns])
    # Text columns come back exactly as stored.
    assert text.select("Name", "Sex", "Ticket").exceptAll(as_text.select("Name", "Sex", "Ticket")).count() == 0


def test_assembled_features_follow_the_feature_order(spark, data_root):
    from tabular_insights.plans import modelling

    folder = os.path.join(data_root, "sf0.001")
    vectors = modelling.assemble_features(spark, folder).collect()
    inputs = modelling.training_inputs(spark, folder).collect()
    assert sorted(tuple(r["features"]) for r in vectors) == sorted(tuple(r)[1:] for r in inputs)


def test_command_line_explore_and_ingest(spark, data_root, tmp_path):
    from tabular_insights.__main__ import main
    from tabular_insights.plans import manifests

    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "exploration")
    assert main(["explore", os.path.join(folder, "passengers.parquet"), out]) == 0
    assert spark.read.parquet(out).filter("report = '1_fare_by_class'").count() >= 1
    lab = manifests.seed_snapshot(spark, os.path.join(folder, "passengers.parquet"), "passengers")
    unl = manifests.seed_snapshot(spark, os.path.join(folder, "unlabelled_passengers.parquet"), "unlabelled")
    quarantine = str(tmp_path / "quarantine")
    assert main(["ingest", os.path.join(folder, "manifest_lines.parquet"), lab, unl, quarantine]) == 0
    loaded = manifests.published(
        manifests.SnapshotTable(spark, lab).read(), True
    )
    assert loaded.count() == manifests.manifest_ingest(spark, folder).count()
