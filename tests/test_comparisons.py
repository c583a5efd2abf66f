"""Run comparison, unusual segments, similar names, drift and calibrated scores against pandas and numpy."""

import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabular_insights.functions.bands import ten_year_band
from tabular_insights.operators.bootstrap import compare_f1
from tabular_insights.plans import calibrated_scores, reports, scoring_runs, unusual
from tabular_insights.plans.passengers import FEATURES

from test_model import newton_logistic, preprocess_pandas
from test_model_checks import with_training_statistics


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def f1(label, prediction):
    total = 0.0
    for c in set(label):
        n, p, both = (label == c).sum(), (prediction == c).sum(), ((label == c) & (prediction == c)).sum()
        total += n / len(label) * 2 * both / (n + p)
    return total


def test_run_comparison(spark, folder):
    number = lambda text: pd.to_numeric(text.str.strip(), errors="coerce")
    read = lambda name: pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    labels = read("outcomes").assign(label=lambda d: number(d.Survived)).dropna(subset="label").drop_duplicates("PassengerId")
    runs = read("submissions").assign(p=lambda d: number(d.Survived_Prediction)).dropna(subset="p").drop_duplicates(["run_id", "PassengerId"])
    pairs = runs[runs.run_id != 1].merge(runs[runs.run_id == 1][["PassengerId", "p"]], on="PassengerId", suffixes=("", "_base")).merge(labels[["PassengerId", "label"]])
    got = {r.run_id: r for r in scoring_runs.run_comparison(spark, folder).collect()}
    assert set(got) == set(pairs.run_id)
    draw = np.random.default_rng(5)
    for run, rows in pairs.groupby("run_id"):
        label, p, base = (rows[c].to_numpy() for c in ("label", "p", "p_base"))
        assert got[run].n_passengers == len(rows) and got[run].f1 == pytest.approx(f1(label, p)) and got[run].baseline_f1 == pytest.approx(f1(label, base))
        apart = [f1(label[i], p[i]) - f1(label[i], base[i]) for i in (draw.integers(0, len(rows), len(rows)) for _ in range(1500))]
        low, high = np.quantile(apart, [0.025, 0.975])
        assert abs(got[run].low - low) < 0.15 * (high - low) + 1 / len(rows) and abs(got[run].high - high) < 0.15 * (high - low) + 1 / len(rows)


def test_equal_predictions_don_t_differ(spark):
    counts = spark.createDataFrame([(7, 1.0, 1.0, 1.0, 5), (7, 0.0, 1.0, 1.0, 9), (-8, 1.0, 0.0, 0.0, 1)], "run_id long, label double, prediction double, baseline double, n long")
    assert {(r.run_id, r.low, r.high) for r in compare_f1(counts, "run_id").collect()} == {(7, 0, 0), (-8, 0, 0)}


@pytest.mark.parametrize("times", [1, 2])
def test_unusual_segments(spark, folder, times):
    df = spark.read.parquet(os.path.join(folder, "passengers.parquet"))
    family = (F.col("SibSp") + F.col("Parch") + 1).alias("FamilySize")
    df = df.select("Survived", "Pclass", "Sex", "Embarked", ten_year_band("Age").alias(reports.AGE_GROUP), family, reports.title("Name").alias("Title"))
    rows = df.toPandas()
    shares, expected = {(): rows.Survived.mean()}, {}
    for size in range(1, 7):
        for names in itertools.combinations(unusual.ATTRIBUTES, size):
            for values, part in rows.groupby(list(names))["Survived"]:
                key = tuple(zip(names, values))
                shares[key] = part.mean()
                if len(part) >= 0.01 * len(rows) and all(abs(shares[key] - shares[key[:i] + key[i + 1 :]]) >= 0.1 for i in range(size)):
                    expected[key] = (times * len(part), pytest.approx(shares[key]))
    found = unusual.standing_out(df if times == 1 else df.unionByName(df), unusual.ATTRIBUTES, "Survived").collect()
    assert expected and {tuple((a, r[a]) for a in unusual.ATTRIBUTES if r[a] is not None): (r.n_rows, r.survival) for r in found} == expected


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_calibrated_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known, waiting = (pd.read_parquet(os.path.join(folder, f"{name}.parquet")) for name in ("passengers", "unlabelled_passengers"))
    train, rest = known[known.PassengerId % 3 != 0], known[known.PassengerId % 3 == 0]
    prepared = preprocess_pandas(train)
    beta = newton_logistic(prepared[FEATURES].to_numpy(float), prepared["Survived"].to_numpy(float))
    margin = lambda df: beta[0] + with_training_statistics(train, df)[FEATURES].to_numpy(float) @ beta[1:]
    points = pd.DataFrame({"m": np.round(margin(rest), 9), "y": rest.Survived.to_numpy()}).groupby("m")["y"].agg(["mean", "count"])
    pools = []  # neighbours are pooled until none falls below the one before it
    for m, mean, count in points.itertuples():
        pools.append([mean, count, m, m])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, n, low, _), (b, k, _, high) = pools[-2:]
            pools[-2:] = [[(a * n + b * k) / (n + k), n + k, low, high]]
    wanted = np.interp(margin(waiting), [x for p in pools for x in p[2:]], [p[0] for p in pools for _ in "ab"])
    got = calibrated_scores.calibrated_score_job(spark, folder).toPandas()
    assert len(got) == len(waiting)
    both = got.drop_duplicates("PassengerId").merge(waiting.assign(wanted=wanted, raw=1 / (1 + np.exp(-margin(waiting)))).drop_duplicates("PassengerId"), on="PassengerId")
    assert np.isclose(both.raw_probability, both.raw, rtol=1e-3).all()
    assert np.isclose(both.probability, both.wanted, rtol=1e-2, atol=1e-9).mean() > 0.98
    assert (got.sort_values("raw_probability").probability.diff().dropna() >= -1e-12).all()


def test_scores_are_replaced_by_a_model_that_is_never_refitted(spark, data_root, tmp_path):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "passengers.parquet"))
    calibrated_scores.CalibratedModel.fit(df).save(spark, str(tmp_path / "model"))
    first = calibrated_scores.score_calibrated(spark, str(tmp_path / "model"), df, str(tmp_path / "scores"))
    second = calibrated_scores.score_calibrated(spark, str(tmp_path / "model"), df.where("Pclass = 3").drop("Survived"), str(tmp_path / "scores"))
    assert second.count() == df.where("Pclass = 3").count() and second.exceptAll(first).count() == 0
