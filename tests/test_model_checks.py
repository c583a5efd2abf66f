"""Calibration and feature ablation against numpy fits; the jobs that keep manifests current."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabular_insights.plans import lifecycle, manifests, model_checks, modelling
from tabular_insights.plans.passengers import FEATURES

from test_model import newton_logistic, preprocess_pandas


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def passengers(folder):
    return pd.read_parquet(os.path.join(folder, "passengers.parquet"))


def with_training_statistics(train, test):
    """``test`` filled and indexed by what ``train`` says."""
    out = test.copy()
    for c in ("Age", "Fare"):
        out[c] = out[c].fillna(train[c].mean())
    counts = train["Sex"].value_counts()
    order = sorted(counts.index, key=lambda s: (-counts[s], s))
    out["SexIndex"] = out["Sex"].map({s: float(i) for i, s in enumerate(order)}).fillna(float(len(order)))
    out["FamilySize"] = out["SibSp"] + out["Parch"] + 1.0
    return out


def probabilities(beta, rows, features):
    return 1 / (1 + np.exp(-(beta[0] + rows[features].to_numpy(float) @ beta[1:])))


def test_holdout_calibration(spark, folder, passengers):
    held_out = passengers["PassengerId"] % 3 == 0
    train, test = preprocess_pandas(passengers[~held_out]), preprocess_pandas(passengers[held_out])
    beta = newton_logistic(train[FEATURES].to_numpy(float), train["Survived"].to_numpy(float))
    test["p"] = probabilities(beta, test, FEATURES)
    ordered = test.sort_values(["p", "PassengerId"])
    groups = [ordered.iloc[part] for part in np.array_split(np.arange(len(ordered)), 10)]
    got = model_checks.holdout_calibration(spark, folder).orderBy("decile").collect()
    assert [(r["decile"], r["n_rows"]) for r in got] == [(i + 1, len(g)) for i, g in enumerate(groups)]
    for row, group in zip(got, groups):
        assert row["mean_probability"] == pytest.approx(group["p"].mean(), rel=1e-3)
        assert row["observed_survival"] == pytest.approx(group["Survived"].mean(), rel=1e-2)


def metrics(label, prediction):
    """Accuracy and support-weighted precision, recall and F1 of equally long arrays."""
    found = np.zeros(4)
    for c in np.unique(label):
        n, p, both = (label == c).sum(), (prediction == c).sum(), ((label == c) & (prediction == c)).sum()
        found += np.array([both, n * both / max(p, 1), both, n * 2 * both / (n + p)]) / len(label)
    return found


def numpy_scores(train, rows):
    """Ids and predictions of prepared ``rows`` by a model fitted on ``train``."""
    prepared = preprocess_pandas(train)
    beta = newton_logistic(prepared[FEATURES].to_numpy(float), prepared["Survived"].to_numpy(float))
    return pd.DataFrame({"PassengerId": rows["PassengerId"], "prediction": (probabilities(beta, rows, FEATURES) > 0.5).astype(float)})


def test_holdout_evaluation(spark, folder, passengers):
    held_out = passengers["PassengerId"] % 3 == 0
    guess = numpy_scores(passengers[~held_out], preprocess_pandas(passengers[held_out]))["prediction"]
    label = passengers[held_out]["Survived"]
    got = modelling.holdout_evaluation(spark, folder).first()
    for name, (actual, predicted) in {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}.items():
        assert abs(got[name] - ((label == actual) & (guess == predicted)).sum()) <= 2, name
    assert got["accuracy"] == pytest.approx((label == guess).mean(), abs=1e-3)


@pytest.mark.parametrize("query", [modelling.train_fit_metrics, modelling.score_and_evaluate])
def test_metrics_of_a_fitted_model(spark, folder, passengers, query):
    if query is modelling.train_fit_metrics:
        rows, labels = passengers, passengers[["PassengerId", "Survived"]]
    else:
        rows, labels = (pd.read_parquet(os.path.join(folder, f"{name}.parquet")) for name in ("unlabelled_passengers", "outcomes"))
    pairs = numpy_scores(passengers, preprocess_pandas(rows)).merge(labels.assign(label=pd.to_numeric(labels["Survived"], errors="coerce")), on="PassengerId").dropna(subset="label")
    got = query(spark, folder).first()
    assert got["n_pairs"] == len(pairs)
    wanted = metrics(pairs["label"].to_numpy(float), pairs["prediction"].to_numpy())
    assert [got[c] for c in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")] == pytest.approx(wanted, abs=1e-3)


def test_scores_with_training_statistics(spark, folder, passengers):
    waiting = pd.read_parquet(os.path.join(folder, "unlabelled_passengers.parquet"))
    wanted = numpy_scores(passengers, with_training_statistics(passengers, waiting)).drop_duplicates("PassengerId")
    got = modelling.score_with_training_stats(spark, folder).toPandas()
    assert len(got) == len(waiting)
    both = got.drop_duplicates("PassengerId").merge(wanted, on="PassengerId")
    assert len(both) == len(wanted) and (both["Survived_Prediction"] == both["prediction"]).mean() > 0.999


@pytest.mark.parametrize("n_rows", [3, 10, 27])
def test_groups_differ_by_at_most_one(spark, n_rows):
    got = spark.range(n_rows).select(model_checks.equal_groups(F.col("id"), n_rows, 10).alias("g")).toPandas()["g"]
    assert got.tolist() == [i + 1 for i, part in enumerate(np.array_split(np.arange(n_rows), 10)) for _ in part]


def test_feature_ablation(spark, folder, passengers):
    got = {r["left_out"]: r for r in model_checks.feature_ablation_job(spark, folder).collect()}
    assert set(got) == {"none", *FEATURES}
    for name in ("none", "SexIndex"):
        features = [f for f in FEATURES if f != name]
        right, loss = [], []
        for fold in range(5):
            held_out = passengers["PassengerId"] % 5 == fold
            train = preprocess_pandas(passengers[~held_out])
            test = with_training_statistics(passengers[~held_out], passengers[held_out])
            beta = newton_logistic(train[features].to_numpy(float), train["Survived"].to_numpy(float))
            p, y = probabilities(beta, test, features), test["Survived"].to_numpy()
            right.append((p > 0.5) == (y == 1))
            loss.append(-np.log(np.where(y == 1, p, 1 - p)))
        assert got[name]["accuracy"] == pytest.approx(np.concatenate(right).mean(), rel=1e-3)
        assert got[name]["log_loss"] == pytest.approx(np.concatenate(loss).mean(), rel=1e-3)


def test_refresh_scores_open_cases_and_repeats(spark, folder, tmp_path):
    known = manifests.seed_snapshot(spark, os.path.join(folder, "passengers.parquet"), "known")
    unknown = manifests.seed_snapshot(spark, os.path.join(folder, "unlabelled_passengers.parquet"), "unknown")
    paths = [os.path.join(folder, "manifest_lines.parquet"), known, unknown, *[str(tmp_path / n) for n in ("bad", "model", "scores")]]
    first = {r[0]: r[1] for r in lifecycle.refresh(spark, *paths).collect()}
    second = {r[0]: r[1] for r in lifecycle.refresh(spark, *paths).collect()}
    assert first == second

    train = preprocess_pandas(manifests.manifest_ingest(spark, folder).toPandas())
    waiting = manifests.manifest_ingest_unlabelled(spark, folder).toPandas()
    rows = preprocess_pandas(waiting[~waiting["PassengerId"].isin(train["PassengerId"])])
    p = probabilities(newton_logistic(train[FEATURES].to_numpy(float), train["Survived"].to_numpy(float)), rows, FEATURES)
    assert set(first) == set(rows["PassengerId"])
    clear = np.abs(p - 0.5) > 1e-4
    assert all(first[i] == float(q > 0.5) for i, q in zip(rows["PassengerId"][clear], p[clear]))
