"""The classifier against a Newton-method fit in numpy, and its scoring modes."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabular_insights.operators.model import SurvivalModel
from tabular_insights.plans import modelling
from tabular_insights.plans.passengers import FEATURES

TERMS = ["intercept", *FEATURES]


def preprocess_pandas(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in ("Age", "Fare"):
        out[c] = out[c].fillna(out[c].mean())
    counts = out["Sex"].value_counts()
    order = sorted(counts.index, key=lambda s: (-counts[s], s))
    out["SexIndex"] = out["Sex"].map({s: float(i) for i, s in enumerate(order)})
    out["FamilySize"] = out["SibSp"] + out["Parch"] + 1.0
    out["Pclass"] = out["Pclass"].astype(float)
    return out


def newton_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    x1 = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x1.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-x1 @ beta))
        grad = x1.T @ (y - p)
        hess = (x1 * (p * (1 - p))[:, None]).T @ x1
        beta = beta + np.linalg.solve(hess, grad)
    return beta


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def expected_beta(folder):
    df = preprocess_pandas(pd.read_parquet(os.path.join(folder, "passengers.parquet")))
    return newton_logistic(df[FEATURES].to_numpy(float), df["Survived"].to_numpy(float))


def test_coefficients_are_the_likelihood_maximum(spark, folder, expected_beta):
    got = {r["term"]: r["coefficient"] for r in modelling.train_job(spark, folder).collect()}
    for term, b in zip(TERMS, expected_beta):
        assert abs(got[term] - b) <= max(1e-5, 1e-3 * abs(b)), (term, got[term], b)


def test_batch_scoring_uses_the_batch_statistics(spark, folder, expected_beta):
    scores = modelling.score_job(spark, folder).toPandas()
    raw = pd.read_parquet(os.path.join(folder, "unlabelled_passengers.parquet"))
    df = preprocess_pandas(raw)
    margin = expected_beta[0] + df[FEATURES].to_numpy(float) @ expected_beta[1:]
    expected = pd.DataFrame({"PassengerId": raw["PassengerId"], "m": margin})
    assert len(scores) == len(raw)
    clear = expected[np.abs(expected["m"]) > 1e-3]
    want = sorted(zip(clear["PassengerId"], (clear["m"] > 0).astype(float)))
    have = dict(zip(scores["PassengerId"], scores["Survived_Prediction"]))
    assert all(have[pid] == p for pid, p in want)


def test_probabilities(spark, folder, expected_beta):
    probs = modelling.score_probabilities(spark, folder).toPandas()
    df = preprocess_pandas(pd.read_parquet(os.path.join(folder, "unlabelled_passengers.parquet")))
    margin = expected_beta[0] + df[FEATURES].to_numpy(float) @ expected_beta[1:]
    expected = 1.0 / (1.0 + np.exp(-margin))
    assert np.allclose(np.sort(probs["probability"].to_numpy()), np.sort(expected), rtol=1e-4)


def test_training_statistics_make_scores_batch_independent(spark, folder, tmp_path):
    model_path = str(tmp_path / "model")
    modelling.train_model(spark, model_path, os.path.join(folder, "passengers.parquet"))
    model = SurvivalModel.load(spark, model_path)
    df = spark.read.parquet(os.path.join(folder, "unlabelled_passengers.parquet"))
    whole = {r[0]: r[1] for r in modelling.score_frame(model, df, "train").collect()}
    # A batch of women only would flip the batch ranking of Sex; training statistics must not.
    women = df.filter(F.col("Sex") == "female")
    part = {r[0]: r[1] for r in modelling.score_frame(model, women, "train").collect()}
    assert part and all(whole[k] == v for k, v in part.items())


def test_holdout_counts_add_up(spark, folder):
    row = modelling.holdout_evaluation(spark, folder).first()
    test_rows = pd.read_parquet(os.path.join(folder, "passengers.parquet")).query("PassengerId % 3 == 0")
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == len(test_rows)
    assert row["fn"] + row["tp"] == int(test_rows["Survived"].sum())
    assert abs(row["accuracy"] - (row["tn"] + row["tp"]) / len(test_rows)) < 1e-12


def test_train_fit_metrics_pair_repeats(spark, folder):
    row = modelling.train_fit_metrics(spark, folder).first()
    ids = pd.read_parquet(os.path.join(folder, "passengers.parquet"))["PassengerId"].value_counts()
    assert row["n_pairs"] == int((ids**2).sum())
    assert abs(row["weighted_recall"] - row["accuracy"]) < 1e-12


def test_command_line_train_score_evaluate(spark, folder, tmp_path):
    from tabular_insights.__main__ import main

    model, out = str(tmp_path / "model"), str(tmp_path / "scores")
    assert main(["train", os.path.join(folder, "passengers.parquet"), model]) == 0
    assert main(["score", model, os.path.join(folder, "unlabelled_passengers.parquet"), out, "--stats", "train"]) == 0
    scores = spark.read.option("header", True).csv(out)
    assert scores.count() == spark.read.parquet(os.path.join(folder, "unlabelled_passengers.parquet")).count()
    from tabular_insights.plans.scoring_runs import evaluate_prediction_folder

    row = evaluate_prediction_folder(spark, os.path.join(folder, "outcomes.parquet"), out).first()
    assert row["n_pairs"] > 0 and 0.5 < row["accuracy"] <= 1.0


def test_command_line_on_csv_files(spark, folder, tmp_path):
    from tabular_insights.__main__ import main
    from tabular_insights.operators.model import coefficient_table
    from tabular_insights.sources.csv import write_csv

    csv = {}
    for name in ("passengers", "unlabelled_passengers", "outcomes"):
        csv[name] = str(tmp_path / f"{name}.csv")
        write_csv(spark.read.parquet(os.path.join(folder, f"{name}.parquet")), csv[name], single_file=True)
    model_csv, model_pq = str(tmp_path / "model_csv"), str(tmp_path / "model_pq")
    assert main(["train", csv["passengers"], model_csv]) == 0
    modelling.train_model(spark, model_pq, os.path.join(folder, "passengers.parquet"))
    a = {r[0]: r[1] for r in coefficient_table(spark, SurvivalModel.load_classifier(model_csv)).collect()}
    b = {r[0]: r[1] for r in coefficient_table(spark, SurvivalModel.load_classifier(model_pq)).collect()}
    assert all(abs(a[k] - b[k]) <= 1e-6 * max(1.0, abs(b[k])) for k in b)
    out = str(tmp_path / "scores")
    assert main(["score", model_csv, csv["unlabelled_passengers"], out, "--stats", "batch"]) == 0
    assert main(["evaluate", csv["outcomes"], out]) == 0
    from tabular_insights.plans.scoring_runs import evaluate_prediction_folder

    via_csv = evaluate_prediction_folder(spark, csv["outcomes"], out).first()
    via_parquet = evaluate_prediction_folder(spark, os.path.join(folder, "outcomes.parquet"), out).first()
    assert via_csv == via_parquet
