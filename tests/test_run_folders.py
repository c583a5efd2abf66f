"""A CSV folder that holds several scoring runs evaluates like the table it was written from."""

import os

from tabular_insights.plans import scoring_runs
from tabular_insights.plans.passengers import submissions
from tabular_insights.sources.csv import write_csv


def test_runs_in_a_csv_folder_stay_apart(spark, sf0001, tmp_path):
    write_csv(submissions(spark, sf0001), str(tmp_path / "runs"))
    got = scoring_runs.evaluate_prediction_folder(spark, os.path.join(sf0001, "outcomes.parquet"), str(tmp_path / "runs"))
    assert sorted(got.collect()) == sorted(scoring_runs.evaluate_job(spark, sf0001).collect())
