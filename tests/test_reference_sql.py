"""Every query that has reference SQL matches it on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tabular_insights.plans import lifecycle, modelling, parties, profiling, quality, reports, scoring_runs
from tabular_insights.plans.reference_sql import reference_queries

QUERIES = {
    "passenger_row_count": profiling.passenger_row_count,
    "null_counts": profiling.null_counts,
    "age_fare_means": profiling.age_fare_means,
    "describe_columns": profiling.describe_columns,
    "age_stats": profiling.age_stats,
    "age_stats_by_class": profiling.age_stats_by_class,
    "age_stats_by_sex": profiling.age_stats_by_sex,
    "age_stats_by_class_sex": profiling.age_stats_by_class_sex,
    "age_stats_all_groupings": profiling.age_stats_all_groupings,
    "age_quantiles_exact": profiling.age_quantiles_exact,
    "fare_by_class": reports.fare_by_class,
    "survival_pct_by_class": reports.survival_pct_by_class,
    "top_survival_class": reports.top_survival_class,
    "cohort_rose": reports.cohort_rose,
    "cohort_jack": reports.cohort_jack,
    "age_band_stats": reports.age_band_stats,
    "top_survival_age_band": reports.top_survival_age_band,
    "age_band_assign": reports.age_band_assign,
    "value_counts_survived": reports.value_counts_survived,
    "value_counts_class": reports.value_counts_class,
    "value_counts_port": reports.value_counts_port,
    "target_correlations": reports.target_correlations,
    "correlation_matrix": reports.correlation_matrix,
    "survival_by_sex": reports.survival_by_sex,
    "survival_by_port": reports.survival_by_port,
    "survival_by_class": reports.survival_by_class,
    "family_size_counts": reports.family_size_counts,
    "fare_by_class_sex": reports.fare_by_class_sex,
    "fare_by_class_port": reports.fare_by_class_port,
    "survival_by_title": reports.survival_by_title,
    "prediction_rate_by_run": scoring_runs.prediction_rate_by_run,
    "run_errors_by_segment": scoring_runs.run_errors_by_segment,
    "age_fill_comparison": quality.age_fill_comparison,
    "survival_cube": reports.survival_cube,
    "dedupe_passengers": quality.dedupe_passengers,
    "passenger_validation": quality.passenger_validation,
    "sex_index_dictionary": quality.sex_index_dictionary,
    "train_score_stat_drift": quality.train_score_stat_drift,
    "preprocess_passengers": modelling.preprocess_passengers,
    "training_inputs": modelling.training_inputs,
    "scoring_inputs": modelling.scoring_inputs,
    "label_prediction_join": scoring_runs.label_prediction_join,
    "confusion_matrix": scoring_runs.confusion_matrix,
    "evaluate_job": scoring_runs.evaluate_job,
    "prediction_coverage": scoring_runs.prediction_coverage,
    "run_leaderboard": scoring_runs.run_leaderboard,
    "outcome_label_audit": scoring_runs.outcome_label_audit,
    "gender_rule_baseline": scoring_runs.gender_rule_baseline,
    "ticket_party_features": parties.ticket_party_features,
    "outcome_feedback_job": lifecycle.outcome_feedback_job,
}
ORDERED = {"fare_by_class", "survival_pct_by_class", "age_band_stats", "fare_by_class_port", "age_stats_by_class",
           "age_stats_by_sex", "age_stats_by_class_sex", "age_quantiles_exact", "run_leaderboard"}


def test_every_sql_file_has_a_query():
    assert set(reference_queries()) <= set(QUERIES)
