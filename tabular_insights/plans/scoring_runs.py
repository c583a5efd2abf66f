"""Checking scoring runs against delivered outcome labels.

Labels and predictions arrive as text (``0``, ``1.0``, `` 1``, junk). A text
counts as a number after trimming white space when it is a decimal number;
anything else is left out of the metrics and counted. Every function takes a
Spark session and the folder holding the tables, or DataFrames directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.functions.numeric import parse_decimal
from tabular_insights.operators.bootstrap import compare_f1
from tabular_insights.operators.evaluation import (
    attach_labels,
    classification_metrics,
    confusion_from_columns,
    pair_counts,
    parsed_confusion,
    unparsed_pairs,
)
from tabular_insights.plans.passengers import ID, LABEL, PREDICTION, labelled, outcomes, submissions, unlabelled
from tabular_insights.plans.exchange import read_text_table
from tabular_insights.sources.csv import read_csv_parts
from tabular_insights.sources.scratch import reliable_checkpoint

RUN = "run_id"
LEADERBOARD_SIZE = 5


def label_prediction_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every matching (outcome row, prediction row) pair by passenger id, texts as stored."""
    joined = attach_labels(outcomes(spark, folder), submissions(spark, folder), ID)
    return joined.select(ID, RUN, LABEL, PREDICTION)


def run_pair_counts(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Counts of (label text, prediction text) pairs per run, from per-id counts on each side."""
    return pair_counts(labels, predictions, ID, LABEL, PREDICTION, [RUN])


def confusion_by_run(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Parsed confusion counts per run."""
    return parsed_confusion(run_pair_counts(labels, predictions), LABEL, PREDICTION, [RUN])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs per run, parsed label and parsed prediction."""
    return confusion_by_run(outcomes(spark, folder), submissions(spark, folder)).select(
        RUN, "label", "prediction", "n_pairs"
    )


def evaluate_runs(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per run with at least one matching pair: unparsable pairs and the four
    weighted metrics over the pairs that parse."""
    # A few rows per run, stored so that both tables are read once for all metrics.
    pairs = reliable_checkpoint(run_pair_counts(labels, predictions))
    unparsed = unparsed_pairs(pairs, LABEL, PREDICTION, [RUN])
    metrics = classification_metrics(parsed_confusion(pairs, LABEL, PREDICTION, [RUN]), [RUN])
    out = unparsed.join(metrics, RUN, "left")
    return out.select(
        RUN,
        F.col("n_unparsed").cast("long").alias("n_unparsed"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )


def evaluate_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four weighted metrics of every scoring run against the delivered outcomes."""
    return evaluate_runs(outcomes(spark, folder), submissions(spark, folder))


def evaluate_prediction_folder(
    spark: SparkSession, labels_path: str, predictions: str, run_id: int = 1, fmt: str = "csv"
) -> DataFrame:
    """Evaluate predictions (``PassengerId``, ``Survived_Prediction``) against a
    label table (Parquet, or a headed CSV file read as text). ``predictions``
    is a folder of headed CSV parts (``fmt="csv"``, all parts read as one
    table) or a Parquet table; a ``run_id`` column, when present, keeps runs apart."""
    labels = read_text_table(spark, labels_path).select(F.col(ID).cast("long").alias(ID), F.col(LABEL))
    if fmt == "csv":
        preds = read_csv_parts(spark, predictions)
        preds = preds.withColumns({c: F.col(c).cast("long") for c in (ID, RUN) if c in preds.columns})
    else:
        preds = spark.read.parquet(predictions)
    preds = preds.withColumn(PREDICTION, F.col(PREDICTION).cast("string"))
    if RUN not in preds.columns:
        preds = preds.withColumn(RUN, F.lit(run_id).cast("long"))
    return evaluate_runs(labels, preds)


def prediction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows, distinct ids, repeats, null predictions, predicted ids
    without a label and labelled ids the run did not predict."""
    subs = submissions(spark, folder)
    labelled_ids = outcomes(spark, folder).select(ID).distinct()
    n_labelled = labelled_ids.count()
    # Two plain aggregations (per run and id, then per run) give the distinct
    # ids without a distinct aggregate expanding every row.
    per_id = subs.groupBy(RUN, ID).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(PREDICTION).isNull()).alias("_nulls")
    )
    per_run = per_id.groupBy(RUN).agg(
        F.sum("_rows").alias("rows"),
        F.count(ID).alias("distinct_ids"),
        F.sum("_nulls").alias("null_predictions"),
    )
    matched = (
        per_id.select(RUN, ID).join(labelled_ids, ID, "left_semi").groupBy(RUN).agg(F.count(F.lit(1)).alias("matched"))
    )
    out = per_run.join(matched, RUN, "left").fillna(0, subset=["matched"])
    return out.select(
        RUN,
        "rows",
        "distinct_ids",
        (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"),
        "null_predictions",
        (F.col("distinct_ids") - F.col("matched")).alias("ids_without_label"),
        (F.lit(n_labelled) - F.col("matched")).cast("long").alias("labels_without_prediction"),
    )


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The five runs with the best accuracy (ties: smaller run id), ranked 1 to 5."""
    metrics = classification_metrics(confusion_by_run(outcomes(spark, folder), submissions(spark, folder)), [RUN])
    top = metrics.orderBy(F.desc_nulls_last("accuracy"), F.asc(RUN)).limit(LEADERBOARD_SIZE)
    # The window sees at most LEADERBOARD_SIZE rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("accuracy"), F.asc(RUN))))
    return ranked.select(F.col("rank").cast("int"), RUN, "accuracy", "n_pairs")


BASELINE_RUN = 1


def prediction_rate_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Share of predicted survivors per run next to the baseline run's share, over
    all of its passengers and over only those that both runs predict."""
    per_id = submissions(spark, folder).groupBy(RUN, ID).agg((F.max(parse_decimal(PREDICTION)) == 1).cast("int").alias("survives"))
    baseline = per_id.where(F.col(RUN) == BASELINE_RUN).select(ID, F.col("survives").alias("baseline"))
    both = F.when(F.col("survives").isNotNull(), F.col("baseline"))
    per_run = per_id.join(baseline, ID, "left").groupBy(RUN).agg(
        F.count("survives").alias("n_predictions"), F.avg("survives").alias("survivor_share"), F.avg(both).alias("baseline_share_same")
    )
    # The window sees one row per run.
    share = F.max(F.when(F.col(RUN) == BASELINE_RUN, F.col("survivor_share"))).over(Window.partitionBy(F.lit(1)))
    return per_run.select(RUN, "n_predictions", "survivor_share", share.alias("baseline_share"), "baseline_share_same")


def run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each run predicts better or worse than the baseline run on the passengers of both, or whether chance explains it."""
    known = lambda text: F.max(parse_decimal(text))
    labels = outcomes(spark, folder).groupBy(ID).agg(known(LABEL).alias("label")).where("label IS NOT NULL")
    predicted = submissions(spark, folder).groupBy(RUN, ID).agg(known(PREDICTION).alias("prediction")).where("prediction IS NOT NULL")
    baseline = predicted.where(F.col(RUN) == BASELINE_RUN).select(ID, F.col("prediction").alias("baseline"))
    pairs = predicted.where(F.col(RUN) != BASELINE_RUN).join(baseline.join(labels, ID), ID)
    return compare_f1(pairs.groupBy(RUN, "label", "prediction", "baseline").agg(F.count(F.lit(1)).alias("n")), RUN)


def run_errors_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """For which classes and Sex values each run's predictions fail, and in which
    direction. Counts of equal rows are multiplied instead of pairing the rows."""
    label, prediction = parse_decimal(LABEL).alias("label"), parse_decimal(PREDICTION).alias("prediction")
    labels = outcomes(spark, folder).groupBy(ID, label).agg(F.count(F.lit(1)).alias("k")).where("label IS NOT NULL")
    predicted = submissions(spark, folder).groupBy(RUN, ID, prediction).agg(F.count(F.lit(1)).alias("m")).where("prediction IS NOT NULL")
    segments = unlabelled(spark, folder).groupBy(ID).agg(F.min(F.struct("Pclass", "Sex")).alias("segment"))
    pairs = predicted.join(labels, ID).join(segments, ID, "left").withColumn("n", F.col("k") * F.col("m"))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return pairs.groupBy(RUN, F.col("segment.Pclass").alias("Pclass"), F.col("segment.Sex").alias("Sex")).agg(
        F.sum("n").alias("n_pairs"),
        (count(F.col("label") == F.col("prediction")) / F.sum("n")).alias("accuracy"),
        count((F.col("label") == 0) & (F.col("prediction") == 1)).alias("false_survivors"),
        count((F.col("label") == 1) & (F.col("prediction") == 0)).alias("missed_survivors"),
    )


def outcome_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct delivered label text with its parsed value, rows and ids."""
    per_id = outcomes(spark, folder).groupBy(LABEL, ID).agg(F.count(F.lit(1)).alias("_rows"))
    out = per_id.groupBy(LABEL).agg(F.sum("_rows").alias("n_rows"), F.count(ID).alias("n_ids"))
    return out.select(LABEL, parse_decimal(LABEL).alias("parsed"), "n_rows", "n_ids")


def gender_rule_metrics(df: DataFrame) -> DataFrame:
    """Metrics of the rule 'female survives' against the labels of ``df``."""
    predicted = F.when(F.col("Sex") == "female", F.lit(1.0)).otherwise(F.lit(0.0))
    confusion = confusion_from_columns(df, F.col(LABEL).cast("double"), predicted)
    return classification_metrics(confusion)


def gender_rule_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of the rule 'female survives' with the labelled manifest."""
    return gender_rule_metrics(labelled(spark, folder))
