"""Jobs that carry the manifests from one state to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.numeric import parse_decimal
from tabular_insights.plans.manifests import ingest_manifests, seed_snapshot
from tabular_insights.plans.modelling import PREDICTION_SCHEMA, fit_model, score_frame
from tabular_insights.plans.passengers import (
    ID,
    LABEL,
    LABELLED,
    MANIFEST_LINES,
    PASSENGER_COLUMNS,
    UNLABELLED,
    UNLABELLED_COLUMNS,
    outcomes,
)
from tabular_insights.sources.csv import read_csv_parts, write_csv
from tabular_insights.sources.scratch import fresh_path, stored
from tabular_insights.sources.snapshots import SnapshotTable
from tabular_insights.sources.tables import table_path

FROM_OUTCOME = "from_outcome"


def delivered_labels(delivered: DataFrame) -> DataFrame:
    """One 0 or 1 per passenger whose delivered text is a number equal to one of them."""
    label = parse_decimal(LABEL)
    return delivered.select(ID, label.alias(LABEL)).filter(F.col(LABEL).isin(0.0, 1.0)).groupBy(ID).agg(
        F.max(LABEL).cast("int").alias(LABEL)
    )


def apply_outcomes(spark: SparkSession, labelled_root: str, unlabelled_root: str, delivered: DataFrame) -> DataFrame:
    """Move unlabelled passengers with a delivered outcome into the labelled
    manifest; returns that manifest, ``from_outcome`` marking the moved ones.

    The labelled manifest is written first. If the job stops before the second
    write, a moved passenger is in both tables, and the next run removes every
    passenger marked as moved from the unlabelled one, so nobody is ever lost."""
    known, unknown = SnapshotTable(spark, labelled_root), SnapshotTable(spark, unlabelled_root)
    before, waiting = known.read(), unknown.read().select(*UNLABELLED_COLUMNS)
    moved_earlier = F.col(FROM_OUTCOME) if FROM_OUTCOME in before.columns else F.lit(False)
    kept = before.dropDuplicates([ID]).select(*PASSENGER_COLUMNS, moved_earlier.alias(FROM_OUTCOME))
    moved = (
        waiting.dropDuplicates([ID])
        .join(before.select(ID), ID, "left_anti")
        .join(delivered_labels(delivered), ID)
        .select(*PASSENGER_COLUMNS, F.lit(True).alias(FROM_OUTCOME))
    )
    after = known.read(known.write(kept.unionByName(moved)))
    unknown.write(waiting.join(after.filter(FROM_OUTCOME).select(ID), ID, "left_anti"))
    return after


def outcome_feedback_job(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled manifest after every delivered outcome has been applied, ready for the next training."""
    known = seed_snapshot(spark, table_path(folder, LABELLED), "passengers")
    unknown = seed_snapshot(spark, table_path(folder, UNLABELLED), "unlabelled-passengers")
    return apply_outcomes(spark, known, unknown, outcomes(spark, folder))


def refresh(
    spark: SparkSession,
    landing_path: str,
    labelled_root: str,
    unlabelled_root: str,
    quarantine_path: str,
    model_path: str,
    predictions_path: str,
) -> DataFrame:
    """After new files land: load them into both manifests, retrain on the labelled
    one, save the model over the old one, and score every passenger whose outcome is
    still unknown into a headed CSV folder, which replaces the old one.

    A passenger who is also in the labelled manifest is not scored. Running it again
    on the same files gives the same predictions."""
    known, unknown = ingest_manifests(spark, landing_path, labelled_root, unlabelled_root, quarantine_path)
    model = fit_model(known)
    model.save(spark, model_path)
    open_cases = stored(unknown.join(known.select(ID), ID, "left_anti"), "open-cases")
    write_csv(score_frame(model, open_cases, "batch"), predictions_path)
    return read_csv_parts(spark, predictions_path, PREDICTION_SCHEMA)


def manifest_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions of one whole refresh, starting from the given manifests."""
    return refresh(
        spark,
        table_path(folder, MANIFEST_LINES),
        seed_snapshot(spark, table_path(folder, LABELLED), "passengers"),
        seed_snapshot(spark, table_path(folder, UNLABELLED), "unlabelled-passengers"),
        fresh_path(spark, "manifest-quarantine"),
        fresh_path(spark, "survival-model"),
        fresh_path(spark, "predictions"),
    )
