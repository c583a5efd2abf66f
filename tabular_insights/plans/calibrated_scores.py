"""Survival probabilities corrected on passengers that the model never saw."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.operators.model import SurvivalModel
from tabular_insights.plans.model_checks import margin
from tabular_insights.plans.modelling import fit_model, holdout_split
from tabular_insights.plans.passengers import ID, LABEL, labelled, unlabelled
from tabular_insights.sources.scratch import fresh_path
from tabular_insights.sources.snapshots import SnapshotTable


@dataclass
class CalibratedModel:
    """A classifier with its training statistics, and the non-decreasing correction of its margins."""

    model: SurvivalModel
    correction: IsotonicRegressionModel

    @staticmethod
    def fit(df: DataFrame) -> "CalibratedModel":
        """Train on two thirds of ``df`` by id and correct on the rest, by least squares.

        Rows of one margin are one weighted point, so the correction works on as many points as there are margins."""
        train, rest = holdout_split(df)
        model = fit_model(train)
        points = model.preprocessing.transform(rest).groupBy(margin(model.pipeline).alias("margin")).agg(
            F.avg(F.col(LABEL).cast("double")).alias("survived"), F.count(F.lit(1)).cast("double").alias("rows")
        )
        return CalibratedModel(model, IsotonicRegression(featuresCol="margin", labelCol="survived", weightCol="rows").fit(points))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.save(spark, path)
        self.correction.write().overwrite().save(f"{path}/correction")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CalibratedModel":
        return CalibratedModel(SurvivalModel.load(spark, path), IsotonicRegressionModel.load(f"{path}/correction"))

    def score(self, df: DataFrame) -> DataFrame:
        """``raw_probability`` and the corrected ``probability`` of every row, with the statistics of the training rows."""
        scored = self.model.preprocessing.transform(df).select(ID, margin(self.model.pipeline).alias("margin"))
        scored = self.correction.setFeaturesCol("margin").setPredictionCol("probability").transform(scored)
        return scored.select(ID, (1 / (1 + F.exp(-F.col("margin")))).alias("raw_probability"), "probability")


def score_calibrated(spark: SparkSession, model_path: str, df: DataFrame, output_root: str) -> DataFrame:
    """Score ``df`` with the saved model, never refitted, and make the result the current version of the table at ``output_root``."""
    table = SnapshotTable(spark, output_root)
    return table.read(table.write(CalibratedModel.load(spark, model_path).score(df)))


def calibrated_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the corrected classifier, then score the unlabelled manifest with what was saved."""
    path = fresh_path(spark, "calibrated-model")
    CalibratedModel.fit(labelled(spark, folder)).save(spark, path)
    return score_calibrated(spark, path, unlabelled(spark, folder), fresh_path(spark, "calibrated-scores"))
