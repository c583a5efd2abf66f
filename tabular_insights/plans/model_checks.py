"""How far the classifier can be trusted: calibration and the worth of each feature."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.operators.features import fit_preprocessing
from tabular_insights.operators.model import feature_order, fit_classifier, logistic_stage, predict_probability
from tabular_insights.operators.ranking import ordinal_positions
from tabular_insights.plans.modelling import fit_model, holdout_split
from tabular_insights.plans.passengers import FEATURES, ID, LABEL, labelled

FOLDS = 5


def equal_groups(position: Column, n_rows: int, groups: int) -> Column:
    """The 1-based group of a 0-based position when ``n_rows`` are cut into
    groups whose sizes differ by at most one, the larger ones first."""
    size, larger = divmod(n_rows, groups)
    in_larger = larger * (size + 1)
    rest = F.lit(larger) + F.floor((position - in_larger) / max(size, 1))
    return (F.when(position < in_larger, F.floor(position / (size + 1))).otherwise(rest) + 1).cast("int")


def calibration(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Mean probability and observed survival per group of equal size, from the
    least to the most probable. ``scored`` has the id, the label and ``probability``."""
    placed = ordinal_positions(scored, [F.col("probability"), F.col(ID)], "position")
    decile = equal_groups(F.col("position"), scored.count(), groups)
    return placed.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(LABEL).alias("observed_survival"),
    )


def holdout_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed survival per probability decile of the held-out third."""
    train, test = holdout_split(labelled(spark, folder))
    features = fit_preprocessing(test).transform(test).withColumn("row", F.struct(ID, LABEL))
    scored = predict_probability(fit_model(train).pipeline, features, "row")
    return calibration(scored.select("row.*", "probability"))


def margin(model: PipelineModel) -> Column:
    """The log-odds of survival as an expression over the feature columns."""
    fitted = logistic_stage(model)
    terms = [F.col(name) * float(weight) for name, weight in zip(feature_order(model), fitted.coefficients.toArray())]
    return reduce(lambda total, term: total + term, terms, F.lit(float(fitted.intercept)))


def cross_validated_ablation(df: DataFrame, features: list[str], folds: int = FOLDS) -> DataFrame:
    """Accuracy and log loss with all ``features`` and with each one left out.

    Each fold (id modulo ``folds``) is scored by models trained on the others, with
    the training rows' own statistics. A fold's rows are read once for all models."""
    left_out = ["none", *features]
    measured = []
    for fold in range(folds):
        held_out = F.pmod(F.col(ID), F.lit(folds)) == fold
        train = df.filter(~held_out)
        prep = fit_preprocessing(train)
        prepared = prep.transform(train).select(LABEL, *features).persist()
        models = [fit_classifier(prepared, [f for f in features if f != name], LABEL) for name in left_out]
        prepared.unpersist()
        margins = F.array(*[F.struct(F.lit(name).alias("left_out"), margin(m).alias("margin")) for name, m in zip(left_out, models)])
        measured.append(prep.transform(df.filter(held_out)).select(LABEL, F.inline(margins)))
    survived = F.col(LABEL) == 1
    # ln(1 + e^x) of the margin against the actual outcome, written so that no exponential overflows.
    against = F.when(survived, -F.col("margin")).otherwise(F.col("margin"))
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    return reduce(DataFrame.unionByName, measured).groupBy("left_out").agg(
        F.avg(((F.col("margin") > 0) == survived).cast("double")).alias("accuracy"), F.avg(loss).alias("log_loss")
    )


def feature_ablation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the classifier's features earn their place, by five-fold cross-validation."""
    return cross_validated_ablation(labelled(spark, folder), FEATURES)
