"""The survival classifier: feature assembly, logistic regression, scoring, persistence.

Fitting uses MLlib's distributed L-BFGS (each iteration is one tree-aggregate
of gradients over cached instance blocks); scoring is a projection with
MLlib's JVM functions. A saved model is a folder with the fitted pipeline
(assembler + classifier, so feature order travels with the coefficients) and,
optionally, the preprocessing statistics of its training table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.operators.features import Preprocessing

# Unpenalised fit to a tight tolerance: the likelihood maximum is unique, so
# the coefficients do not depend on the solver path.
DEFAULT_FIT = {"regParam": 0.0, "elasticNetParam": 0.0, "maxIter": 1000, "tol": 1e-12, "fitIntercept": True}


def assemble(df: DataFrame, features: list[str], out: str = "features", handle_invalid: str = "error") -> DataFrame:
    """Pack ``features`` into one vector column, in order; a null raises by default."""
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid=handle_invalid).transform(df)


def fit_classifier(df: DataFrame, features: list[str], label: str, **params) -> PipelineModel:
    """Fit assembler + logistic regression as one reusable pipeline."""
    settings = {**DEFAULT_FIT, **params}
    lr = LogisticRegression(featuresCol="features", labelCol=label, **settings)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error"), lr])
    data = df.select(F.col(label).cast("double").alias(label), *[F.col(c).cast("double") for c in features])
    return pipeline.fit(data)


def logistic_stage(model: PipelineModel) -> LogisticRegressionModel:
    """The fitted logistic regression inside a pipeline."""
    return model.stages[-1]


def feature_order(model: PipelineModel) -> list[str]:
    """The feature columns of a fitted pipeline, in vector order."""
    return list(model.stages[0].getInputCols())


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``(term, coefficient)`` rows: the intercept, then one per feature in order."""
    lr = logistic_stage(model)
    rows = [("intercept", float(lr.intercept))]
    rows += [(name, float(v)) for name, v in zip(feature_order(model), lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict(model: PipelineModel, df: DataFrame, id_col: str, out: str = "Survived_Prediction") -> DataFrame:
    """Hard predictions: 1.0 where the probability exceeds 0.5 (a positive margin)."""
    return model.transform(df).select(id_col, F.col("prediction").alias(out))


def predict_probability(model: PipelineModel, df: DataFrame, id_col: str, out: str = "probability") -> DataFrame:
    """The model's probability of the positive class per row."""
    scored = model.transform(df)
    return scored.select(id_col, vector_to_array(F.col("probability"))[1].alias(out))


@dataclass
class SurvivalModel:
    """A fitted classifier plus, optionally, the preprocessing it was trained with."""

    pipeline: PipelineModel
    preprocessing: Preprocessing | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/classifier")
        if self.preprocessing is not None:
            self.preprocessing.save(spark, f"{path}/preprocessing")

    @staticmethod
    def load_classifier(path: str) -> PipelineModel:
        """Only the fitted pipeline of a saved model."""
        return PipelineModel.load(f"{path}/classifier")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SurvivalModel":
        return SurvivalModel(SurvivalModel.load_classifier(path), Preprocessing.load(spark, f"{path}/preprocessing"))

    @property
    def features(self) -> list[str]:
        return feature_order(self.pipeline)
