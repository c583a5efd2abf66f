"""Training, scoring and measuring the survival classifier.

The jobs mirror a train / score / evaluate workflow over saved artefacts:

* :func:`train_model` fits preprocessing and the classifier on a labelled
  table and saves both under one model folder.
* :func:`score_table` loads a saved model and scores a table, preprocessing it
  either with the batch's own statistics (``stats="batch"``) or with the
  statistics saved at training time (``stats="train"``, so that a row's
  prediction never depends on its batch), and writes a CSV folder.
* The metric functions compare predictions with labels through confusion
  counts (see :mod:`tabular_insights.operators.evaluation`).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.operators.evaluation import classification_metrics, pair_counts, parsed_confusion
from tabular_insights.operators.features import Preprocessing, fit_preprocessing, preprocess
from tabular_insights.operators.model import (
    SurvivalModel,
    assemble,
    coefficient_table,
    fit_classifier,
    predict,
    predict_probability,
)
from tabular_insights.plans.passengers import (
    FEATURES,
    ID,
    LABEL,
    LABELLED,
    PREDICTION,
    UNLABELLED,
    labelled,
    outcomes,
    unlabelled,
)
from tabular_insights.plans.exchange import read_passenger_file
from tabular_insights.sources.csv import read_csv_parts, write_csv
from tabular_insights.sources.scratch import fresh_path
from tabular_insights.sources.tables import table_path

PREDICTION_SCHEMA = f"{ID} long, {PREDICTION} double"


# Model inputs
def preprocess_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled row with ages and fares filled, ``Pclass`` a double, and
    ``SexIndex`` and ``FamilySize`` appended."""
    return preprocess(labelled(spark, folder))


def training_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The label and the five features of every labelled row."""
    return preprocess(labelled(spark, folder)).select(LABEL, *FEATURES)


def scoring_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Id and the five features of every unlabelled row, from the batch's own statistics."""
    return preprocess(unlabelled(spark, folder)).select(ID, *FEATURES)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model's feature vector of every labelled row, unpacked into an array
    in feature order (Pclass, SexIndex, Age, Fare, FamilySize)."""
    vectors = assemble(preprocess(labelled(spark, folder)), FEATURES)
    return vectors.select(ID, LABEL, vector_to_array("features").alias("features"))


# Training
def fit_model(df: DataFrame) -> SurvivalModel:
    """Fit preprocessing and the classifier on a labelled table."""
    prep = fit_preprocessing(df)
    empty = [c for c, v in prep.fill_values.items() if v is None]
    if empty:
        raise ValueError(f"cannot fill {', '.join(empty)}: the training table has no non-null value to average")
    pipeline = fit_classifier(prep.transform(df), FEATURES, LABEL)
    return SurvivalModel(pipeline, prep)


def train_model(spark: SparkSession, model_path: str, training_path: str) -> SurvivalModel:
    """Fit on the table at ``training_path`` (Parquet or headed CSV) and save
    the model (with its training statistics) at ``model_path``, replacing any
    earlier one."""
    model = fit_model(read_passenger_file(spark, training_path))
    model.save(spark, model_path)
    return model


def train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled manifest, save, reload and report the coefficients."""
    model_path = fresh_path(spark, "survival-model")
    train_model(spark, model_path, table_path(folder, LABELLED))
    return coefficient_table(spark, SurvivalModel.load_classifier(model_path))


# Scoring
def scoring_preprocessing(model: SurvivalModel, df: DataFrame, stats: str) -> Preprocessing:
    """The preprocessing to score ``df`` with: refitted on it, or the one saved at training."""
    if stats == "batch":
        return fit_preprocessing(df)
    if stats == "train":
        if model.preprocessing is None:
            raise ValueError("the model was saved without training statistics")
        return model.preprocessing
    raise ValueError(f"stats must be 'batch' or 'train', not {stats!r}")


def score_frame(model: SurvivalModel, df: DataFrame, stats: str = "train") -> DataFrame:
    """Hard predictions for ``df`` with the model and the chosen statistics."""
    prep = scoring_preprocessing(model, df, stats)
    return predict(model.pipeline, prep.transform(df), ID, PREDICTION)


def score_table(
    spark: SparkSession, model_path: str, input_path: str, output_path: str, stats: str = "train"
) -> DataFrame:
    """Load the saved model (never refitted), score the table at
    ``input_path`` (Parquet or headed CSV), replace ``output_path`` with a headed CSV folder of
    (PassengerId, Survived_Prediction) and return what was written. By default
    the input is preprocessed with the statistics saved at training time;
    ``stats="batch"`` refits them on the input itself."""
    model = SurvivalModel.load(spark, model_path)
    write_csv(score_frame(model, read_passenger_file(spark, input_path), stats), output_path)
    return read_csv_parts(spark, output_path, PREDICTION_SCHEMA)


def trained_model_path(spark: SparkSession, folder: str) -> str:
    """Train on the labelled manifest of ``folder`` and return the saved model's path."""
    model_path = fresh_path(spark, "survival-model")
    train_model(spark, model_path, table_path(folder, LABELLED))
    return model_path


def score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled manifest, then score the unlabelled manifest with
    the saved model and the batch's own statistics, writing a CSV folder."""
    model_path = trained_model_path(spark, folder)
    return score_table(spark, model_path, table_path(folder, UNLABELLED), fresh_path(spark, "predictions"), "batch")


def score_with_training_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Score the unlabelled manifest with the means and Sex ranking saved at
    training time; an unseen Sex string gets the index after the known ones."""
    model_path = trained_model_path(spark, folder)
    return score_table(spark, model_path, table_path(folder, UNLABELLED), fresh_path(spark, "predictions"), "train")


def score_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each unlabelled row's probability of survival (batch statistics)."""
    model = SurvivalModel.load(spark, trained_model_path(spark, folder))
    df = unlabelled(spark, folder)
    return predict_probability(model.pipeline, fit_preprocessing(df).transform(df), ID)


# Measuring
def _id_pair_metrics(labels: DataFrame, predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Metrics over every (label row, prediction row) pair sharing an id."""
    pairs = pair_counts(labels, predictions, ID, label_col, prediction_col)
    confusion = parsed_confusion(
        pairs.withColumn(label_col, F.col(label_col).cast("string")).withColumn(
            prediction_col, F.col(prediction_col).cast("string")
        ),
        label_col,
        prediction_col,
    )
    return classification_metrics(confusion)


def train_fit_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the labelled manifest and measure agreement with its own labels."""
    df = labelled(spark, folder)
    model = fit_model(df)
    predictions = predict(model.pipeline, model.preprocessing.transform(df), ID, PREDICTION)
    return _id_pair_metrics(df.select(ID, LABEL), predictions, LABEL, PREDICTION)


def score_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save, score the unlabelled manifest to a CSV folder, read it back
    and compare with the delivered outcomes."""
    predictions = score_job(spark, folder)
    return _id_pair_metrics(outcomes(spark, folder), predictions, LABEL, PREDICTION)


def holdout_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows: ids not divisible by three; test rows: the rest."""
    test = (F.col(ID) % 3) == 0
    return df.filter(~test), df.filter(test)


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the labelled manifest by id, each side
    preprocessed with its own statistics; confusion counts and accuracy on the rest."""
    train, test = holdout_split(labelled(spark, folder))
    model = fit_model(train)
    # The label rides along with the features, so each test row is its own pair.
    scored = model.pipeline.transform(fit_preprocessing(test).transform(test)).select(
        F.col(LABEL).cast("double").alias("label"), F.col("prediction")
    )
    counts = scored.agg(
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count(F.lit(1)).alias("_rows"),
    )
    accuracy = F.when(F.col("_rows") > 0, (F.col("tn") + F.col("tp")) / F.col("_rows"))
    return counts.select("tn", "fp", "fn", "tp", accuracy.alias("accuracy"))
