"""Joining labels to predictions and measuring classification quality.

Metrics are computed from confusion counts, never from materialised pairs:
each side is first reduced to counts per (key, value) -- so repeated rows and
hot ids collapse map-side -- and a matching pair of counts k and m contributes
k*m pairs. The support-weighted precision, recall and F1 then need only the
per-class totals, a handful of rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.functions.numeric import parse_decimal


def attach_labels(actual: DataFrame, predicted: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner equi-join emitting the key once; unmatched keys drop and repeated
    keys multiply. AQE picks broadcast or sort-merge from runtime sizes and
    splits skewed partitions."""
    return actual.join(predicted, on, "inner")


def pair_counts(
    labels: DataFrame,
    predictions: DataFrame,
    key: str,
    label_text: str,
    prediction_text: str,
    groups: list[str] | None = None,
) -> DataFrame:
    """Counts of (label text, prediction text) pairs per group, as an inner
    join of the two tables on ``key`` would give them, computed from per-key
    counts on each side. Columns: *groups, label_text, prediction_text, n_pairs."""
    groups = groups or []
    left = labels.groupBy(key, label_text).agg(F.count(F.lit(1)).alias("_k"))
    right = predictions.groupBy(*groups, key, prediction_text).agg(F.count(F.lit(1)).alias("_m"))
    joined = left.join(right, key, "inner")
    return joined.groupBy(*groups, label_text, prediction_text).agg(F.sum(F.col("_k") * F.col("_m")).alias("n_pairs"))


def parsed_confusion(pairs: DataFrame, label_text: str, prediction_text: str, groups: list[str] | None = None) -> DataFrame:
    """Parse both texts as decimals (trimmed); returns per group the parsed
    confusion counts (label, prediction, n_pairs) for pairs where both parse."""
    groups = groups or []
    parsed = pairs.select(
        *groups,
        parse_decimal(label_text).alias("label"),
        parse_decimal(prediction_text).alias("prediction"),
        "n_pairs",
    )
    ok = parsed.filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return ok.groupBy(*groups, "label", "prediction").agg(F.sum("n_pairs").alias("n_pairs"))


def unparsed_pairs(pairs: DataFrame, label_text: str, prediction_text: str, groups: list[str]) -> DataFrame:
    """Per group, the pairs whose label or prediction text is not a number."""
    bad = parse_decimal(label_text).isNull() | parse_decimal(prediction_text).isNull()
    return pairs.groupBy(*groups).agg(F.coalesce(F.sum(F.when(bad, F.col("n_pairs"))), F.lit(0)).alias("n_unparsed"))


def classification_metrics(
    confusion: DataFrame,
    groups: list[str] | None = None,
    label: str = "label",
    prediction: str = "prediction",
    count: str = "n_pairs",
) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group from
    confusion counts. With n_c pairs labelled c, p_c predicted c and tp_c
    both: precision = sum(n_c/N * tp_c/p_c), recall = sum(n_c/N * tp_c/n_c),
    F1 = sum(n_c/N * 2tp_c/(n_c+p_c)); a zero denominator term is 0."""
    groups = groups or []
    n = F.col(count)
    by_label = confusion.groupBy(*groups, F.col(label).alias("_c")).agg(
        F.sum(n).alias("_n"), F.sum(F.when(F.col(label) == F.col(prediction), n).otherwise(0)).alias("_tp")
    )
    by_pred = confusion.groupBy(*groups, F.col(prediction).alias("_c")).agg(F.sum(n).alias("_p"))
    per_class = by_label.join(by_pred, [*groups, "_c"], "left").fillna(0, subset=["_p"])
    total = F.sum("_n")
    nc, tp, pc = F.col("_n").cast("double"), F.col("_tp").cast("double"), F.col("_p").cast("double")
    per_group = per_class.groupBy(*groups).agg(
        total.alias("_N"),
        F.sum("_tp").alias("_TP"),
        F.sum(F.when(pc > 0, nc * tp / pc).otherwise(0.0)).alias("_wp"),
        F.sum(F.when(nc > 0, tp).otherwise(0.0)).alias("_wr"),
        F.sum(F.when(nc + pc > 0, nc * 2.0 * tp / (nc + pc)).otherwise(0.0)).alias("_wf"),
    )
    big_n = F.col("_N").cast("double")

    def ratio(c: Column) -> Column:
        return F.when(big_n > 0, c / big_n)

    return per_group.select(
        *groups,
        F.coalesce(F.col("_N"), F.lit(0)).cast("long").alias("n_pairs"),
        ratio(F.col("_TP")).alias("accuracy"),
        ratio(F.col("_wp")).alias("weighted_precision"),
        ratio(F.col("_wr")).alias("weighted_recall"),
        ratio(F.col("_wf")).alias("weighted_f1"),
    )


def confusion_from_columns(df: DataFrame, label: Column, prediction: Column, groups: list[str] | None = None) -> DataFrame:
    """Confusion counts where each row is one (label, prediction) pair."""
    groups = groups or []
    return df.groupBy(*groups, label.alias("label"), prediction.alias("prediction")).agg(
        F.count(F.lit(1)).alias("n_pairs")
    )
