"""How well a missing number would be filled by different rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.functions.numeric import missing_as_null
from tabular_insights.sources.scratch import reliable_checkpoint

FOLDS = 5


def fill_errors(df: DataFrame, column: str, groups: list[str], id_col: str, folds: int = FOLDS) -> DataFrame:
    """``mean_error`` and ``rms_error`` of three estimates (``method``) of every known value, from the rows of other folds (id modulo
    ``folds``): their mean, their mean within the same ``groups``, and the least value there that half of the values don't exceed.
    A group without other values gets the overall mean.

    The table is read once, for the counts of its values per group and fold; all else works on these."""
    value = missing_as_null(F.col(column).cast("double")).alias("value")
    known = df.select(*groups, F.pmod(F.col(id_col), F.lit(folds)).alias("fold"), value).where("value IS NOT NULL")
    counts = reliable_checkpoint(known.groupBy(*groups, "fold", "value").agg(F.count(F.lit(1)).alias("n")))
    # every count serves the estimates of all folds but its own
    others = counts.withColumn("for", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))).where("for <> fold").groupBy(*groups, "for", "value").agg(F.sum("n").alias("n"))
    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    key = [*groups, "for"]
    upto = F.sum("n").over(Window.partitionBy(*key).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = others.withColumn("upto", upto).withColumn("all", F.sum("n").over(Window.partitionBy(*key)))
    in_group = placed.groupBy(*key).agg(mean.alias("group_mean"), F.min(F.when(2 * F.col("upto") >= F.col("all"), F.col("value"))).alias("group_median"))
    estimates = counts.withColumnRenamed("fold", "for").join(others.groupBy("for").agg(mean.alias("mean")), "for").join(in_group, key, "left")
    methods = [F.struct(F.lit(m).alias("method"), F.coalesce(m, "mean").alias("estimate")) for m in ("mean", "group_mean", "group_median")]
    error = F.abs(F.col("estimate") - F.col("value"))
    measured = estimates.select("value", "n", F.inline(F.array(*methods))).groupBy("method").agg(
        (F.sum(error * F.col("n")) / F.sum("n")).alias("mean_error"), F.sqrt(F.sum(error * error * F.col("n")) / F.sum("n")).alias("rms_error")
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ("mean", "group_mean", "group_median")))).alias("method"))
    return names.join(measured, "method", "left")
