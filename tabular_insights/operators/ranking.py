"""Running totals and ordinal positions over a total order, without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task. Here the rows are range-partitioned on the order, each range gets its own
running total, and the totals of the ranges -- one row per range, so bounded by
the number of shuffle partitions -- are broadcast back as offsets. The ranged
rows are checkpointed first so that a recomputation after a lost executor sees
the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.sources.scratch import reliable_checkpoint


def cumulative_sum(df: DataFrame, order: list[Column], value: Column, out: str) -> DataFrame:
    """Append ``out``: the sum of ``value`` over all rows up to and including
    this one in ``order``. The order must be total (no ties) for a stable result."""
    ranged = reliable_checkpoint(
        df.withColumn("_ti_value", value).repartitionByRange(*order).withColumn("_ti_range", F.spark_partition_id())
    )
    totals = ranged.groupBy("_ti_range").agg(F.sum("_ti_value").alias("_ti_total"))
    before = Window.orderBy("_ti_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_ti_range", F.coalesce(F.sum("_ti_total").over(before), F.lit(0)).alias("_ti_offset"))
    upto_here = Window.partitionBy("_ti_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("_ti_local", F.sum("_ti_value").over(upto_here))
        .join(F.broadcast(offsets), "_ti_range")
        .withColumn(out, F.col("_ti_offset") + F.col("_ti_local"))
        .drop("_ti_range", "_ti_value", "_ti_offset", "_ti_local")
    )


def ordinal_positions(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Append ``out``: the 0-based position of each row in ``order`` (a total order)."""
    return cumulative_sum(df, order, F.lit(1).cast("long"), out).withColumn(out, F.col(out) - 1)
