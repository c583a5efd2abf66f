"""Column profiles: counts, nulls, summaries, distributions and quantiles.

Every profile is one aggregation over the table (partial aggregates per task,
then a small merge), so its cost is one scan whatever the table size. Quantile
sketches keep a bounded summary per group, never the group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabular_insights.functions.numeric import missing_as_null, round_half_away
from tabular_insights.operators.ranking import cumulative_sum
from tabular_insights.sources.scratch import reliable_checkpoint

# Relative rank error of percentile_approx is 1/accuracy.
MEDIAN_ACCURACY = 10_000


def row_count(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """One row: ``rows`` and, given an id column, ``distinct_ids``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if id_col is not None:
        aggs.append(F.count_distinct(F.col(id_col)).alias("distinct_ids"))
    return df.agg(*aggs)


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row holding each column's null count under the column's own name.
    Empty strings, zeros and NaN are values, not nulls."""
    cols = columns or df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def column_means(df: DataFrame, columns: list[str], suffix: str = "_mean") -> DataFrame:
    """One row of unrounded means over non-null, non-NaN values."""
    return df.agg(*[F.avg(missing_as_null(F.col(c).cast("double"))).alias(f"{c}{suffix}") for c in columns])


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: count of non-null values; for numeric columns mean,
    sample stddev, min and max as doubles; for text columns min and max in
    code point order. One aggregation for all columns, then unpivoted."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs: list[Column] = []
    rows: list[Column] = []
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    names = ["mean", "stddev", "min_num", "max_num", "min_text", "max_text"]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count(col).alias(f"n{i}"))
        if isinstance(types[c], NumericType):
            x = col.cast("double")
            aggs += [
                F.avg(x).alias(f"mean{i}"),
                F.stddev_samp(x).alias(f"sd{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
            fields = [F.col(f"mean{i}"), F.col(f"sd{i}"), F.col(f"lo{i}"), F.col(f"hi{i}"), null_s, null_s]
        else:
            x = col.cast(StringType())
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
            fields = [null_d, null_d, null_d, null_d, F.col(f"lo{i}"), F.col(f"hi{i}")]
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("count"),
                *[v.alias(n) for v, n in zip(fields, names)],
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _distribution_measures(value: Column, accuracy: int) -> list[Column]:
    v = missing_as_null(value)
    return [
        F.count(F.lit(1)).alias("Count"),
        round_half_away(F.avg(v)).alias("Mean"),
        round_half_away(F.percentile_approx(v, 0.5, accuracy)).alias("Median"),
        round_half_away(F.stddev_samp(v)).alias("StdDev"),
        round_half_away(F.skewness(v)).alias("Skewness"),
    ]


def distribution(
    df: DataFrame, column: str, by: list[str] | None = None, ordered: bool = True, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """``Count`` (rows, nulls included) and the rounded ``Mean``, approximate
    ``Median``, sample ``StdDev`` and population ``Skewness`` of a column,
    overall or per group. NaN counts as missing."""
    measures = _distribution_measures(F.col(column).cast("double"), accuracy)
    if not by:
        return df.agg(*measures)
    out = df.groupBy(*by).agg(*measures)
    return out.orderBy(*[F.asc_nulls_first(k) for k in by]) if ordered else out


def distribution_all_groupings(
    df: DataFrame, column: str, keys: list[str], names: dict[int, str], accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """:func:`distribution` for every subset of ``keys`` in one pass (a cube).

    ``names`` maps Spark's ``grouping_id()`` bitmask (bit set = key dropped,
    first key highest) to a label, so a null key in the data stays distinct
    from a subtotal row."""
    measures = _distribution_measures(F.col(column).cast("double"), accuracy)
    gid = F.grouping_id().alias("_gid")
    label = None
    for mask, name in names.items():
        label = F.when(F.col("_gid") == mask, F.lit(name)) if label is None else label.when(F.col("_gid") == mask, F.lit(name))
    cubed = df.cube(*keys).agg(gid, *measures)
    return cubed.select(label.alias("grouping"), *keys, *[m for m in ("Count", "Mean", "Median", "StdDev", "Skewness")])


def exact_quantiles(df: DataFrame, column: str, probabilities: list[float]) -> DataFrame:
    """Per probability q, the smallest value v with at least q*n of the n
    non-null values <= v (a data value, never interpolated).

    Works on the histogram of distinct values: one aggregation, a running count
    in value order (distributed when the histogram is large), then one
    filter-and-min per q."""
    v = missing_as_null(F.col(column).cast("double"))
    hist = reliable_checkpoint(df.select(v.alias("value")).filter(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    running = cumulative_sum(hist, [F.col("value").asc()], F.col("n"), "upto")
    total = hist.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    per_q = running.select("value", "upto", F.explode(qs).alias("q"))
    # ``need`` has one row per q (a fixed, tiny table), so these joins broadcast it.
    need = total.select(F.explode(qs).alias("q"), "total")
    candidates = per_q.join(need, "q").filter(F.col("upto") >= F.col("q") * F.col("total"))
    found = candidates.groupBy("q").agg(F.min("value").alias("value"))
    return need.join(found, "q", "left").select("q", "value").orderBy("q")


def approx_quantiles(
    df: DataFrame, column: str, probabilities: list[float], by: list[str] | None = None, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Sketch-based quantiles (rank error at most n/accuracy), one row per group and q."""
    v = missing_as_null(F.col(column).cast("double"))
    qs = [float(q) for q in probabilities]
    sketch = F.percentile_approx(v, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_values")
    grouped = df.groupBy(*by).agg(sketch) if by else df.agg(sketch)
    # A group without values still reports each q, with a null value.
    values = F.coalesce(F.col("_values"), F.array_repeat(F.lit(None).cast("double"), len(qs)))
    out = grouped.select(
        *(by or []),
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), values.alias("value"))),
    )
    res = out.select(*(by or []), F.col("col.q").alias("q"), F.col("col.value").alias("value"))
    return res.orderBy(*[F.asc_nulls_first(k) for k in (by or [])], "q")
