"""Segment reports: grouped measures, value counts, top segments, cubes, cohorts.

All of these are hash aggregations with partial aggregation before the
shuffle, so a hot key (one class or port holding most rows) is combined on
the map side and never lands whole in one task. Ordering is applied to the
small aggregated result only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.functions.numeric import missing_as_null
from tabular_insights.sources.scratch import reliable_checkpoint


def segment(df: DataFrame, keys: list[str], measures: dict[str, Column], ordered: bool = False) -> DataFrame:
    """One row per combination of ``keys`` present (null is its own group) with
    the named measures, optionally sorted by the keys ascending, nulls first."""
    out = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])
    return out.orderBy(*[F.asc_nulls_first(k) for k in keys]) if ordered else out


def segments_in_one_pass(
    df: DataFrame, key_sets: dict[str, list[str]], measures: dict[str, Column]
) -> dict[str, DataFrame]:
    """Several segment reports from one scan: a GROUPING SETS aggregation over
    every key set, split back into one DataFrame per name by ``grouping_id()``
    (so a null key in the data is never mistaken for a dropped key).

    The aggregated groups are checkpointed once (a reliable checkpoint of the
    small grouped result, not of the input): otherwise the optimizer pushes
    each report's ``grouping_id`` filter below the aggregation and every
    report would scan the input again."""
    keys = list(dict.fromkeys(k for ks in key_sets.values() for k in ks))
    grouped = df.groupingSets([[F.col(k) for k in ks] for ks in key_sets.values()], *[F.col(k) for k in keys])
    combined = reliable_checkpoint(
        grouped.agg(F.grouping_id().alias("_gid"), *[expr.alias(name) for name, expr in measures.items()])
    )
    out = {}
    for name, ks in key_sets.items():
        mask = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in ks)
        out[name] = combined.filter(F.col("_gid") == mask).select(*ks, *measures.keys())
    return out


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per value of ``column`` (null is its own value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def top_segments(report: DataFrame, measure: str, keys: list[str], k: int = 1) -> DataFrame:
    """The ``k`` rows with the highest ``measure``; ties go to the smaller key,
    nulls last. Planned as one ``TakeOrderedAndProject``."""
    return report.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(c) for c in keys]).limit(k)


def cube_report(df: DataFrame, keys: list[str], measures: dict[str, Column], grouping_col: str = "grouping") -> DataFrame:
    """Measures for every subset of ``keys`` in one pass. ``grouping`` is the
    bitmask of dropped keys (first key highest bit), so a null in the data is
    told apart from a subtotal."""
    return df.cube(*keys).agg(
        F.grouping_id().cast("int").alias(grouping_col), *[expr.alias(name) for name, expr in measures.items()]
    ).select(*keys, grouping_col, *measures.keys())


def cohort_count(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row counting the rows that match each named predicate, in one scan."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def _sums(df: DataFrame, columns: list[str], pairs: list[tuple[str, str]], centres: dict[str, float]) -> DataFrame:
    """One aggregation with the sums of each pair's values and products over the rows where both are known.

    ``centres`` are values near the columns' means; they are subtracted first, which keeps the
    differences of large sums exact. ``0 * y`` drops a term where the other value is null."""
    near = df.select(*[(missing_as_null(F.col(c).cast("double")) - F.lit(float(centres.get(c) or 0))).alias(f"x{i}") for i, c in enumerate(columns)])
    terms = []
    for k, (a, b) in enumerate(pairs):
        x, y = f"x{columns.index(a)}", f"x{columns.index(b)}"
        sums = {"n": f"count({x} * {y})", "x": f"sum({x} + 0 * {y})", "y": f"sum({y} + 0 * {x})", "xy": f"sum({x} * {y})", "xx": f"sum({x} * {x} + 0 * {y})", "yy": f"sum({y} * {y} + 0 * {x})"}
        terms += [f"{text} AS {name}_{k}" for name, text in sums.items()]
    return near.selectExpr(*terms)


def _complete_sums(df: DataFrame, columns: list[str], pairs: list[tuple[str, str]], centres: dict[str, float]) -> DataFrame:
    """What :func:`_sums` returns, for columns without nulls: every pair shares the count, and each column's own sums."""
    near = df.select(*[(F.col(c).cast("double") - F.lit(float(centres.get(c) or 0))).alias(c) for c in columns])
    product = lambda a, b: F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}")
    sums = near.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in columns], *[product(a, b) for a, b in [(c, c) for c in columns] + pairs])
    named = lambda a, b: {"n": "n", "x": a, "y": b, "xy": f"{a}*{b}", "xx": f"{a}*{a}", "yy": f"{b}*{b}"}
    return sums.select(*[F.col(f"`{source}`").alias(f"{name}_{k}") for k, (a, b) in enumerate(pairs) for name, source in named(a, b).items()])


def pearson(k: int) -> Column:
    """The coefficient of pair ``k`` from its sums ``n_k``, ``x_k``, ``y_k``, ``xy_k``, ``xx_k`` and ``yy_k``; null for a constant column."""
    n, x, y, xy, xx, yy = (F.col(f"{name}_{k}") for name in ("n", "x", "y", "xy", "xx", "yy"))
    var_x, var_y = n * xx - x * x, n * yy - y * y
    # What rounding leaves of a constant column's variance is no variance.
    varied = (var_x > 1e-12 * n * xx) & (var_y > 1e-12 * n * yy)
    return F.when(varied, (n * xy - x * y) / F.sqrt(var_x) / F.sqrt(var_y))


def correlations(df: DataFrame, target: str, columns: list[str], prefix: str | None = None, centres: dict[str, float] | None = None) -> DataFrame:
    """One row of Pearson coefficients of ``target`` with each column, named
    ``<target>_<column>``; null for a constant column. Each coefficient uses the
    rows where both of its columns are known."""
    prefix = f"{target}_" if prefix is None else prefix
    cols = [target] + [c for c in columns if c != target]
    sums = _sums(df, cols, [(target, c) for c in columns], centres or {})
    return sums.select(*[pearson(k).alias(f"{prefix}{c}") for k, c in enumerate(columns)])


def correlation_matrix(df: DataFrame, columns: list[str], centres: dict[str, float] | None = None, complete: bool = False) -> DataFrame:
    """One row per unordered pair (a before b in ``columns``): column_a,
    column_b, pearson -- every pair from one aggregation of plain sums, over
    the rows where both columns are known. ``complete`` says that no column has nulls or NaN,
    which takes a quarter of the sums."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    rows = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), pearson(k).alias("pearson")) for k, (a, b) in enumerate(pairs)]
    sums = _complete_sums if complete else _sums
    return sums(df, columns, pairs, centres or {}).select(F.inline(F.array(*rows)))
