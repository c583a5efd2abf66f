"""Many reports from one scan: a table reduced to cells, its rows that agree in a few columns of small range.

A cell keeps the number of its rows and, for every column asked for, how many values are known, their sum, the
sum of their squares and the least and greatest one. These add up, so profiles, segment reports and correlations
are aggregations of the cells, whose number depends on the columns' ranges and not on the table's size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabular_insights.functions.numeric import missing_as_null
from tabular_insights.operators.segments import pearson
from tabular_insights.sources.scratch import reliable_checkpoint


def to_cells(df: DataFrame, keys: list[str | Column], measured: list[str], counted: list[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per combination of ``keys``: ``n`` rows; for numeric keys and the ``measured`` columns ``n_c``, ``sum_c``,
    ``sq_c``, ``min_c`` and ``max_c`` of their known values (NaN isn't one); for text keys all but the sums; for ``counted``
    columns ``n_c``; and the ``extra`` aggregates. Stored, so that reports on it don't scan ``df`` again."""
    aggregates = [F.count(F.lit(1)).alias("n"), *(F.count(c).alias(f"n_{c}") for c in counted)]
    for c in measured:
        x = missing_as_null(F.col(c).cast("double"))
        found = {"n": F.count(x), "sum": F.coalesce(F.sum(x), F.lit(0.0)), "sq": F.coalesce(F.sum(x * x), F.lit(0.0)), "min": F.min(x), "max": F.max(x)}
        aggregates += [column.alias(f"{name}_{c}") for name, column in found.items()]
    cells = df.groupBy(*keys).agg(*aggregates, *(column.alias(name) for name, column in (extra or {}).items()))
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    for c in (key for key in keys if isinstance(key, str)):
        known = F.when(F.col(c).isNotNull(), F.col("n")).otherwise(0)
        cells = cells.withColumns({f"n_{c}": known, f"min_{c}": F.col(c), f"max_{c}": F.col(c)})
        if c in numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
            cells = cells.withColumns({f"sum_{c}": x * known, f"sq_{c}": x * x * known})
    return reliable_checkpoint(cells)


def describe_cells(cells: DataFrame, columns: list[str]) -> DataFrame:
    """What :func:`tabular_insights.operators.profile.describe` gives for the table behind the cells."""
    aggregates, rows = [], []
    for i, c in enumerate(columns):
        numeric = f"sum_{c}" in cells.columns
        n = F.sum(f"n_{c}")
        mean = F.try_divide(F.sum(f"sum_{c}"), n) if numeric else F.lit(None)
        # Rounding may leave a constant column a variance just below zero.
        spread = F.sqrt(F.greatest(F.sum(f"sq_{c}") - F.sum(f"sum_{c}") * mean, F.lit(0.0)) / F.when(n > 1, n - 1)) if numeric else F.lit(None)
        least, greatest = F.min(f"min_{c}"), F.max(f"max_{c}")
        number = [column.cast("double") for column in (mean, spread, *((least, greatest) if numeric else (F.lit(None),) * 2))]
        text = [column.cast("string") for column in ((F.lit(None),) * 2 if numeric else (least, greatest))]
        names = ["mean", "stddev", "min_num", "max_num", "min_text", "max_text"]
        aggregates.append(F.struct(F.lit(c).alias("column_name"), F.coalesce(n, F.lit(0)).cast("long").alias("count"), *(v.alias(m) for v, m in zip([*number, *text], names))).alias(f"c{i}"))
        rows.append(F.col(f"c{i}"))
    return cells.agg(*aggregates).select(F.inline(F.array(*rows)))


def fill_cells(cells: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """The cells of the table whose missing values in the ``measured`` columns ``values`` are replaced by the given ones."""
    filled = {}
    for c, value in values.items():
        if value is not None:
            missing = F.col("n") - F.col(f"n_{c}")
            filled |= {f"n_{c}": F.col("n"), f"sum_{c}": F.col(f"sum_{c}") + missing * value, f"sq_{c}": F.col(f"sq_{c}") + missing * value * value}
    return cells.withColumns(filled)


def cell_correlations(cells: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """One row of Pearson coefficients ``<target>_<column>`` of a key with other columns, all without missing values."""
    x = F.col(target).cast("double")
    sums = []
    for k, c in enumerate(columns):
        terms = {"n": F.col("n"), "x": x * F.col("n"), "y": F.col(f"sum_{c}"), "xy": x * F.col(f"sum_{c}"), "xx": x * x * F.col("n"), "yy": F.col(f"sq_{c}")}
        sums += [F.sum(term).alias(f"{name}_{k}") for name, term in terms.items()]
    return cells.agg(*sums).select(*(pearson(k).alias(f"{target}_{c}") for k, c in enumerate(columns)))
