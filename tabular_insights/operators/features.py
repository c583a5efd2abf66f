"""Cleaning and derived features: mean fill, category indexing, totals, casts.

Preprocessing is fitted once -- one aggregation for the fill values and one
grouped count for the category dictionary -- and then applied as plain
projections, so applying it is a narrow, codegen-friendly map with no shuffle.
The fitted statistics can be saved next to a model and reused, so that a row's
features never depend on the batch it arrives in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.numeric import missing_as_null
from tabular_insights.operators.ranking import ordinal_positions
from tabular_insights.sources.scratch import reliable_checkpoint
from tabular_insights.sources.tables import read_if_present

# Dictionaries up to this many entries are applied as a literal map inside the
# projection, which each row searches from its start; larger ones are joined (and
# AQE decides whether to broadcast). Both give the same indexes.
MAX_LITERAL_CATEGORIES = 100


def category_counts(df: DataFrame, column: str, rows: Column | None = None) -> DataFrame:
    """Rows per distinct non-null value (map-side combined, so a hot value is cheap).
    Where a row of ``df`` stands for several, ``rows`` says for how many."""
    count = F.count(F.lit(1)) if rows is None else F.sum(rows)
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(count.alias("n_rows"))


def category_dictionary(df: DataFrame, column: str, index_col: str = "index", rows: Column | None = None) -> DataFrame:
    """Each distinct non-null value with ``n_rows`` and its 0-based rank by
    ``n_rows`` descending, ties by the value ascending in code point order, as
    a double -- the order of a frequency-ranked string indexer."""
    counts = category_counts(df, column, rows)
    ranked = ordinal_positions(counts, [F.col("n_rows").desc(), F.col(column).asc()], "_pos")
    return ranked.select(column, "n_rows", F.col("_pos").cast("double").alias(index_col))


@dataclass
class CategoryIndex:
    """A fitted category dictionary: ``labels`` in index order when small,
    otherwise the dictionary as a table of (value, index)."""

    column: str
    output: str
    size: int
    labels: list[str] | None = None
    table: DataFrame | None = None
    handle_invalid: str = "keep"

    def index_column(self) -> Column:
        """The index as a column expression (small dictionaries only)."""
        assert self.labels is not None
        if not self.labels:
            found = F.lit(None).cast("double")
        else:
            pairs: list[Column] = []
            for i, label in enumerate(self.labels):
                pairs += [F.lit(label), F.lit(float(i))]
            found = F.when(F.col(self.column).isNotNull(), F.try_element_at(F.create_map(*pairs), F.col(self.column)))
        return self._unknown(found)

    def _unknown(self, found: Column) -> Column:
        """``found`` with its gaps handled: "keep" gives values not seen in fitting the
        index after the last known one and raises on null, "error" raises on both,
        "null" leaves both null."""
        if self.handle_invalid == "null":
            return found
        value = F.col(self.column)
        fault = F.raise_error(F.concat(F.lit(f"unseen or null value in {self.column}: "), F.coalesce(value, F.lit("null"))))
        if self.handle_invalid == "keep":
            return F.when(value.isNull(), fault).otherwise(F.coalesce(found, F.lit(float(self.size)))).cast("double")
        return F.when(found.isNull(), fault).otherwise(found).cast("double")

    def apply(self, df: DataFrame) -> DataFrame:
        if self.labels is not None:
            return df.withColumn(self.output, self.index_column())
        # The dictionary holds no nulls, so a plain equi-join leaves null values unmatched.
        # A value holding most rows makes one join key hot; AQE splits that partition.
        lookup = self.table.select(F.col(self.column).alias("_cat_value"), F.col("index").alias("_cat_index"))
        joined = df.join(lookup, df[self.column] == lookup["_cat_value"], "left")
        return joined.withColumn(self.output, self._unknown(F.col("_cat_index"))).drop("_cat_value", "_cat_index")

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """(value, index) rows of this dictionary."""
        if self.table is not None:
            return self.table.select(self.column, "index")
        rows = [(label, float(i)) for i, label in enumerate(self.labels or [])]
        return spark.createDataFrame(rows, f"`{self.column}` string, index double")


def fit_category_index(
    df: DataFrame, column: str, output: str, handle_invalid: str = "keep", max_literal: int = MAX_LITERAL_CATEGORIES,
    rows: Column | None = None,
) -> CategoryIndex:
    """Fit a frequency-ranked dictionary of ``column``; small ones become a literal map."""
    counts = category_counts(df, column, rows)
    # At most max_literal + 1 rows reach the driver: enough to tell whether the
    # dictionary is small without a separate counting job.
    found = counts.limit(max_literal + 1).collect()
    if len(found) <= max_literal:
        ordered = sorted(found, key=lambda r: (-r["n_rows"], r[column]))
        return CategoryIndex(column, output, len(found), labels=[r[column] for r in ordered], handle_invalid=handle_invalid)
    table = reliable_checkpoint(category_dictionary(df, column, rows=rows))
    return CategoryIndex(column, output, table.count(), table=table, handle_invalid=handle_invalid)


def fill_with_means(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Cast to double and replace null or NaN with the given value."""
    return df.withColumns(
        {c: (F.coalesce(missing_as_null(F.col(c).cast("double")), F.lit(v)) if v is not None else F.col(c).cast("double"))
         for c, v in values.items()}
    )


def fit_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Means of non-null, non-NaN values, computed in one aggregation."""
    row = df.agg(*[F.avg(missing_as_null(F.col(c).cast("double"))).alias(c) for c in columns]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in columns}


def add_total(df: DataFrame, columns: list[str], out: str, offset: float = 1.0) -> DataFrame:
    """``out = sum(columns) + offset`` as a double; null if any part is null."""
    total = F.lit(float(offset))
    for c in columns:
        total = total + F.col(c).cast("double")
    return df.withColumn(out, total)


def as_double_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast columns to double; text that is not a number becomes null."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in columns})


@dataclass
class Preprocessing:
    """Fitted preprocessing: fill values, one category index, one total column."""

    fill_values: dict[str, float | None]
    category: CategoryIndex
    total_of: list[str] = field(default_factory=lambda: ["SibSp", "Parch"])
    total_col: str = "FamilySize"
    double_cols: list[str] = field(default_factory=lambda: ["Pclass"])

    def transform(self, df: DataFrame) -> DataFrame:
        out = fill_with_means(df, self.fill_values)
        out = self.category.apply(out)
        out = add_total(out, self.total_of, self.total_col)
        return as_double_columns(out, self.double_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """One small table of settings, fill values and (small) dictionary
        labels; a dictionary too large for a literal map gets its own table."""
        labels = self.category.labels
        row = (
            self.category.column, self.category.output, self.category.handle_invalid, self.category.size,
            self.total_col, list(self.total_of), list(self.double_cols),
            {c: v for c, v in self.fill_values.items()}, labels,
        )
        schema = (
            "column string, output string, handle_invalid string, size long, total_col string, "
            "total_of array<string>, double_cols array<string>, fill_values map<string,double>, labels array<string>"
        )
        spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/settings")
        if labels is None:
            self.category.dictionary(spark).write.mode("overwrite").parquet(f"{path}/categories")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Preprocessing | None":
        """What :meth:`save` wrote at ``path``; None if nothing was saved there."""
        settings = read_if_present(spark, f"{path}/settings")
        if settings is None:
            return None
        meta = settings.first()
        column = meta["column"]
        if meta["labels"] is not None:
            category = CategoryIndex(column, meta["output"], meta["size"], labels=list(meta["labels"]),
                                     handle_invalid=meta["handle_invalid"])
        else:
            table = spark.read.parquet(f"{path}/categories")
            category = CategoryIndex(column, meta["output"], meta["size"], table=table,
                                     handle_invalid=meta["handle_invalid"])
        return Preprocessing(
            dict(meta["fill_values"]), category, list(meta["total_of"]), meta["total_col"], list(meta["double_cols"])
        )


def fit_preprocessing(
    df: DataFrame,
    fill_cols: list[str] | tuple[str, ...] = ("Age", "Fare"),
    category_col: str = "Sex",
    index_col: str = "SexIndex",
    total_of: list[str] | tuple[str, ...] = ("SibSp", "Parch"),
    total_col: str = "FamilySize",
    double_cols: list[str] | tuple[str, ...] = ("Pclass",),
    handle_invalid: str = "keep",
    max_literal: int = MAX_LITERAL_CATEGORIES,
) -> Preprocessing:
    """Fit fill values (column means) and the category dictionary on ``df``
    in one scan: ``GROUPING SETS ((category), ())`` gives the per-value row
    counts and, in its grand-total row, the means. At most ``max_literal`` + 2
    rows reach the driver; a larger dictionary is ranked distributedly."""
    fill_cols = list(fill_cols)
    cat = F.col(category_col)
    stats = df.groupingSets([[cat], []], cat).agg(
        F.grouping_id().alias("_total"),
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(missing_as_null(F.col(c).cast("double"))).alias(f"_mean{i}") for i, c in enumerate(fill_cols)],
    )
    wanted = stats.filter((F.col("_total") == 1) | cat.isNotNull())
    rows = wanted.orderBy(F.desc("_total")).limit(max_literal + 2).collect()
    if rows and rows[0]["_total"] == 1:
        total, values = rows[0], rows[1:]
        means = {c: (None if total[f"_mean{i}"] is None else float(total[f"_mean{i}"])) for i, c in enumerate(fill_cols)}
    else:
        # An empty table has no grand-total row: nothing to average, nothing to index.
        values, means = rows, {c: None for c in fill_cols}
    if len(values) <= max_literal:
        ordered = sorted(values, key=lambda r: (-r["n_rows"], r[category_col]))
        category = CategoryIndex(
            category_col, index_col, len(values), labels=[r[category_col] for r in ordered], handle_invalid=handle_invalid
        )
    else:
        category = fit_category_index(df, category_col, index_col, handle_invalid, max_literal)
    return Preprocessing(means, category, list(total_of), total_col, list(double_cols))


def preprocess(df: DataFrame, **kwargs) -> DataFrame:
    """Fit preprocessing on ``df`` and apply it to ``df``: every row and column
    kept, fill columns filled, the index and total columns appended."""
    return fit_preprocessing(df, **kwargs).transform(df)
