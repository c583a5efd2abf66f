"""The exploration job: profile the raw manifest, preprocess it and run the
thirteen numbered analyses over the preprocessed table.

One scan reduces the manifest to cells (see :mod:`tabular_insights.operators.cells`), from which the
profiles, the fill values, all segment reports, the cohorts and the correlations are aggregated. Only the
age distributions and the number of distinct ids take a scan of their own. :func:`explore` returns the reports by name;
:func:`explore_job` stacks them into one long table of (report, segment,
measure, value) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.bands import ten_year_band
from tabular_insights.functions.numeric import missing_as_null, round_half_away
from tabular_insights.operators import profile
from tabular_insights.operators.cells import cell_correlations, describe_cells, fill_cells, to_cells
from tabular_insights.operators.features import add_total, as_double_columns, fit_category_index
from tabular_insights.operators.segments import segments_in_one_pass, top_segments
from tabular_insights.plans import profiling, reports
from tabular_insights.plans.passengers import ID, LABEL, labelled


# The columns whose combinations make up the cells.
CELL_KEYS = [LABEL, "Pclass", "Sex", "SibSp", "Parch", "Embarked"]

# The two cohorts: from which age, below which one, and what else their members have in common.
COHORTS = {
    "rose": (17, 18, {"Parch": 1, "SibSp": 0, "Sex": "female", "Pclass": 1, LABEL: 1}),
    "jack": (19, 21, {"Parch": 0, "SibSp": 0, "Sex": "male", "Pclass": 3, LABEL: 0}),
}

# The key sets of the segment analyses, all answered by one grouping-sets pass.
SEGMENT_KEYS = {
    "class": ["Pclass"],
    "band": [reports.AGE_GROUP],
    "survived": [LABEL],
    "port": ["Embarked"],
    "sex": ["Sex"],
    "family": ["FamilySize"],
    "class_sex": ["Pclass", "Sex"],
    "class_port": ["Pclass", "Embarked"],
}


def explore(raw: DataFrame) -> dict[str, DataFrame]:
    """All profiles and the thirteen analyses of a raw manifest, by report name."""
    predicates = {name: F.count_if((F.col("Age") >= low) & (F.col("Age") < high)) for name, (low, high, _) in COHORTS.items()}
    age_known = missing_as_null(F.col("Age").cast("double")).isNotNull().alias("age_known")
    others = [c for c in raw.columns if c not in (*CELL_KEYS, "Age", "Fare")]
    cells = to_cells(reports.with_age_group(raw), [*CELL_KEYS, age_known, F.col(reports.AGE_GROUP).alias("band")], ["Age", "Fare"], others, predicates)
    out: dict[str, DataFrame] = {
        "row_count": cells.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.lit(raw.agg(F.count_distinct(ID)).first()[0]).cast("long").alias("distinct_ids")),
        "null_counts": cells.agg(*(F.coalesce(F.sum(F.col("n") - F.col(f"n_{c}")), F.lit(0)).alias(c) for c in raw.columns)),
        "describe": describe_cells(cells, profiling.DESCRIBED),
        "age_stats": profile.distribution_all_groupings(raw, "Age", ["Pclass", "Sex"], profiling.AGE_GROUPINGS),
    }
    means = cells.agg(*(F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(c) for c in ("Age", "Fare"))).first().asDict()
    prepared = as_double_columns(add_total(fill_cells(cells, means), ["SibSp", "Parch"], "FamilySize"), ["Pclass"])
    prepared = prepared.withColumn(reports.AGE_GROUP, F.when(F.col("age_known"), F.col("band")).otherwise(ten_year_band(F.lit(means["Age"]).cast("double"))))
    survival = F.try_divide(F.sum(f"sum_{LABEL}"), F.sum(f"n_{LABEL}"))
    seg = segments_in_one_pass(
        prepared,
        SEGMENT_KEYS,
        {
            "AverageFare": round_half_away(F.try_divide(F.sum("sum_Fare"), F.sum("n_Fare"))),
            "SurvivalPercentage": round_half_away(survival * 100),
            "TotalPassengers": F.sum("n"),
            "SurvivalFraction": survival,
        },
    )
    indexed = fit_category_index(cells, "Sex", "SexIndex", "null", rows=F.col("n")).apply(prepared)
    indexed = indexed.withColumns({f"{part}_{c}": F.col(c) ** power * F.col("n") for c in ("FamilySize", "SexIndex") for part, power in (("sum", 1), ("sq", 2))})

    def cohort(name: str) -> DataFrame:
        """Its members by stored and by filled age; a missing age fits every range while it is missing."""
        low, high, equals = COHORTS[name]
        members = cells.where(reduce(Column.__and__, (F.col(c) == value for c, value in equals.items())))
        missing, filled = F.when(~F.col("age_known"), F.col("n")).otherwise(0), low <= (means["Age"] or 0) < high
        count = lambda column: F.coalesce(F.sum(column), F.lit(0))
        return members.agg(count(F.col(name) + (missing if filled else 0)).alias("filled_count"), count(F.col(name) + missing).alias("raw_count"))

    def ordered(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.orderBy(*[F.asc_nulls_first(k) for k in keys])

    rate = F.col("SurvivalPercentage").alias("SurvivalRate")
    out.update(
        {
            "1_fare_by_class": ordered(seg["class"].select("Pclass", "AverageFare"), ["Pclass"]),
            "2_survival_pct_by_class": ordered(seg["class"].select("Pclass", "SurvivalPercentage"), ["Pclass"]),
            "2_top_survival_class": top_segments(seg["class"], "SurvivalPercentage", ["Pclass"]).select(
                "Pclass", "SurvivalPercentage"
            ),
            "3_cohort_rose": cohort("rose"),
            "4_cohort_jack": cohort("jack"),
            "5_age_band_stats": ordered(
                seg["band"].select(reports.AGE_GROUP, "AverageFare", "SurvivalPercentage", "TotalPassengers"),
                [reports.AGE_GROUP],
            ),
            "5_top_survival_age_band": top_segments(seg["band"], "SurvivalPercentage", [reports.AGE_GROUP]).select(
                reports.AGE_GROUP, "SurvivalPercentage"
            ),
            "6_value_counts_survived": seg["survived"].select(LABEL, F.col("TotalPassengers").alias("count")),
            "6_value_counts_class": seg["class"].select("Pclass", F.col("TotalPassengers").alias("count")),
            "6_value_counts_port": seg["port"].select("Embarked", F.col("TotalPassengers").alias("count")),
            "7_target_correlations": cell_correlations(indexed, LABEL, reports.CORRELATED),
            "8_survival_by_sex": seg["sex"].select("Sex", rate, "TotalPassengers", "SurvivalFraction"),
            "9_survival_by_port": seg["port"].select("Embarked", rate, "AverageFare", "TotalPassengers", "SurvivalFraction"),
            "10_survival_by_class": seg["class"].select("Pclass", rate, "TotalPassengers", "SurvivalFraction"),
            "11_family_size_counts": seg["family"].select("FamilySize", "TotalPassengers"),
            "12_fare_by_class_sex": seg["class_sex"].select("Pclass", "Sex", "AverageFare", "TotalPassengers", rate),
            "13_fare_by_class_port": ordered(
                seg["class_port"].select("Pclass", "Embarked", "AverageFare", "TotalPassengers", rate),
                ["Pclass", "Embarked"],
            ),
        }
    )
    return out


# Key columns of each report, for stacking; every other column is a measure.
_KEYS = {
    "row_count": [],
    "describe": ["column_name"],
    "null_counts": [],
    "age_stats": ["grouping", "Pclass", "Sex"],
}


def stack(name: str, df: DataFrame) -> DataFrame:
    """(report, segment, measure, value, text) rows: the segment is the report's key
    values as ``key=value`` text, numeric measures are doubles in ``value``, and
    others, such as the least and greatest text of a column, are in ``text``."""
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")}
    if name in _KEYS:
        keys = _KEYS[name]
    else:
        keys = [c for c in df.columns if c not in numeric or c in ("Pclass", "FamilySize", LABEL)]
    keys = [k for k in keys if k in df.columns]
    values = [c for c in df.columns if c not in keys]
    segment_text = F.concat_ws(
        ", ", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("null"))) for k in keys]
    ) if keys else F.lit("all")
    rows = F.array(*[
        F.struct(
            F.lit(v).alias("measure"),
            (F.col(v) if v in numeric else F.lit(None)).cast("double").alias("value"),
            (F.lit(None) if v in numeric else F.col(v)).cast("string").alias("text"),
        )
        for v in values
    ])
    return df.select(F.lit(name).alias("report"), segment_text.alias("segment"), F.inline(rows))


def explore_job(spark: SparkSession, folder: str) -> DataFrame:
    """All profiles and analyses of the labelled manifest as one long table."""
    frames = [stack(name, df) for name, df in explore(labelled(spark, folder)).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
