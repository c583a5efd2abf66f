"""CSV files that land as one row per physical line: (file, line number, text).

Line 1 of each file is its header. Each data line is split with Spark's
regular-expression functions (see :mod:`tabular_insights.functions.csvtext`)
and matched to its file's header through a join on the file name -- the header
side has one row per file, so AQE broadcasts it when small and otherwise runs
a sort-merge join whose skewed partitions (one huge file) it splits. Nothing
here groups a whole file into one task: per-file results are aggregations
with partial aggregation before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabular_insights.functions.csvtext import split_csv_fields, strip_carriage_return
from tabular_insights.functions.numeric import DECIMAL_PATTERN, INTEGER_PATTERN, parse_decimal, parse_integer

FILE, LINE_NO, LINE = "file_name", "line_no", "line"
INT_RANGE = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class LineLayout:
    """Names of the file, line-number and text columns of a landed-lines table."""

    file: str = FILE
    line_no: str = LINE_NO
    text: str = LINE


def split_lines(lines: DataFrame, layout: LineLayout = LineLayout()) -> DataFrame:
    """Append ``_text`` (one trailing CR removed), ``_blank`` and ``_fields``."""
    text = strip_carriage_return(F.col(layout.text))
    return (
        lines.withColumn("_text", text)
        .withColumn("_blank", F.col("_text") == "")
        .withColumn("_fields", F.when(~F.col("_blank"), split_csv_fields(F.col("_text"))))
        .withColumn("_n_fields", F.coalesce(F.size("_fields"), F.lit(0)))
    )


def headers(split: DataFrame, layout: LineLayout = LineLayout()) -> DataFrame:
    """One row per file: its header names and field count (line 1)."""
    return split.filter(F.col(layout.line_no) == 1).select(
        F.col(layout.file).alias("_hfile"),
        F.col("_fields").alias("_header"),
        F.col("_n_fields").alias("_header_columns"),
    )


def header_lines(lines: DataFrame, layout: LineLayout = LineLayout(), keep: tuple[str, ...] = ()) -> DataFrame:
    """The raw header lines (line 1 of each file), for keeping across micro-batches, with the columns in ``keep``."""
    return lines.filter(F.col(layout.line_no) == 1).select(layout.file, layout.line_no, layout.text, *keep)


def data_lines_with_header(
    lines: DataFrame,
    layout: LineLayout = LineLayout(),
    known_headers: DataFrame | None = None,
    names: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Data lines (line number > 1) with their file's header attached. Headers
    come from ``lines`` itself, plus ``known_headers`` (raw header lines seen
    earlier, e.g. in previous micro-batches of a stream). The places of ``names``
    are looked up once per file, for :func:`with_named_fields`.

    Lines are split after the join, so that it moves their text only once."""
    data = lines.filter(F.col(layout.line_no) > 1)
    raw = header_lines(lines, layout)
    if known_headers is not None:
        raw = raw.unionByName(known_headers.select(layout.file, layout.line_no, layout.text)).dropDuplicates([layout.file])
    hdr = headers(split_lines(raw, layout), layout)
    if names:
        place = lambda name: (F.array_position("_header", name) - 1).cast("int")
        hdr = hdr.withColumn("_places", F.transform(F.array(*[F.lit(n) for n in names]), place))
    return split_lines(data.join(hdr, data[layout.file] == hdr["_hfile"], "left").drop("_hfile"), layout)


def header_has(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("_header"), F.lit(name)), F.lit(False))


def right_field_count() -> Column:
    return F.coalesce(F.col("_n_fields") == F.col("_header_columns"), F.lit(False))


def typed_value(text: Column, type_name: str) -> Column:
    """Parse field text by type, untrimmed; null when it does not parse (never an error)."""
    if type_name in ("int", "integer", "bigint", "long"):
        return parse_integer(text, "bigint" if type_name in ("bigint", "long") else "int")
    if type_name == "double":
        return parse_decimal(text, trim=False)
    return text


def typed_columns(schema: StructType) -> tuple[list[Column], Column]:
    """Typed columns for every schema field and the count of non-null fields that did
    not parse. Reads the ``_f_<name>`` columns added by :func:`with_named_fields`."""
    cols, bad = [], F.lit(0)
    for f in schema.fields:
        text = F.col(f"_f_{f.name}")
        value = typed_value(text, f.dataType.simpleString())
        cols.append(value.alias(f.name))
        bad = bad + F.when(text.isNotNull() & value.isNull(), 1).otherwise(0)
    return cols, bad.cast("int")


@dataclass(frozen=True)
class Rules:
    """Which fields a line needs, which must be integers and which must be decimals."""

    required: tuple[str, ...]
    required_if_present: tuple[str, ...]
    integers: dict[str, str]
    decimals: tuple[str, ...]


def invalid_reason(rules: Rules) -> Column:
    """Null for a valid non-blank data line; otherwise 'field_count',
    'missing_required' or 'bad_number', checked in that order. Reads the
    ``_f_<name>`` columns added by :func:`with_named_fields`."""
    missing = F.lit(False)
    for name in rules.required:
        missing = missing | F.col(f"_f_{name}").isNull()
    for name in rules.required_if_present:
        missing = missing | (header_has(name) & F.col(f"_f_{name}").isNull())
    bad = F.lit(False)
    for name, type_name in rules.integers.items():
        text = F.col(f"_f_{name}")
        bad = bad | (text.isNotNull() & typed_value(text, type_name).isNull())
    for name in rules.decimals:
        text = F.col(f"_f_{name}")
        bad = bad | (text.isNotNull() & typed_value(text, "double").isNull())
    return (
        F.when(F.col("_blank"), F.lit(None).cast("string"))
        .when(~right_field_count(), F.lit("field_count"))
        .when(missing, F.lit("missing_required"))
        .when(bad, F.lit("bad_number"))
    )


def with_named_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """Look each named field up once (``_f_<name>``), so that later checks and
    casts read a column instead of repeating the lookup. ``df`` comes from
    :func:`data_lines_with_header` with the same ``names``. One expression finds them
    all: a lookup per name would make generated code too long for the JVM to compile."""
    found = F.transform("_places", lambda place: F.get("_fields", place))
    return df.withColumn("_values", found).withColumns({f"_f_{n}": F.get("_values", F.lit(i)) for i, n in enumerate(names)})


def classify(
    lines: DataFrame,
    rules: Rules,
    layout: LineLayout = LineLayout(),
    known_headers: DataFrame | None = None,
    names: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Data lines with header attached, each rule field and each of ``names``
    looked up once as ``_f_<name>``, and ``_reason`` (null when valid or blank)."""
    wanted = list(dict.fromkeys([*rules.required, *rules.required_if_present, *rules.integers, *rules.decimals, *names]))
    data = with_named_fields(data_lines_with_header(lines, layout, known_headers, wanted), wanted)
    return data.withColumn("_reason", invalid_reason(rules))


def valid_only(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("_blank") & F.col("_reason").isNull())


def quarantine(classified: DataFrame, layout: LineLayout = LineLayout()) -> DataFrame:
    """Every invalid non-blank data line exactly as stored, with its reason."""
    bad = classified.filter(~F.col("_blank") & F.col("_reason").isNotNull())
    return bad.select(layout.file, layout.line_no, layout.text, F.col("_reason").alias("reason"))


def file_report(lines: DataFrame, rules: Rules, layout: LineLayout = LineLayout()) -> DataFrame:
    """Per file: header field count, lines, blank, valid, wrong field count,
    bad values and repeated lines (a non-blank data line equal to an earlier
    line of the same file, carriage returns ignored)."""
    split = split_lines(lines, layout)
    hdr = headers(split, layout)
    classified = classify(lines, rules, layout)
    per_file = classified.groupBy(layout.file).agg(
        F.count_if(F.col("_blank")).alias("blank"),
        F.count_if(~F.col("_blank") & F.col("_reason").isNull()).alias("valid"),
        F.count_if(F.col("_reason") == "field_count").alias("wrong_field_count"),
        F.count_if(F.col("_reason").isin("missing_required", "bad_number")).alias("bad_value"),
    )
    # Repeats: per (file, text) group, every non-blank data line except a first
    # occurrence that is itself a data line.
    groups = split.groupBy(layout.file, "_text").agg(
        F.count_if((F.col(layout.line_no) > 1) & ~F.col("_blank")).alias("_data"),
        F.min(layout.line_no).alias("_first"),
    )
    repeats = groups.groupBy(layout.file).agg(
        F.sum(F.when(F.col("_data") > 0, F.col("_data") - F.when(F.col("_first") > 1, 1).otherwise(0)).otherwise(0)).alias(
            "repeated"
        )
    )
    totals = split.groupBy(layout.file).agg(F.count(F.lit(1)).alias("lines"))
    out = (
        totals.join(hdr, totals[layout.file] == hdr["_hfile"], "left")
        .join(per_file, layout.file, "left")
        .join(repeats, layout.file, "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        layout.file,
        F.col("_header_columns").cast("int").alias("header_columns"),
        F.col("lines").cast("long"),
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in ("blank", "valid", "wrong_field_count", "bad_value", "repeated")],
    )


def inferred_types(lines: DataFrame, layout: LineLayout = LineLayout()) -> DataFrame:
    """Per file and header column, the narrowest of int, bigint, double, string
    that holds every non-null field of that column in the file's non-blank data
    lines with the header's field count."""
    split = split_lines(lines, layout)
    hdr = headers(split, layout)
    data = data_lines_with_header(lines, layout).filter(~F.col("_blank") & right_field_count())
    cells = data.select(layout.file, F.posexplode("_fields").alias("_pos0", "_value"))
    value = F.col("_value")
    is_int = value.rlike(INTEGER_PATTERN)
    as_long = F.when(is_int, value.try_cast("bigint"))
    flags = cells.filter(value.isNotNull()).groupBy(layout.file, "_pos0").agg(
        F.bool_and(is_int & as_long.between(*INT_RANGE)).alias("_all_int"),
        F.bool_and(is_int & as_long.isNotNull()).alias("_all_long"),
        F.bool_and(value.rlike(DECIMAL_PATTERN)).alias("_all_double"),
    )
    columns = hdr.select(F.col("_hfile").alias(layout.file), F.posexplode("_header").alias("_pos0", "column_name"))
    out = columns.join(flags, [layout.file, "_pos0"], "left")
    kind = (
        F.when(F.col("_all_int"), F.lit("int"))
        .when(F.col("_all_long"), F.lit("bigint"))
        .when(F.col("_all_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return out.select(layout.file, (F.col("_pos0") + 1).cast("int").alias("position"), "column_name", kind.alias("inferred_type"))


def copied_files(lines: DataFrame, layout: LineLayout = LineLayout()) -> DataFrame:
    """Files that repeat another file line for line, with the smallest name among their copies.

    Files are grouped by a fingerprint (line count and two independent sums of
    per-line hashes of (line number, text)); each member is then checked line
    by line against the group's smallest name, so a hash collision can never
    report a false copy."""
    h1 = F.xxhash64(F.col(layout.line_no), F.col(layout.text)).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col(layout.text), F.col(layout.line_no), F.lit("second")).cast("decimal(38,0)")
    prints = lines.groupBy(layout.file).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    first = prints.groupBy("lines", "_h1", "_h2").agg(F.min(layout.file).alias("same_as"), F.count(F.lit(1)).alias("_n"))
    candidates = prints.join(first.filter(F.col("_n") > 1), ["lines", "_h1", "_h2"]).filter(
        F.col(layout.file) != F.col("same_as")
    ).select(layout.file, "same_as", "lines")
    # Line-by-line check of each candidate against its group's first file.
    mine = lines.select(F.col(layout.file), F.col(layout.line_no), F.col(layout.text).alias("_mine"))
    theirs = lines.select(F.col(layout.file).alias("same_as"), F.col(layout.line_no), F.col(layout.text).alias("_theirs"))
    paired = candidates.select(layout.file, "same_as").join(mine, layout.file).join(theirs, ["same_as", layout.line_no], "left")
    mismatched = paired.filter(~F.col("_mine").eqNullSafe(F.col("_theirs"))).select(layout.file).distinct()
    return candidates.join(mismatched, layout.file, "left_anti")
