"""Landed passenger manifest files: parsing, validation, quarantine and loading.

Manifest CSV files land as rows of (file_name, line_no, line, created_at,
received_at). A file is labelled when its header names ``Survived``. The load
keeps, per passenger, the newest valid line -- latest ``created_at``, then
``received_at``, then the greater file name and line number -- so a file that
lands late never overrides a version created after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.operators import landed_csv as lc
from tabular_insights.operators.upsert import VERSION, merge_newest, newest_per_key
from tabular_insights.plans.passengers import (
    ID,
    LABEL,
    PASSENGER_COLUMNS,
    PASSENGER_SCHEMA,
    LABELLED,
    MANIFEST_LINES,
    UNLABELLED,
    UNLABELLED_COLUMNS,
    labelled,
    manifest_lines,
)
from tabular_insights.sources.scratch import fresh_path
from tabular_insights.sources.snapshots import SnapshotTable
from tabular_insights.sources.tables import read_if_present, table_path

PASSENGER_LINE_RULES = lc.Rules(
    required=("PassengerId", "Pclass", "SibSp", "Parch", "Name", "Sex", "Ticket"),
    required_if_present=("Survived",),
    integers={"PassengerId": "bigint", "Survived": "int", "Pclass": "int", "SibSp": "int", "Parch": "int"},
    decimals=("Age", "Fare"),
)
VERSION_ORDER = ["created_at", "received_at", "file_name", "line_no"]
SOURCE = "updated_from"
IS_LABELLED = "is_labelled"


def classified_lines(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Data lines with their header, looked-up fields and the reason each is invalid (null when valid)."""
    return lc.classify(lines, PASSENGER_LINE_RULES, known_headers=known_headers, names=PASSENGER_COLUMNS)


def manifest_parse_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank data line with the right field count, fields as text by header name."""
    data = lc.data_lines_with_header(manifest_lines(spark, folder), names=PASSENGER_COLUMNS)
    ok = lc.with_named_fields(data.filter(~F.col("_blank") & lc.right_field_count()), PASSENGER_COLUMNS)
    return ok.select("file_name", "line_no", *[F.col(f"_f_{c}").alias(c) for c in PASSENGER_COLUMNS])


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with the right field count, typed by the passenger schema, with
    ``bad_fields`` counting non-null fields that did not parse."""
    data = lc.data_lines_with_header(lines, names=PASSENGER_COLUMNS)
    ok = lc.with_named_fields(data.filter(~F.col("_blank") & lc.right_field_count()), PASSENGER_COLUMNS)
    cols, bad = lc.typed_columns(PASSENGER_SCHEMA)
    return ok.select("file_name", "line_no", bad.alias("bad_fields"), *cols)


def manifest_parse_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank data line with the right field count, typed, with its count of bad fields."""
    return typed_lines(manifest_lines(spark, folder))


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and header column, the type that type inference would give."""
    return lc.inferred_types(manifest_lines(spark, folder))


def manifest_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: valid, blank, malformed and repeated line counts."""
    return lc.file_report(manifest_lines(spark, folder), PASSENGER_LINE_RULES)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Invalid non-blank data lines as stored, with the reason."""
    return lc.quarantine(classified_lines(lines))


def manifest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that cannot be loaded, as stored, with the reason; written to
    its own table and read back from there."""
    path = fresh_path(spark, "manifest-quarantine")
    quarantined_lines(manifest_lines(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that repeat another file line for line, with the first copy's name."""
    return lc.copied_files(manifest_lines(spark, folder))


# Loading
def staged_lines(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line as a load needs it: the typed columns, the version,
    whether its file is labelled, and for an invalid line the reason and its text."""
    cols, _ = lc.typed_columns(PASSENGER_SCHEMA)
    reason = F.col("_reason")
    return classified_lines(lines, known_headers).filter(~F.col("_blank")).select(
        *cols, F.col("file_name").alias(SOURCE), *VERSION_ORDER, lc.header_has(LABEL).alias(IS_LABELLED),
        reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"),
    )


def staged_quarantine(staged: DataFrame) -> DataFrame:
    """The invalid lines among staged ones, as stored, with the reason."""
    return staged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def valid_versions(lines: DataFrame, is_labelled: bool) -> DataFrame:
    """Valid lines of labelled (or unlabelled) files, typed, with their version columns."""
    keep = PASSENGER_COLUMNS if is_labelled else UNLABELLED_COLUMNS
    valid = staged_lines(lines).filter(F.col("reason").isNull() & (F.col(IS_LABELLED) == is_labelled))
    return valid.select(*keep, SOURCE, *VERSION_ORDER)


def newest_staged(staged: DataFrame) -> DataFrame:
    """The newest valid line per passenger, of labelled and of unlabelled files, in one aggregation."""
    valid = staged.filter(F.col("reason").isNull())
    return newest_per_key(valid, [IS_LABELLED, ID], VERSION_ORDER, [*PASSENGER_COLUMNS, SOURCE, IS_LABELLED])


def newest_lines(lines: DataFrame, is_labelled: bool) -> DataFrame:
    """The newest valid line per passenger among labelled (or unlabelled) files."""
    return newest_staged(staged_lines(lines)).filter(F.col(IS_LABELLED) == is_labelled)


def as_versioned(table: DataFrame, columns: list[str]) -> DataFrame:
    """A manifest as the starting point of a load. A table written by an
    earlier load already has one row per id and carries its source and
    version; a raw manifest gets its repeats collapsed (rows sharing an id are
    copies) and no source or version."""
    if VERSION in table.columns:
        return table.select(*columns, SOURCE, VERSION)
    collapsed = table.dropDuplicates([ID])
    version_type = "struct<created_at:timestamp,received_at:timestamp,file_name:string,line_no:bigint>"
    return collapsed.select(*columns, F.lit(None).cast("string").alias(SOURCE), F.lit(None).cast(version_type).alias(VERSION))


def merge_manifest(current: DataFrame, newest: DataFrame, is_labelled: bool) -> DataFrame:
    """The manifest after applying the newest valid line of each passenger (see
    :func:`newest_staged`); keeps the version columns so later loads can compare against them."""
    columns = PASSENGER_COLUMNS if is_labelled else UNLABELLED_COLUMNS
    updates = newest.filter(F.col(IS_LABELLED) == is_labelled)
    return merge_newest(as_versioned(current, columns), updates, ID, columns, [SOURCE])


def published(table: DataFrame, is_labelled: bool) -> DataFrame:
    """A loaded manifest as published: the source of each row's version and the passenger columns."""
    columns = PASSENGER_COLUMNS if is_labelled else UNLABELLED_COLUMNS
    return table.select(SOURCE, *columns)


def append_new_quarantined(spark: SparkSession, quarantined: DataFrame, path: str) -> None:
    """Append quarantined lines not already in the quarantine table at ``path``,
    so loading the same landed files twice quarantines each line once."""
    existing = read_if_present(spark, path)
    if existing is not None:
        quarantined = quarantined.join(existing.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    quarantined.write.mode("append").parquet(path)


def retracted_path(labelled_root: str) -> str:
    """Where a labelled manifest keeps the names of files taken back out of it."""
    return f"{labelled_root.rstrip('/')}/retracted"


def retracted_files(spark: SparkSession, labelled_root: str) -> DataFrame | None:
    """The ``file_name`` of each file taken back out of the manifest, or None if there was never one."""
    names = read_if_present(spark, retracted_path(labelled_root), "file_name string")
    return None if names is None else names.distinct()


def ingest_manifests(
    spark: SparkSession,
    landing_path: str,
    labelled_root: str | None,
    unlabelled_root: str | None,
    quarantine_path: str,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Load landed lines (a Parquet table of manifest lines) into the labelled
    and unlabelled snapshot tables: quarantine invalid lines (appended to
    ``quarantine_path``), upsert the newest version of each passenger, and
    commit each merged table as a new snapshot, all or nothing. A table whose
    root is None is left out, and so are files retracted from the labelled one."""
    landed = spark.read.parquet(landing_path)
    retracted = None if labelled_root is None else retracted_files(spark, labelled_root)
    if retracted is not None:
        landed = landed.join(retracted, "file_name", "left_anti")
    # Parsed once for the quarantine and the versions, which serve both merges.
    staged = staged_lines(landed).persist()
    newest = newest_staged(staged).persist()
    results = []
    try:
        append_new_quarantined(spark, staged_quarantine(staged), quarantine_path)
        for root, is_labelled in ((labelled_root, True), (unlabelled_root, False)):
            if root is None:
                results.append(None)
                continue
            table = SnapshotTable(spark, root)
            current = table.current_version()
            if current is None:
                raise FileNotFoundError(f"no committed snapshot under {root}")
            written = table.write(merge_manifest(table.read(current), newest, is_labelled), version=current + 1)
            results.append(published(table.read(written), is_labelled))
    finally:
        newest.unpersist()
        staged.unpersist()
    return results[0], results[1]


def seed_snapshot(spark: SparkSession, path: str, name: str) -> str:
    """A new snapshot table whose first version is the Parquet table at ``path`` (adopted, not copied)."""
    root = fresh_path(spark, name)
    SnapshotTable(spark, root).adopt(path, version=1)
    return root


def manifest_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files into snapshot tables that start from both
    manifests (which are only read); the labelled result."""
    lab = seed_snapshot(spark, table_path(folder, LABELLED), "passengers")
    unl = seed_snapshot(spark, table_path(folder, UNLABELLED), "unlabelled-passengers")
    out, _ = ingest_manifests(
        spark, table_path(folder, MANIFEST_LINES), lab, unl, fresh_path(spark, "manifest-quarantine")
    )
    return out


def manifest_ingest_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed unlabelled files into a snapshot table that starts from the unlabelled manifest."""
    unl = seed_snapshot(spark, table_path(folder, UNLABELLED), "unlabelled-passengers")
    _, out = ingest_manifests(
        spark, table_path(folder, MANIFEST_LINES), None, unl, fresh_path(spark, "manifest-quarantine")
    )
    return out


def change_log(current: DataFrame, lines: DataFrame) -> DataFrame:
    """For passengers of ``current`` whose newest landed version differs in at
    least one column: the differing column names (header order), and the
    winning line's file and creation time."""
    base = current.dropDuplicates([ID])
    newest = newest_lines(lines, True)
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in PASSENGER_COLUMNS])
    n = newest.select(ID, *[F.col(c).alias(f"n_{c}") for c in PASSENGER_COLUMNS if c != ID], SOURCE, VERSION)
    joined = b.join(n, b[f"b_{ID}"] == n[ID], "inner")
    flags = [F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in PASSENGER_COLUMNS if c != ID]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    out = joined.select(
        F.col(ID), changed.alias("changed"), F.col(SOURCE).alias("file_name"), F.col(f"{VERSION}.created_at").alias("created_at")
    )
    return out.filter(F.size("changed") > 0)


def manifest_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns the newest landed version changes for passengers already in the manifest."""
    return change_log(labelled(spark, folder), manifest_lines(spark, folder))
