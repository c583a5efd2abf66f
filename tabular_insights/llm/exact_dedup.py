"""Exact deduplication that no hot group of copies can overload.

Copies are first merged where they lie (Spark's partial aggregation), then within
salted digest groups, and last the few winners of the salts are merged per digest.
The full normalised text is part of every grouping key, so a digest only routes
rows: two texts count as copies because they are equal, not because their digests are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``digest``, ``check`` (a second hash), ``keep_id`` (smallest id) and ``group_size``.

    A group of any size reaches a task as at most one row per input partition and salt,
    since equal texts are merged before they are shuffled."""
    content = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), content.alias("content"), F.pmod(F.xxhash64(id_col), F.lit(salts)).alias("salt"))
    digest = F.sha2("content", 256).alias("digest")
    salted = rows.groupBy(digest, "salt", "content").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("size"))
    merged = salted.groupBy("digest", "content").agg(F.min("id").alias("keep_id"), F.sum("size").alias("group_size"))
    return merged.select("digest", F.xxhash64("content").alias("check"), "keep_id", "group_size")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row stays for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    One row comes back per input row. Null text equals empty text, and texts that differ
    only in the length or kind of white-space runs are equal. The smallest id of equal texts
    stays; rows repeated with that id all stay, and null ids stay only if the whole group has none.
    Other columns of ``docs`` are ignored."""
    content = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(content, 256).alias("text_sha256"), F.xxhash64(content).alias("check"))
    repeated = copy_groups(docs, id_col, text_col).where("group_size > 1").withColumnRenamed("digest", "text_sha256")
    return rows.join(repeated, ["text_sha256", "check"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, one with the smallest id; columns unchanged.

    Rows are chosen themselves, not by their ids, so ids may be null or repeated: a null id stays only if
    the whole group has none. Copies are merged where they lie before they are shuffled."""
    content = normalised(F.col(text_col))
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col).isNull(), F.col(id_col)).alias("rank"), F.sha2(content, 256).alias("digest"), F.xxhash64(content).alias("check"))
    return rows.groupBy("digest", "check").agg(F.min_by("row", "rank").alias("row")).select("row.*")
