"""From raw documents to training tokens: each stage works on what the one before it kept.

``run`` writes every stage's result as Parquet under the session's shared checkpoint folder and reads
it again for the next one, so that a lost executor costs at most the stage it worked on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.byte_bpe import encode_checked, read_ranks
from tabular_insights.llm.decontamination import drop_contaminated
from tabular_insights.llm.exact_dedup import drop_copies
from tabular_insights.llm.near_dedup import drop_near_duplicates
from tabular_insights.llm.toxicity import drop_toxic, fit_toxicity
from tabular_insights.sources.scratch import fresh_path
from tabular_insights.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't resemble toxic labelled ones."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by sharing 80 % of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids``, and whether decoding them gives the text back."""
    found = docs.select("doc_id", encode_checked(F.col("text"), read_ranks()).alias("found"))
    return found.select("doc_id", F.size("found.token_ids").alias("n_tokens"), "found.token_ids", "found.round_trip")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
