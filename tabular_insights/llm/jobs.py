"""The operators applied to the corpus tables ``documents``, ``labels``, ``benchmark`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.byte_bpe import read_ranks, token_digests
from tabular_insights.llm.decontamination import contamination
from tabular_insights.llm.exact_dedup import mark_copies
from tabular_insights.llm.language_id import fit_languages, language_of
from tabular_insights.llm.licenses import license_scan
from tabular_insights.llm.near_dedup import near_duplicates
from tabular_insights.llm.simhash import similar_fingerprints
from tabular_insights.llm.toxicity import fit_toxicity, toxicity
from tabular_insights.llm.whitening import fit_whitening, whiten
from tabular_insights.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold for held-out tests, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the other third."""
    docs, held_out = read_table(spark, folder, "documents"), _fold(3) == 1
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels; ``held_out`` marks the other fifth."""
    docs, held_out = read_table(spark, folder, "documents"), _fold(5) == 0
    index = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), index).alias("found")).select("doc_id", "held_out", "found.*")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """What every document says about its licence."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", license_scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, folder, "documents"), length=2)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of the benchmark."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal ones."""
    return mark_copies(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens, and of the text decoded from them."""
    return token_digests(read_table(spark, folder, "documents"), read_ranks())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that they form."""
    return similar_fingerprints(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every finite embedding along the eight strongest components of all of them, in steps of 1/1024."""
    known = "embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND abs(c) < double('Infinity'))"
    fixed = F.expr("transform(embedding, c -> floor(1024D * c) + 100000)").alias("vector")
    vectors = read_table(spark, folder, "embeddings").where(known).select("vec_id", fixed)
    return whiten(vectors, fit_whitening(vectors))
