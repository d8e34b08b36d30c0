"""Queries over a folder of input tables, each with the operator's production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.benchmark_windows import benchmark_matches
from panelcast.llm.filter_audit import audit_filters
from panelcast.llm.language_profiles import identify_languages
from panelcast.llm.licenses import scan_licenses
from panelcast.llm.line_rules import clean_lines
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.personal_data import personal_data_report
from panelcast.llm.sequence_packing import pack_documents
from panelcast.llm.token_blocks import read_token_blocks, token_documents, write_token_blocks
from panelcast.llm.token_lengths import token_length_report
from panelcast.llm.weak_quality import score_quality
from panelcast.session import fresh_output_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data_report(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each stays."""
    return near_duplicate_groups(_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the place of each item."""
    return benchmark_matches(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    return scan_licenses(_documents(spark, data_dir))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of document lengths in tokens, with totals for every context limit."""
    return token_length_report(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of 1024 tokens."""
    return pack_documents(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and which ones can measure the predictions."""
    return identify_languages(_documents(spark, data_dir))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated and odd text in every document, and whether its good lines suffice to keep it."""
    return clean_lines(_documents(spark, data_dir).select("doc_id", "text")).drop("text", "clean_text")


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from votes of simple heuristics."""
    return score_quality(_documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they can run."""
    return audit_filters(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def binary_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the packed token files, as read back from them."""
    path = fresh_output_dir(spark, "token-blocks")
    write_token_blocks(_documents(spark, data_dir), path)
    docs = token_documents(read_token_blocks(spark, path))
    return docs.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32")
