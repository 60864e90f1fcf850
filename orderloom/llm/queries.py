"""The operators applied to whole tables of a data root, with their production parameters.

Each job takes ``(spark, root)``; jobs that read tokenizer vocabularies take the
folder that holds them as a third argument, by default ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (decontamination, language, license_scan, line_quality, main_text, near_copies, packing, sharding,
                           source_audit, token_counts, url_filter, warc)
from orderloom.session import scratch_path
from orderloom.sources.tables import read_table


def vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read_table(spark, root, "pages"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_copies.group_near_copies(read_table(spark, root, "documents"), size=2, percent=80).drop("node", "root")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(read_table(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back, repeated payloads as revisits."""
    return warc.archive_pages(read_table(spark, root, "pages"), scratch_path(spark, "warc"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics and keep verdict of every document."""
    return line_quality.assess_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens placed in sequences of 1024."""
    return packing.pack_documents(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken", tokenizers))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    return decontamination.audit_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json", tokenizers))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which terms stand out."""
    return source_audit.audit_sources(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal size."""
    return sharding.shard_documents(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
