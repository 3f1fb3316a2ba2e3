"""Jobs over the tables of text data: job(spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnings_panel.llm import (
    centroid_clusters,
    filter_audit,
    language_id,
    latent_search,
    license_scan,
    line_runs,
    page_text,
    quality_rules,
    repeated_units,
    shingle_join,
    source_mix,
    suffix_index,
    web_archive,
)
from earnings_panel.sources.tables import checkpoint_root, read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, tables_dir, "documents")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are at least 85 percent alike."""
    return shingle_join.similar_groups(documents(spark, tables_dir), size=4, percent=85)


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document has."""
    return line_runs.without_repeated_runs(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return repeated_units.without_repeated_passages(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.document_languages(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    return quality_rules.judged_documents(documents(spark, tables_dir))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur twice in the corpus."""
    return suffix_index.without_repeated_strings(documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    checkpoint_root(spark)
    return page_text.extracted(read_table(spark, tables_dir, "pages"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies of documents drawn for a mixture with tempered source weights."""
    return source_mix.mixture(documents(spark, tables_dir))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements found in every document."""
    return license_scan.scanned(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, paraphrased ones included."""
    return latent_search.benchmark_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters keep and remove at every step of every order."""
    return filter_audit.audited(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest centroid of every embedding."""
    checkpoint_root(spark)
    return centroid_clusters.clustered(read_table(spark, tables_dir, "embeddings"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of archives written from all web pages, read back."""
    checkpoint_root(spark)
    return web_archive.archived(read_table(spark, tables_dir, "pages"))
