"""Turns raw documents into a training mixture, stage by stage.

Each stage takes the documents that the one before kept, with all their columns,
and is written as Parquet before the next one reads it, so a lost executor
never repeats an earlier stage. The last stage gives the mixture: one row per
drawn copy of a document, with its text.

Documents without text or letters are in no known language and go in the first
stage. Of rows with equal doc_ids all are treated alike. An empty table gives an
empty mixture.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnings_panel.llm import language_id, latent_search, line_runs, shingle_join, source_mix
from earnings_panel.sources.tables import checkpoint_root, new_work_dir, read_table

# Below this share of a document's bytes, no language is taken as certain.
LEAST_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language; the others get the language found in their text."""
    checkpoint_root(spark)
    found = language_id.identified(docs, F.lit(True)).where(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    ).select(F.col("doc_id").alias("known_doc"), "lang_pred").dropDuplicates(["known_doc"])
    # The documents may have columns of the same names.
    columns = [found["lang_pred"].alias(name) if name == "lang" else docs[name] for name in docs.columns]
    return docs.join(found, docs["doc_id"] == found["known_doc"]).select(*columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes runs of lines that an earlier document has."""
    checkpoint_root(spark)
    return line_runs.documents_without_repeated_runs(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near copies."""
    checkpoint_root(spark)
    return shingle_join.one_document_per_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    checkpoint_root(spark)
    return latent_search.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for the mixture, with their texts, in its order by ``position``."""
    checkpoint_root(spark)
    texts = docs.select("doc_id", "text").dropDuplicates(["doc_id"])
    return source_mix.mixture(docs).join(texts, "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", identify_languages),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, sf_dir)
        path = f"{folder}/{number}"
        made.write.parquet(path)
        docs = spark.read.schema(made.schema).parquet(path)
    return docs
