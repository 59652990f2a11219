"""Corpus table readers and helpers shared by the named queries and pipeline stages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.llm.mixing import Mix, cycled_weights, mix_sources
from leadrank.llm.text import word_count
from leadrank.sources.inputs import ensure_scan_parallelism

# Weights assigned to the sources in code-point order, cycled as needed.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return ensure_scan_parallelism(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.col("quality").alias("label"))


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def mix_by_source(documents: DataFrame) -> Mix:
    """Build a mix sized to the corpus word count, weighting ``source`` by ``SOURCE_WEIGHTS``."""
    doc_sizes = documents.select(
        "doc_id", word_count("text").alias("size"), F.array("source").alias("sources")
    )
    return mix_sources(doc_sizes, partial(cycled_weights, cycle=SOURCE_WEIGHTS))
