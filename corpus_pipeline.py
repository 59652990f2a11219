"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadrank.llm import stages
from leadrank.sources.scratch import as_scratch_table

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("line_dedup", stages.drop_repeated_lines),
    ("jaccard_join", stages.drop_near_duplicates),
    ("source_mixing", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = as_scratch_table(stage(spark, docs, sf_dir), name)
    return docs
