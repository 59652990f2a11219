"""Queries that run corpus operators on whole tables. Each takes a session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.llm.bounds import maybe_broadcast
from leadrank.llm.compression_bands import (
    QUALITY_METRICS_TYPE,
    WordCounts,
    apply_quality_rules,
)
from leadrank.llm.cross_entropy import cross_entropy_difference
from leadrank.llm.jaccard import jaccard_join
from leadrank.llm.line_dedup import remove_repeated_lines
from leadrank.llm.packing import tokenize_and_split, assign_sequences
from leadrank.llm.quality_classifier import score_quality
from leadrank.llm.search import quantized, top_inner_products
from leadrank.llm.tables import (
    read_corpus_table,
    is_held_out,
    mix_by_source,
    read_quality_labels,
)
from leadrank.operators.grouping import join_null_safe

QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
VECTOR_SCALE = 256


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between positive examples and the full corpus."""
    positive_labels = (
        read_quality_labels(spark, data_dir).filter("label = 1").distinct()
    )
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    with_labels = documents.join(maybe_broadcast(positive_labels), "doc_id", "left")
    return cross_entropy_difference(with_labels, F.col("label") == 1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = tokenize_and_split(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_sequences(pieces)


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality rule results."""
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    ratio_columns = [
        name for name in QUALITY_METRICS_TYPE.names if name not in WordCounts._fields
    ]
    return evaluated.select(
        "doc_id", *WordCounts._fields, "base_failed", "kept", *ratio_columns
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, without the held-out labels."""
    labels = read_quality_labels(spark, data_dir).filter(~is_held_out())
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs and report where they were copied from."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(documents.select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mix = mix_by_source(read_corpus_table(spark, data_dir, "documents"))
    documents = mix.documents.withColumn("source", F.col("sources")[0])
    return join_null_safe(documents, maybe_broadcast(mix.sources), ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and connected component (Jaccard 0.8 on five-word shingles)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))
