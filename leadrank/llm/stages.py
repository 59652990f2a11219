"""Pipeline stages that turn a raw corpus into packed training sequences.

Each stage takes a session, the documents from the previous stage, and the data directory. All
but the last preserve the input columns, regardless of their names. Empty input gives empty
output. Null and empty texts are handled as the underlying operators define.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.llm.bounds import small_arrow_batches, maybe_broadcast
from leadrank.llm.jaccard import jaccard_join
from leadrank.llm.line_dedup import remove_repeated_lines
from leadrank.llm.packing import build_sequences, tokenize_and_split, assign_sequences
from leadrank.llm.quality_classifier import score_quality
from leadrank.llm.tables import is_held_out, mix_by_source, read_quality_labels
from leadrank.llm.text import WORD_PATTERN
from leadrank.llm.tokens import TOKEN_ID_DTYPE
from leadrank.sources.inputs import ensure_scan_parallelism
from leadrank.sources.scratch import as_scratch_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Without labels, none are dropped."""
    labels = read_quality_labels(spark, data_dir).filter(~is_held_out())
    with small_arrow_batches(docs.sparkSession):
        rejected = score_quality(ensure_scan_parallelism(docs), labels).filter(
            "predicted = 0"
        )
    return _exclude_documents(docs, rejected)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove later occurrences of line runs, and drop documents that this leaves without words."""
    passthrough = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    )
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", passthrough.alias("rest"))
    )
    retained = cleaned.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    result = retained.select("rest.*", "text")
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return _align_columns(docs, result)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per connected component of near-duplicates, choosing the smallest ``doc_id``."""
    with small_arrow_batches(docs.sparkSession):
        components = jaccard_join(ensure_scan_parallelism(docs))
    canonical = _exclude_documents(docs, components.filter("doc_id != component_id"))
    # Only rows with duplicate ids are shuffled for deduplication.
    duplicate_ids = maybe_broadcast(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    deduplicated = canonical.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return _align_columns(
        docs,
        canonical.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep the same id."""
    return mix_by_source(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into padded sequences and return one row per piece of each row of ``docs``.

    Each piece has its position and a checksum of the token ids at that position. The piece at
    ``offset`` 0 also holds the full sequence in ``padded_ids``, which is empty for other pieces.
    """
    tokenized = tokenize_and_split(ensure_scan_parallelism(docs)).withColumn(
        "piece_id", F.monotonically_increasing_id()
    )
    with small_arrow_batches(docs.sparkSession):
        pieces = as_scratch_table(tokenized, "piece-ids")
    # Sequence assignment sorts the rows several times, so join the token ids back afterwards.
    assigned = assign_sequences(pieces.drop("ids")).join(
        pieces.select("piece_id", "ids"), "piece_id"
    )

    def with_checksum(piece: Column) -> Column:
        byte_offset, n_bytes = (
            piece[name] * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
        )
        token_ids = F.substring(
            "ids", (byte_offset + 1).cast("int"), n_bytes.cast("int")
        )
        return piece.withField("ids_crc32", F.crc32(token_ids))

    packed = build_sequences(assigned, keep=["doc_tokens"]).select(
        "sequence_id", "ids", F.inline(F.transform("pieces", with_checksum))
    )
    padded_ids = (
        F.when(F.col("offset") == 0, F.col("ids"))
        .otherwise(F.lit(b""))
        .alias("padded_ids")
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        padded_ids,
    )


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    retained = docs.join(
        maybe_broadcast(excluded.select("doc_id")), "doc_id", "left_anti"
    )
    return _align_columns(docs, retained)


def _align_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*(f"`{name}`" for name in docs.columns))
