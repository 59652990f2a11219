"""Word splitting and n-gram hashing utilities shared by all corpus operators.

A word is a sequence of characters other than ASCII whitespace. ``bytes.split`` uses exactly those
delimiters, so tasks can process UTF-8 bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Bytes of text processed at a time, to bound memory usage per task.
BLOCK_BYTES = 4 << 20


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def filter_valid_doc_ids(documents: DataFrame) -> DataFrame:
    """Cast ``doc_id`` to long and drop rows where it is null."""
    return documents.withColumn("doc_id", F.col("doc_id").cast("long")).filter(
        "doc_id IS NOT NULL"
    )


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` words."""
    if not 0 < width <= len(hashes):
        return hashes[:0]
    multipliers = (
        hash_words([b"%d of %d" % (position, width) for position in range(width)]) | 1
    )
    return np.correlate(hashes, multipliers)


def each_value(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid copying the whole array at once."""
    return (value.as_py() for value in values)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about ``block_bytes`` bytes of ``text``."""
    for batch in batches:
        block_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // block_bytes
        )
        for start, length in zip(
            *np.unique(block_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, length)
