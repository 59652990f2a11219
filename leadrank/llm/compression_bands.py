"""Quality filtering by compression ratio, which falls within a predictable range for prose.

Repetitive text has a very low ratio, while encoded or random text barely compresses. The expected
ratio depends on text length, so each length band has its own thresholds. They are applied to the
whole document and to its chunks, to catch low-quality sections that the overall ratio would mask.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from leadrank.llm.text import each_value, encode_utf8, hash_windows, hash_words

SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 8

# Above this fraction of continuation bytes, text is a multi-byte script rather than accented Latin.
MULTI_BYTE_SHARE = 0.15


class CompressionBand(NamedTuple):
    """Bounds on compressed size / raw size, for texts from ``min_bytes`` up to the next band."""

    min_bytes: int
    low: float
    high: float


# Calibrated for zstandard level 3. The ratio of Latin-script prose falls from about 0.8 at 128
# bytes to 0.4 at 64 KiB, while base64 stays above 0.75. The frame header dominates shorter texts.
# Long texts get looser bounds because their chunks are also checked.
PROSE_BANDS = (
    CompressionBand(0, 0.0, float("inf")),
    CompressionBand(128, 0.52, 0.93),
    CompressionBand(256, 0.46, 0.80),
    CompressionBand(512, 0.42, 0.75),
    CompressionBand(1024, 0.36, 0.70),
    CompressionBand(4096, 0.26, 0.62),
    CompressionBand(16384, 0.22, 0.56),
    CompressionBand(65536, 0.18, 0.52),
)

# Other scripts vary widely: two-byte alphabets reach half those ratios, ideographs far higher ones.
MULTI_BYTE_BANDS = (
    CompressionBand(0, 0.0, float("inf")),
    CompressionBand(128, 0.30, 1.10),
    CompressionBand(256, 0.26, 1.00),
    CompressionBand(512, 0.22, 0.85),
    CompressionBand(1024, 0.19, 0.75),
    CompressionBand(4096, 0.15, 0.68),
    CompressionBand(16384, 0.12, 0.62),
    CompressionBand(65536, 0.10, 0.58),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated n-grams to pass the base rules.
        bands: Compression bands in ascending order of ``min_bytes``, starting at 0.
        multi_byte_bands: The equivalent bands for texts and chunks in multi-byte scripts.
        level: The zstandard level that the bands were calibrated for.
        chunk_bytes: Chunk size. A shorter final chunk is checked against the band for its length.
        max_odd_share: Maximum fraction of bytes in chunks whose ratio is outside their band.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    multi_byte_bands: tuple[CompressionBand, ...] = field(
        default=MULTI_BYTE_BANDS, kw_only=True
    )
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_share: float = 0.3

    def band(self, text: bytes) -> CompressionBand:
        n_continuation = len(text) - len(text.translate(None, UTF8_CONTINUATION))
        bands = (
            self.multi_byte_bands
            if n_continuation > MULTI_BYTE_SHARE * len(text)
            else self.bands
        )
        return bands[
            bisect_right(bands, len(text), key=lambda band: band.min_bytes) - 1
        ]


class WordCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


QUALITY_METRICS_TYPE = pa.struct(
    {name: pa.int64() for name in WordCounts._fields}
    | {
        name: pa.float64()
        for name in ("ratio", "repetitive_share", "incompressible_share")
    }
    | {"band_failure": pa.string()}
)


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each ``text``, without a shuffle.

    Adds the counts from ``count_words``; the overall compression ``ratio``; the fractions of bytes
    in chunks below and above their band, ``repetitive_share`` and ``incompressible_share``;
    ``band_failure``, the failure reason or null; ``base_failed``; and ``kept``, true if both checks
    pass. Existing columns with those names are overwritten. Null text is treated as empty: it has
    zero counts and a null ratio, and is not kept. Rows are checked independently, not deduplicated.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=rules.level)
        rows = [
            (*count_words(text), *_check_compression(text, compressor, rules))
            for text in each_value(texts)
        ]
        return pa.array(rows, QUALITY_METRICS_TYPE)

    metrics = F.arrow_udf(compute_metrics, from_arrow_type(QUALITY_METRICS_TYPE))(
        encode_utf8("text")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        documents.withColumn("kept", metrics)
        .withColumns({name: F.col("kept")[name] for name in QUALITY_METRICS_TYPE.names})
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & F.col("band_failure").isNull())
    )


def count_words(text: bytes) -> WordCounts:
    """Count the words, code points in words, symbols and repeated content in a text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words in 8-grams that occur more than once, including the first occurrence.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return WordCounts(
        n_words=len(words),
        word_chars=len(b"".join(words).translate(None, UTF8_CONTINUATION)),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeats(
            hash_windows(hash_words(words), REPEAT_WINDOW)
        ),
    )


def _count_words_in_repeats(ngram_hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _check_compression(
    text: bytes, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> tuple[float | None, float, float, str | None]:
    if not text:
        return None, 0.0, 0.0, None
    bytes_below = bytes_above = 0
    for start in range(0, len(text), rules.chunk_bytes):
        chunk = text[start : start + rules.chunk_bytes]
        ratio = len(compressor.compress(chunk)) / len(chunk)
        band = rules.band(chunk)
        bytes_below += len(chunk) * (ratio < band.low)
        bytes_above += len(chunk) * (ratio > band.high)
    ratio = len(compressor.compress(text)) / len(text)
    band = rules.band(text)
    failure_reason = None
    if not band.low <= ratio <= band.high:
        failure_reason = "repetitive" if ratio < band.low else "incompressible"
    elif bytes_below + bytes_above > rules.max_odd_share * len(text):
        failure_reason = (
            "repetitive chunks"
            if bytes_below >= bytes_above
            else "incompressible chunks"
        )
    return ratio, bytes_below / len(text), bytes_above / len(text), failure_reason
