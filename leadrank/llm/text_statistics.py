"""Language-agnostic document statistics used as features by the quality classifier."""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadrank.llm.text import WHITE_SPACE, each_value, encode_utf8

# Each character class yields one feature: its fraction of the text's bytes.
CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": WHITE_SPACE,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~+=",
    "layout": "|<>[]{}\\/_",
}
CHARACTER_CLASS_MASKS = np.array(
    [[chr(n) in chars for n in range(256)] for chars in CHARACTER_CLASSES.values()]
)

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "compression_ratio",
    "distinct_words",
    "top_word",
    "stutter",
    "repeated_trigrams",
    "repeated_lines",
    *CHARACTER_CLASSES,
)


def text_statistics(text: Column | str) -> Column:
    """Compute an array of text statistics in ``STATISTIC_NAMES`` order.

    Values are always finite. Null is treated as an empty string.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        rows = [_compute_statistics(text, compressor) for text in each_value(texts)]
        return pa.array(rows, pa.list_(pa.float32()))

    return F.arrow_udf(compute_batch_statistics, "array<float>")(encode_utf8(text))


def _compute_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    class_ratios = (
        CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    return [
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        min(len(compressor.compress(text)) / len(text), 1.0),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - len(set(lines)) / len(lines),
        *class_ratios.tolist(),
    ]
