"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from leadrank.llm.text import each_value

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

WORDS_PER_CALL = 200

# Match a word of Latin letters with optional trailing punctuation.
TRAILING_PUNCTUATION = "[.,;:!?#$%&*]"
PLAIN_WORD_PATTERN = rf"^\p{{Latin}}+{TRAILING_PUNCTUATION}*$"


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer vocabulary file, which only needs to exist on the driver.

    Attributes:
        name: File name.
        folder: Parent directory. Defaults to the ``TOKENIZER_DIR`` environment variable.
        word_wise: Whether the tokenizer lowercases, drops whitespace, and never merges across
            whitespace or between letters and trailing punctuation. If so, each distinct word
            is encoded only once, which is several times faster.
    """

    name: str
    folder: str | None = None
    word_wise: bool = False

    def broadcast(self, spark: SparkSession) -> Broadcast[str]:
        path = Path(self.folder or os.environ["TOKENIZER_DIR"], self.name)
        return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of its saved settings."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes batches of texts without adding special tokens."""

    def __init__(self, tokenizer_json: str, word_wise: bool) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._word_wise = word_wise

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Return the serialized token ids of each text."""
        if not self._word_wise:
            return (
                serialize_token_ids(self._encoded(text).ids)
                for text in each_value(texts)
            )
        raw_words, indices_by_text = _dictionary_encode_words(texts)
        ids = self._ids_by_spelling(raw_words)
        return (
            serialize_token_ids(ids.take(indices.values).values.to_numpy())
            for indices in indices_by_text
        )

    def _ids_by_spelling(self, raw_words: pa.StringArray) -> pa.ListArray:
        """Normalize and encode words so "Word", "word," and "word." reuse the ids of "word"."""
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(raw_words), f"{TRAILING_PUNCTUATION}+$", r" \0"
        )
        is_plain = pc.match_substring_regex(raw_words, PLAIN_WORD_PATTERN)
        words, word_indices = _dictionary_encode_words(
            pc.if_else(is_plain, normalized, raw_words)
        )
        ids = self._ids_by_word(words).take(word_indices.values)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_indices.offsets), ids.values
        )

    def _ids_by_word(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in space-joined batches and map tokens back to words by start offset."""
        ids, token_counts = [], []
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            batch = words.slice(batch_start, WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            encoded = self._encoded(" ".join(batch))
            word_starts = np.cumsum([0, *(len(word) + 1 for word in batch)])
            token_starts = [start for start, _ in encoded.offsets]
            ids.append(np.array(encoded.ids, TOKEN_ID_DTYPE))
            token_counts.append(np.diff(np.searchsorted(token_starts, word_starts)))
        offsets = np.cumsum(np.concatenate([[0], *token_counts]))
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def _encoded(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)


def serialize_token_ids(ids: Iterable[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _dictionary_encode_words(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, pa.ListArray]:
    """Return a dictionary of distinct words and each text as a list of indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.dictionary_encode(word_lists.values)
    return words.dictionary, pa.ListArray.from_arrays(word_lists.offsets, words.indices)
