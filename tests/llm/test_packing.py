import os
import random
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadrank.llm.bin_slack import solve_subset_sum, pack_bins
from leadrank.llm.packing import (
    WORD_BPE,
    build_sequences,
    tokenize_and_split,
    assign_sequences,
)
from leadrank.llm.stages import pack_sequences
from leadrank.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df

CAPACITY = 64
RNG = random.Random(2)
TEXTS = dict(
    enumerate(
        [generate_text(RNG, RNG.randint(1, 60)) for _ in range(150)] + EDGE_CASE_TEXTS
    )
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE.name))


@pytest.fixture(scope="module")
def encoders(tokenizer):
    return [TextEncoder(tokenizer.to_str(), per_word) for per_word in (False, True)]


def ids_of(data):
    return np.frombuffer(data, TOKEN_ID_DTYPE).tolist()


EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    " ",
    "\n",
    "'s",
    "́",
    "İ",
    "Σ",
    "ß",
    " ",
    "\x1c",
    "e",
    "42",
    "한",
]
EDGE_CASE_FRAGMENTS += ["<|ENDOFTEXT|>", "Word", "Éé", "Ⅳ", ".", ",!", "'", "-"]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoders, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        assert (
            list(map(ids_of, encoder.encode(pa.array(["before", *texts])[1:])))
            == expected
        )


HISTOGRAM_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=5)


@settings(max_examples=200)
@given(HISTOGRAM_STRATEGY, st.integers(0, 60))
def test_subset_sum_minimizes_slack(histogram, capacity):
    subset = solve_subset_sum(histogram.items(), capacity)
    subset_sums = map(
        sum,
        product(*(range(0, length * n + 1, length) for length, n in histogram.items())),
    )
    assert sum(subset.elements()) == max(
        total for total in subset_sums if total <= capacity
    )
    assert subset <= Counter(histogram)


@settings(max_examples=100)
@given(HISTOGRAM_STRATEGY)
def test_bins_contain_every_chunk_exactly_once(histogram):
    packed_counts = Counter()
    for pattern, n_bins in pack_bins(histogram, 30):
        assert sum(pattern.elements()) <= 30
        packed_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram)


def test_finds_and_reuses_packing_pattern_missed_by_first_fit():
    n_bins = 10**12
    assert list(
        pack_bins({6: n_bins, 4: 2 * n_bins, 3: 2 * n_bins, 2: n_bins}, 11)
    ) == [
        ({6: 1, 3: 1, 2: 1}, n_bins),
        ({4: 2, 3: 1}, n_bins),
    ]


def test_sequences_contain_every_token_once_with_bounded_padding(spread_out, tokenizer):
    rows = [*TEXTS.items(), (0, TEXTS[0])]
    corpus_df = documents(spread_out, [*rows, (None, "no id")], ["length", "ids"])
    chunks_df = tokenize_and_split(corpus_df, capacity=CAPACITY).selectExpr(
        "*", "1 AS slots", "2 AS offset"
    )
    sequences = sorted(
        build_sequences(assign_sequences(chunks_df, CAPACITY), CAPACITY, 9).collect()
    )

    token_counts = Counter()
    for expected_id, sequence in enumerate(sequences):
        ids, offset = ids_of(sequence.ids), 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset
            indexed_tokens = enumerate(ids[offset : offset + chunk.length], chunk.start)
            token_counts.update((chunk.doc_id, *token) for token in indexed_tokens)
            offset += chunk.length
        assert (sequence.sequence_id, sequence.n_tokens) == (expected_id, offset)
        assert ids[offset:] == [9] * (CAPACITY - offset) and len(ids) == CAPACITY
    assert token_counts == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        )
    )
    assert len(sequences) <= token_counts.total() / CAPACITY + 3


def test_packing_stage_returns_padded_sequences(spark, tokenizer):
    rows = [*TEXTS.items(), (0, TEXTS[0]), (1, generate_text(random.Random(3), 5000))]
    chunks = pack_sequences(spark, documents(spark, rows), "").collect()
    sequences = {row.sequence_id: row.padded_ids for row in chunks if row.offset == 0}

    token_counts = Counter()
    sequence_lengths = Counter()
    for chunk in chunks:
        token_ids = np.frombuffer(sequences[chunk.sequence_id], TOKEN_ID_DTYPE)[
            chunk.offset :
        ][: chunk.length]
        assert crc32(token_ids.tobytes()) == chunk.ids_crc32
        token_counts.update(
            (chunk.doc_id, *token)
            for token in enumerate(token_ids.tolist(), chunk.start)
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert token_counts == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        )
    )
    for sequence_id, n_tokens in sequence_lengths.items():
        assert ids_of(sequences[sequence_id])[n_tokens:] == [0] * (4096 - n_tokens)


def test_empty_input_returns_no_sequences(spark):
    assert (
        build_sequences(
            assign_sequences(tokenize_and_split(documents(spark, [])))
        ).count()
        == 0
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces are empty or longer"):
        assign_sequences(
            make_df(spark, doc_id=[1, 2], start=[0, 0], length=[8, 9]), capacity=8
        )
