"""Tests for compression-based quality filtering. All low-quality samples are synthetic."""

import base64
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from leadrank.llm.compression_bands import apply_quality_rules, count_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import physical_plan

RNG = random.Random(4)
HIGH_ENTROPY_TEXT = " ".join(
    base64.b64encode(RNG.randbytes(45)).decode() for _ in range(100)
)
REPETITIVE_TEXT = " ".join(f"{'=' * 40}{i}" for i in range(150))


def brute_force_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    duplicate_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len({start + offset for start in duplicate_starts for offset in range(8)}),
    )


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from(["a " * 5, "a b ", "é#", "\n", "\r", " ", "😀 ", "\x0b"]))
)
def test_counts_match_brute_force(parts):
    assert count_words("".join(parts).encode()) == brute_force_text_stats(
        "".join(parts)
    )


def test_low_quality_texts_fail_expected_rules(spark):
    expected = {
        generate_text(RNG, 25): (False, None),
        generate_text(RNG, 60_000): (False, None),
        generate_text(RNG, 19): (True, None),
        "again " * 500: (True, "repetitive"),
        REPETITIVE_TEXT: (False, "repetitive"),
        HIGH_ENTROPY_TEXT: (False, "incompressible"),
        generate_text(RNG, 1500) + REPETITIVE_TEXT: (False, "repetitive chunks"),
        generate_text(RNG, 1500) + HIGH_ENTROPY_TEXT: (False, "incompressible chunks"),
    }
    rows = apply_quality_rules(documents(spark, enumerate(expected))).collect()
    assert {row.text: (row.base_failed, row.band_failure) for row in rows} == expected
    assert sorted(row.doc_id for row in rows if row.kept) == [0, 1]


def test_rejects_short_low_quality_text_and_keeps_prose_of_any_length_or_script(spark):
    rng = random.Random(6)
    base64_words = [base64.b64encode(rng.randbytes(12)).decode() for _ in range(50)]
    latin_to_cyrillic = {ord("a") + i: 0x430 + i for i in range(26)}
    valid_texts = [generate_text(rng, n_words) for n_words in (30, 60, 120, 500, 2000)]
    expected = dict.fromkeys(
        valid_texts + [text.translate(latin_to_cyrillic) for text in valid_texts]
    ) | {
        " ".join(
            word for word in generate_text(rng, 12).split() for _ in range(3)
        ): "repetitive",
        " ".join(base64_words[:25]): "incompressible",
        " ".join(base64_words): "incompressible",
    }
    rows = apply_quality_rules(documents(spark, enumerate(expected))).collect()
    assert {row.text: row.band_failure for row in rows} == expected
    assert not any(row.base_failed for row in rows)


def test_edge_case_and_duplicate_rows_are_evaluated_independently(spark):
    corpus_df = documents(
        spark, [(1, text) for text in EDGE_CASE_TEXTS * 2], ["kept", "n_words", "other"]
    )
    rows = apply_quality_rules(corpus_df).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (row.n_words, row.word_chars) == brute_force_text_stats(row.text)[:2]
        assert (row.kept, row.other, row.ratio is None) == (
            False,
            "extra",
            not row.text,
        )
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_plan_evaluates_udf_once_without_shuffle(spark):
    result_df = apply_quality_rules(spark.range(3).selectExpr("string(id) AS text"))
    plan = physical_plan(result_df).partition("\n\n")[0]
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
