"""Tests for prediction parsing and staging. All malformed documents here are synthetic."""

import json
from datetime import datetime

from hypothesis import given
from hypothesis import strategies as st
from leadrank.operators.staging import parse_predictions, stage_scores, to_predictions
from leadrank.plans.scores import queries
from tests.support import (
    TODAY,
    assert_same_rows,
    collect_by_lead,
    document,
    make_df,
    table,
)

VALID_DOCUMENT = document("a", 0.5)
DOCUMENTS_BY_OUTCOME = {
    "NOT_JSON": [
        None,
        "",
        "null",
        "0.5",
        VALID_DOCUMENT[:-1],
        f"[{VALID_DOCUMENT}]",
        VALID_DOCUMENT + " x",
        VALID_DOCUMENT + "}",
        VALID_DOCUMENT + VALID_DOCUMENT,
        f"{VALID_DOCUMENT},{VALID_DOCUMENT}",
        VALID_DOCUMENT + ',"more":1',
        VALID_DOCUMENT.replace('"', "'"),
        VALID_DOCUMENT.replace("0.5", "00.5"),
        VALID_DOCUMENT.replace('"score"', "1"),
        VALID_DOCUMENT + '],"x":[1',
        VALID_DOCUMENT + '],"complete":true} junk',
        VALID_DOCUMENT + ",{}]} junk",
        '],"items":[' + VALID_DOCUMENT,
        f'{VALID_DOCUMENT}],"items":[{VALID_DOCUMENT},{VALID_DOCUMENT}',
    ],
    "NO_TIMESTAMP": [
        "{}",
        document("a", 0.5, "2024-01-30"),
        document("a", 0.5, "2024-02-30T06:00:00Z"),
        document("a", 0.5, "2024-01-30T25:00:00Z"),
        document("a", 0.5, "2024-01-30T06:00:00Z\n"),
        document("a", 0.5, "2024-01-30T06:00:00 UTC"),
        document("a", 0.5, 1706594400),
    ],
    "NO_LEAD": [document(None, 0.5), document({"id": "a"}, 0.5), document(["a"], 0.5)],
    "NO_SCORE": [
        document("a", score)
        for score in (
            None,
            "abc",
            "NaN",
            "Infinity",
            "0,5",
            " 0.5",
            "0.5f",
            "0x1p-1",
            [0.5],
            True,
        )
    ],
    "OUT_OF_RANGE": [document("a", score) for score in (-0.02, 1.02, 42, "1e999")],
    "VALID": [
        VALID_DOCUMENT,
        f" {VALID_DOCUMENT}\n",
        document("", "5e-1"),
        document("{a}", 1),
        document(17, 0),
    ],
}


def predictions(spark, documents):
    return table(spark, "raw_predictions", [(text,) for text in documents])


def test_assigns_first_matching_outcome_to_each_document(spark):
    expected = [
        (text, outcome)
        for outcome, documents in DOCUMENTS_BY_OUTCOME.items()
        for text in documents
    ]
    parsed_df = parse_predictions(predictions(spark, [text for text, _ in expected]))
    assert_same_rows(parsed_df.select("prediction", "outcome"), expected)


def is_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_json_validation_matches_strict_parser_on_mutated_documents(spark):
    mutated_documents = {
        VALID_DOCUMENT[:position] + token + suffix
        for position in range(len(VALID_DOCUMENT) + 1)
        for token in ["", "NaN", *'"\\\t,:{}[] 0.e']
        for suffix in (
            VALID_DOCUMENT[position:],
            VALID_DOCUMENT[position + 1 :],
            "}",
            "",
        )
    }
    parsed_df = parse_predictions(predictions(spark, mutated_documents)).filter(
        "outcome <> 'NOT_JSON'"
    )
    assert {row.prediction for row in parsed_df.collect()} == set(
        filter(is_json_object, mutated_documents)
    )


def test_numeric_literals_are_preserved_verbatim(spark):
    versions = ["1.10", "1.1", "1e2", "-0.0", "12345678901234567890.50"]
    documents = [
        document('a "7", 1.0]', 0.5).replace('"m1"', version) for version in versions
    ]
    staged_df = stage_scores(predictions(spark, documents)).select(
        "lead_id", "model_version"
    )
    assert_same_rows(staged_df, [('a "7", 1.0]', version) for version in versions])


def test_parses_very_large_document(spark):
    extra_json = json.dumps(
        {"notes": ['a\\"'] * 50_000, "history": list(range(50_000))}
    )
    assert (
        stage_scores(
            predictions(spark, [f"{VALID_DOCUMENT[:-1]},{extra_json[1:]}"])
        ).count()
        == 1
    )


def test_scores_are_clamped_and_tiered_with_inclusive_lower_bounds(spark):
    scores = [-0.01, 0.1799, 0.18, 0.4199, 0.42, "0.5", 1.01]
    staged_df = stage_scores(
        predictions(spark, [document("a", score) for score in scores]), TODAY
    )
    expected_tiers = ["COLD", "COLD", "WARM", "WARM", "HOT", "HOT", "HOT"]
    assert_same_rows(
        staged_df.select("propensity_score", "lead_tier"),
        zip([0.0, 0.1799, 0.18, 0.4199, 0.42, 0.5, 1.0], expected_tiers),
    )


def test_run_date_filter_uses_utc_regardless_of_timestamp_format(spread_out):
    documents = [
        document("behind", 0.5, "2024-01-29T21:00:00-03:00"),
        document("ahead", 0.5, "2024-01-31 01:59:59.999999+0200"),
        document("zoneless", 0.5, "2024-01-30 23:59:59"),
        document("escaped", 0.5).replace("2024-01-30", "2024\\u002d01-30"),
        document("yesterday", 0.5, "2024-01-30T00:30:00+01"),
        document("tomorrow", 0.5, "2024-01-30T21:00:00-03:00"),
    ]
    staged_df = stage_scores(predictions(spread_out, documents), TODAY)
    assert set(collect_by_lead(staged_df)) == {"behind", "ahead", "zoneless", "escaped"}


@given(
    st.lists(
        st.tuples(
            st.text(max_size=4),
            st.floats(-0.1, 1.1) | st.integers(-1, 2),
            st.text("m1{,:"),
        ),
        min_size=20,
    )
)
def test_staging_ignores_json_whitespace_and_key_order(spark, records):
    compact = [
        document(lead_id, score, version=version) for lead_id, score, version in records
    ]
    indented = [
        json.dumps(json.loads(text), indent=1, sort_keys=True) for text in compact
    ]
    assert_same_rows(
        stage_scores(predictions(spark, compact)),
        stage_scores(predictions(spark, indented)),
    )


def test_serialized_scores_round_trip_exactly(spark):
    lead_ids = ["a", 'quote"d', "line\nbreak", "é😀"]
    scores = [0.1 + 0.2, 1e-300, 0.0, 1 / 3]
    predictions_df = to_predictions(
        make_df(spark, lead_id=lead_ids, propensity_score=scores),
        "v9",
        datetime(2024, 1, 30),
    )
    staged_by_lead = collect_by_lead(
        stage_scores(predictions_df, TODAY, hot=1 / 3, warm=0.1 + 0.2)
    )
    assert [staged_by_lead[lead_id].propensity_score for lead_id in lead_ids] == scores
    assert [staged_by_lead[lead_id].lead_tier for lead_id in lead_ids] == [
        "WARM",
        "COLD",
        "COLD",
        "HOT",
    ]
