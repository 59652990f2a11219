import math
from datetime import datetime

import pytest

from leadrank.jobs.features import MATRIX_INPUTS, fit_vocabulary
from leadrank.operators.attributes import crm_features, product_features
from leadrank.operators.matrix import feature_matrix, feature_names
from leadrank.operators.rfm import RFM_FEATURES, rfm_features
from leadrank.operators.vocabulary import Vocabulary, flag_column_name
from leadrank.plans.features import queries
from leadrank.sources.inputs import Inputs
from tests.support import (
    TODAY,
    assert_same_rows,
    collect_by_lead,
    days_ago,
    make_df,
    run_sql,
    table,
    write_tables,
)


def build_matrix(spark, leads, **options):
    empty_dfs = (table(spark, name) for name in MATRIX_INPUTS[1:])
    return feature_matrix(table(spark, "leads", leads), *empty_dfs, TODAY, **options)


def test_rfm_features_at_bin_boundaries(spark):
    leads = [
        ("today", days_ago(0), 1, 0.0),
        ("week", days_ago(7), 1, 499.99),
        ("next bins", days_ago(8), 2, 500.0),
        ("clipped", days_ago(900), 80, 15000.0),
        ("negative", days_ago(30), -2, -5.0),
        ("undated", None, 3, 2000.0),
        ("future", days_ago(-3), None, math.nan),
        ("infinite", days_ago(1), 1, math.inf),
    ]
    assert_same_rows(
        rfm_features(table(spark, "leads", leads), TODAY),
        [
            ("today", 0, 1, 0.0, 0.0, None),
            ("week", 7, 1, math.log(500.99), 0.0, 6 / 3),
            ("next bins", 8, 2, math.log(501), 1.0, 7 / 3),
            ("clipped", 730, 50, math.log(15001), 4.0, 10 / 3),
            ("negative", 30, 0, 0.0, None, None),
            ("undated", None, 3, math.log(2001), 2.0, None),
            ("future", 0, None, None, None, None),
            ("infinite", 1, 1, math.inf, None, None),
        ],
    )


def test_recency_from_timestamp_counts_full_days(spread_out):
    contact_times = ["2024-01-28 12:00:01", "2024-01-28 12:00:00", "2024-01-28"]
    leads_df = make_df(
        spread_out,
        lead_id=["a", "b", "c"],
        last_contact_date=contact_times,
        n_contacts_total=[1] * 3,
        total_premium_brl=[1.0] * 3,
    )
    features = collect_by_lead(rfm_features(leads_df, datetime(2024, 1, 30, 12)))
    assert [features[lead_id].recency_days for lead_id in "abc"] == [1, 2, 2]


def test_age_groups_and_income_bands(spark):
    cases = [(0, "A"), (25, "E"), (26, "Z"), (60, None), (120, "a"), (121, "C")]
    crm_df = table(
        spark,
        "lead_crm",
        [(str(age), None, None, None, age, band) for age, band in cases],
    )
    features = collect_by_lead(crm_features(crm_df))
    assert [features[str(age)].age_group for age, _ in cases] == [
        None,
        0,
        1,
        3,
        4,
        None,
    ]
    assert [features[str(age)].income_band for age, _ in cases] == [4, 0, -1, -1, -1, 2]


def test_product_count_is_distinct_and_includes_out_of_vocabulary_products(spark):
    rows = [("a", "AUTO", 1)] * 2 + [
        ("a", "AUTO", 0),
        ("a", "auto", 1),
        ("b", "LIFE", 2),
    ]
    vocabulary = Vocabulary(products=("AUTO", "LIFE"))
    features_df = product_features(table(spark, "lead_products", rows), vocabulary)
    assert_same_rows(features_df, [("a", 1.0, 0.0, 2.0)])


def test_unmatched_lead_gets_default_features_and_keeps_null_label(spark):
    matrix_df = build_matrix(spark, [("a", days_ago(1), 1, 1.0, None)])
    row = matrix_df.first()
    assert len(feature_names(matrix_df)) == 51
    assert row.converted is None
    for name in set(feature_names(matrix_df)) - set(RFM_FEATURES):
        assert row[name] == (0 if name.startswith("has_product_") else -1)


def test_scoring_matrix_has_no_label(spark):
    assert "converted" not in build_matrix(spark, [("a",)], label=None).columns


@pytest.mark.parametrize("leads", [[("a",), ("a",)], [(None,)]])
def test_matrix_rejects_duplicate_or_null_lead_ids(spark, leads):
    with pytest.raises(ValueError, match="filled and unique"):
        build_matrix(spark, leads)


def test_flag_column_names_do_not_collide():
    codes = [
        "AUTO",
        "auto",
        "Auto",
        "AUTO ",
        "AUTO.",
        "",
        "`",
        "ÇÃO",
        "x" * 2000,
        "x" * 2001,
    ]
    names = [flag_column_name("seg_", code).lower() for code in codes]
    assert len(set(names)) == len(codes)
    assert all(name.isidentifier() and len(name) < 64 for name in names)


def test_vocabulary_keeps_most_frequent_categories(spark):
    category_counts_df = make_df(
        spark, prefix=["seg_"] * 3, category=["a", "b", "c"], n_leads=[5, 1, 9]
    )
    assert Vocabulary.from_table(category_counts_df, n_columns=2) == Vocabulary(
        (), ("a", "c"), ()
    )


def test_fitted_matrix_encodes_every_training_category(spark, awkward_dir):
    matrix = collect_by_lead(queries.fitted_feature_matrix(spark, awkward_dir))
    lead_categories = set(run_sql(awkward_dir, "lead_categories")[1])
    vocabulary = run_sql(awkward_dir, "category_vocabulary")[1]
    assert "PET" in fit_vocabulary(Inputs(spark, awkward_dir), len(vocabulary)).products
    for prefix, category, *_ in vocabulary:
        for lead_id, row in matrix.items():
            assert (prefix + category in row.flags) == (
                (lead_id, prefix, category) in lead_categories
            )


def test_fitted_matrix_handles_high_cardinality_categories(spark, tmp_path):
    leads = [(f"L{i}", None, None, None, 0) for i in range(3000)]
    data_dir = write_tables(
        tmp_path, leads=leads, lead_crm=[(row[0], row[0]) for row in leads]
    )
    matrix_df = queries.fitted_feature_matrix(spark, data_dir).select(
        "lead_id", "flags", "n_flag_columns"
    )
    assert_same_rows(matrix_df, [(row[0], [f"seg_{row[0]}"], 3000) for row in leads])
