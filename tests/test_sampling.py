from collections import Counter

import pytest

from leadrank.operators.sampling import stratify, with_holdout
from leadrank.plans.calibration import queries
from tests.support import assert_same_rows, make_scored_leads


@pytest.fixture(scope="module")
def leads(spread_out):
    labels = [0] * 1003 + [1] * 47 + [None, 2]
    return make_scored_leads(spread_out, [(0.0, label) for label in labels]).drop(
        "score"
    )


def validation_ids(df):
    return {row.lead_id for row in df.filter("split_name = 'validation'").collect()}


def test_stratify_gives_exact_split_and_fold_sizes_per_class(leads):
    rows = stratify(leads).collect()
    validation_counts = Counter(
        row.converted for row in rows if row.split_name == "validation"
    )
    assert validation_counts == {0: 201, 1: 9}
    fold_sizes = Counter((row.converted, row.fold) for row in rows)
    assert [fold_sizes[0, fold] for fold in range(5)] == [201, 201, 201, 200, 200]
    assert [fold_sizes[1, fold] for fold in range(5)] == [10, 10, 9, 9, 9]
    assert len(rows) == 1050


def test_sampling_depends_on_seed_but_not_partitioning(leads):
    assert_same_rows(stratify(leads.repartition(7)), stratify(leads.coalesce(1)))
    assert (
        len(validation_ids(stratify(leads)) & validation_ids(stratify(leads, seed=1)))
        < 80
    )


def test_sampling_is_independent_of_id_order(leads):
    first_half_count = sum(
        lead_id < "L000525" for lead_id in validation_ids(stratify(leads))
    )
    assert 80 < first_half_count < 130


def test_holdout_is_sampled_independently_of_validation_split(leads):
    holdout_ids = {
        row.lead_id for row in with_holdout(leads).filter("in_holdout").collect()
    }
    assert len(holdout_ids) == 210
    assert len(holdout_ids & validation_ids(stratify(leads))) < 80


def test_split_and_fold_queries_stratify_labelled_leads(spark, awkward_dir):
    split_rows = queries.stratified_split(spark, awkward_dir).collect()
    fold_sizes = Counter(
        row[1:] for row in queries.stratified_folds(spark, awkward_dir).collect()
    )
    for label, class_size in Counter(row.converted for row in split_rows).items():
        assert sum(row[1:] == (label, "validation") for row in split_rows) == round(
            class_size / 5
        )
        assert {fold_sizes[label, fold] for fold in range(5)} <= {
            class_size // 5,
            class_size // 5 + 1,
        }
