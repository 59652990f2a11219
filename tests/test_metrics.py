import pytest
from hypothesis import strategies as st

from leadrank.operators.metrics import (
    METRIC_COLUMNS,
    Thresholds,
    compute_ranking_metrics,
)
from tests.support import make_scored_leads

SCORES = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.2, 0.1, 0.05]
TEN_LEADS = list(zip(SCORES, [1, 0, 1, 0, 1, 0, 0, 1, 0, 0]))

TIED_PAIRS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 12).map(lambda n: n / 12), st.integers(0, 1)),
    min_size=8,
    max_size=60,
)


def test_thresholds_match_worked_example(spark):
    assert Thresholds.fit(make_scored_leads(spark, TEN_LEADS)) == Thresholds(
        0.7, 0.2, 0.2, 0.4, 0.3, 0.8, 0.8
    )


def test_ranking_metrics_match_worked_example(spark):
    metrics = (
        compute_ranking_metrics(make_scored_leads(spark, TEN_LEADS))
        .select(*METRIC_COLUMNS)
        .first()
    )
    assert tuple(metrics) == pytest.approx(
        (17.5 / 24, (1 + 2 / 3 + 3 / 5 + 1 / 2) / 4, 0.4, 2.5)
    )
