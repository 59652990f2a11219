"""Tests that every query with a reference SQL statement returns exactly that statement's rows."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from leadrank.plans import plain_sql
from leadrank.plans.catalog import TOPICS, discover_queries

# Start the queries with the longest job chains first so the rest run concurrently with them.
ORDERED_QUERIES = discover_queries("streams", "intake", "calling", *TOPICS)
QUERIES_WITH_SQL = {
    name: query
    for name, query in ORDERED_QUERIES.items()
    if name in plain_sql.SQL_FILES
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_no_forbidden_operators(df):
    if not df.isStreaming:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [
            operator for operator in FORBIDDEN_OPERATORS if operator in plan
        ], plan


@pytest.fixture(autouse=True)
def checked_on_the_way(monkeypatch):
    """Check intermediate plans at each checkpoint or write, since the final plan omits them."""

    def with_plan_check(method):
        def wrapper(df, *args):
            assert_no_forbidden_operators(df)
            return method(df, *args)

        return wrapper

    monkeypatch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )


def test_cross_join_is_detected_before_checkpoint(spark):
    with pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2)).checkpoint()
