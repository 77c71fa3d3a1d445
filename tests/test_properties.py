"""Properties: the multiset difference agrees with Python's Counter, validation keeps every row,
and the hot paths plan without Python evaluation and with the tag filter pushed to the scan."""

from __future__ import annotations

import collections

from hypothesis import given, settings
from hypothesis import strategies as st
from tablesync.operators.setops import multiset_difference
from tablesync.plans import cdc, messages, users
from tests.conftest import bag

SCHEMA = "a string, b string"
values = st.sampled_from([None, "", "x", "y"])
rows = st.lists(st.tuples(values, values), max_size=12)


@settings(max_examples=20, deadline=None)
@given(rows, rows)
def test_difference_matches_counter(spark, source, target):
    got = multiset_difference(spark.createDataFrame(source, SCHEMA), spark.createDataFrame(target, SCHEMA),
                              ["a", "b"]).collect()
    assert bag(got) == bag((collections.Counter(source) - collections.Counter(target)).elements())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark, sf_small):
    for df in (users.except_all(spark, sf_small), users.scan_json_schema(spark, sf_small),
               messages.decode_messages(spark, sf_small), cdc.cdc_apply_soft(spark, sf_small),
               users.check_types(spark, sf_small)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_tag_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(users.filter_by_tag(spark, sf_small))
    assert "PushedFilters: [IsNotNull(spark_temp), EqualTo(spark_temp,spark_write)]" in plan


def test_comparison_reads_the_batch_once(spark, sf_small):
    tracker = spark.sparkContext.statusTracker()
    jobs = set(tracker.getJobIdsForGroup(None))
    plan = _plan(users.except_all(spark, sf_small))
    new_jobs = set(tracker.getJobIdsForGroup(None)) - jobs
    assert plan.count("activity_events.parquet") == 1
    assert len(new_jobs) <= 2  # reading the two tables' schemas


def test_hot_keys_are_combined_before_the_shuffle(spark, sf_small):
    """Rows of one key are pre-aggregated in every task, so a key holding a third of all rows
    sends one partial row per task through the shuffle."""
    diff = _plan(users.except_all(spark, sf_small))
    assert "partial_sum" in diff
    fold = _plan(cdc.cdc_apply_soft(spark, sf_small))
    assert "partial_max_by" in fold
    first = _plan(users.enforce_unique(spark, sf_small))
    assert "partial_min" in first


def test_skewed_key_difference_is_exact(spark):
    hot = [("hot", "x")] * 3000
    source = spark.createDataFrame(hot + [("a", "y"), ("b", None)], SCHEMA)
    target = spark.createDataFrame([("hot", "x")] * 1000 + [("b", None)], SCHEMA)
    got = multiset_difference(source, target, ["a", "b"]).collect()
    assert bag(got) == bag([("hot", "x")] * 2000 + [("a", "y")])
