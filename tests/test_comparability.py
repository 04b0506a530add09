"""Tests for overlap, balance, stratification and matching on synthetic data."""

import logging

import pytest
from liftledger.estimators.matching import match_nearest_controls
from liftledger.estimators.propensity import trim
from liftledger.estimators.strata import (
    estimate_stratified_effect,
    with_strata_propensity,
)
from liftledger.operators.analysis import Arms
from tests import dense
from tests.invented import generate_confounded_customers
from tests.support import assert_same_rows, from_pandas, table, collect_sorted_rows

SCORES_SCHEMA = "treated int, propensity_score double"


def test_trim_uses_inclusive_bounds_and_logs_removed_count(spark, caplog):
    caplog.set_level(logging.INFO, "liftledger")
    scored = table(
        spark,
        SCORES_SCHEMA,
        [(0, 0.0499), (0, 0.05), (1, 0.95), (1, 0.9501), (1, None)],
    )
    assert collect_sorted_rows(trim(scored)) == [(0, 0.05), (1, 0.95)]
    assert "keeps 2 of 5 customers and removes 3" in caplog.text


def test_strata_propensity_does_not_overflow_for_large_arms(spark):
    df = from_pandas(spark, generate_confounded_customers(300, 0))
    arms = Arms.count(df)
    large_arms = Arms(arms.treated * 10**9, arms.control * 10**9)
    assert_same_rows(with_strata_propensity(df, large_arms), with_strata_propensity(df))


def test_stratified_effect_is_null_for_single_arm_strata(spark):
    schema = "customer_segment string, orders_cnt int, discount_share double, treated int, y double"
    df = table(spark, schema, [("a", 1, 0.0, 1, 10.0), ("b", 1, 0.0, 0, 4.0)])
    assert collect_sorted_rows(estimate_stratified_effect(df)) == [
        (2, 1, 0, None, None, None, 6)
    ]
    assert collect_sorted_rows(estimate_stratified_effect(df.limit(0))) == [
        (0, 0, 0, None, None, None, None)
    ]


def test_matching_searches_across_range_buckets_and_breaks_ties_by_key(spark):
    df = table(
        spark,
        "customer_rk string, treated int, home_city string, revenue_pre double, y double",
        [
            ("9", 0, "A", 999.99, 1.0),
            ("10", 0, "A", 1000.03, 2.0),
            ("11", 0, "A", 1000.03, 3.0),
            ("8", 0, "A", 90_000.0, 4.0),
            ("between", 1, "A", 1000.01, 10.0),
            ("equal", 1, "A", 999.99, 10.0),
            ("far", 1, "A", 60_000.0, 10.0),
            ("lowest", 1, "A", 0.01, 10.0),
            ("nobody", 1, "B", 999.99, 10.0),
        ],
    )
    assert collect_sorted_rows(match_nearest_controls(df, ["home_city"])) == [
        ("between", "10", 0.02, 8),
        ("equal", "9", 0, 9),
        ("far", "8", 30_000, 6),
        ("lowest", "9", 999.98, 9),
        ("nobody", None, None, None),
    ]
