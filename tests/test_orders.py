"""Tests for loading, cleaning and sampling orders."""

import logging
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from liftledger import Period
from liftledger.operators.orders import filter_known_customers
from liftledger.operators.sampling import (
    limit_rows,
    extract_promo_and_sampled_orders,
    sample_customers,
    sample_rows,
)
from liftledger.plans.inputs import load_orders
from liftledger.queries import orders as queries
from liftledger.queries.defaults import STUDY_PERIOD
from liftledger.sources.exports import read_export
from liftledger.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def is_within_sampling_error(actual: int, expected: float) -> bool:
    return abs(actual - expected) <= 5 * math.sqrt(expected) + 3


def test_load_orders_supports_promo_filter_sampling_and_limit(odd_warehouse):
    promo_df = load_orders(odd_warehouse, STUDY_PERIOD, only_code="THAW26")
    assert {row.promo_code for row in promo_df.collect()} == {"THAW26"}
    assert is_within_sampling_error(
        load_orders(
            odd_warehouse, STUDY_PERIOD, "THAW26", sample_fraction=0.25
        ).count(),
        promo_df.count() / 4,
    )
    assert load_orders(odd_warehouse, STUDY_PERIOD, limit=17).count() == 17


def test_empty_extract_warns_and_preserves_schema(odd_warehouse, caplog):
    extract_df = load_orders(odd_warehouse, Period("2020-01-01", "2020-02-01"))
    assert extract_df.isEmpty() and "city" in extract_df.columns
    assert "No orders were loaded" in caplog.text


def test_invalid_extract_rows_are_quarantined_with_reason(
    spark, odd_dir, odd_warehouse, tmp_path
):
    valid_df = queries.clean_order_extracts(spark, odd_dir, str(tmp_path))
    quarantined_df = read_export(spark, str(tmp_path))
    all_ids_df = valid_df.select("row_id").union(quarantined_df.select("row_id"))
    assert_same_rows(all_ids_df, odd_warehouse.order_extracts.select("row_id"))
    expected_reasons = {
        "unusable customer_rk",
        "unusable created_dttm",
        "unusable customer_rk; unusable created_dttm",
    }
    assert {row.reason for row in quarantined_df.collect()} == expected_reasons
    assert quarantined_df.where(F.col("created_dttm") == "46079").count() > 0


def test_sampling_and_limits_are_independent_of_partitioning(spark):
    df = spark.range(40_000)
    shuffled_df = df.repartition(7).sortWithinPartitions(F.desc("id"))
    assert is_within_sampling_error(sample_rows(df, 0.05).count(), 2_000)
    assert_same_rows(sample_rows(df, 0.05), sample_rows(shuffled_df, 0.05))
    assert collect_sorted_rows(sample_rows(df, 0.05, seed=1)) != collect_sorted_rows(
        sample_rows(df, 0.05, seed=2)
    )
    assert limit_rows(df, 300).count() == 300
    assert_same_rows(limit_rows(df, 300), limit_rows(shuffled_df, 300))


@pytest.mark.parametrize(
    ("limit", "expected"), [(None, 10), (0, 10), (1, 1), (9, 9), (10, 10), (50, 10)]
)
def test_limit_is_exact_with_duplicate_rows(spark, limit, expected):
    assert (
        limit_rows(spark.range(10).select((F.col("id") % 2).alias("x")), limit).count()
        == expected
    )


def test_sampling_can_be_disabled_and_rejects_fraction_above_one(spark):
    assert (
        sample_rows(spark.range(10), 0).count()
        == sample_rows(spark.range(10), None).count()
        == 10
    )
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(spark.range(10), 2)


def test_customer_sample_keeps_full_histories_without_shuffle(spark, data_dir):
    orders_df = Warehouse.in_folder(spark, data_dir).orders.drop("loaded_dttm")
    sample_df = queries.customer_history_sample(spark, data_dir)
    known_df = filter_known_customers(orders_df)
    assert "Exchange" not in get_physical_plan(sample_df)
    assert_same_rows(
        sample_df,
        known_df.join(sample_df, "customer_rk", "left_semi").select(orders_df.columns),
    )
    assert is_within_sampling_error(
        sample_df.select("customer_rk").distinct().count(),
        known_df.select("customer_rk").distinct().count() / 10,
    )
    date_filter = Period(None, "2026-01-01").holds()
    assert_same_rows(
        sample_customers(orders_df.where(date_filter), 0.1),
        sample_df.where(date_filter),
    )


def test_promo_control_extract_has_all_promo_orders_and_overall_sample(
    spark, data_dir, caplog
):
    caplog.set_level(logging.INFO, "liftledger")
    extract_df = queries.promo_control_extract(spark, data_dir)
    orders_df = queries.orders_with_geo(spark, data_dir)
    assert_same_rows(
        extract_df.where("origin = 'promo'").drop("origin"),
        orders_df.where("promo_code = 'THAW26'"),
    )
    sampled_counts = Counter(
        collect_sorted_rows(extract_df.where("origin = 'sample'").drop("origin"))
    )
    assert sampled_counts <= Counter(collect_sorted_rows(orders_df))
    assert is_within_sampling_error(sampled_counts.total(), 0.002 * orders_df.count())
    assert "have the code THAW26" in caplog.text


def test_limit_applies_only_to_sample(spark):
    orders_df = spark.range(100).withColumn("promo_code", F.when(F.col("id") < 40, "X"))
    limited_df = extract_promo_and_sampled_orders(orders_df, "X", None, 7)
    assert collect_sorted_rows(limited_df.groupBy("origin").count()) == [
        ("promo", 40),
        ("sample", 7),
    ]
    assert extract_promo_and_sampled_orders(orders_df, "X", 0, 0).count() == 140
