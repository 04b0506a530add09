"""Tests for the order history table, partitioned by date and bucketed by customer."""

from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from liftledger import DataCheckError, Period, TargetedCampaign
from liftledger.functions.ids import with_clean_ids
from liftledger.operators.analysis import aggregate_active_customers
from liftledger.plans.order_history import (
    Layout,
    OrderHistory,
    _aggregate_customer_totals,
)
from liftledger.sources.schemas import ORDERS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    count_input_records,
    table,
    collect_sorted_rows,
)

PERIOD = Period("2026-03-07", "2026-03-09")


@pytest.fixture
def orders(spark):
    customer_keys = ["1", " 1.0", "2", "2.0.0", "02", None, "nan", *["hot"] * 6]
    timestamps = [
        "2026-03-06 23:59:59",
        "2026-03-07",
        "2026-03-08 02:30",
        "2026-03-09",
        "2026-03-09 00:00:00.000001",
        None,
    ]
    rows = [
        (1, key, ts, None if key == "02" else "1.10", 0, "X", 1)
        for key in customer_keys
        for ts in timestamps
    ]
    return table(spark, ORDERS, rows)


def store(orders_df, path: Path, **options) -> OrderHistory:
    """Store orders under a unique table name, simulating a new session without a persistent catalog."""
    return OrderHistory.store(orders_df, f"history_{uuid4().hex}", str(path), **options)


def test_period_queries_prune_partitions_and_avoid_shuffle(orders, tmp_path):
    history = store(orders, tmp_path)
    assert_same_rows(
        history.orders.drop("created_date"), with_clean_ids(orders, "customer_rk")
    )
    for pruned_partition in ("2026-03-06", "__HIVE_DEFAULT_PARTITION__"):
        # Corrupt the files outside the period so that any job that reads them fails.
        assert [
            path.write_text("spoilt")
            for path in tmp_path.glob(
                f"orders/*/created_date={pruned_partition}/*.parquet"
            )
        ]

    totals_df = history.customer_totals(PERIOD)
    expected = [
        ("02", 3, 3, 0.0),
        ("1", 6, 3, 6.6),
        ("2", 3, 3, 3.3),
        ("2.0", 3, 3, 3.3),
        ("hot", 18, 3, 19.8),
    ]
    assert collect_sorted_rows(totals_df) == [
        (*row, PERIOD.start, PERIOD.end) for row in expected
    ]
    assert "Exchange" not in get_physical_plan(totals_df)

    campaign = TargetedCampaign(
        "X", "2026-03-08", "2026-03-09", pre_period_days=1, post_period_days=1
    )
    customers_df = aggregate_active_customers(
        history.orders, campaign, replace(PERIOD, end=None)
    )
    assert_same_rows(
        customers_df,
        aggregate_active_customers(orders, campaign, replace(PERIOD, end=None)),
    )
    assert "Exchange" not in get_physical_plan(customers_df)


def test_hot_customer_bypasses_bucketed_scan(orders, tmp_path):
    baseline = store(orders, tmp_path / "plain")
    skew_split = store(orders, tmp_path / "split", orders_per_bucket=20)
    assert (baseline.layout.hot_customers, skew_split.layout.hot_customers) == (
        [],
        ["hot"],
    )
    assert_same_rows(
        skew_split.customer_totals(PERIOD), baseline.customer_totals(PERIOD)
    )
    assert_same_rows(skew_split.orders, baseline.orders)
    assert (
        get_physical_plan(skew_split.customer_totals(PERIOD)).count("Bucketed: true")
        == 1
    )


def test_rerun_appends_only_missing_orders(spark, orders, tmp_path):
    def list_parquet_files() -> set[Path]:
        return set(tmp_path.rglob("*.parquet"))

    assert store(orders.limit(0), tmp_path).customer_totals().isEmpty()
    store(
        orders.distinct().where(F.isnull("created_dttm") | (F.day("created_dttm") < 9)),
        tmp_path,
    )
    history = store(orders, tmp_path)
    expected_files = list_parquet_files()
    rerun_history = OrderHistory.store(
        orders.repartition(3), history.name, str(tmp_path)
    )
    assert list_parquet_files() == expected_files
    assert_same_rows(
        rerun_history.orders.drop("created_date"), with_clean_ids(orders, "customer_rk")
    )

    with pytest.raises(DataCheckError, match="its source lacks"):
        store(orders.withColumn("store_rk", F.lit(2)), tmp_path)
    assert list_parquet_files() == expected_files
    with pytest.raises(ValueError, match="is taken"):
        OrderHistory.store(orders, history.name, str(tmp_path / "elsewhere"))


def test_bucket_size_is_bounded_for_large_history(orders, monkeypatch):
    monkeypatch.setattr(type(orders), "count", lambda _: 300_000_000)
    assert 300_000_000 / Layout.suited_to(orders).buckets <= 4_000_000


def test_counts_distinct_days_over_any_date_range(spark):
    day = F.date_from_unix_date(
        F.when(F.col("id") < 600, F.col("id") % 300 - 100).cast("int")
    )
    columns = {
        "created_date": day,
        "created_dttm": day.cast("timestamp_ntz"),
        "paid_wo_bonuses_amt": F.lit(1),
    }
    df = spark.range(602).withColumns(
        {"customer_rk": F.when(F.col("id") < 601, "a").otherwise("b"), **columns}
    )
    assert [row[:4] for row in collect_sorted_rows(_aggregate_customer_totals(df))] == [
        ("a", 601, 300, 601.0),
        ("b", 1, 0, 1.0),
    ]


@pytest.mark.parametrize(
    ("common", "hot", "scans"), [("id", [], 3), ("NULL", [], 3), ("7", ["7"], 4)]
)
def test_new_history_is_profiled_in_one_scan_unless_customer_is_hot(
    spark, tmp_path, common, hot, scans
):
    columns = (
        f"string(if(id < 400, {common}, id)) AS customer_rk",
        "timestamp_ntz'2026-03-07' AS created_dttm",
    )
    spark.range(1_000).selectExpr(*columns).write.parquet(f"{tmp_path}/source")
    source_df = spark.read.parquet(f"{tmp_path}/source")
    history_dir = tmp_path / "history"
    # Writing and validating the table account for two of the scans.
    assert (
        count_input_records(
            spark, lambda: store(source_df, history_dir, orders_per_bucket=200)
        )
        == scans * 1_000
    )
    layout = store(source_df, history_dir).layout
    assert (layout.buckets, layout.hot_customers) == (6, hot)


@pytest.mark.parametrize(
    ("orders_per_bucket", "hot"), [(11, ["1", "hot"]), (12, ["hot"]), (36, [])]
)
def test_hot_customer_detection_handles_group_collisions(
    orders, tmp_path, monkeypatch, orders_per_bucket, hot
):
    monkeypatch.setattr("liftledger.plans.order_history.CUSTOMER_GROUPS", 1)
    history = store(orders, tmp_path, orders_per_bucket=orders_per_bucket)
    cleaned_df = with_clean_ids(orders, "customer_rk")
    assert (
        history.layout == Layout.suited_to(cleaned_df, orders_per_bucket)
        and history.layout.hot_customers == hot
    )
    assert_same_rows(history.orders.drop("created_date"), cleaned_df)


def test_detects_orders_in_wrong_partition(orders, tmp_path):
    history = store(orders.limit(0), tmp_path)
    misplaced_df = history.layout.with_partitions(
        with_clean_ids(orders, "customer_rk")
    ).withColumn("is_hot", F.lit(True))
    misplaced_df.write.insertInto(history.name)
    with pytest.raises(DataCheckError, match="its source lacks"):
        store(orders, tmp_path)
