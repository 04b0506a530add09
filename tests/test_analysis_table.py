from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from liftledger import DataCheckError, TargetedCampaign, Warehouse, campaign_table
from liftledger.operators.analysis import (
    Arms,
    build_analysis_table,
    build_analysis_tables,
    fill_defaults,
)
from liftledger.operators.features import numeric_features, with_derived_features
from liftledger.operators.profiles import get_profiles_as_of
from liftledger.plans.inputs import (
    load_analysis_table,
    load_analysis_tables,
    load_orders_with_city,
)
from liftledger.queries.defaults import CAMPAIGN, STUDY_PERIOD
from liftledger.sources.schemas import CUSTOMER_BRIDGE
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    table,
    collect_sorted_rows,
)

RAW_ORDERS_SCHEMA = (
    "order_id bigint, customer_rk string, created_dttm string, paid_wo_bonuses_amt double, discount_amt double, "
    "promo_code string, city string"
)
CHECKED_COLUMNS = (
    "customer_rk",
    "revenue_pre",
    "y",
    "treated",
    "home_city",
    "orders_cnt",
    "revenue_sum",
    "avg_check",
)


def make_sample_orders(spark, promo_code="THAW26"):
    """Create sample orders for a campaign whose pre-period starts on 27 January and post-period ends on 9 April."""
    return table(
        spark,
        RAW_ORDERS_SCHEMA,
        [
            (
                1,
                "1.0",
                "2026-01-21 10:00:00",
                40.0,
                0.0,
                None,
                "Bern",
            ),  # in the history, but before the pre-period
            (
                2,
                " 1 ",
                "2026-01-27 00:00:00",
                100.0,
                10.0,
                None,
                "Aarau",
            ),  # inclusive start of the pre-period
            (
                3,
                "1",
                "2026-03-26 00:00:00",
                30.0,
                5.0,
                promo_code,
                "Bern",
            ),  # counts as both treatment and outcome
            (
                4,
                "1",
                "2026-04-09 00:00:00",
                999.0,
                0.0,
                None,
                "Bern",
            ),  # exclusive end of the post-period
            (5, "2", "2026-02-25 23:59:00", 50.0, None, None, None),
            (
                6,
                "2",
                "2026-03-26 10:00:00",
                70.0,
                5.0,
                promo_code,
                "Bern",
            ),  # after the treatment window
            (
                7,
                "3",
                "2026-02-26 00:00:00",
                80.0,
                5.0,
                promo_code,
                "Aarau",
            ),  # treated customer with no prior orders
            (
                8,
                "4",
                "2026-02-01 12:00:00",
                0.0,
                0.0,
                None,
                "Aarau",
            ),  # zero-revenue order
            (9, "nan", "2026-02-01 12:00:00", 60.0, 0.0, None, "Aarau"),
            (10, "5", "not a date", 60.0, 0.0, None, "Aarau"),
            (11, "6", "2026-02-10 09:00:00", 20.0, float("nan"), None, "Chur"),
            (
                12,
                "6",
                "2026-02-11 09:00:00",
                float("nan"),
                3.0,
                "OTHER",
                "Chur",
            ),  # counted, but not in the average
        ],
    )


@pytest.mark.parametrize("code", ["THAW26", "ОТТЕПЕЛЬ"])
def test_period_boundaries_null_handling_and_tie_breaking(spark, code):
    campaign = TargetedCampaign(
        code, "2026-02-26", date(2026, 3, 26), pre_period_days=30, post_period_days=14
    )
    orders_df = make_sample_orders(spark, code)
    for customers_df in (
        build_analysis_table(orders_df, campaign),
        build_analysis_tables(orders_df, campaign_table(spark, {1: campaign})),
    ):
        assert collect_sorted_rows(
            customers_df.select(*CHECKED_COLUMNS, "discount_share", "customer_segment")
        ) == [
            ("1", 100, 30, 1, "Aarau", 2, 140, 70, 0.5, "Unknown"),
            ("2", 50, 70, 0, "Unknown", 1, 50, 50, 0, "Unknown"),
            ("6", 20, 0, 0, "Chur", 2, 20, 20, 0.5, "Unknown"),
        ]


@pytest.mark.parametrize(
    "mistake",
    [{"promo_end": "2026-02-25"}, {"pre_period_days": -1}, {"promo_start": "soon"}],
)
def test_rejects_invalid_campaigns(mistake):
    with pytest.raises(ValueError):
        replace(CAMPAIGN, **mistake)


def test_city_and_discount_columns_are_optional(spark):
    customers_df = build_analysis_table(
        make_sample_orders(spark).drop("city", "discount_amt"), CAMPAIGN
    )
    assert collect_sorted_rows(
        customers_df.select("home_city", "discount_share").distinct()
    ) == [("Unknown", 0)]


def test_profiles_are_joined_as_of_campaign_start(spark):
    bridge_df = table(
        spark, CUSTOMER_BRIDGE, [("1.0", "90"), ("1", "100"), ("2", None), ("6", "7")]
    )
    snapshots_df = table(
        spark,
        "customer_id bigint, customer_segment string, age string, gender string, report_date date",
        [
            (100, "Old", "55+", "F", "2026-01-01"),
            (100, "Now", None, "", "2026-02-26"),
            (100, "Next", "55+", "F", "2026-02-27"),
        ],
    )
    customers_df = build_analysis_table(
        make_sample_orders(spark),
        CAMPAIGN,
        get_profiles_as_of(bridge_df, snapshots_df, CAMPAIGN.promo_start),
    )
    assert collect_sorted_rows(
        customers_df.select("customer_rk", *snapshots_df.columns)
    ) == [
        ("1", "100", "Now", "Unknown", "", date(2026, 2, 26)),
        ("2", None, "Unknown", "Unknown", "Unknown", None),
        ("6", "7", "Unknown", "Unknown", "Unknown", None),
    ]


@pytest.mark.parametrize("absent", ["customer_bridge", "segment_snapshots"])
def test_bridge_and_snapshot_tables_are_optional(spark, odd_dir, odd_warehouse, absent):
    partial = Warehouse(
        spark,
        lambda name: (
            None if name == absent else spark.read.parquet(f"{odd_dir}/{name}.parquet")
        ),
    )
    partial_df, full_df = (
        load_analysis_table(source, CAMPAIGN, STUDY_PERIOD)
        for source in (partial, odd_warehouse)
    )
    assert_same_rows(
        partial_df.select(*CHECKED_COLUMNS), full_df.select(*CHECKED_COLUMNS)
    )
    assert collect_sorted_rows(partial_df.select("customer_segment").distinct()) == [
        ("Unknown",)
    ]
    assert partial_df.where("customer_id IS NOT NULL").isEmpty() == (
        absent == "customer_bridge"
    )


def test_features_do_not_leak_data_after_campaign_start(odd_warehouse):
    orders_df = load_orders_with_city(odd_warehouse)
    full_df = build_analysis_table(orders_df, CAMPAIGN)
    history_only_df = build_analysis_table(
        orders_df.where(CAMPAIGN.history.holds()), CAMPAIGN
    )
    assert_same_rows(full_df.drop("y", "treated"), history_only_df.drop("y", "treated"))
    with_outcome_df = with_derived_features(full_df).withColumn(
        "revenue_post", F.col("y")
    )
    assert not {"y", "treated", "revenue_post", "report_date"} & set(
        numeric_features(with_outcome_df)
    )


def test_treatment_and_control_arms_are_required(spark):
    assert Arms.count(
        build_analysis_table(make_sample_orders(spark), CAMPAIGN)
    ).require_both() == Arms(treated=1, control=2)
    with pytest.raises(DataCheckError, match="0 treated and 3 controls"):
        Arms.count(
            build_analysis_table(make_sample_orders(spark, "OTHER"), CAMPAIGN)
        ).require_both()


def test_defaults_and_derived_features_skip_missing_columns(spark):
    df = table(
        spark,
        "orders_cnt bigint, revenue_sum double, age string, note string",
        [(None, 8.0, None, None)],
    )
    assert with_derived_features(fill_defaults(df)).first().asDict() == {
        "orders_cnt": 0,
        "revenue_sum": 8,
        "age": "Unknown",
        "note": None,
        "is_new_customer": 0,
        "revenue_per_order": 8,
    }


def test_orders_are_scanned_once_with_predicate_pushdown(spark, odd_warehouse):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        single_campaign_plan = get_physical_plan(
            load_analysis_table(odd_warehouse, CAMPAIGN, STUDY_PERIOD)
        )
        all_campaigns_plan = get_physical_plan(
            load_analysis_tables(odd_warehouse, odd_warehouse.campaigns)
        )
    for plan in (single_campaign_plan, all_campaigns_plan):
        (scan,) = [line for line in plan.splitlines() if "store_orders.parquet" in line]
        assert "(created_dttm,2026-" in scan.split("PushedFilters")[1]
        assert "loaded_dttm" not in scan


def test_date_partitions_are_pruned(spark, odd_dir, odd_warehouse, tmp_path):
    orders_table = odd_warehouse.orders.withColumn(
        "created_date", F.to_date("created_dttm")
    ).toArrow()
    pq.write_to_dataset(orders_table, tmp_path, partition_cols=["created_date"])
    orders_df = spark.read.parquet(str(tmp_path))
    for pruned_date in ("2026-01-19", "2026-04-10"):
        for part_file in (tmp_path / f"created_date={pruned_date}").iterdir():
            part_file.write_text(
                "Corrupted on purpose for this test, so that reading it would fail."
            )

    def read_table(name: str):
        return (
            orders_df
            if name == "store_orders"
            else spark.read.parquet(f"{odd_dir}/{name}.parquet")
        )

    result_df = load_analysis_table(
        Warehouse(spark, read_table), CAMPAIGN, STUDY_PERIOD
    )
    assert_same_rows(
        result_df, load_analysis_table(odd_warehouse, CAMPAIGN, STUDY_PERIOD)
    )


def test_partition_count_scales_with_orders_times_campaigns(
    spark, odd_warehouse, monkeypatch
):
    orders_df = load_orders_with_city(odd_warehouse)
    campaigns_df = odd_warehouse.campaigns
    expected_df = build_analysis_tables(orders_df, campaigns_df)
    n_tasks = spark.sparkContext.defaultParallelism + 9
    n_targeted = campaigns_df.where("mechanic_type = 'CRM'").count()
    with monkeypatch.context() as patch:
        patch.setattr(
            type(orders_df), "count", lambda _: n_tasks * 1_000_000 // n_targeted
        )
        repartitioned_df = build_analysis_tables(orders_df, campaigns_df)
    assert repartitioned_df.rdd.getNumPartitions() >= n_tasks
    assert_same_rows(repartitioned_df, expected_df)
