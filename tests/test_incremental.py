"""Tests for incremental tables with replayed, out-of-order and interrupted loads."""

import pyarrow.parquet as pq
import pytest

from liftledger import Period
from liftledger.operators.orders import deduplicate_orders
from liftledger.plans import incremental
from liftledger.plans.incremental import ORDER_IDS_PER_RUN, CurrentOrders, DailyRevenue
from liftledger.sources.exports import read_export
from liftledger.sources.files import Location
from liftledger.sources.schemas import LOADED_ORDERS
from tests.support import (
    assert_same_rows,
    count_input_records,
    count_shuffle_records,
    table,
    collect_sorted_rows,
)


def make_orders(spark, *rows):
    """Build an orders DataFrame from (order ID, creation time, amount, load time) tuples."""
    full_rows = [
        (order_id, "1", created_at, amount, 0, None, 1, loaded_at)
        for order_id, created_at, amount, loaded_at in rows
    ]
    return table(spark, LOADED_ORDERS, full_rows)


def stop(*_):
    raise InterruptedError


def test_apply_handles_out_of_order_replayed_and_interrupted_loads(
    spark, tmp_path, monkeypatch
):
    day = "2026-01-01"
    january = make_orders(
        spark,
        (1, day, 5, "2026-01-02"),
        (2, day, 7, "2026-01-02"),
        (None, day, 1, "2026-01-02"),
    )
    february = make_orders(
        spark,
        (1, day, None, "2026-02-02"),
        (3, day, 9, "2026-02-02"),
        (3, day, 8, "2026-02-02"),
    )
    CurrentOrders(spark, str(tmp_path)).apply(february, "february")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_json", stop)
        CurrentOrders(spark, str(tmp_path)).apply(january, "january")
    assert CurrentOrders(spark, str(tmp_path)).read().count() == 2
    for _ in range(2):
        CurrentOrders(spark, str(tmp_path)).apply(january, "january")
    current_df = CurrentOrders(spark, str(tmp_path)).read()
    assert collect_sorted_rows(
        current_df.select("order_id", "paid_wo_bonuses_amt")
    ) == [(1, None), (2, 7), (3, 8)]
    assert read_export(spark, f"{tmp_path}/quarantine/january").count() == 1


def test_outlier_ids_do_not_skew_buckets(spark, tmp_path):
    order_ids = (-(10**15), *range(2**32, 2**32 + 800), 10**15)
    orders = make_orders(
        spark, *[(order_id, None, 1, "2026-01-01") for order_id in order_ids]
    )
    target = CurrentOrders.sized_for(orders, str(tmp_path))
    target.apply(orders, "first")
    assert [
        pq.read_table(path).num_rows for path in target.table.paths()
    ] == pytest.approx([100] * 8, abs=10)


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    target = CurrentOrders(spark, str(tmp_path), buckets=64)
    target.apply(
        make_orders(
            spark, *[(i * ORDER_IDS_PER_RUN, None, 1, "2026-01-01") for i in range(6)]
        ),
        "first",
    )
    paths_before = set(target.table.paths())
    target.apply(
        make_orders(spark, (0, None, 2, "2026-02-01"), (1, None, 2, "2026-02-01")),
        "second",
    )
    assert len(paths_before) > 3 and len(set(target.table.paths()) - paths_before) == 1
    assert target.read().count() == 7


def test_refresh_applies_each_load_exactly_once(spark, tmp_path):
    orders = make_orders(
        spark,
        (1, "2026-01-05 10:00", 1, "2026-01-05 11:00"),
        (2, "2026-02-05 10:00", 10, "2026-02-05 11:00"),
        (3, "2026-02-05 12:00", 100, "2026-03-01 00:00"),
        (4, "2026-03-08 01:00", None, "2026-03-08 02:30"),
        (5, None, 1_000, "2026-03-08 02:30"),
    )

    def refresh_and_reload(**load_window) -> DailyRevenue:
        DailyRevenue(spark, str(tmp_path)).refresh(orders, **load_window)
        return DailyRevenue(spark, str(tmp_path))

    january_folders = refresh_and_reload(loaded_before="2026-02-01").changes.folders()
    assert len(refresh_and_reload(loaded_from="2026-03-01").applied_loads) == 2
    revenue = refresh_and_reload(loaded_before="2026-03-05")
    assert [row[1:] for row in collect_sorted_rows(revenue.read())] == [
        (1, 1),
        (2, 110),
        (1, None),
    ]
    assert revenue.applied_loads == [
        Period.half_open("0001-01-01", "2026-03-08 02:30:00.000001")
    ]
    assert revenue.changes.folders()[:1] == january_folders
    latest_change_set = spark.read.parquet(revenue.changes.folders()[-1])
    assert [str(row.date) for row in latest_change_set.collect()] == ["2026-02-05"]
    assert revenue.changes.folders() == refresh_and_reload().changes.folders()


def test_upsert_does_not_shuffle_orders_missing_from_load(spark, tmp_path, monkeypatch):
    target = CurrentOrders(spark, str(tmp_path))
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    target.apply(
        make_orders(
            spark, *[(order_id, None, 1, "2026-02-01") for order_id in range(2_000)]
        ),
        "first",
    )
    updates = make_orders(
        spark,
        (7, None, 2, "2026-03-01"),
        (8, None, 3, "2026-01-01"),
        (2_000, None, 4, "2026-03-01"),
    )
    # Only the IDs of the existing orders may be shuffled, and at most once.
    assert count_shuffle_records(spark, lambda: target.apply(updates, "second")) < 2_100
    merged = target.read()
    assert (
        merged.count() == 2_001
        and spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes
    )
    changed = merged.select("order_id", "paid_wo_bonuses_amt").where(
        "paid_wo_bonuses_amt > 1"
    )
    assert collect_sorted_rows(changed) == [(7, 2), (2_000, 4)]

    monkeypatch.setattr(incremental, "MAX_BROADCAST_IDS", 1)
    target.apply(updates, "second")
    assert_same_rows(target.read(), merged)


def test_backfill_scans_existing_orders_once_and_quarantines_without_rescanning(
    spark, tmp_path
):
    january = [
        (order_id, None, 1, "2026-01-05") for order_id in (None, *range(0, 4_000, 2))
    ]
    february = [
        (order_id, None, 2, "2026-02-05") for order_id in (None, None, 8, 8, 9, 4_000)
    ]
    make_orders(spark, *january, *february).coalesce(1).write.parquet(
        f"{tmp_path}/source"
    )
    orders = spark.read.parquet(f"{tmp_path}/source")
    target = CurrentOrders(spark, f"{tmp_path}/current")
    # January's rows are read four times: to partition, aggregate and merge them, then to copy them in February's load.
    assert count_input_records(
        spark, lambda: target.apply_by_month(orders)
    ) < 4.1 * len(january)
    assert_same_rows(
        target.read(), deduplicate_orders(orders.dropna(subset="order_id"))
    )
    assert [
        read_export(spark, f"{target.folder}/quarantine/2026-0{month}-01").count()
        for month in (1, 2)
    ] == [1, 2]


@pytest.mark.parametrize("few_ids", [0, 100])
def test_upsert_keeps_latest_records_for_edge_case_ids_and_load_times(
    spark, tmp_path, monkeypatch, few_ids
):
    monkeypatch.setattr(incremental, "FEW_IDS", few_ids)
    loads = {
        "empty": [],
        "untimed": [(1, None, 5, None), (-3, None, 5, None), (None, None, 5, None)],
        "newer": [
            (1, None, 9, "2026-01-02 12:00"),
            (7, None, 9, "2026-01-02 12:00"),
            (7, None, 9, "2026-01-02 12:00"),
        ],
        "same-day": [
            (1, None, 1, "2026-01-02 11:00"),
            (7, None, 10, "2026-01-02 12:00"),
            (4, None, 1, "2026-01-02"),
        ],
        "partly-newer": [
            (7, None, None, "2026-02-01"),
            (1, None, 0, None),
            (2**63 - 1, None, 1, "2026-02-01"),
        ],
        "older": [
            (7, None, 2, "2026-01-15"),
            (-3, None, 2, "2026-01-15"),
            (2**63 - 1, None, 0, "2026-01-15"),
        ],
    }
    applied_rows = []
    for load_name, rows in loads.items():
        target = CurrentOrders(spark, str(tmp_path))
        target.apply(make_orders(spark, *rows), load_name)
        applied_rows += rows
        assert_same_rows(
            target.read(),
            deduplicate_orders(
                make_orders(spark, *applied_rows).dropna(subset="order_id")
            ),
        )


def test_upsert_merges_orders_written_directly_to_table(spark, tmp_path):
    target = CurrentOrders(spark, str(tmp_path))
    target.apply(make_orders(spark, (1, None, 1, "2026-01-01")), "first")
    target.table.replace(
        make_orders(spark, (1, None, 1, "2026-01-01"), (5, None, 2, "2026-03-01"))
    )
    target.apply(make_orders(spark, (5, None, 3, "2026-02-01")), "second")
    assert collect_sorted_rows(
        target.read().select("order_id", "paid_wo_bonuses_amt")
    ) == [(1, 1), (5, 2)]
