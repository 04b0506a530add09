"""Streaming tables, backfilled by replaying the warehouse's history in several micro-batches.

Each query stores its table and streaming checkpoint in ``output``. Rerunning with the same ``output`` resumes from
the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from liftledger.plans.inputs import load_stores
from liftledger.queries.defaults import PANEL_PERIOD
from liftledger.sources.schemas import ORDERS, SEGMENT_SNAPSHOTS
from liftledger.sources.warehouse import Warehouse, get_table_path
from liftledger.sources.workspace import make_unique_path
from liftledger.streaming.customers import (
    StreamingCustomerHistory,
    StreamingRedemptions,
    StreamingSegments,
)
from liftledger.streaming.feeds import read_backfill_stream
from liftledger.streaming.regional import StreamingCampaignMonitor, StreamingCityPanel


def stream_city_daily_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the city revenue panel from the order stream."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output = output or make_unique_path(spark, "live-panel")
    return StreamingCityPanel(output, load_stores(warehouse)).catch_up(
        _read_order_stream(spark, data_dir, output)
    )


def stream_campaign_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each regional campaign's daily lift over its control cities, updating it for late-arriving orders."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output = output or make_unique_path(spark, "live-monitor")
    monitor = StreamingCampaignMonitor(
        output, load_stores(warehouse), warehouse.campaigns, PANEL_PERIOD
    )
    return monitor.catch_up(_read_order_stream(spark, data_dir, output))


def stream_customer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each customer's order-history features and home city from the order stream."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output = output or make_unique_path(spark, "live-history")
    return StreamingCustomerHistory(output, load_stores(warehouse)).catch_up(
        _read_order_stream(spark, data_dir, output)
    )


def stream_promo_redemptions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track promo code redemptions per targeted campaign and customer, deduplicating redelivered orders."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    output = output or make_unique_path(spark, "live-redemptions")
    return StreamingRedemptions(output, warehouse.campaigns).catch_up(
        _read_order_stream(spark, data_dir, output)
    )


def stream_latest_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each customer's latest segment snapshot, handling out-of-order arrivals."""
    source = get_table_path(data_dir, "segment_snapshots")
    output = output or make_unique_path(spark, "live-segments")
    return StreamingSegments(spark, output).catch_up(
        read_backfill_stream(spark, source, SEGMENT_SNAPSHOTS, f"{output}/backfill")
    )


def _read_order_stream(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    return read_backfill_stream(
        spark, get_table_path(data_dir, "store_orders"), ORDERS, f"{output}/backfill"
    )
