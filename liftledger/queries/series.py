"""Queries that evaluate open campaigns (available to all customers) against a time-series baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.estimators.baseline import (
    backtest,
    daily_increments,
    increments_by_series,
)
from liftledger.operators.revenue import build_revenue_series
from liftledger.plans.inputs import load_open_campaign_revenue, load_orders_with_city
from liftledger.plans.report import evaluate_open
from liftledger.queries.defaults import PANEL_PERIOD
from liftledger.sources.warehouse import Warehouse


def global_solver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each open campaign's incremental revenue with a bootstrap confidence interval. Failures are logged."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return evaluate_open(warehouse, warehouse.campaigns).drop("method", "error")


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily actual, baseline and incremental revenue for each open campaign."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return daily_increments(
        load_open_campaign_revenue(warehouse, warehouse.campaigns), warehouse.campaigns
    )


def store_baseline_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue per open campaign and store, using a separate baseline for each store."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    revenue = load_open_campaign_revenue(warehouse, warehouse.campaigns, "store_rk")
    store_increments = increments_by_series(revenue, warehouse.campaigns, ["store_rk"])
    amount_columns = ("avg_daily_actual", "avg_daily_baseline", "extra_revenue")
    return store_increments.withColumns(
        {name: F.round(name, 6) for name in amount_columns}
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline for each city, with a two-week forecast horizon starting every Monday."""
    orders = load_orders_with_city(Warehouse.in_folder(spark, data_dir), PANEL_PERIOD)
    return backtest(build_revenue_series(orders, "city"), ["city"])
