"""Queries that load, clean, sample and aggregate orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.diagnostics.audits import city_lookup_audit, code_usage
from liftledger.functions.ids import with_clean_ids
from liftledger.functions.times import cyclical_time
from liftledger.learners.dictionary import FeatureDictionary
from liftledger.operators.features import winsorise
from liftledger.operators.joins import join_deduplicated
from liftledger.operators.orders import (
    REVENUE,
    filter_orders,
    split_invalid_orders,
    with_campaign_periods,
)
from liftledger.operators.profiles import with_business_id
from liftledger.operators.reach import build_daily_sketches, reach_by_period
from liftledger.operators.revenue import fill_date_gaps, build_revenue_series
from liftledger.operators.sampling import sample_customers
from liftledger.plans.incremental import CurrentOrders, DailyRevenue, diff_daily_revenue
from liftledger.plans.inputs import load_orders, load_stores, load_orders_with_city
from liftledger.plans.targeted import trial_extract
from liftledger.queries.defaults import (
    CAMPAIGN,
    PANEL_PERIOD,
    STUDY_PERIOD,
    sync_order_history,
)
from liftledger.sources.exports import write_export, read_export
from liftledger.sources.files import Location
from liftledger.sources.schemas import ORDER_EXTRACTS, ORDERS
from liftledger.sources.versioned import estimate_bucket_count
from liftledger.sources.warehouse import Warehouse, get_table_path
from liftledger.sources.workspace import make_unique_path

CUSTOMER_SAMPLE_FRACTION = 0.1
FIRST_REFRESH = "2026-04-01"


def orders_with_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study-period orders joined to the city of the current store version."""
    return load_orders(Warehouse.in_folder(spark, data_dir), STUDY_PERIOD)


def filter_promo_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that used the campaign's promo code during the promo period, with their city."""
    return load_orders(
        Warehouse.in_folder(spark, data_dir),
        CAMPAIGN.promo_period,
        only_code=CAMPAIGN.promo_code,
    )


def sample_orders(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, limit: int | None = None
) -> DataFrame:
    """Return a reproducible random sample of study-period orders, optionally capped at ``limit`` rows."""
    return load_orders(
        Warehouse.in_folder(spark, data_dir),
        STUDY_PERIOD,
        sample_fraction=fraction,
        limit=limit,
    )


def safe_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their store's first city name without fan-out, so city revenue reconciles with the total."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return join_deduplicated(
        warehouse.orders, load_stores(warehouse), ["store_rk"]
    ).select(*ORDERS.names, "city")


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's business ID to each order without dropping or duplicating rows."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    orders_df = warehouse.orders.select(
        "order_id", "customer_rk", "created_dttm", REVENUE
    )
    joined_df = with_business_id(orders_df, warehouse.bridge)
    return joined_df.select(
        "order_id", "customer_rk", "customer_id", "created_dttm", REVENUE
    )


def clean_order_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse spreadsheet extracts into typed orders with campaign period flags. Quarantine invalid rows in ``output``."""
    valid_df, invalid_df = split_invalid_orders(
        Warehouse.in_folder(spark, data_dir).order_extracts.select(ORDER_EXTRACTS.names)
    )
    write_export(invalid_df, output or make_unique_path(spark, "quarantine"))
    return with_campaign_periods(valid_df, CAMPAIGN)


def promo_control_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with the campaign's promo code, plus a small control sample drawn from all orders."""
    return trial_extract(
        Warehouse.in_folder(spark, data_dir), CAMPAIGN.promo_code, STUDY_PERIOD
    )


def customer_history_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete order histories for a 10% sample of customers."""
    return sample_customers(
        Warehouse.in_folder(spark, data_dir).orders.select(ORDERS.names),
        CUSTOMER_SAMPLE_FRACTION,
    )


def cyclical_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each order's month and day of week as sine/cosine features, and add a weekend flag."""
    orders_df = Warehouse.in_folder(spark, data_dir).orders.select(
        "order_id", "created_dttm"
    )
    return orders_df.withColumns(cyclical_time(F.col("created_dttm")))


def order_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each order's discount, customer, store and promo code as a sparse vector for order-level models.

    Indices and values are returned as arrays. The feature dictionary, which includes every customer and promo code,
    is written to ``output``.
    """
    orders_df = with_clean_ids(
        Warehouse.in_folder(spark, data_dir).orders, "customer_rk"
    )
    dictionary = FeatureDictionary.learn(
        orders_df, ["discount_amt"], ["customer_rk", "store_rk", "promo_code"]
    )
    write_export(
        dictionary.table(spark), output or make_unique_path(spark, "order-features")
    )
    vectors_df = dictionary.with_vector(orders_df, "vector").withColumn(
        "vector", F.unwrap_udt("vector")
    )
    return vectors_df.select(
        "order_id", REVENUE, "vector.size", "vector.indices", "vector.values"
    )


def clip_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amount and discount, both raw and winsorised at the exact 1st and 99th percentiles."""
    columns_to_clip = {
        "paid_clipped": F.col(REVENUE),
        "discount_clipped": F.col("discount_amt"),
    }
    orders_df = Warehouse.in_folder(spark, data_dir).orders.select(
        "order_id", REVENUE, "discount_amt"
    )
    return winsorise(orders_df.withColumns(columns_to_clip), list(columns_to_clip))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue across all stores, sorted by date."""
    return build_revenue_series(
        filter_orders(Warehouse.in_folder(spark, data_dir).orders, PANEL_PERIOD)
    ).orderBy("date")


def city_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per city, sorted by date and city."""
    orders_df = load_orders_with_city(
        Warehouse.in_folder(spark, data_dir), PANEL_PERIOD
    )
    return build_revenue_series(orders_df, "city").orderBy("date", "city")


def global_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with date gaps filled, so that days without orders still have a row."""
    return fill_date_gaps(
        build_revenue_series(Warehouse.in_folder(spark, data_dir).orders)
    ).orderBy("date")


def promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, revenue and discount by promo code. Mistyped codes form separate groups."""
    return code_usage(Warehouse.in_folder(spark, data_dir).orders)


def geo_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile city revenue with total revenue by reporting orders that the city join drops or duplicates."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return city_lookup_audit(
        warehouse.orders, warehouse.store_versions, warehouse.cities
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers and promo code users by day, by month and overall.

    The estimates come from daily sketches, which are written to ``output``.
    """
    output = output or make_unique_path(spark, "customer-sketches")
    write_export(
        build_daily_sketches(Warehouse.in_folder(spark, data_dir).orders), output
    )
    return reach_by_period(read_export(spark, output))


def order_history_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store all orders in ``output`` by date and customer, and return per-customer totals for the study period."""
    return sync_order_history(spark, data_dir, output).customer_totals(STUDY_PERIOD)


def orders_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert orders into a table in ``output``, one load month at a time, and return the latest row per order."""
    num_buckets = estimate_bucket_count(
        Location(spark, get_table_path(data_dir, "store_orders"))
    )
    orders_df = Warehouse.in_folder(spark, data_dir).loaded_orders
    table = CurrentOrders.sized_for(
        orders_df, output or make_unique_path(spark, "current-orders"), num_buckets
    )
    table.apply_by_month(orders_df)
    return table.read()


def daily_revenue_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily revenue in ``output`` as of 1 April, refresh it incrementally from later loads, and return the diff."""
    orders_df = Warehouse.in_folder(spark, data_dir).loaded_orders
    table = DailyRevenue(spark, output or make_unique_path(spark, "daily-revenue"))
    table.refresh(orders_df, loaded_before=FIRST_REFRESH)
    table.refresh(orders_df, loaded_from=FIRST_REFRESH)
    return diff_daily_revenue(table.read(refreshes=1), table.read())
