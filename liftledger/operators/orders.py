"""Filter, clean and deduplicate orders, and enrich them with the store's city."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from liftledger.campaigns import TargetedCampaign
from liftledger.functions.columns import nan_to_null
from liftledger.functions.ids import with_clean_ids, clean_and_filter_ids
from liftledger.functions.times import ALL_TIME, Period, date_literal, parse_time
from liftledger.operators.joins import join_small
from liftledger.operators.ranking import deduplicate_by_key

REVENUE = "paid_wo_bonuses_amt"
ORDER_COLUMNS = (
    "order_id",
    "customer_rk",
    "created_dttm",
    REVENUE,
    "discount_amt",
    "promo_code",
)

# Optional column holding the date of ``created_dttm``. Partition large tables by it: Spark's Parquet reader does not
# skip row groups on TIMESTAMP_NTZ filters, so a study relies on partition pruning to avoid a full table scan.
ORDER_DAY = "created_date"

# Sentinel end date that marks the current version of a store (SCD Type 2).
CURRENT_VERSION_END = date(5999, 1, 1)


def has_promo_code(promo_code: str | None) -> Column:
    """Check whether an order has exactly this promo code. A null on either side never matches."""
    return F.col("promo_code") == F.lit(promo_code)


def filter_orders(
    orders: DataFrame, period: Period = ALL_TIME, promo_code: str | None = None
) -> DataFrame:
    """Return the orders placed in ``period``, optionally restricted to those with ``promo_code``."""
    filtered_df = orders.where(period.holds())
    if ORDER_DAY in orders.columns:
        filtered_df = filtered_df.where(period.touches(ORDER_DAY))
    return (
        filtered_df
        if promo_code is None
        else filtered_df.where(has_promo_code(promo_code))
    )


def get_current_stores(
    store_versions: DataFrame, current_end: date = CURRENT_VERSION_END
) -> DataFrame:
    """Return the current store versions. Closed stores have none; stores with inconsistent data may have several."""
    return store_versions.where(F.col("valid_to_dt") == date_literal(current_end))


def get_store_cities(
    store_versions: DataFrame,
    cities: DataFrame,
    current_end: date = CURRENT_VERSION_END,
) -> DataFrame:
    """Join current store versions to ``cities`` and return ``store_rk`` and ``city``, without deduplicating."""
    return (
        get_current_stores(store_versions, current_end)
        .join(cities, "city_dk")
        .select("store_rk", "city")
    )


def with_city(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``city`` from ``get_store_cities``. Unmatched orders are dropped; multiple matches duplicate the order."""
    return join_small(orders, stores, ["store_rk"])


def filter_known_customers(orders: DataFrame) -> DataFrame:
    """Clean ``customer_rk`` and drop orders where it is missing."""
    return clean_and_filter_ids(orders, "customer_rk")


def normalize_order_types(orders: DataFrame) -> DataFrame:
    """Parse string timestamps and convert NaN amounts to null. Invalid timestamps become null."""
    column_types = {field.name: field.dataType for field in orders.schema}
    order_time = F.col("created_dttm")
    normalized_columns = {
        name: nan_to_null(F.col(name))
        for name in (REVENUE, "discount_amt")
        if isinstance(column_types.get(name), DoubleType | FloatType)
    }
    is_string = isinstance(column_types["created_dttm"], StringType)
    normalized_columns["created_dttm"] = (
        parse_time(order_time) if is_string else order_time.cast("timestamp_ntz")
    )
    return orders.withColumns(normalized_columns)


def split_invalid_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw orders into valid, typed rows and rejected rows with their original values and a ``reason``."""
    typed_df = normalize_order_types(
        raw_orders.withColumn("_original", F.struct(*raw_orders.columns))
    )
    typed_df = with_clean_ids(typed_df, "customer_rk")
    invalid_customer = F.isnull("customer_rk")
    invalid_time = F.isnull("created_dttm")
    reason = F.concat_ws(
        "; ",
        F.when(invalid_customer, "unusable customer_rk"),
        F.when(invalid_time, "unusable created_dttm"),
    )
    return (
        typed_df.where(~invalid_customer & ~invalid_time).drop("_original"),
        typed_df.where(invalid_customer | invalid_time).select(
            "_original.*", reason.alias("reason")
        ),
    )


def with_campaign_periods(orders: DataFrame, campaign: TargetedCampaign) -> DataFrame:
    """Add ``in_pre``, ``in_promo`` and ``in_post`` flags. An order exactly at the campaign end sets the last two."""
    periods = {
        "in_pre": campaign.pre_period,
        "in_promo": campaign.promo_period,
        "in_post": campaign.post_period,
    }
    return orders.withColumns(
        {name: period.holds() for name, period in periods.items()}
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the most recently loaded record for each ``order_id``, breaking ties by lowest revenue."""
    sort_columns = (
        REVENUE,
        "discount_amt",
        "created_dttm",
        "store_rk",
        "customer_rk",
        "promo_code",
        "loaded_dttm",
    )
    return deduplicate_by_key(
        orders.select("order_id", *sort_columns), ["order_id"], newest="loaded_dttm"
    ).select(*ORDER_COLUMNS, "store_rk", "loaded_dttm")
