"""Per-customer order aggregations.

All aggregations are built from additive metrics (counts and sums). This lets Spark partially aggregate hot customer
keys before the shuffle, and lets streaming micro-batches merge into the same totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.campaigns import TargetedCampaign
from liftledger.functions.columns import indicator, money, alias_columns, sum_columns
from liftledger.functions.times import Period
from liftledger.operators.orders import (
    REVENUE,
    has_promo_code,
    filter_orders,
    filter_known_customers,
)
from liftledger.operators.profiles import UNKNOWN

ORDER_METRICS = (
    "order_rows",
    "orders_cnt",
    "priced_rows",
    "discounted_rows",
    "revenue_sum",
)


def order_metric_exprs() -> dict[str, Column]:
    """Return expressions for a single order's contribution to each additive metric."""
    return {
        "order_rows": F.lit(1),
        "orders_cnt": indicator(F.col("order_id").isNotNull()),
        "priced_rows": indicator(F.col(REVENUE).isNotNull()),
        "discounted_rows": indicator(F.col("discount_amt") > 0),
        "revenue_sum": F.col(REVENUE),
    }


def history_feature_exprs() -> dict[str, Column]:
    """Return expressions for order count, revenue, average order value and discount share.

    They are computed from the summed order metrics, and are all 0 for customers with no orders.
    """
    revenue = money(F.col("revenue_sum"))
    return {
        "orders_cnt": F.coalesce("orders_cnt", F.lit(0)),
        "revenue_sum": revenue,
        "avg_check": F.coalesce(F.try_divide(revenue, "priced_rows"), F.lit(0.0)),
        "discount_share": F.coalesce(
            F.try_divide("discounted_rows", "order_rows"), F.lit(0.0)
        ),
    }


def top_city_aggs() -> dict[str, Column]:
    """Return aggregates over per-city rows that select the non-null city with the most orders, ties broken by name."""
    is_candidate = F.col("city").isNotNull() & (F.col("order_rows") > 0)
    top_city = F.min(
        F.when(is_candidate, F.struct((-F.col("order_rows")).alias("fewest"), "city"))
    )
    return {
        "home_city": F.coalesce(top_city["city"], F.lit(UNKNOWN)),
        "city_orders": F.coalesce(-top_city["fewest"], F.lit(0)),
    }


def sum_with_home_city(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Sum ``metrics`` by key and add each key's home city. ``metrics`` must include ``order_rows``."""
    city_totals = df.groupBy(*keys, "city").agg(*sum_columns(metrics))
    return city_totals.groupBy(*keys).agg(
        *sum_columns(list(metrics)), *alias_columns(top_city_aggs())
    )


def order_history(orders: DataFrame) -> DataFrame:
    """Return one row per customer with the ``history_feature_exprs`` features computed over all the given orders."""
    totals = (
        filter_known_customers(orders)
        .groupBy("customer_rk")
        .agg(*sum_columns(order_metric_exprs()))
    )
    return totals.select("customer_rk", *alias_columns(history_feature_exprs()))


def get_home_cities(orders: DataFrame) -> DataFrame:
    """Return each customer's most frequent ``city`` and their order count in that city."""
    home_cities = sum_with_home_city(
        filter_known_customers(orders), ["customer_rk"], {"order_rows": F.lit(1)}
    )
    return home_cities.drop("order_rows")


def aggregate_campaign_activity(
    orders: DataFrame, campaign: TargetedCampaign
) -> DataFrame:
    """Return pre/post revenue and the treated and active flags per customer with orders in the campaign window."""
    revenue_aggs = _period_revenue_aggs(
        {"revenue_pre": campaign.pre_period, "revenue_post": campaign.post_period}
    )
    return (
        filter_known_customers(filter_orders(orders, campaign.window))
        .groupBy("customer_rk")
        .agg(
            *alias_columns(revenue_aggs),
            F.max(indicator(is_redemption(campaign))).alias("treated")
        )
        .withColumn("active", F.col("revenue_pre") > 0)
    )


def is_redemption(campaign: TargetedCampaign) -> Column:
    """Check whether an order uses the campaign's promo code during the promo period."""
    return campaign.promo_period.holds() & has_promo_code(campaign.promo_code)


def _period_revenue_aggs(periods: Mapping[str, Period]) -> dict[str, Column]:
    return {
        name: money(F.sum(F.when(period.holds(), F.col(REVENUE))))
        for name, period in periods.items()
    }
