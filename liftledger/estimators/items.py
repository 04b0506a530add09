"""Effect estimation for item campaigns, using the revenue growth of non-promoted SKUs as the baseline."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftledger.campaigns import (
    Mechanic,
    filter_campaigns_by_mechanic,
    get_covering_period,
)
from liftledger.functions.columns import money
from liftledger.functions.times import ALL_TIME, Period
from liftledger.operators.joins import join_date_ranges, join_skewed
from liftledger.operators.orders import filter_orders

_PERIOD_BOUND_COLUMNS = ("pre_start", "promo_start", "promo_end", "post_end")


def get_item_campaign_period(campaigns: DataFrame) -> Period:
    """Return the period covering the analysis windows of all item campaigns."""
    return get_covering_period(
        _select_item_campaigns(campaigns),
        F.least(*_PERIOD_BOUND_COLUMNS),
        F.greatest(*_PERIOD_BOUND_COLUMNS),
    )


def aggregate_product_revenue(
    receipt_lines: DataFrame, orders: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate exact ``revenue`` by ``date`` and ``sku`` within ``period``.

    Each receipt line is counted once, on its order's earliest date. Orders before the period are still scanned,
    because an order first placed earlier may have a duplicate record inside the period.
    """
    valid_orders = filter_orders(orders, replace(period, start=None)).where(
        F.col("order_id").isNotNull()
    )
    deduplicated = (
        valid_orders.groupBy("order_id")
        .agg(F.min("created_dttm").alias("created_dttm"))
        .where(period.holds())
    )
    order_dates = deduplicated.select(
        "order_id", F.col("created_dttm").cast("date").alias("date")
    )
    lines = join_skewed(
        receipt_lines.select("order_id", "sku", "price").dropna(),
        order_dates,
        ["order_id"],
    )
    return lines.groupBy("date", "sku").agg(F.sum("price").alias("revenue"))


def estimate_item_effects(revenue: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute pre-period, promo, post-period and incremental revenue per item campaign and promoted SKU.

    Expected revenue is the SKU's pre-period revenue scaled by the growth of non-promoted SKUs. It is null if those
    SKUs have no pre-period revenue.
    """
    item_campaigns = _select_item_campaigns(campaigns)
    day, (pre_start, promo_start, promo_end, post_end) = F.col("date"), map(
        F.col, _PERIOD_BOUND_COLUMNS
    )
    period_filters = {
        "revenue_pre": (day >= pre_start) & (day < promo_start),
        "revenue_promo": day.between(promo_start, promo_end),
        "revenue_post": (day > promo_end) & (day <= post_end),
    }
    # Group each campaign's non-promoted products under a null SKU.
    sales = join_date_ranges(
        revenue,
        item_campaigns,
        F.least(*_PERIOD_BOUND_COLUMNS),
        F.greatest(*_PERIOD_BOUND_COLUMNS),
    ).select(
        "campaign_id",
        F.when(F.array_contains("promo_sku_list", F.col("sku")), F.col("sku")).alias(
            "sku"
        ),
        *[
            F.when(in_period, F.col("revenue")).alias(name)
            for name, in_period in period_filters.items()
        ],
    )
    promoted_skus = item_campaigns.select(
        "campaign_id", F.explode("promo_sku_list").alias("sku")
    )
    totals = (
        sales.unionByName(promoted_skus, allowMissingColumns=True)
        .groupBy("campaign_id", "sku")
        .agg(*[money(F.sum(name)).alias(name) for name in period_filters])
    )
    revenue_pre = F.col("revenue_pre")
    revenue_promo = F.col("revenue_promo")
    growth = F.max(
        F.when(F.isnull("sku") & (revenue_pre > 0), revenue_promo / revenue_pre)
    ).over(Window.partitionBy("campaign_id"))
    expected = totals.withColumn("expected_promo", revenue_pre * growth).where(
        F.col("sku").isNotNull()
    )
    return expected.withColumn("extra_revenue", revenue_promo - F.col("expected_promo"))


def _select_item_campaigns(campaigns: DataFrame) -> DataFrame:
    return filter_campaigns_by_mechanic(campaigns, Mechanic.ITEM).select(
        "campaign_id",
        "promo_sku_list",
        "promo_start",
        "promo_end",
        F.date_sub("promo_start", F.col("pre_period_days")).alias("pre_start"),
        F.date_add("promo_end", F.col("post_period_days")).alias("post_end"),
    )
