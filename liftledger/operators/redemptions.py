"""Match orders to the targeted campaigns whose promo codes they redeemed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.campaigns import (
    Mechanic,
    filter_campaigns_by_mechanic,
    get_covering_period,
)
from liftledger.functions.columns import money
from liftledger.operators.analysis import is_during_campaign
from liftledger.operators.joins import join_small
from liftledger.operators.orders import filter_orders


def get_redemption_orders(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return orders that used an active targeted campaign's promo code, one row per order and ``campaign_id``."""
    promo_codes = filter_campaigns_by_mechanic(campaigns, Mechanic.CRM).select(
        "campaign_id", "promo_code", "promo_start", "promo_end"
    )
    period_orders = filter_orders(
        orders,
        get_covering_period(promo_codes, F.col("promo_start"), F.col("promo_end")),
    )
    matched_df = join_small(period_orders, promo_codes, ["promo_code"]).where(
        is_during_campaign(F.col("created_dttm"))
    )
    return matched_df.select("campaign_id", *orders.columns)


def aggregate_discount_costs(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sum the discounts on each campaign's redemption orders, regardless of customer or location."""
    by_campaign = get_redemption_orders(orders, campaigns).groupBy("campaign_id")
    return by_campaign.agg(money(F.sum("discount_amt")).alias("discount_cost"))
