"""Audits of row counts and join coverage between raw orders and the final estimate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftledger.campaigns import (
    Mechanic,
    TargetedCampaign,
    filter_campaigns_by_mechanic,
)
from liftledger.diagnostics.balance import arm_counts
from liftledger.functions.arms import in_arm
from liftledger.functions.columns import indicator, money, alias_columns, sum_columns
from liftledger.functions.ids import with_clean_ids
from liftledger.operators.history import is_redemption
from liftledger.operators.orders import (
    REVENUE,
    get_current_stores,
    has_promo_code,
    filter_known_customers,
)
from liftledger.operators.redemptions import get_redemption_orders


def order_funnel(orders: DataFrame, campaign: TargetedCampaign) -> DataFrame:
    """Return one row of funnel metrics, from loaded orders to the campaign's treated and control populations."""
    per_customer = (
        with_clean_ids(orders, "customer_rk")
        .groupBy("customer_rk")
        .agg(
            F.count("*").alias("loaded"),
            F.count_if(has_promo_code(campaign.promo_code)).alias("with_code"),
            F.count_if(campaign.window.holds()).alias("in_window"),
            F.count_if(campaign.pre_period.holds()).alias("in_pre"),
            F.sum(F.when(campaign.pre_period.holds(), F.col(REVENUE))).alias(
                "revenue_pre"
            ),
            F.max(indicator(is_redemption(campaign))).alias("treated"),
        )
    )
    has_customer_key = F.col("customer_rk").isNotNull()
    funnel_metrics = {
        "orders_loaded": F.coalesce(F.sum("loaded"), F.lit(0)),
        "promo_share": F.sum("with_code") / F.sum("loaded"),
        "orders_in_window": F.coalesce(
            F.sum(F.when(has_customer_key, F.col("in_window"))), F.lit(0)
        ),
        "customers_in_window": F.count_if(has_customer_key & (F.col("in_window") > 0)),
        "redeemers": F.count_if(has_customer_key & in_arm(1)),
        "active_before": F.count_if(has_customer_key & (F.col("in_pre") > 0)),
        **arm_counts(has_customer_key & (F.col("revenue_pre") > 0)),
    }
    return per_customer.agg(*alias_columns(funnel_metrics))


def profile_coverage(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the share of customers with a business id and the share with a segment, overall and per arm."""
    joined = customers.select("customer_rk", "treated").join(
        profiles, "customer_rk", "left"
    )
    rows = []
    for arm, arm_filter in {
        "all": F.lit(True),
        "treated": in_arm(1),
        "control": in_arm(0),
    }.items():
        coverage = {
            metric: F.avg(F.when(arm_filter, indicator(F.col(column).isNotNull())))
            for metric, column in (
                ("id_coverage", "customer_id"),
                ("segment_coverage", "customer_segment"),
            )
        }
        rows.append(
            F.struct(
                F.lit(arm).alias("arm"),
                F.count_if(arm_filter).alias("customers"),
                *alias_columns(coverage),
            )
        )
    return joined.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def code_usage(orders: DataFrame) -> DataFrame:
    """Aggregate row count, share of all orders, distinct customers, revenue and discount per raw promo code."""
    promo_orders = with_clean_ids(
        orders.where(F.col("promo_code").isNotNull()), "customer_rk"
    )
    total_rows = orders.agg(F.count("*")).scalar()
    per_code = promo_orders.groupBy("promo_code").agg(
        F.count("*").alias("order_rows"),
        F.count_distinct("customer_rk").alias("customers"),
        money(F.sum(REVENUE)).alias("revenue"),
        money(F.sum("discount_amt")).alias("discount"),
    )
    order_share = (F.col("order_rows") / total_rows).alias("order_share")
    return per_code.select(
        "promo_code", "order_rows", order_share, "customers", "revenue", "discount"
    )


def city_lookup_audit(
    orders: DataFrame, store_versions: DataFrame, cities: DataFrame
) -> DataFrame:
    """Report order counts and revenue before and after the city lookup join, grouped by join outcome."""
    city_name_counts = cities.groupBy("city_dk").agg(F.count("*").alias("names"))
    current_stores = get_current_stores(store_versions).join(
        city_name_counts, "city_dk", "left"
    )
    store_matches = current_stores.groupBy("store_rk").agg(
        F.coalesce(F.sum("names"), F.lit(0)).alias("matches")
    )
    per_store = orders.groupBy("store_rk").agg(
        *sum_columns({"order_rows": F.lit(1), "revenue": F.col(REVENUE)})
    )

    outcome = (
        F.when(F.isnull("store_rk"), "no_store")
        .when(F.isnull("matches"), "no_current_version")
        .when(F.col("matches") == 0, "no_city")
        .when(F.col("matches") == 1, "matched_once")
        .otherwise("multiplied")
    )
    match_count = F.coalesce("matches", F.lit(0))
    return (
        per_store.join(store_matches, "store_rk", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("order_rows").alias("order_rows"),
            money(F.sum("revenue")).alias("revenue"),
            F.sum(match_count * F.col("order_rows")).alias("joined_rows"),
            money(F.sum(match_count * F.col("revenue"))).alias("joined_revenue"),
        )
    )


def audience_overlap(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute redeemer counts, their overlap and the Jaccard index for each pair of targeted campaigns.

    Customers are pre-aggregated by the set of campaigns they redeemed, so campaign pairs are exploded from a small
    number of distinct sets rather than from every customer.
    """
    redemptions = filter_known_customers(get_redemption_orders(orders, campaigns))
    per_customer = redemptions.groupBy("customer_rk").agg(
        F.sort_array(F.collect_set("campaign_id")).alias("campaigns")
    )
    audiences = per_customer.groupBy("campaigns").agg(F.count("*").alias("customers"))
    # Add a zero-count audience containing every campaign so that pairs with no overlap still get a row.
    all_targeted = filter_campaigns_by_mechanic(campaigns, Mechanic.CRM).agg(
        F.collect_set("campaign_id").alias("campaigns")
    )
    overlaps = (
        audiences.unionByName(all_targeted.withColumn("customers", F.lit(0)))
        .withColumn("campaign_a", F.explode("campaigns"))
        .withColumn("campaign_b", F.explode("campaigns"))
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("customers").alias("redeemers_both"))
    )
    # A campaign's largest overlap is with itself, so the window maximum equals its redeemer count.
    sizes = {
        f"redeemers_{side}": F.max("redeemers_both").over(
            Window.partitionBy(f"campaign_{side}")
        )
        for side in "ab"
    }
    intersection = F.col("redeemers_both")
    jaccard = F.try_divide(
        intersection, F.col("redeemers_a") + F.col("redeemers_b") - intersection
    )
    pairs = overlaps.withColumns(sizes).where(F.col("campaign_a") < F.col("campaign_b"))
    return pairs.select(
        "campaign_a", "campaign_b", *sizes, intersection, jaccard.alias("jaccard")
    )
