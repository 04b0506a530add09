"""Approximate distinct customer counts, using daily theta sketches that can be merged over any period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.operators.orders import filter_known_customers

# A sketch retains the 2^14 smallest hashes (at most 128 KB). Counts are exact up to that many customers and within
# about 0.8% above it. The retained hashes are independent of row order and duplicates.
SKETCH_BITS = 14


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Aggregate known customers' orders by day into a row count and theta sketches of customers and code users."""
    valid_orders = filter_known_customers(
        orders.where(F.col("created_dttm").isNotNull())
    )
    code_user = F.when(F.col("promo_code") != "", F.col("customer_rk"))
    return valid_orders.groupBy(F.col("created_dttm").cast("date").alias("date")).agg(
        F.count("*").alias("order_rows"),
        F.theta_sketch_agg("customer_rk", SKETCH_BITS).alias("customers"),
        F.theta_sketch_agg(code_user, SKETCH_BITS).alias("code_users"),
    )


def reach_by_period(sketches: DataFrame, labels: Column | None = None) -> DataFrame:
    """Merge daily sketches by period. ``labels`` is an array of each date's periods (default: day, month and 'all')."""
    if labels is None:
        day = F.col("date").cast("string")
        labels = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    distinct_counts = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in ("customers", "code_users")
    ]
    exploded_df = sketches.withColumn("period_label", F.explode(labels))
    return exploded_df.groupBy("period_label").agg(
        F.sum("order_rows").alias("order_rows"), *distinct_counts
    )
