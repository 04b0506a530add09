"""Revenue time series and panels. Output size scales with days, cities and stores, not with the number of orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.campaigns import Mechanic, filter_campaigns_by_mechanic
from liftledger.functions.columns import indicator, alias_columns, sum_columns
from liftledger.operators.orders import REVENUE, filter_orders
from liftledger.sources.workspace import materialize


def with_revenue_metrics(orders: DataFrame) -> DataFrame:
    """Drop orders without a timestamp, then add ``date`` and the additive metrics ``order_rows`` and ``revenue``."""
    metric_cols = {
        "date": F.col("created_dttm").cast("date"),
        "order_rows": F.lit(1),
        "revenue": F.col(REVENUE),
    }
    return filter_orders(orders).withColumns(metric_cols)


def sum_by_day(
    metrics_df: DataFrame, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Sum ``with_revenue_metrics`` rows or partial sums by date and group. Revenue is null if all amounts are null."""
    return metrics_df.groupBy("date", *group_cols).agg(
        *sum_columns(["order_rows", "revenue"]), *alias_columns(extra_aggs)
    )


def build_revenue_series(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``revenue`` per ``date`` and group as a double. Days without orders are omitted."""
    return sum_by_day(with_revenue_metrics(orders), *group_cols).select(
        "date", *group_cols, F.col("revenue").cast("double")
    )


def fill_date_gaps(series: DataFrame) -> DataFrame:
    """Add a row for each missing date between the series' first and last dates. Added rows have null revenue, not 0."""
    daily_df = materialize(series)
    date_spine = daily_df.agg(
        F.sequence(F.min("date"), F.max("date")).alias("days")
    ).select(F.explode("days").alias("date"))
    return date_spine.join(
        daily_df.withColumn("has_orders", F.lit(True)), "date", "left"
    ).fillna({"has_orders": False})


def with_city_arms(
    panel: DataFrame, campaigns: DataFrame, *campaign_cols: str
) -> DataFrame:
    """Join a panel to each regional campaign's cities, adding ``is_treated`` and ``campaign_cols``.

    A city listed as both treated and control counts as treated. Null lists count as empty, and cities are deduplicated.
    """
    all_cities = F.array_distinct(
        F.flatten(F.array_compact(F.array("treated_cities", "control_cities")))
    )
    campaign_cities = filter_campaigns_by_mechanic(campaigns, Mechanic.GEO).withColumn(
        "city", F.explode(all_cities)
    )
    is_treated = indicator(F.array_contains("treated_cities", F.col("city"))).alias(
        "is_treated"
    )
    city_arms = campaign_cities.select(
        "campaign_id", "city", is_treated, *campaign_cols
    )
    return panel.join(city_arms, "city").select(
        "campaign_id", *panel.columns, "is_treated", *campaign_cols
    )


def build_regional_design(panel: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return ``with_city_arms`` rows from pre-period start to promo end, plus ``is_post`` and interaction ``did``."""
    date_cols = ("pre_period_start", "promo_start", "promo_end")
    is_post = indicator(F.col("date") >= F.col("promo_start"))
    return (
        with_city_arms(panel, campaigns, *date_cols)
        .where(F.col("date").between(F.col("pre_period_start"), F.col("promo_end")))
        .withColumns({"is_post": is_post, "did": F.col("is_treated") * is_post})
        .drop(*date_cols)
    )
