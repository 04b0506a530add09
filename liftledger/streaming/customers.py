"""Customer-level tables updated incrementally from streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.functions.columns import alias_columns, sum_columns
from liftledger.operators.history import (
    ORDER_METRICS,
    top_city_aggs,
    history_feature_exprs,
    order_metric_exprs,
)
from liftledger.operators.orders import filter_orders, with_city, filter_known_customers
from liftledger.operators.profiles import deduplicate_snapshots, filter_valid_snapshots
from liftledger.operators.redemptions import get_redemption_orders
from liftledger.streaming.live import StreamingTable


class StreamingSegments(StreamingTable):
    """The latest segment snapshot per customer. Late-arriving older snapshots are ignored."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_snapshots(stream_df)

    def reduce(self, df: DataFrame) -> DataFrame:
        return deduplicate_snapshots(df)


class StreamingCustomerHistory(StreamingTable):
    """Each customer's order-history features, last order and home city.

    Each stored row also holds the customer's per-city aggregates, so the features can be updated incrementally.
    """

    def __init__(self, table_dir: str, stores_df: DataFrame):
        super().__init__(stores_df.sparkSession, table_dir)
        self._stores = stores_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        orders_df = filter_known_customers(
            with_city(filter_orders(stream_df), self._stores)
        )
        city_metrics = F.struct(
            "city",
            *alias_columns(order_metric_exprs()),
            F.col("created_dttm").alias("last_order")
        )
        return orders_df.select("customer_rk", F.array(city_metrics).alias("cities"))

    def reduce(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            *sum_columns(ORDER_METRICS),
            F.max("last_order").alias("last_order"),
        ]
        per_city_df = (
            df.select("customer_rk", F.inline("cities"))
            .groupBy("customer_rk", "city")
            .agg(*agg_exprs)
        )
        cities_agg = F.collect_list(
            F.struct("city", *ORDER_METRICS, "last_order")
        ).alias("cities")
        customers_df = per_city_df.groupBy("customer_rk").agg(
            *agg_exprs, *alias_columns(top_city_aggs()), cities_agg
        )
        return customers_df.select(
            "customer_rk",
            *alias_columns(history_feature_exprs()),
            "last_order",
            "home_city",
            "cities"
        )

    def read(self) -> DataFrame:
        return super().read().drop("cities")


class StreamingRedemptions(StreamingTable):
    """First and last redemption time and distinct order count, per targeted campaign and customer.

    One row is stored per redemption order, so an order redelivered in any later batch is deduplicated.
    """

    def __init__(self, table_dir: str, campaigns: DataFrame):
        super().__init__(campaigns.sparkSession, table_dir)
        self._campaigns = campaigns

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        orders_df = filter_known_customers(
            get_redemption_orders(stream_df, self._campaigns)
        )
        timestamp_cols = dict.fromkeys(
            ("first_redeemed", "last_redeemed"), F.col("created_dttm")
        )
        return orders_df.select(
            "campaign_id", "customer_rk", "order_id", *alias_columns(timestamp_cols)
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy("campaign_id", "customer_rk", "order_id").agg(*self._times())

    def read(self) -> DataFrame:
        by_customer = super().read().groupBy("campaign_id", "customer_rk")
        return by_customer.agg(*self._times(), F.count("order_id").alias("redemptions"))

    @staticmethod
    def _times() -> list[Column]:
        return [
            F.min("first_redeemed").alias("first_redeemed"),
            F.max("last_redeemed").alias("last_redeemed"),
        ]
