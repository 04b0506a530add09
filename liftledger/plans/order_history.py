"""The full order history as a catalog table, partitioned by date and bucketed by customer.

Partition pruning limits a study to its own dates, and bucketing puts each customer's orders in one task without a
shuffle. Hot customers (skewed keys too large for one task, such as a marketplace) are stored in separate partitions.
Those are read without bucketing, by any number of tasks, so only partial aggregates are shuffled.
"""

import logging
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.errors import DataCheckError
from liftledger.functions.columns import checksum, money
from liftledger.functions.ids import mark_id_clean, with_clean_ids
from liftledger.functions.times import ALL_TIME, Period
from liftledger.operators.orders import ORDER_DAY, REVENUE, filter_orders
from liftledger.session import run_concurrently
from liftledger.sources.files import Location
from liftledger.sources.schemas import validate_table_name
from liftledger.sources.small import MAX_COLLECTED_ROWS, collect_bounded

log = logging.getLogger(__name__)

# A single task aggregates each bucket, so this bounds task memory.
ORDERS_PER_BUCKET = 4_000_000
MIN_BUCKETS = 4
MAX_BUCKETS = 100_000

# Number of customer hash groups for skew detection. A group whose orders fit in a bucket cannot contain a hot customer.
CUSTOMER_GROUPS = 8_192

_NULL_CUSTOMER_GROUP = -1
_IS_HOT = "is_hot"


@dataclass(frozen=True)
class Layout:
    """The table layout, fixed on first write: schema, bucket count and the hot customers too large for one bucket."""

    columns: str
    buckets: int
    hot_customers: list[str]

    @classmethod
    def suited_to(
        cls,
        orders: DataFrame,
        orders_per_bucket: int = ORDERS_PER_BUCKET,
        group_sizes: dict[int, int] | None = None,
    ) -> "Layout":
        """Choose a layout for orders with cleaned ids. There are always fewer hot customers than buckets.

        If ``group_sizes`` is given, the orders are scanned only when a hash group could contain a hot customer.
        """
        row_count = orders.count() if group_sizes is None else sum(group_sizes.values())
        num_buckets = min(
            max(row_count // orders_per_bucket + 1, MIN_BUCKETS), MAX_BUCKETS
        )
        hot_threshold = max(orders_per_bucket, row_count // num_buckets)
        candidates_df = orders.dropna(subset="customer_rk")
        if group_sizes is not None:
            large_groups = [
                group
                for group, size in group_sizes.items()
                if size > hot_threshold and group != _NULL_CUSTOMER_GROUP
            ]
            candidates_df = candidates_df.where(_customer_group().isin(large_groups))
        hot_customers = (
            candidates_df.groupBy("customer_rk")
            .count()
            .where(F.col("count") > hot_threshold)
            .collect()
        )
        return cls(
            orders.schema.toNullable().toDDL(),
            num_buckets,
            sorted(row.customer_rk for row in hot_customers),
        )

    def is_hot(self) -> Column:
        """Return whether an order belongs in the hot partitions. Null customer keys do, as they can also cause skew."""
        return F.isnull("customer_rk") | F.col("customer_rk").isin(self.hot_customers)

    def with_partitions(self, orders: DataFrame) -> DataFrame:
        """Conform orders to the table schema and add the partition columns."""
        conformed_df = orders.select(StructType.fromDDL(self.columns).names).to(
            StructType.fromDDL(self.columns)
        )
        return _with_partition_columns(conformed_df, self.is_hot())


class OrderHistory:
    """The order history stored in ``folder``, registered in the session catalog as ``name`` if not already present."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = validate_table_name(name)
        self.layout = Layout(**_layout_file(spark, folder).read_json())
        self._files = Location(spark, f"{folder}/orders").uri()
        if not spark.catalog.tableExists(name):
            self._register()
        location_row = (
            spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
            .where(F.col("col_name") == "Location")
            .first()
        )
        if (
            location_row is None
            or Location(spark, location_row.data_type).uri() != self._files
        ):
            raise ValueError(
                f"The name {name} is taken by a table that is not the one in {folder}"
            )

    @classmethod
    def store(
        cls,
        orders: DataFrame,
        name: str,
        folder: str,
        orders_per_bucket: int = ORDERS_PER_BUCKET,
    ) -> "OrderHistory":
        """Sync the table with ``orders`` by appending the missing rows, with ``customer_rk`` cleaned.

        Only days that differ are written, so reruns are idempotent, pick up late orders and complete interrupted runs.
        The table is append-only, so this raises ``DataCheckError`` if it contains rows that are not in ``orders``.
        """
        spark = orders.sparkSession
        cleaned_df = with_clean_ids(orders.drop(ORDER_DAY, _IS_HOT), "customer_rk")
        checksums = None
        if not _layout_file(spark, folder).exists():
            checksums, group_sizes = _checksums_and_group_sizes(cleaned_df)
            _layout_file(spark, folder).create_json(
                asdict(Layout.suited_to(cleaned_df, orders_per_bucket, group_sizes))
            )
        history = cls(spark, name, folder)
        history._catch_up(history.layout.with_partitions(cleaned_df), checksums)
        return history

    @property
    def orders(self) -> DataFrame:
        """All orders, for ``Warehouse.with_tables``. The scan is bucketed unless there are hot customers."""
        df = (
            self._unbucketed()
            if self.layout.hot_customers
            else self.spark.table(self.name)
        )
        return mark_id_clean(df.drop(_IS_HOT), "customer_rk")

    def customer_totals(self, period: Period = ALL_TIME) -> DataFrame:
        """Return ``order_rows``, ``order_days``, ``revenue`` and first/last order per known customer in a period."""
        dfs = [self.spark.table(self.name).where(~F.col(_IS_HOT))]
        if self.layout.hot_customers:
            dfs.append(
                self._unbucketed().where(F.col(_IS_HOT) & F.isnotnull("customer_rk"))
            )
        return reduce(
            DataFrame.union,
            [_aggregate_customer_totals(filter_orders(df, period)) for df in dfs],
        )

    def _catch_up(self, source_df: DataFrame, checksums: dict | None = None) -> None:
        source_checksums, stored_checksums = run_concurrently(
            self.spark,
            lambda: checksums or _daily_checksums(source_df, self.layout),
            self._stored_checksums,
        )
        changed_days = [
            day
            for day in stored_checksums
            if stored_checksums[day] != source_checksums.get(day)
        ]
        missing_df = source_df.where(
            _is_in_days(source_checksums.keys() - stored_checksums.keys())
        )
        if changed_days:
            stored_df, expected = (
                df.where(_is_in_days(changed_days))
                for df in (self._unbucketed(), source_df)
            )
            if not stored_df.exceptAll(expected).isEmpty():
                raise DataCheckError(
                    f"{self.name} holds orders that its source lacks; store these in a new folder"
                )
            missing_df = missing_df.union(expected.exceptAll(stored_df))
        if stored_checksums != source_checksums:
            # Rebalance to write one file per day and bucket, while splitting very large ones across several tasks.
            bucket_id = F.pmod(F.hash("customer_rk"), self.layout.buckets)
            rebalanced_df = missing_df.withColumn("_bucket", bucket_id).hint(
                "rebalance", ORDER_DAY, _IS_HOT, "_bucket"
            )
            rebalanced_df.drop("_bucket").write.insertInto(self.name)
            stored_checksums = self._stored_checksums()
        actual, expected = (
            sum(count for count, _ in by_day.values())
            for by_day in (stored_checksums, source_checksums)
        )
        if stored_checksums != source_checksums:
            raise DataCheckError(
                f"{self.name} holds {actual} orders, which are not the {expected} of its source"
            )
        log.info("%s holds all %d orders of its source", self.name, actual)

    def _register(self) -> None:
        self.spark.sql(
            f"""
            CREATE TABLE {self.name} ({self._columns()}) USING parquet PARTITIONED BY ({_IS_HOT}, {ORDER_DAY})
            CLUSTERED BY (customer_rk) SORTED BY (customer_rk) INTO {self.layout.buckets} BUCKETS LOCATION :files
            """,
            {"files": self._files},
        )
        if Location(self.spark, self._files).exists():
            self.spark.catalog.recoverPartitions(self.name)

    def _columns(self) -> str:
        return f"{self.layout.columns}, {_IS_HOT} boolean, {ORDER_DAY} date"

    def _unbucketed(self) -> DataFrame:
        return self.spark.read.schema(self._columns()).parquet(self._files)

    def _stored_checksums(self) -> dict:
        if not Location(self.spark, self._files).exists():
            return {}
        # A previous run may have failed between writing a partition's files and registering it in the catalog.
        self.spark.catalog.recoverPartitions(self.name)
        return _daily_checksums(self.spark.table(self.name), self.layout)


def _layout_file(spark: SparkSession, folder: str) -> Location:
    return Location(spark, f"{folder}/layout.json")


def _with_partition_columns(orders: DataFrame, is_hot: Column) -> DataFrame:
    return orders.withColumns(
        {_IS_HOT: is_hot, ORDER_DAY: F.col("created_dttm").cast("date")}
    )


def _customer_group() -> Column:
    return F.when(F.isnull("customer_rk"), _NULL_CUSTOMER_GROUP).otherwise(
        F.pmod(F.hash("customer_rk"), CUSTOMER_GROUPS)
    )


def _daily_checksums(orders: DataFrame, layout: Layout) -> dict:
    """Return daily row counts and checksums. To be layout-independent, hash whether ``is_hot`` is correct instead."""
    normalized_df = orders.withColumn(_IS_HOT, F.col(_IS_HOT) == layout.is_hot())
    daily_df = normalized_df.groupBy(ORDER_DAY).agg(
        F.count("*"), checksum(F.struct("*"))
    )
    return {
        day: (count, digest) for day, count, digest in collect_bounded(daily_df, "days")
    }


def _checksums_and_group_sizes(orders: DataFrame) -> tuple[dict, dict[int, int]]:
    """Compute the expected ``_daily_checksums`` and the order count per customer hash group in a single scan."""
    normalized_df = _with_partition_columns(orders, F.lit(True))
    keyed_df = normalized_df.select(
        ORDER_DAY, _customer_group().alias("group"), F.struct("*").alias("row")
    )
    stats_df = keyed_df.groupingSets([[ORDER_DAY], ["group"]], ORDER_DAY, "group").agg(
        F.count("*"), checksum(F.when(F.grouping(ORDER_DAY) == 0, F.col("row")))
    )
    stats = collect_bounded(
        stats_df,
        "days and groups of customers",
        MAX_COLLECTED_ROWS + CUSTOMER_GROUPS + 1,
    )
    return (
        {day: (count, digest) for day, group, count, digest in stats if group is None},
        {group: count for _, group, count, _ in stats if group is not None},
    )


def _is_in_days(days: list | set) -> Column:
    matches_day = F.col(ORDER_DAY).isin([day for day in days if day is not None])
    return matches_day | F.isnull(ORDER_DAY) if None in days else matches_day


def _aggregate_customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate by customer. Count days with 64-bit bitmaps, as a distinct count needs a key per customer and day."""
    epoch_day = F.unix_date(ORDER_DAY)
    partial_totals = orders.groupBy("customer_rk", F.shiftright(epoch_day, 6)).agg(
        F.count("*").alias("order_rows"),
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, 64))
        ).alias("days"),
        F.sum(REVENUE).alias("revenue"),
        F.min("created_dttm").alias("first_order"),
        F.max("created_dttm").alias("last_order"),
    )
    return partial_totals.groupBy("customer_rk").agg(
        F.sum("order_rows").alias("order_rows"),
        F.zeroifnull(F.sum(F.bit_count("days"))).alias("order_days"),
        money(F.sum("revenue")).alias("revenue"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
