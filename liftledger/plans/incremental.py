"""Persisted tables that are updated incrementally from new loads instead of being rebuilt."""

import math
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.columns import alias_columns
from liftledger.functions.times import TimestampLike, Period, as_datetime
from liftledger.operators.orders import deduplicate_orders
from liftledger.operators.revenue import with_revenue_metrics, sum_by_day
from liftledger.session import run_concurrently, tuned
from liftledger.sources.changes import ChangeLog
from liftledger.sources.exports import write_export
from liftledger.sources.files import Location
from liftledger.sources.schemas import LOADED_ORDERS
from liftledger.sources.small import collect_bounded
from liftledger.sources.versioned import MIN_BUCKETS, BucketSpec, VersionedTable
from liftledger.sources.workspace import make_unique_path, materialize

ORDER_IDS_PER_RUN = 2**24
MAX_BROADCAST_IDS = 2**21

# Skip the lookup of ids that may already be stored if there are at most this many, or at most this share of the load.
FEW_IDS = 2**15
FEW_IDS_SHARE = 0.05

_UNBOUNDED = 2**63 - 1

# Sorting orders takes about eight times their Parquet size. Small input splits sort without spilling, and concurrent
# output writers let a task skip the sort before writing.
_WITHOUT_SPILLS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


@dataclass(frozen=True)
class _HighWater:
    """High-water marks for one table ``version``: upper bounds on its order ids and load dates."""

    version: int
    order_id: int
    day: int

    @classmethod
    def of(cls, table: VersionedTable) -> "_HighWater":
        """Read the marks from the current version's metadata. A version written without them is unbounded."""
        version_number = table.version.number
        stored_marks = table.version.notes.get("high_water")
        if stored_marks and stored_marks["version"] == version_number:
            return cls(**stored_marks)
        bound = _UNBOUNDED if table.exists else -_UNBOUNDED
        return cls(version_number, bound, bound)

    def may_be_stored(self) -> Column:
        return (
            F.col("order_id") <= self.order_id
            if self.order_id < _UNBOUNDED
            else F.lit(True)
        )

    def totals(self) -> list[Column]:
        """Return aggregates that compare a load with the marks. A null ``loaded_dttm`` counts as the earliest time."""
        load_day = F.coalesce(
            F.unix_date(F.col("loaded_dttm").cast("date")), F.lit(-_UNBOUNDED)
        )
        comparisons = {
            "candidates": F.count_if(self.may_be_stored()),
            "is_newer": F.min(load_day) > self.day,
        }
        return alias_columns(
            {"order_id": F.max("order_id"), "day": F.max(load_day), **comparisons}
        )

    def after(self, bucket_stats: list[Row]) -> "_HighWater":
        """Return the next version's marks, given the per-bucket ``totals`` of its load."""
        order_id, day = (
            max(getattr(record, name) for record in (self, *bucket_stats))
            for name in ("order_id", "day")
        )
        return _HighWater(self.version + 1, math.ceil(order_id), day)


class CurrentOrders:
    """A table in ``<folder>/orders`` with one row per order: the record from its latest load.

    Upserts are idempotent and independent of load order, so a load can be replayed, or retried after a failure.
    Contiguous id ranges share a bucket. Ids increase over time, so a load rewrites few buckets of a large table.
    Orders in those buckets that the load does not resend are copied without a shuffle. A load that is newer than the
    whole table, and mostly has higher ids, scans those buckets only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int = MIN_BUCKETS,
        run: int = ORDER_IDS_PER_RUN,
    ):
        self.folder = folder
        self.table = VersionedTable(
            spark, f"{folder}/orders", BucketSpec(["order_id"], buckets, run)
        )

    @classmethod
    def sized_for(
        cls, orders: DataFrame, folder: str, buckets: int = MIN_BUCKETS
    ) -> "CurrentOrders":
        """Open the table. If it is new, size its id ranges to distribute ``orders`` evenly across the buckets.

        The range size is derived from the interquartile range of the ids, so outliers cannot inflate it.
        """
        q1, q3 = orders.agg(F.percentile_approx("order_id", [0.25, 0.75])).first()[
            0
        ] or (0, 0)
        return cls(
            orders.sparkSession,
            folder,
            buckets,
            min(2 * int(q3 - q1) // buckets + 1, ORDER_IDS_PER_RUN),
        )

    def apply(self, load_df: DataFrame, name: str) -> None:
        """Upsert a load into the table. Rows with a null ``order_id`` are written to ``quarantine/<name>``."""
        orders = load_df.select(LOADED_ORDERS.names)
        has_id = F.col("order_id").isNotNull()
        run_concurrently(
            load_df.sparkSession,
            lambda: self._upsert(orders.where(has_id), last_load=name),
            lambda: write_export(
                orders.where(~has_id), f"{self.folder}/quarantine/{name}"
            ),
        )

    def apply_by_month(self, orders: DataFrame) -> None:
        """Backfill with one load per calendar month of ``loaded_dttm``, partitioning the input in a single scan."""
        spark = orders.sparkSession
        staging_dir = Location(spark, make_unique_path(spark, "monthly-loads"))
        # Put rows with a null id in their own partition, so the quarantine write can prune all other files.
        staged_df = orders.withColumns(
            {
                "month": F.trunc("loaded_dttm", "month"),
                "_has_id": F.isnotnull("order_id"),
            }
        )
        with tuned(spark, _WITHOUT_SPILLS):
            staged_df.write.parquet(staging_dir.path, partitionBy=["month", "_has_id"])
        month_dirs = [name for name in staging_dir.names() if name.startswith("month=")]
        for month_dir in month_dirs:
            self.apply(
                spark.read.schema(orders.schema).parquet(
                    (staging_dir / month_dir).path
                ),
                month_dir.removeprefix("month="),
            )
        if not self.table.exists:
            self._upsert(orders)

    def read(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, copies: DataFrame, **metadata: str) -> None:
        high_water = _HighWater.of(self.table)
        with tuned(copies.sparkSession, _WITHOUT_SPILLS):
            affected_buckets = self.table.partitions_of(copies, *high_water.totals())
            bucket_stats = list(affected_buckets.values())
            if self.table.exists:
                merged_df = _merge_orders(
                    self.table.read(affected_buckets), copies, high_water, bucket_stats
                )
            else:
                merged_df = deduplicate_orders(copies)
            self.table.replace(
                merged_df,
                rebalance=False,
                high_water=asdict(high_water.after(bucket_stats)),
                **metadata,
            )


def _merge_orders(
    stored_df: DataFrame,
    load_df: DataFrame,
    high_water: _HighWater,
    bucket_stats: list[Row],
) -> DataFrame:
    """Return the latest record per order across both inputs. ``stored_df`` must already be deduplicated."""
    candidate_ids = (
        load_df.where(high_water.may_be_stored()).select("order_id").distinct()
    )
    lookup_threshold = max(
        FEW_IDS, FEW_IDS_SHARE * sum(bucket.rows for bucket in bucket_stats)
    )
    if sum(bucket.candidates for bucket in bucket_stats) <= min(
        lookup_threshold, MAX_BROADCAST_IDS
    ):
        # A late-arriving new id matches no stored order, so it is safe to treat it as resent.
        resent_ids = materialize(candidate_ids)
    else:
        resent_ids = materialize(
            stored_df.select("order_id").join(candidate_ids, "order_id", "left_semi")
        )
        if resent_ids.count() > MAX_BROADCAST_IDS:
            return deduplicate_orders(stored_df.unionByName(load_df))
    matched_df, unchanged_df = (
        stored_df.join(F.broadcast(resent_ids), "order_id", how)
        for how in ("left_semi", "left_anti")
    )
    # A newer load supersedes all matched rows. Requires timestamp_ntz: otherwise dates depend on the session time zone.
    is_newer_load = (
        all(bucket.is_newer for bucket in bucket_stats)
        and dict(stored_df.dtypes)["loaded_dttm"] == "timestamp_ntz"
    )
    return deduplicate_orders(
        load_df if is_newer_load else matched_df.unionByName(load_df)
    ).unionByName(unchanged_df)


class DailyRevenue:
    """Daily order row counts and revenue. Each refresh appends per-day deltas and the load period they came from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.changes = ChangeLog(spark, folder)

    @property
    def applied_loads(self) -> list[Period]:
        """The ``loaded_dttm`` periods that have already been applied to the table."""
        if not self.changes.folders():
            return []
        load_bounds = collect_bounded(
            self.changes.read().select("loaded_from", "loaded_before").distinct(),
            "refreshes",
        )
        return _merge_periods([Period.half_open(*bounds) for bounds in load_bounds])

    def refresh(
        self,
        orders: DataFrame,
        loaded_from: TimestampLike | None = None,
        loaded_before: TimestampLike | None = None,
    ) -> None:
        """Add the rows loaded in the given period to their daily totals. ``orders`` must contain all of those rows.

        Only the affected days are written. Rows from previously applied periods are skipped, so a refresh is
        idempotent. Without ``loaded_before``, the period ends just after the latest row added.
        """
        period = Period.half_open(loaded_from, loaded_before)
        is_new = reduce(
            and_,
            (~applied.holds("loaded_dttm") for applied in self.applied_loads),
            period.holds("loaded_dttm"),
        )
        delta_df = materialize(
            sum_by_day(
                with_revenue_metrics(orders.where(is_new)),
                newest_load=F.max("loaded_dttm"),
            )
        )
        (max_loaded_dttm,) = delta_df.agg(F.max("newest_load").cast("string")).first()
        refresh_index = len(self.changes.folders())
        if max_loaded_dttm is None and refresh_index:
            return
        end = period.end or as_datetime(max_loaded_dttm or datetime.min) + timedelta(
            microseconds=1
        )
        load_bounds = {
            "loaded_from": period.start or datetime.min,
            "loaded_before": end,
        }
        changelog_df = delta_df.withColumns(
            {name: F.lit(bound.isoformat()) for name, bound in load_bounds.items()}
        )
        self.changes.append(refresh_index, changelog_df.drop("newest_load"))

    def read(self, refreshes: int | None = None) -> DataFrame:
        """Return the daily totals over all refreshes, or over only the first ``refreshes``."""
        return sum_by_day(self.changes.read(refreshes))


def diff_daily_revenue(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two snapshots of a ``DailyRevenue`` table and label each day with its ``change_kind``."""
    previous_df = before_df.withColumnsRenamed(
        {"order_rows": "rows_before", "revenue": "revenue_before"}
    )
    change_kind = (
        F.when(F.isnull("rows_before"), "inserted")
        .when(F.col("rows_before") != F.col("order_rows"), "updated")
        .otherwise("unchanged")
    )
    revenue_cols = [
        F.col(name).cast("double") for name in ("revenue", "revenue_before")
    ]
    return after_df.join(previous_df, "date", "left").select(
        "date", "order_rows", *revenue_cols, change_kind.alias("change_kind")
    )


def _merge_periods(spans: list[Period]) -> list[Period]:
    """Sort periods by start and merge those that overlap or are adjacent."""
    merged = []
    for period in sorted(spans, key=lambda period: period.start):
        if merged and period.start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], period.end)
        else:
            merged.append([period.start, period.end])
    return [Period.half_open(start, end) for start, end in merged]
