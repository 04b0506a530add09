"""Map warehouse customer keys to business IDs and profile attributes (segment, age and gender)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftledger.functions.ids import with_clean_ids, clean_and_filter_ids
from liftledger.functions.times import TimestampLike, date_literal
from liftledger.operators.bloom import bloom_semi_join
from liftledger.operators.joins import join_skewed
from liftledger.operators.ranking import deduplicate_by_key

PROFILE_ATTRIBUTES = ("customer_segment", "age", "gender")
SNAPSHOT_COLUMNS = ("customer_id", *PROFILE_ATTRIBUTES, "report_date")
UNKNOWN = "Unknown"


def clean_bridge(bridge: DataFrame) -> DataFrame:
    """Clean both ID columns of the bridge table without dropping or deduplicating rows."""
    return with_clean_ids(
        bridge.select("customer_rk", "customer_id"), "customer_rk", "customer_id"
    )


def filter_bridge_to_buyers(bridge: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the bridge rows, unmodified, whose cleaned customer key appears in ``orders``."""
    buyer_keys = with_clean_ids(
        orders.select(F.col("customer_rk").alias("_key")), "_key"
    )
    keyed_bridge = with_clean_ids(
        bridge.withColumn("_key", F.col("customer_rk")), "_key"
    )
    return bloom_semi_join(keyed_bridge, buyer_keys, ["_key"]).drop("_key")


def get_business_ids(bridge: DataFrame) -> DataFrame:
    """Return one row per customer key with its minimum business ID, or null if it has none."""
    cleaned_df = with_clean_ids(
        clean_and_filter_ids(bridge, "customer_rk"), "customer_id"
    )
    return cleaned_df.groupBy("customer_rk").agg(
        F.min("customer_id").alias("customer_id")
    )


def with_business_id(orders: DataFrame, bridge: DataFrame) -> DataFrame:
    """Clean ``customer_rk`` and add ``customer_id`` without dropping or duplicating rows."""
    return join_skewed(
        with_clean_ids(orders, "customer_rk"),
        get_business_ids(bridge),
        ["customer_rk"],
        "left",
    )


def filter_valid_snapshots(
    snapshots: DataFrame, cutoff: TimestampLike | None = None
) -> DataFrame:
    """Return snapshots with a valid ID and a report date, on or before ``cutoff`` if given. Extra columns come last."""
    extra_columns = snapshots.drop(*SNAPSHOT_COLUMNS).columns
    dated_df = snapshots.select(*SNAPSHOT_COLUMNS, *extra_columns).where(
        F.col("report_date").isNotNull()
    )
    valid_df = clean_and_filter_ids(dated_df, "customer_id")
    return (
        valid_df
        if cutoff is None
        else valid_df.where(F.col("report_date") <= date_literal(cutoff))
    )


def deduplicate_snapshots(valid_snapshots: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest snapshot per customer, breaking ties by ascending segment, age and gender, nulls last."""
    return deduplicate_by_key(
        valid_snapshots, ["customer_id", *extra_keys], newest="report_date"
    )


def get_latest_snapshots(
    snapshots: DataFrame, cutoff: TimestampLike | None = None
) -> DataFrame:
    """Return each customer's latest snapshot as of ``cutoff``. Nulls are not forward-filled from older snapshots."""
    return deduplicate_snapshots(filter_valid_snapshots(snapshots, cutoff))


def get_profiles_as_of(
    bridge: DataFrame, snapshots: DataFrame | None, cutoff: TimestampLike | None
) -> DataFrame:
    """Return each customer key with its business ID and, if ``snapshots`` is given, its attributes as of ``cutoff``."""
    if snapshots is None:
        return get_business_ids(bridge)
    return _join_to_customer_keys(bridge, get_latest_snapshots(snapshots, cutoff))


def build_profile_history(
    bridge: DataFrame, snapshots: DataFrame, cutoff: TimestampLike | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of profile attributes for each customer key.

    Each row is valid from ``report_date`` until ``replaced_on`` (exclusive), or indefinitely if that is null.
    """
    daily_snapshots = deduplicate_by_key(
        filter_valid_snapshots(snapshots, cutoff), ["customer_id", "report_date"]
    )
    next_report_date = F.lead("report_date").over(
        Window.partitionBy("customer_id").orderBy("report_date")
    )
    return _join_to_customer_keys(
        bridge, daily_snapshots.withColumn("replaced_on", next_report_date)
    )


def _join_to_customer_keys(bridge: DataFrame, profiles: DataFrame) -> DataFrame:
    # The join key can be skewed: merged accounts share a customer_id, and it is null for many customer keys.
    joined_df = join_skewed(
        get_business_ids(bridge),
        profiles,
        ["customer_id"],
        "left",
        probe=clean_bridge(bridge),
    )
    return joined_df.select("customer_rk", *profiles.columns)
