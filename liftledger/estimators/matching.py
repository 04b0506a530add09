"""Nearest-neighbour matching of treated customers to controls, without a pairwise join.

Customers are aggregated to the distinct pre-period revenue values in their exact-match group, so the nearest control
is either the previous or the next one in sort order. Revenue is split into fixed-width buckets, which keeps window
partitions small even when one skewed group contains most of the customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.functions.arms import in_arm, when_in_arm
from liftledger.operators.joins import join_skewed
from liftledger.sources.workspace import materialize

REVENUE_BUCKET_CENTS = 100_000


def match_nearest_controls(
    customers: DataFrame, exact_keys: Sequence[str] = ("customer_segment", "home_city")
) -> DataFrame:
    """Match each treated customer to the control with the same ``exact_keys`` and the nearest ``revenue_pre``.

    Matching is with replacement, and ties are broken by smallest customer key. If there is no candidate,
    ``control_rk``, ``revenue_gap`` and ``y_difference`` are null.
    """
    with_cents = customers.withColumn(
        "cents", (F.col("revenue_pre").cast("decimal(30,2)") * 100).cast("bigint")
    )
    control = when_in_arm(0, F.struct("cents", "customer_rk", "y"))
    amounts = materialize(
        with_cents.groupBy(*exact_keys, "cents")
        .agg(F.min(control).alias("control"), F.max("treated").alias("treated"))
        .withColumn("stretch", F.floor(F.col("cents") / REVENUE_BUCKET_CENTS))
    )

    bucket_bounds = amounts.groupBy(*exact_keys, "stretch").agg(
        F.min("control").alias("lowest"), F.max("control").alias("highest")
    )
    cross_bucket_window = Window.partitionBy(*exact_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_bucket_controls = bucket_bounds.select(
        *exact_keys,
        "stretch",
        F.max("highest").over(cross_bucket_window.orderBy("stretch")).alias("below"),
        F.min("lowest")
        .over(cross_bucket_window.orderBy(F.desc("stretch")))
        .alias("above"),
    )

    bucket_window = Window.partitionBy(*exact_keys, "stretch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    below = F.coalesce(F.max("control").over(bucket_window.orderBy("cents")), "below")
    above = F.coalesce(
        F.min("control").over(bucket_window.orderBy(F.desc("cents"))), "above"
    )
    neighbours = amounts.join(
        cross_bucket_controls, [*exact_keys, "stretch"]
    ).withColumns({"below": below, "above": above})
    nearest = F.least(_distance_sort_key("below"), _distance_sort_key("above"))
    matches = neighbours.where(in_arm(1)).select(
        *exact_keys, "cents", nearest.alias("match")
    )

    treated = with_cents.where(in_arm(1)).select(
        "customer_rk", "y", *exact_keys, "cents"
    )
    return join_skewed(treated, matches, [*exact_keys, "cents"], "left").select(
        "customer_rk",
        F.col("match.customer_rk").alias("control_rk"),
        (F.col("match.distance") / 100).alias("revenue_gap"),
        (F.col("y") - F.col("match.y")).alias("y_difference"),
    )


def _distance_sort_key(neighbour: str) -> Column:
    distance = F.abs(F.col(f"{neighbour}.cents") - F.col("cents")).alias("distance")
    return F.when(
        F.col(neighbour).isNotNull(),
        F.struct(distance, f"{neighbour}.customer_rk", f"{neighbour}.y"),
    )
