"""Drift detection for customer profile attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.operators.profiles import (
    PROFILE_ATTRIBUTES,
    UNKNOWN,
    deduplicate_snapshots,
    filter_valid_snapshots,
)

# Additive smoothing keeps the PSI finite when a value appears in only one of the two months.
SMOOTHING = 0.5


def compute_profile_drift(snapshots: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (``psi``) of segment, age and gender.

    Only each customer's latest snapshot per month is counted. A PSI above 0.1 is commonly interpreted as drift.
    """
    monthly = filter_valid_snapshots(snapshots).withColumn(
        "month", F.trunc("report_date", "month")
    )
    latest = deduplicate_snapshots(monthly, "month").fillna(
        UNKNOWN, list(PROFILE_ATTRIBUTES)
    )
    counts = (
        latest.unpivot("month", list(PROFILE_ATTRIBUTES), "feature", "value")
        .groupBy("feature", "month", "value")
        .count()
    )

    # Emit each month's counts twice: as the current month (lag 0) and as the next month's baseline (lag 1).
    lagged = counts.withColumn("lag", F.explode(F.array(F.lit(0), F.lit(1))))
    paired = lagged.groupBy(
        "feature", F.add_months("month", F.col("lag")).alias("report_month"), "value"
    ).agg(
        F.sum(F.col("count") * (1 - F.col("lag"))).alias("now"),
        F.sum(F.col("count") * F.col("lag")).alias("before"),
    )

    # The sum of (p - q) * ln(p / q) does not change when p / q is replaced by the ratio of the counts.
    current = F.col("now") + SMOOTHING
    previous = F.col("before") + SMOOTHING
    log_ratio = F.log(current / previous)
    psi = F.sum(current * log_ratio) / F.sum(current) - F.sum(
        previous * log_ratio
    ) / F.sum(previous)
    monthly_psi = paired.groupBy("feature", "report_month").agg(
        F.sum("now").alias("customers"),
        F.sum("before").alias("previous_customers"),
        F.greatest(psi, F.lit(0.0)).alias("psi"),
    )
    return monthly_psi.where(
        (F.col("customers") > 0) & (F.col("previous_customers") > 0)
    )
