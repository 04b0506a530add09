"""Scalable exact and approximate quantiles."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.functions.columns import nan_to_null, lookup_by_campaign

CELLS_PER_LOG_UNIT = 64
CELLS_PER_RANGE = 65_536
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class _ValueRange:
    """A range of one column's values within a campaign.

    The range is unbounded if ``low`` and ``high`` are None. ``preceding`` is the number of values ranked before it.
    """

    campaign_id: int
    column: str
    low: float | None = None
    high: float | None = None
    preceding: int = 0


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated quantiles of each column's non-null values, or None if it has none.

    Spark's ``percentile`` collects every distinct value in a single task. This instead builds a histogram with a
    bounded number of ordered buckets, then iteratively refines only the buckets that contain a target rank.
    Monetary amounts converge in two or three scans regardless of row count.
    """
    return campaign_quantiles(
        df.withColumn("campaign_id", F.lit(0)), [0], columns, probabilities
    )[0]


def campaign_quantiles(
    df: DataFrame,
    campaign_ids: Sequence[int],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> dict[int, dict[str, list[float | None]]]:
    """Compute ``exact_quantiles`` for each campaign in ``campaign_ids``, sharing scans across campaigns."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"Quantiles must lie from 0 to 1, not {probabilities}")
    histograms = _count_cells(
        df,
        [
            _ValueRange(campaign_id, column)
            for campaign_id in campaign_ids
            for column in columns
        ],
    )
    counts = {
        full_range: int(buckets["size"].sum())
        for full_range, buckets in histograms.items()
    }
    positions_by_range = {
        full_range: [probability * (count - 1) for probability in probabilities]
        for full_range, count in counts.items()
    }
    pending_ranks = {
        (full_range, round_fn(position)): full_range
        for full_range, positions in positions_by_range.items()
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    resolved_values = {}
    while pending_ranks:
        narrowed_ranges = {
            (full_range, rank): _narrow_range(
                value_range, histograms[value_range], rank
            )
            for (full_range, rank), value_range in pending_ranks.items()
        }
        resolved_values |= {
            target: value_range.low
            for target, value_range in narrowed_ranges.items()
            if value_range.low == value_range.high
        }
        pending_ranks = {
            target: value_range
            for target, value_range in narrowed_ranges.items()
            if target not in resolved_values
        }
        histograms = _count_cells(df, list(dict.fromkeys(pending_ranks.values())))

    def interpolate(full_range: _ValueRange, position: float) -> float:
        lower = resolved_values[full_range, math.floor(position)]
        upper = resolved_values[full_range, math.ceil(position)]
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    quantiles = {
        full_range: [interpolate(full_range, position) for position in positions]
        for full_range, positions in positions_by_range.items()
    }
    null_quantiles = [None] * len(probabilities)
    return {
        campaign_id: {
            column: quantiles.get(_ValueRange(campaign_id, column), null_quantiles)
            for column in columns
        }
        for campaign_id in campaign_ids
    }


def _count_cells(
    df: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, pd.DataFrame]:
    """Compute the count, min and max of every non-empty bucket of each range in a single scan."""
    if not ranges:
        return {}
    columns = list(dict.fromkeys(value_range.column for value_range in ranges))
    ranges_by_campaign = {}
    for index, value_range in enumerate(ranges):
        range_spec = {
            "range": index,
            "place": columns.index(value_range.column),
            "low": value_range.low,
            "high": value_range.high,
        }
        ranges_by_campaign.setdefault(value_range.campaign_id, []).append(range_spec)
    campaign_ranges = lookup_by_campaign(
        ranges_by_campaign,
        "array<struct<range: int, place: int, low: double, high: double>>",
    )
    column_values = F.array(
        *[nan_to_null(F.col(name).cast("double")) for name in columns]
    )

    # The bucket index is monotonically non-decreasing in the value.
    value = F.col("numbers")[F.col("place")]
    low = F.col("low")
    high = F.col("high")
    bucket = F.when(
        low.isNull(),
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * CELLS_PER_LOG_UNIT),
    )
    bucket = bucket.when(
        value.between(low, high),
        F.floor((value - low) / (high - low) * CELLS_PER_RANGE),
    )
    buckets_df = (
        df.select(column_values.alias("numbers"), F.inline(campaign_ranges))
        .select("range", bucket.alias("cell"), value.alias("value"))
        .where(F.col("cell").isNotNull())
        .groupBy("range", "cell")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    sorted_buckets = buckets_df.toArrow().to_pandas().sort_values("cell")
    return {ranges[index]: group for index, group in sorted_buckets.groupby("range")}


def _narrow_range(
    value_range: _ValueRange, buckets: pd.DataFrame, rank: int
) -> _ValueRange:
    """Narrow the range to the bucket containing ``rank``, or to a single value if it is the bucket's first or last."""
    cumulative_counts = value_range.preceding + buckets["size"].to_numpy().cumsum()
    index = int(np.searchsorted(cumulative_counts, rank, side="right"))
    first_rank = int(cumulative_counts[index] - buckets["size"].iat[index])
    last_rank = int(cumulative_counts[index] - 1)
    low = float(buckets["low"].iat[index])
    high = float(buckets["high"].iat[index])
    return replace(
        value_range,
        low=high if rank == last_rank else low,
        high=low if rank == first_rank else high,
        preceding=first_rank,
    )


def approximate_bounds(
    df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Compute each column's count and approximate lower, median and upper quantiles in a single scan.

    Uses a bounded-size sketch. Each quantile is an actual column value, with a rank error of at most 0.01% of the count.
    """
    summaries = []
    for name in columns:
        value = nan_to_null(F.col(name).cast("double"))
        quantiles = F.percentile_approx(value, [lower, 0.5, upper], SKETCH_ACCURACY)
        summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("n_values"),
                *[
                    quantiles[i].alias(label)
                    for i, label in enumerate(("lower_bound", "median", "upper_bound"))
                ],
            )
        )
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
