"""Suggest control cities for a regional campaign, ranked by revenue correlation with each treated city.

Each city's daily time series is collected into one row. A campaign's treated and candidate cities are hash-partitioned
into separate blocks, and each task computes the correlation matrix for one pair of blocks and keeps the top matches.
This scales to any number of cities (or stores or postal codes) and avoids emitting rows for pairs that cannot rank
among the top matches.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftledger.campaigns import Mechanic, filter_campaigns_by_mechanic
from liftledger.operators.joins import join_date_ranges, join_small
from liftledger.session import get_shuffle_partitions
from liftledger.sources.workspace import materialize, ship_package

# Each task holds about ten square matrices of this dimension in memory, roughly 80 MB in total.
CITIES_PER_BLOCK = 1_024

# Correlations are rounded to this many decimals for ranking. Ties are broken by city name.
_DECIMALS = 9

_PAIRS = (
    "campaign_id bigint, treated_city string, candidate_city string, shared_days bigint, correlation double, "
    "rounded double"
)


def find_similar_cities(
    panel: DataFrame, campaigns: DataFrame, top: int = 5, min_shared_days: int = 14
) -> DataFrame:
    """Return the ``top`` untreated cities for each treated city, ranked by pre-period revenue correlation.

    Correlations use only the days on which both cities have revenue, and require nonzero variance in both series.
    """
    geo_campaigns = filter_campaigns_by_mechanic(campaigns, Mechanic.GEO)
    pre_periods = geo_campaigns.select(
        "campaign_id", "pre_period_start", "pre_period_end"
    )
    daily_revenue = join_date_ranges(
        panel.dropna(), pre_periods, F.col("pre_period_start"), F.col("pre_period_end")
    )
    observation = F.struct(
        F.unix_date("date").alias("day"), F.col("revenue").cast("double")
    )
    series = daily_revenue.groupBy("campaign_id", "city").agg(
        F.collect_list(observation).alias("days")
    )
    treated = geo_campaigns.select(
        "campaign_id", F.explode(F.array_distinct("treated_cities")).alias("city")
    )
    flagged = join_small(
        series,
        treated.withColumn("is_treated", F.lit(True)),
        ["campaign_id", "city"],
        "left",
    )

    ship_package(panel.sparkSession)
    block_keys = ["campaign_id", "treated_block", "other_block"]
    blocks = _replicate_to_block_pairs(materialize(flagged.fillna(False))).repartition(
        get_shuffle_partitions(panel.sparkSession), *block_keys
    )
    top_pairs = blocks.groupBy(block_keys).applyInArrow(
        lambda cities: _select_top_pairs(cities, top, min_shared_days), _PAIRS
    )
    rank_window = Window.partitionBy("campaign_id", "treated_city").orderBy(
        F.desc("rounded"), "candidate_city"
    )
    ranked = top_pairs.withColumn(
        "candidate_rank", F.row_number().over(rank_window)
    ).where(F.col("candidate_rank") <= top)
    return ranked.select(
        "campaign_id",
        "treated_city",
        "candidate_rank",
        "candidate_city",
        "shared_days",
        "correlation",
    )


def _replicate_to_block_pairs(cities: DataFrame) -> DataFrame:
    """Hash each city into one block on its side (treated or candidate) and replicate it to every block on the other."""
    sides = {"treated_block": F.col("is_treated"), "other_block": ~F.col("is_treated")}
    count_exprs = [
        F.ceil(F.count_if(on_side) / CITIES_PER_BLOCK).alias(name)
        for name, on_side in sides.items()
    ]
    block_counts = (
        cities.groupBy("campaign_id").agg(*count_exprs).where(F.least(*sides) > 0)
    )
    replicated = join_small(cities, block_counts, ["campaign_id"])
    for name, on_side in sides.items():
        hashed_block = F.array(F.pmod(F.xxhash64("city"), name))
        all_blocks = F.sequence(F.lit(0), F.col(name) - 1)
        replicated = replicated.withColumn(
            name, F.explode(F.when(on_side, hashed_block).otherwise(all_blocks))
        )
    return replicated


def _select_top_pairs(cities: pa.Table, top: int, min_shared_days: int) -> pa.Table:
    """Return the ``top`` candidates for each treated city within one pair of blocks."""
    cities = cities.sort_by("city")
    series = cities["days"].combine_chunks()
    is_treated = cities["is_treated"].to_numpy()
    day, revenue = (field.to_numpy() for field in series.flatten().flatten())
    unique_days, day_indices = np.unique(day, return_inverse=True)
    revenue_matrix = np.full((len(cities), len(unique_days)), np.nan)
    revenue_matrix[pc.list_parent_indices(series).to_numpy(), day_indices] = revenue
    # Mean-centring keeps the sums of squares numerically stable without changing the correlations.
    revenue_matrix -= np.nanmean(revenue_matrix, axis=1, keepdims=True)

    shared_days, correlation = _pairwise_correlations(
        revenue_matrix[is_treated], revenue_matrix[~is_treated].T
    )
    rounded = np.where(
        shared_days >= min_shared_days, correlation.round(_DECIMALS), np.nan
    )
    top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :top]
    rows, ranks = np.nonzero(
        ~np.isnan(np.take_along_axis(rounded, top_indices, axis=1))
    )
    pairs = rows, top_indices[rows, ranks]
    treated_indices = np.flatnonzero(is_treated)[pairs[0]]
    candidate_indices = np.flatnonzero(~is_treated)[pairs[1]]
    return pa.table(
        {
            "campaign_id": cities["campaign_id"].take(treated_indices).cast(pa.int64()),
            "treated_city": cities["city"].take(treated_indices),
            "candidate_city": cities["city"].take(candidate_indices),
            "shared_days": shared_days[pairs].astype(np.int64),
            "correlation": correlation[pairs],
            "rounded": rounded[pairs],
        }
    )


def _pairwise_correlations(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of shared non-NaN days and the Pearson correlation over them for each row-column pair.

    The correlation is NaN if either series is constant on those days.
    """
    (x_mask, x), (y_mask, y) = (
        (np.isfinite(side).astype(float), np.nan_to_num(side))
        for side in (rows, columns)
    )
    shared_days = x_mask @ y_mask
    sum_x = x @ y_mask
    sum_y = x_mask @ y
    sum_xx = x**2 @ y_mask
    sum_yy = x_mask @ y**2
    count = np.maximum(shared_days, 1)
    ss_x = sum_xx - sum_x**2 / count
    ss_y = sum_yy - sum_y**2 / count
    has_variance = (ss_x > 1e-13 * sum_xx) & (ss_y > 1e-13 * sum_yy)
    return shared_days, (x @ y - sum_x * sum_y / count) / np.sqrt(
        np.where(has_variance, ss_x * ss_y, np.nan)
    )
