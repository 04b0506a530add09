"""Synthetic control (Abadie and Gardeazabal 2003): a weighted average of control cities as the counterfactual.

Fitting needs the cross-products of city revenues over the pre-period. Cities are collected into one row per date,
each task multiplies its dates as matrices, and Spark sums the partial results. This avoids a row per city pair.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.learners.sums import (
    plan_passes,
    vectors_by_key,
    split_batch_by_key,
    sum_vectors,
)
from liftledger.sources.small import collect_bounded, create_local_dataframe

# The L2 penalty on the weights is 1 plus this fraction of the target's sum of squares.
WEIGHT_PENALTY_SHARE = 0.001


def control_weights(design: DataFrame) -> DataFrame:
    """Fit a ``weight`` per control city so that their weighted average best tracks the treated pre-period mean.

    Weights are non-negative and sum to 1. A missing or null city-day counts as 0. A campaign gets weights only if
    it has both treated and control cities and at least one pre-period date.
    """
    rosters = _Roster.of_each_campaign(design)
    weight_rows = []
    for campaign_id, sums in _sum_over_dates(
        design.where(F.col("is_post") == 0), rosters, _residual_cross_products
    ):
        controls, penalty = (
            rosters[campaign_id].others,
            1 + WEIGHT_PENALTY_SHARE * sums[0],
        )
        weights = minimise_on_simplex(
            sums[1:].reshape(len(controls), -1) / penalty + np.eye(len(controls))
        )
        weight_rows += [
            (campaign_id, city, weight)
            for city, weight in zip(controls, weights, strict=True)
        ]
    return create_local_dataframe(
        design.sparkSession,
        weight_rows,
        "campaign_id bigint, city string, weight double",
    )


def estimate_synthetic_control_effects(
    design: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return the pre-period RMSE and the incremental revenue of each started campaign that has weights."""
    is_treated = F.col("is_treated") == 1
    is_post = F.col("is_post") == 1
    revenue = F.coalesce("revenue", F.lit(0.0))
    cities = design.select("campaign_id", "city", "is_treated").distinct()
    city_counts = cities.groupBy("campaign_id").agg(
        F.count_if(is_treated).alias("n_treated"),
        F.count_if(~is_treated).alias("n_controls"),
    )
    daily_revenue = (
        design.join(weights, ["campaign_id", "city"], "left")
        .groupBy("campaign_id", "date", "is_post")
        .agg(
            F.sum(revenue * F.col("is_treated")).alias("actual"),
            F.sum(revenue * F.coalesce("weight", F.lit(0.0))).alias("blend"),
        )
    )
    residual = F.try_divide("actual", "n_treated") - F.col("blend")
    effects = (
        daily_revenue.join(
            city_counts.join(weights, "campaign_id", "left_semi"), "campaign_id"
        )
        .groupBy("campaign_id", "n_controls")
        .agg(
            F.sqrt(F.avg(F.when(~is_post, residual * residual))).alias("pre_rmse"),
            F.sum(F.when(is_post, F.col("actual"))).alias("actual_post"),
            F.sum(F.when(is_post, F.col("blend") * F.col("n_treated"))).alias(
                "synthetic_post"
            ),
        )
    )
    return effects.dropna().withColumn(
        "extra_revenue", F.col("actual_post") - F.col("synthetic_post")
    )


def minimise_on_simplex(matrix: np.ndarray) -> np.ndarray:
    """Return the non-negative weights summing to 1 that minimise ``w @ matrix @ w`` for a positive definite matrix.

    The solution is proportional to the non-negative minimiser of ``v @ matrix @ v - 2 * sum(v)``, which the
    Lawson-Hanson active-set method finds exactly.
    """
    size = len(matrix)
    weights = np.zeros(size)
    is_free = np.zeros(size, bool)
    for _ in range(100 * size):
        neg_gradient = np.where(is_free, 0.0, 1 - matrix @ weights)
        if neg_gradient.max() <= 1e-10:
            return weights / weights.sum()
        is_free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(size)
            candidate[is_free] = np.linalg.solve(
                matrix[np.ix_(is_free, is_free)], np.ones(is_free.sum())
            )
            blocking = np.flatnonzero(candidate < 0)
            if not blocking.size:
                break
            step_sizes = weights[blocking] / (weights[blocking] - candidate[blocking])
            weights += step_sizes.min() * (candidate - weights)
            is_free[blocking[step_sizes.argmin()]] = False
        weights = candidate
    raise ArithmeticError("The search for control weights did not settle")


@dataclass(frozen=True)
class _Roster:
    """A campaign's treated and control (``others``) cities, each sorted by name."""

    treated: list[str]
    others: list[str]

    @classmethod
    def of_each_campaign(cls, city_days: DataFrame) -> dict[int, "_Roster"]:
        """Collect the city lists of each campaign that has both treated and control cities."""
        cities_by_arm = [
            F.sort_array(
                F.collect_set(F.when(F.col("is_treated") == arm, F.col("city")))
            )
            for arm in (1, 0)
        ]
        rows = collect_bounded(
            city_days.groupBy("campaign_id").agg(*cities_by_arm), "campaigns"
        )
        return {
            campaign_id: cls(treated, controls)
            for campaign_id, treated, controls in rows
            if treated and controls
        }


def _sum_over_dates(
    city_days: DataFrame,
    rosters: dict[int, _Roster],
    summarise: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Sum ``summarise(treated, controls)`` per campaign over date-by-city revenue matrices, with NaN where missing."""

    def summarise_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for campaign_id, rows in split_batch_by_key(batch, "campaign_id"):
            roster = rosters[campaign_id]
            cities, (city, revenue) = (
                pa.array(roster.treated + roster.others),
                rows["cities"].flatten().flatten(),
            )
            indices = (
                pc.list_parent_indices(rows["cities"]).to_numpy(),
                pc.index_in(city, cities).to_numpy(),
            )
            revenue_matrix = np.full((rows.num_rows, len(cities)), np.nan)
            revenue_matrix[indices] = revenue.to_numpy(zero_copy_only=False)
            yield campaign_id, summarise(
                *np.hsplit(revenue_matrix, [len(roster.treated)])
            )

    city_revenues = F.collect_list(F.struct("city", F.col("revenue").cast("double")))
    per_date = city_days.groupBy("campaign_id", "date").agg(
        city_revenues.alias("cities")
    )
    for campaign_ids in plan_passes(
        {
            key: len(roster.treated + roster.others) ** 2
            for key, roster in rosters.items()
        }
    ):
        totals = sum_vectors(
            per_date.where(F.col("campaign_id").isin(campaign_ids)), summarise_batch
        )
        yield from vectors_by_key(totals.toArrow()).items()


def _residual_cross_products(treated: np.ndarray, controls: np.ndarray) -> np.ndarray:
    """Return the target's sum of squares, followed by the flattened cross-products of the controls' residuals.

    The weights sum to 1, so the synthetic control's residual is the weighted average of these residuals.
    """
    target = np.nan_to_num(treated).mean(axis=1)
    residuals = np.nan_to_num(controls) - target[:, None]
    return np.append(target @ target, residuals.T @ residuals)
