"""The X-learner (Künzel, Sekhon, Bickel and Yu 2019), which estimates per-customer uplift.

1. Fit an outcome model on each arm: ``mu_0`` on controls and ``mu_1`` on treated customers.
2. Impute each customer's effect from the other arm's model.
3. Fit an effect model on each arm's imputed effects, with inverse propensity weights: ``tau_0`` and ``tau_1``.
4. Average the two effect models, weighted by the propensity score.

Without a ``propensity_score`` column, the sample weights are 1 and both effect models are weighted equally.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.arms import clipped_score, in_arm, inverse_propensity
from liftledger.functions.columns import constant
from liftledger.learners.base import Learner, Model
from liftledger.learners.linear import (
    LinearModel,
    RidgeRegressor,
    FeatureSpacesByCampaign,
)
from liftledger.learners.space import Features, FeatureSpace
from liftledger.learners.sparse import (
    ProductsKey,
    Products,
    iter_keyed_products,
    sum_products,
)
from liftledger.learners.sums import to_double_array, split_batch_by_key
from liftledger.learners.trees import BoostedRegressor, TreeModel
from liftledger.learners.wide import WideModel
from liftledger.operators.analysis import Arms
from liftledger.session import run_concurrently
from liftledger.sources.files import Location
from liftledger.sources.versioned import VersionedTable
from liftledger.sources.workspace import materialize

# Maximum number of resamples for which a record batch is weighted at once.
_MAX_RESAMPLES_PER_BATCH = 128


def blend_weight(customers: DataFrame) -> Column:
    """Return the weight of ``tau_0`` in a customer's uplift."""
    return clipped_score() if "propensity_score" in customers.columns else F.lit(0.5)


def _effect_weight(customers: DataFrame) -> Column:
    return (
        inverse_propensity(clipped_score())
        if "propensity_score" in customers.columns
        else F.lit(1.0)
    )


@dataclass(frozen=True)
class OutcomeModels:
    """Models of customer spend under control (``mu_0``) and under treatment (``mu_1``)."""

    mu_0: Model
    mu_1: Model

    @classmethod
    def fit(
        cls, customers: DataFrame, space: Features, learner: Learner
    ) -> "OutcomeModels":
        fit_jobs = [
            partial(learner.fit, customers.where(in_arm(arm)), space, F.col("y"))
            for arm in (0, 1)
        ]
        return cls(*run_concurrently(customers.sparkSession, *fit_jobs))

    def impute(self, customers: DataFrame) -> DataFrame:
        """Add ``mu_0``, ``mu_1`` and ``imputed_effect``."""
        predictions = self.mu_1.score(self.mu_0.score(customers, "mu_0"), "mu_1")
        y = F.col("y")
        return predictions.withColumn(
            "imputed_effect",
            F.when(in_arm(1), y - F.col("mu_0")).otherwise(F.col("mu_1") - y),
        )


@dataclass(frozen=True)
class UpliftModel:
    """The two effect models, which can score any customers with the same feature columns."""

    tau_0: Model
    tau_1: Model

    @classmethod
    def fit(
        cls, customers: DataFrame, space: Features, learner: Learner
    ) -> "UpliftModel":
        """Fit all stages. With ``RidgeRegressor`` this takes a single pass, unless the feature space is wide."""
        if isinstance(learner, RidgeRegressor) and not space.is_wide:
            stages = RidgeXLearner({0: space.listed}, learner).fit(
                customers.withColumn("campaign_id", F.lit(0))
            )
            if not stages:
                Arms.count(customers).require_both("to learn uplift from")
            return stages[0].effects
        return cls.from_outcomes(
            customers, OutcomeModels.fit(customers, space, learner), learner
        )

    @classmethod
    def from_outcomes(
        cls, customers: DataFrame, outcomes: OutcomeModels, learner: Learner
    ) -> "UpliftModel":
        """Fit the effect models, given the outcome models."""
        imputed = outcomes.impute(customers)
        space = outcomes.mu_0.space
        label = F.col("imputed_effect")
        weight = _effect_weight(customers)
        fit_jobs = [
            partial(learner.fit, imputed.where(in_arm(arm)), space, label, weight)
            for arm in (0, 1)
        ]
        return cls(*run_concurrently(customers.sparkSession, *fit_jobs))

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add ``tau_0_pred``, ``tau_1_pred`` and ``uplift``."""
        predictions = self.tau_1.score(
            self.tau_0.score(customers, "tau_0_pred"), "tau_1_pred"
        )
        tau_0_weight = blend_weight(customers)
        return predictions.withColumn(
            "uplift",
            tau_0_weight * F.col("tau_0_pred")
            + (1 - tau_0_weight) * F.col("tau_1_pred"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write both models, then publish them with their feature list as the current version at ``path``."""
        models_dir = f"models-{uuid4().hex}"
        self.tau_0.save(spark, f"{path}/{models_dir}/tau_0")
        self.tau_1.save(spark, f"{path}/{models_dir}/tau_1")
        features = self.tau_0.space.table(spark).drop("source_column")
        VersionedTable(spark, path).replace(
            features.hint("rebalance"), models=models_dir
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UpliftModel":
        """Load the most recently saved pair of models from ``path``."""
        table = VersionedTable(spark, path)
        if not table.exists:
            raise FileNotFoundError(f"No models have been saved in {path}")
        models_path = f"{path}/{table.version.notes['models']}"
        model_classes = {
            "trees.json": TreeModel,
            "linear.json": LinearModel,
            "stages": WideModel,
        }
        (model_cls,) = (
            model_cls
            for name, model_cls in model_classes.items()
            if Location(spark, f"{models_path}/tau_0/{name}").exists()
        )
        return cls(
            model_cls.load(spark, f"{models_path}/tau_0"),
            model_cls.load(spark, f"{models_path}/tau_1"),
        )


@dataclass(frozen=True)
class TreeXLearner:
    """Fits all four tree models from scratch for each resample, sharing passes over the data across resamples."""

    space: FeatureSpace
    learner: BoostedRegressor

    def extra_revenue(self, customers: DataFrame, counts_col: str) -> dict[int, float]:
        """Return the total uplift of the treated for each resample that has both arms, keyed by resample index.

        ``counts_col`` names an array column holding the number of times a customer was drawn in each resample.
        """
        spark = customers.sparkSession
        y = F.col("y")
        weight = _effect_weight(customers)
        valid_df = customers.where(y.isNotNull() & weight.isNotNull())
        sampled = valid_df.select(
            "treated", F.posexplode(counts_col).alias("place", "times")
        ).where(F.col("times") > 0)
        arm_coverage = (
            sampled.groupBy("place")
            .agg(F.bool_or(in_arm(0)) & F.bool_or(in_arm(1)))
            .collect()
        )
        valid_indices = sorted(
            index for index, has_both_arms in arm_coverage if has_both_arms
        )
        if not valid_indices:
            return {}

        valid_counts = F.transform(
            constant(valid_indices, "array<int>"),
            lambda index: F.col(counts_col)[index],
        )
        # Repartition because scoring this many models is far more expensive than the table size suggests.
        num_partitions = max(
            spark.sparkContext.defaultParallelism, customers.rdd.getNumPartitions()
        )
        repartitioned = materialize(
            customers.withColumn(counts_col, valid_counts).repartition(
                num_partitions, "customer_rk"
            )
        )
        controls = repartitioned.where(in_arm(0))
        treated = repartitioned.where(in_arm(1))
        fit = partial(
            self.learner.fit_samples, space=self.space, copies=F.col(counts_col)
        )

        mu_0, mu_1 = run_concurrently(
            spark,
            *[
                partial(fit, arm_df, labels=F.array(y))
                for arm_df in (controls, treated)
            ],
        )
        imputed = (
            (
                mu_1.score(controls, counts_col, "_mu"),
                F.transform("_mu", lambda mu: mu - y),
            ),
            (
                mu_0.score(treated, counts_col, "_mu"),
                F.transform("_mu", lambda mu: y - mu),
            ),
        )
        fit_jobs = [
            partial(fit, arm_df, labels=effects, weight=weight)
            for arm_df, effects in imputed
        ]
        tau_0, tau_1 = run_concurrently(spark, *fit_jobs)

        predictions = tau_1.score(
            tau_0.score(treated, counts_col, "_tau_0"), counts_col, "_tau_1"
        )
        exploded = F.posexplode(F.arrays_zip(counts_col, "_tau_0", "_tau_1")).alias(
            "place", "of"
        )
        tau_0_weight = F.col("share")
        resample = F.col("of")
        total_uplift = F.sum(
            resample[counts_col]
            * (
                tau_0_weight * resample["_tau_0"]
                + (1 - tau_0_weight) * resample["_tau_1"]
            )
        )
        totals = (
            predictions.select(blend_weight(customers).alias("share"), exploded)
            .groupBy("place")
            .agg(total_uplift)
        )
        return {valid_indices[position]: value for position, value in totals.collect()}


@dataclass(frozen=True)
class RidgeStages:
    """The models of both stages, the number of training ``customers``, and the total uplift of the treated."""

    outcomes: OutcomeModels
    effects: UpliftModel
    customers: float
    extra_revenue: float


@dataclass(frozen=True)
class RidgeXLearner:
    """Fits all four ridge models for each ``campaign_id`` in ``spaces`` from one set of sufficient statistics.

    An imputed effect is linear in ``y`` and the features, so each arm's unweighted and weighted cross-products of those
    columns determine both stages. Many resamples can therefore be refitted from a single pass over the data.
    """

    spaces: FeatureSpacesByCampaign
    learner: RidgeRegressor

    def fit(self, customers: DataFrame) -> dict[int, RidgeStages]:
        """Fit the models for each campaign that has both arms."""
        totals = self.sums(
            customers, [0], lambda rows, _: np.ones((1, rows.num_rows))
        ).toArrow()
        stages_by_campaign = {
            key: self.solve(key, products)
            for (key, _), products in iter_keyed_products(totals)
        }
        return {
            campaign_id: stages
            for campaign_id, stages in stages_by_campaign.items()
            if stages
        }

    def sums(
        self,
        customers: DataFrame,
        resample_ids: Sequence[int],
        copies: Callable[[pa.RecordBatch, Sequence[int]], np.ndarray],
        *extra_columns: Column,
    ) -> DataFrame:
        """Sum the cross-products per campaign and resample. ``copies`` returns each customer's count per resample."""

        def compute_batch_products(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[ProductsKey, Products]]:
            for campaign_id, rows in split_batch_by_key(batch, "campaign_id"):
                for start in range(0, len(resample_ids), _MAX_RESAMPLES_PER_BATCH):
                    chunk_ids = resample_ids[start : start + _MAX_RESAMPLES_PER_BATCH]
                    arm_products = [
                        compute_arm_products(campaign_id, arm, arm_rows, chunk_ids)
                        for arm, arm_rows in split_batch_by_key(rows, "treated")
                    ]
                    combined = sum(arm_products[1:], arm_products[0])
                    yield from zip(
                        [(campaign_id, resample_id) for resample_id in chunk_ids],
                        combined.deal(len(chunk_ids)),
                        strict=True,
                    )

        def compute_arm_products(
            campaign_id: int, arm: int, rows: pa.RecordBatch, chunk_ids: Sequence[int]
        ) -> Products:
            """Return one arm's unweighted and weighted products, zero-padded for the other arm, with controls first."""
            design = self.spaces[campaign_id].design(
                rows, [to_double_array(rows, "_share"), to_double_array(rows, "y"), 1.0]
            )
            counts = copies(rows, chunk_ids)
            products = design.cross_products(
                np.vstack([counts, counts * to_double_array(rows, "_weight")])
            )
            padding = (len(products.values), 0) if arm else (0, len(products.values))
            return Products(products.cells, np.pad(products.values, [padding, (0, 0)]))

        weight = _effect_weight(customers).alias("_weight")
        tau_0_weight = blend_weight(customers).alias("_share")
        columns = [
            "campaign_id",
            *next(iter(self.spaces.values())).columns,
            "y",
            "treated",
            weight,
            tau_0_weight,
            *extra_columns,
        ]
        row_filter = F.col("campaign_id").isin(list(self.spaces)) & (
            in_arm(0) | in_arm(1)
        )
        return sum_products(
            customers.where(row_filter).select(columns), compute_batch_products
        )

    def solve(self, campaign_id: int, products: Products) -> RidgeStages | None:
        """Solve for the models from one row of ``sums``. Return None if either arm is empty."""
        space = self.spaces[campaign_id]
        matrices = products.matrices(3 + len(space.names))
        gram_0, weighted_gram_0, gram_1, weighted_gram_1 = (
            matrix.without_first(2) for matrix in matrices
        )
        xty_0, weighted_xty_0, xty_1, weighted_xty_1 = (
            matrix.column(1)[2:] for matrix in matrices
        )
        control_sums = gram_0.column(0)
        treated_sums = gram_1.column(0)
        tau_0_sums = matrices[2].column(0)[2:]
        if not (control_sums[0] and treated_sums[0]):
            return None

        mu_0 = self.learner.solve(space, gram_0, xty_0)
        mu_1 = self.learner.solve(space, gram_1, xty_1)
        tau_0 = self.learner.solve(
            space,
            weighted_gram_0,
            weighted_gram_0 @ np.ravel(mu_1.coefficients) - weighted_xty_0,
        )
        tau_1 = self.learner.solve(
            space,
            weighted_gram_1,
            weighted_xty_1 - weighted_gram_1 @ np.ravel(mu_0.coefficients),
        )
        total_uplift = (
            tau_0_sums @ tau_0.coefficients[0]
            + (treated_sums - tau_0_sums) @ tau_1.coefficients[0]
        )
        return RidgeStages(
            OutcomeModels(mu_0, mu_1),
            UpliftModel(tau_0, tau_1),
            control_sums[0] + treated_sums[0],
            total_uplift,
        )
