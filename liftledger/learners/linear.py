"""Ridge and logistic regression fitted from aggregated cross-products (Gram matrices).

Ridge needs one pass over the data; logistic regression, using Newton's method, needs about six. All cross-fitting
folds and all campaigns share those passes. Only the sparse feature cross-products are collected to the driver.
Features whose cardinality is too high for this are fitted with additional passes instead (see ``wide``).
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.errors import DataCheckError
from liftledger.functions.columns import constant, lookup_by_campaign
from liftledger.learners.base import EMPTY_TRAINING_SET_MESSAGE, FoldModels
from liftledger.learners.space import Features, FeatureSpace
from liftledger.learners.sparse import (
    ProductsKey,
    Products,
    Symmetric,
    iter_keyed_products,
    sum_products,
)
from liftledger.learners.sums import to_double_array, split_batch_by_key
from liftledger.learners.wide import WideModel
from liftledger.sources.files import Location

MAX_NEWTON_PASSES = 100

# Stop once a step's predicted log-likelihood improvement falls below this. The final step is still applied.
NEWTON_TOLERANCE = 1e-6

# Feature space per campaign ID. All spaces use the same source columns.
FeatureSpacesByCampaign = Mapping[int, FeatureSpace]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and slopes. With multiple coefficient sets, each row is scored with the set for its ``fold``."""

    space: FeatureSpace
    coefficients: list[list[float]]
    deviations: list[float]
    logistic: bool = False

    def prediction(self) -> Column:
        return self.prediction_from(
            self.space, constant(self.coefficients, "array<array<double>>")
        )

    def prediction_from(self, space: FeatureSpace, coefficients: Column) -> Column:
        """Build this model's prediction expression using the given coefficients, aligned to ``space``."""
        score = space.linear_score(
            coefficients[F.col("fold")]
            if len(self.coefficients) > 1
            else coefficients[0]
        )
        return 1 / (1 + F.exp(-score)) if self.logistic else score

    def coefficients_in(self, space: FeatureSpace) -> list[list[float]]:
        """Align the coefficients to a larger feature space, using 0 for features missing from the model."""
        lookup = {
            feature: i
            for i, feature in enumerate(
                zip(self.space.origins, self.space.names, strict=True), 1
            )
        }
        indices = [
            0,
            *(
                lookup.get(feature, -1)
                for feature in zip(space.origins, space.names, strict=True)
            ),
        ]
        return np.pad(self.coefficients, [(0, 0), (0, 1)])[:, indices].tolist()

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.prediction())

    def importances(self, spark: SparkSession) -> list[float]:
        """Return the absolute change in linear score per standard deviation of each feature."""
        return (np.abs(self.coefficients).mean(axis=0)[1:] * self.deviations).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, f"{path}/linear.json").create_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        payload = Location(spark, f"{path}/linear.json").read_json()
        return cls(**{**payload, "space": FeatureSpace(**payload["space"])})


def score_by_campaign(
    df: DataFrame, **predictions: Mapping[int, LinearModel]
) -> DataFrame:
    """Add a prediction column per keyword, scoring each row with the model for its ``campaign_id``.

    The models for one column must all be of the same kind. Campaigns without a model get null.
    """
    for output_col, models in predictions.items():
        space, template = FeatureSpace.union(
            model.space for model in models.values()
        ), next(iter(models.values()))
        coefficients = {
            campaign_id: model.coefficients_in(space)
            for campaign_id, model in models.items()
        }
        df = df.withColumn(
            output_col, lookup_by_campaign(coefficients, "array<array<double>>")
        )
        df = df.withColumn(
            output_col, template.prediction_from(space, F.col(output_col))
        )
    return df


@dataclass(frozen=True)
class _PenalisedLearner(ABC):
    """Base for L2-regularised learners. ``penalty`` is relative to the summed loss; the intercept is not penalised.

    ``standardise`` selects which features are scaled to unit variance for the penalty. Leaving indicators
    unscaled shrinks the slopes of rare category values, which are estimated from few customers.
    """

    penalty: float = 1.0
    standardise: Literal["none", "numeric", "all"] = "none"

    def __post_init__(self) -> None:
        if self.penalty <= 0:
            raise ValueError(
                "The penalty must be positive, or the fit may have no unique solution"
            )

    def fit(
        self,
        df: DataFrame,
        space: Features,
        label: Column,
        weight: Column | None = None,
    ) -> LinearModel | WideModel:
        if space.is_wide:
            return self._fit_wide(
                df, space, label, F.lit(1.0) if weight is None else weight
            )
        return self._fit_one(df, space.listed, label, weight, 1)

    def cross_fit(
        self, df: DataFrame, space: Features, label: Column, n_folds: int
    ) -> LinearModel | FoldModels:
        if space.is_wide:
            return FoldModels.fit(self, df, space, label, n_folds)
        return self._fit_one(df, space.listed, label, None, n_folds)

    def fit_each(
        self,
        df: DataFrame,
        spaces: FeatureSpacesByCampaign,
        label: Column,
        weight: Column | None = None,
        n_folds: int = 1,
    ) -> dict[int, LinearModel]:
        """Fit or cross-fit a model for each ``campaign_id`` that has a feature space and training rows."""
        # Model k holds out fold k. With a single model, assign fold -1 so that no rows are held out.
        fold = F.col("fold") if n_folds > 1 else F.lit(-1)
        weight = F.lit(1.0) if weight is None else weight
        columns = ["campaign_id", *next(iter(spaces.values())).columns]
        labelled_df = df.select(
            *columns,
            label.alias("_label"),
            weight.alias("_weight"),
            fold.alias("_fold"),
        )
        train_df = labelled_df.where(F.col("campaign_id").isin(list(spaces))).dropna(
            subset=["_label", "_weight"]
        )
        return self._fit(train_df, spaces, n_folds)

    def _fit_one(
        self,
        df: DataFrame,
        space: FeatureSpace,
        label: Column,
        weight: Column | None,
        n_folds: int,
    ) -> LinearModel:
        models = self.fit_each(
            df.withColumn("campaign_id", F.lit(0)), {0: space}, label, weight, n_folds
        )
        if not models:
            raise DataCheckError(EMPTY_TRAINING_SET_MESSAGE)
        return models[0]

    def _fit_wide(
        self, df: DataFrame, space: Features, label: Column, weight: Column
    ) -> WideModel:
        def compute_slope_penalties(
            mean: np.ndarray, variance: np.ndarray
        ) -> np.ndarray:
            return self.penalties(space, Spread(mean, variance))[1:]

        label_and_weight = label.cast("double").alias("_label"), weight.cast(
            "double"
        ).alias("_weight")
        train_df = df.select(*space.columns, *label_and_weight).dropna(
            subset=["_label", "_weight"]
        )
        return WideModel.fit(
            train_df, space, compute_slope_penalties, isinstance(self, Logistic)
        )

    @abstractmethod
    def _fit(
        self, train_df: DataFrame, spaces: FeatureSpacesByCampaign, n_folds: int
    ) -> dict[int, LinearModel]: ...

    def penalties(self, space: Features, stats: "Spread") -> np.ndarray:
        """Return the penalties for the intercept and each slope, on the original feature scale."""
        n_scaled = {
            "none": 0,
            "numeric": len(space.numeric),
            "all": len(stats.variance),
        }[self.standardise]
        # A constant feature is collinear with the intercept, so any positive penalty gives it a slope of 0.
        scale = np.where(
            stats.variance > 0, stats.variance, np.maximum(stats.mean**2, 1.0)
        )
        scale[n_scaled:] = 1.0
        return np.concatenate([[0.0], self.penalty * scale])


@dataclass(frozen=True)
class Spread:
    """The mean and population variance of each feature."""

    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def of(cls, gram: Symmetric) -> "Spread":
        """Compute the statistics from the Gram matrix of the intercept column and the features."""
        sums, squares = gram.column(0), gram.diagonal()
        if sums[0] <= 0:
            raise DataCheckError(EMPTY_TRAINING_SET_MESSAGE)
        mean = sums[1:] / sums[0]
        mean_square = squares[1:] / sums[0]
        variance = mean_square - mean**2
        return cls(mean, np.where(variance > 1e-12 * mean_square, variance, 0.0))


@dataclass(frozen=True)
class RidgeRegressor(_PenalisedLearner):
    """Minimises the weighted sum of squared errors plus ``penalty`` times the sum of squared slopes."""

    def solve(
        self, space: FeatureSpace, gram: Symmetric, xty: np.ndarray
    ) -> LinearModel:
        """Solve the ridge normal equations given ``X.T @ X`` and ``X.T @ y``, where ``X`` includes the intercept."""
        stats = Spread.of(gram)
        solution = gram.solve(self.penalties(space, stats), xty)
        return LinearModel(space, [solution.tolist()], np.sqrt(stats.variance).tolist())

    def _fit(
        self, train_df: DataFrame, spaces: FeatureSpacesByCampaign, n_folds: int
    ) -> dict[int, LinearModel]:
        def compute_fold_products(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[ProductsKey, Products]]:
            for campaign_id, campaign_batch in split_batch_by_key(batch, "campaign_id"):
                for fold, fold_batch in split_batch_by_key(campaign_batch, "_fold"):
                    design = spaces[campaign_id].design(
                        fold_batch, [to_double_array(fold_batch, "_label"), 1.0]
                    )
                    yield (campaign_id, fold), design.cross_products(
                        to_double_array(fold_batch, "_weight")[None]
                    )

        def fit_from_products(
            space: FeatureSpace, partials: list[Products]
        ) -> LinearModel:
            (gram,) = reduce(add, partials).matrices(2 + len(space.names))
            return self.solve(space, gram.without_first(1), gram.column(0)[1:])

        totals = dict(
            iter_keyed_products(sum_products(train_df, compute_fold_products).toArrow())
        )
        fitted = {}
        for campaign_id, space in spaces.items():
            by_fold = {
                fold: totals[key, fold]
                for key, fold in sorted(totals)
                if key == campaign_id
            }
            train_sums = [
                [sums for fold, sums in by_fold.items() if fold != held_out]
                for held_out in range(n_folds)
            ]
            if all(train_sums):
                models = [fit_from_products(space, partials) for partials in train_sums]
                fitted[campaign_id] = LinearModel(
                    space, [m.coefficients[0] for m in models], models[-1].deviations
                )
        return fitted


@dataclass(frozen=True)
class Logistic(_PenalisedLearner):
    """Minimises the weighted sum of log losses plus half of ``penalty`` times the sum of squared slopes."""

    def _fit(
        self, train_df: DataFrame, spaces: FeatureSpacesByCampaign, n_folds: int
    ) -> dict[int, LinearModel]:
        solvers = {
            campaign_id: [
                _NewtonSolver(np.zeros(1 + len(space.names))) for _ in range(n_folds)
            ]
            for campaign_id, space in spaces.items()
        }
        std_devs = {}
        for _ in range(MAX_NEWTON_PASSES):
            iterates = {
                campaign_id: {
                    fold: solver.point
                    for fold, solver in enumerate(by_fold)
                    if not solver.converged
                }
                for campaign_id, by_fold in solvers.items()
            }
            if not any(iterates.values()):
                return {
                    key: LinearModel(
                        spaces[key],
                        [solver.point.tolist() for solver in by_fold],
                        std_devs[key],
                        True,
                    )
                    for key, by_fold in solvers.items()
                }
            totals = _compute_logistic_sums(train_df, spaces, iterates)
            solvers = {
                key: solvers[key]
                for key in iterates
                if all((key, fold) in totals for fold in iterates[key])
            }
            for campaign_id, by_fold in solvers.items():
                for fold, coefficients in iterates[campaign_id].items():
                    losses, gradients, gram, hessian = totals[
                        campaign_id, fold
                    ].matrices(coefficients.size)
                    stats = Spread.of(gram)
                    penalties = self.penalties(spaces[campaign_id], stats)
                    by_fold[fold].advance(
                        losses.column(0)[0], gradients.column(0), hessian, penalties
                    )
                    std_devs[campaign_id] = np.sqrt(stats.variance).tolist()
        raise ArithmeticError(
            f"Logistic regression did not converge in {MAX_NEWTON_PASSES} passes"
        )


@dataclass
class _NewtonSolver:
    """Newton's method for one model, with step halving when the loss increases."""

    point: np.ndarray
    step: np.ndarray | None = None
    best_loss: float = np.inf
    converged: bool = False

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        hessian: Symmetric,
        penalties: np.ndarray,
    ) -> None:
        loss += penalties @ self.point**2 / 2
        if loss > self.best_loss * (1 + 1e-10):
            self.step = self.step / 2
            self.point = self.point - self.step
            return
        neg_gradient = -(gradient + penalties * self.point)
        self.best_loss, self.step = loss, hessian.solve(penalties, neg_gradient)
        self.point = self.point + self.step
        self.converged = neg_gradient @ self.step < NEWTON_TOLERANCE


def _compute_logistic_sums(
    train_df: DataFrame,
    spaces: FeatureSpacesByCampaign,
    iterates: Mapping[int, Mapping[int, np.ndarray]],
) -> dict[ProductsKey, Products]:
    """Aggregate cross-products in one pass, at the current iterate of each campaign and held-out fold with data.

    Each result has four matrices, weighted by each row's loss, its first derivative, 1 and its second derivative.
    """

    def compute_model_products(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[ProductsKey, Products]]:
        for campaign_id, campaign_batch in split_batch_by_key(batch, "campaign_id"):
            if not (coefs := iterates.get(campaign_id)):
                continue
            design = spaces[campaign_id].design(campaign_batch, [1.0])
            label = to_double_array(campaign_batch, "_label")
            mask = np.not_equal.outer(
                list(coefs), to_double_array(campaign_batch, "_fold")
            )
            weight = mask * to_double_array(campaign_batch, "_weight")
            logit = design.scores(np.array(list(coefs.values())))
            softplus = np.logaddexp(0, logit)
            loss = weight * (softplus - label * logit)
            gradient = weight * (np.exp(logit - softplus) - label)
            products = design.cross_products(
                np.vstack([loss, gradient, mask, weight * np.exp(logit - 2 * softplus)])
            )
            for fold, fold_products, has_rows in zip(
                coefs, products.deal(len(coefs)), mask.any(axis=1), strict=True
            ):
                if has_rows:
                    yield (campaign_id, fold), fold_products

    return dict(
        iter_keyed_products(sum_products(train_df, compute_model_products).toArrow())
    )
