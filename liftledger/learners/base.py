"""Learner and model interfaces used by the estimators."""

from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.learners.space import Features
from liftledger.session import run_concurrently

EMPTY_TRAINING_SET_MESSAGE = "A model cannot be fitted on no rows"


class Scorer(Protocol):
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column: the predicted value, or the probability of label 1 for a classifier."""


class Model(Scorer, Protocol):
    space: Features

    def importances(self, spark: SparkSession) -> list[float]:
        """Return the feature importances, ordered by feature index."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature list to a new directory."""


class Learner(Protocol):
    """A model type and its hyperparameters. Rows are keyed by ``customer_rk``."""

    def fit(
        self,
        df: DataFrame,
        space: Features,
        label: Column,
        weight: Column | None = None,
    ) -> Model:
        """Fit a single model on all rows."""

    def cross_fit(
        self, df: DataFrame, space: Features, label: Column, num_folds: int
    ) -> Scorer:
        """Fit one model per ``fold`` value on the remaining folds, and return an out-of-fold scorer."""


@dataclass(frozen=True)
class FoldModels:
    """One model per fold, each of which scores its held-out fold."""

    models: list[Model]

    @classmethod
    def fit(
        cls,
        learner: Learner,
        df: DataFrame,
        space: Features,
        label: Column,
        num_folds: int,
    ) -> "FoldModels":
        """Fit the fold models concurrently, for learners that cannot share data passes across folds."""
        fit_tasks = [
            partial(learner.fit, df.where(F.col("fold") != fold), space, label)
            for fold in range(num_folds)
        ]
        return cls(run_concurrently(df.sparkSession, *fit_tasks))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_dfs = [
            model.score(df.where(F.col("fold") == fold), output_col)
            for fold, model in enumerate(self.models)
        ]
        return reduce(DataFrame.unionByName, scored_dfs)
