"""Evaluate one targeted campaign: propensity scores, trimming, uplift, a confidence interval and a DML cross-check."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.diagnostics.balance import BALANCE_FEATURES, arm_summary, mean_balance
from liftledger.diagnostics.overlap import score_overlap
from liftledger.diagnostics.uplift import treated_total
from liftledger.estimators.bootstrap import (
    bootstrap_extra_revenue,
    bootstrap_interval,
    resample_sizes,
)
from liftledger.estimators.dml import (
    DEFAULT_FOLDS,
    average_effect,
    cross_fitted_residuals,
)
from liftledger.estimators.propensity import (
    fit_propensity,
    in_common_support,
    rank_feature_importances,
)
from liftledger.estimators.xlearner import UpliftModel
from liftledger.functions.arms import SCORE_BOUNDS
from liftledger.functions.draws import DEFAULT_SEED
from liftledger.functions.inference import significance
from liftledger.learners.base import Learner, Model
from liftledger.learners.dictionary import fit_features
from liftledger.learners.linear import Logistic, RidgeRegressor
from liftledger.learners.space import Features, FeatureSpace
from liftledger.learners.trees import BoostedClassifier, BoostedRegressor
from liftledger.operators.analysis import Arms
from liftledger.operators.features import (
    categorical_features,
    numeric_features,
    with_derived_features,
    with_model_features,
)
from liftledger.session import run_concurrently
from liftledger.sources.progress import Progress
from liftledger.sources.small import create_local_dataframe
from liftledger.sources.workspace import materialize

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = {
    "n_total": "bigint",
    "n_treated": "bigint",
    "n_control": "bigint",
    "treated_share": "double",
    "feature_count": "int",
    "trimmed_rows": "bigint",
    "treated_kept": "bigint",
    "extra_revenue": "double",
    "ci_lower": "double",
    "ci_upper": "double",
    "ate_dml": "double",
    "dml_ci_lower": "double",
    "dml_ci_upper": "double",
}


@dataclass(frozen=True)
class Learners:
    """Learners for the propensity model, the four X-learner models and the two DML nuisance models."""

    propensity: Learner
    uplift: Learner
    outcome: Learner
    treatment: Learner

    @property
    def are_slow(self) -> bool:
        """Whether each bootstrap resample needs a separate fit, which makes checkpointing a study worthwhile."""
        return not isinstance(self.uplift, RidgeRegressor)

    @classmethod
    def linear(cls, penalty: float = 10.0) -> "Learners":
        """Create regularized linear learners. All resamples and folds share data passes, so bootstrapping is cheap."""
        ridge = RidgeRegressor(penalty, standardise="numeric")
        logistic = Logistic(penalty, standardise="numeric")
        return cls(propensity=logistic, uplift=ridge, outcome=ridge, treatment=logistic)

    @classmethod
    def boosted(cls, **settings: float) -> "Learners":
        """Create boosted tree learners, with ``settings`` overriding the defaults. Each resample refits four models."""
        return cls(
            propensity=BoostedClassifier(**{"min_leaf": 100, **settings}),
            uplift=BoostedRegressor(**{"feature_share": 0.8, **settings}),
            outcome=BoostedRegressor(**settings),
            treatment=BoostedClassifier(**settings),
        )


@dataclass(frozen=True)
class StudySettings:
    """Study configuration. ``trim=None`` disables trimming; ``replicates=0`` leaves the confidence interval null."""

    learners: Learners = field(default_factory=Learners.linear)
    trim: tuple[float, float] | None = SCORE_BOUNDS
    replicates: int = 0
    ci_level: float = 0.95
    cross_check: bool = False
    folds: int = DEFAULT_FOLDS
    seed: int = DEFAULT_SEED


QUICK = StudySettings()
FULL = StudySettings(replicates=100, cross_check=True)
UNTRIMMED = StudySettings(trim=None, replicates=50, cross_check=True)


@dataclass(frozen=True)
class ModelInputs:
    """An analysis table prepared for modeling: its rows with all features, the feature space and the arm sizes."""

    customers: DataFrame
    space: Features
    arms: Arms

    @classmethod
    def prepare(cls, customers: DataFrame) -> "ModelInputs":
        """Build model inputs from a materialized analysis table, dropping rows with a null ``treated`` or ``y``."""
        valid_df = customers.dropna(subset=["treated", "y"])
        numeric_cols = numeric_features(with_derived_features(valid_df))
        categorical_cols = categorical_features(valid_df)
        tasks = (
            lambda: with_model_features(valid_df),
            lambda: fit_features(valid_df, numeric_cols, categorical_cols),
            lambda: Arms.count(valid_df),
        )
        return cls(*run_concurrently(customers.sparkSession, *tasks))

    def log_features(self) -> None:
        """Log the feature names, or the feature count if there are too many to collect to the driver."""
        if isinstance(self.space, FeatureSpace):
            log.info("Model features, in order: %s", self.space.names)
        else:
            log.info(
                "%d model features from the columns %s",
                self.space.size,
                self.space.columns,
            )


class TargetedStudy:
    """An uplift study of one targeted campaign, run on a materialized analysis table.

    The constructor scores and trims the customers, and raises ``DataCheckError`` if there are no features or an arm is
    empty, before or after trimming. All other results are computed lazily on first access.

    If ``checkpoint_dir`` is given, the scores, importances, predictions, cross-check and each refitted resample are
    saved there as they complete. A later study with the same customers and settings fits only what is missing; its
    replicate count and confidence level may differ.
    """

    def __init__(
        self,
        customers: DataFrame,
        settings: StudySettings = QUICK,
        checkpoint_dir: str | None = None,
    ):
        self.spark = customers.sparkSession
        self.settings = settings
        model_settings = replace(settings, replicates=0, ci_level=0, cross_check=False)
        self._progress = (
            Progress.of(customers, model_settings, checkpoint_dir)
            if checkpoint_dir
            else Progress(self.spark)
        )
        self._inputs = ModelInputs.prepare(customers)
        self.space, self.arms = self._inputs.space, self._inputs.arms
        self.scored = self._progress.table("scored", self._score)
        self.kept = self.scored.where("kept").drop("kept")
        self.kept_arms = (
            Arms.count(self.kept).require_both("after trimming")
            if settings.trim
            else self.arms
        )
        log.info(
            "Kept %d of %d customers; %d features",
            self.kept_arms.total,
            self.arms.total,
            self.space.size,
        )

    @cached_property
    def propensity_model(self) -> Model:
        """The redemption propensity model, fitted on all customers."""
        return fit_propensity(
            self._inputs.customers,
            self.space,
            self.settings.learners.propensity,
            self.arms,
        )

    @cached_property
    def treatment_summary(self) -> DataFrame:
        """Summary statistics for the treated and control arms before trimming."""
        return arm_summary(self.scored)

    @cached_property
    def overlap(self) -> DataFrame:
        """Propensity score overlap between the arms before trimming."""
        return score_overlap(self.scored)

    @cached_property
    def balance(self) -> DataFrame:
        """Covariate balance: the feature means of each arm after trimming."""
        return mean_balance(
            self.kept,
            [name for name in BALANCE_FEATURES if name in self.kept.columns] or None,
        )

    @cached_property
    def importances(self) -> DataFrame:
        """Features ranked by their importance in the propensity model."""
        return self._resumed(
            "importances",
            lambda: rank_feature_importances(self.spark, self.propensity_model),
        )

    @cached_property
    def model(self) -> UpliftModel:
        """The X-learner, fitted on the customers retained after trimming."""
        return UpliftModel.fit(self.kept, self.space, self.settings.learners.uplift)

    @cached_property
    def predictions(self) -> DataFrame:
        """The customers retained after trimming, with their features, propensity score and predicted uplift."""
        return self._resumed("predictions", lambda: self.model.predict(self.kept))

    @cached_property
    def all_customers(self) -> DataFrame:
        """All customers, with the ``kept`` flag. Those dropped by trimming have a propensity score but null uplift."""
        masked_cols = {
            name: F.when(F.col("kept"), F.col(name))
            for name in ("tau_0_pred", "tau_1_pred", "uplift")
        }
        return self.model.predict(self.scored).withColumns(masked_cols)

    @cached_property
    def resamples(self) -> DataFrame:
        """Incremental revenue for each bootstrap resample of the customers retained after trimming."""
        learner = self.settings.learners.uplift
        replicates = self.settings.replicates
        seed = self.settings.seed
        return materialize(
            bootstrap_extra_revenue(
                self.kept, self.space, learner, replicates, seed, self._progress
            )
        )

    @cached_property
    def replicates(self) -> DataFrame:
        """The ``resample_sizes`` and incremental revenue of each resample, with the point estimate as replicate 0."""
        estimates = self.summary.select(F.lit(0).alias("replicate"), "extra_revenue")
        estimates = (
            estimates.unionByName(self.resamples)
            if self.settings.replicates
            else estimates
        )
        sizes = resample_sizes(
            self.kept, range(self.settings.replicates + 1), self.settings.seed
        )
        return sizes.join(estimates, "replicate").orderBy("replicate")

    @cached_property
    def cross_check(self) -> DataFrame:
        """The average treatment effect after trimming, estimated by double machine learning (DML)."""
        learners = self.settings.learners
        folds = self.settings.folds
        seed = self.settings.seed
        dml_args = (
            self.kept,
            self.space,
            learners.outcome,
            learners.treatment,
            folds,
            seed,
        )
        return self._resumed(
            "cross_check", lambda: average_effect(cross_fitted_residuals(*dml_args))
        )

    @cached_property
    def summary(self) -> DataFrame:
        """A single row with ``SUMMARY_COLUMNS`` and ``significance``. Metrics disabled in the settings are null."""
        extra_revenue, interval, cross_check = run_concurrently(
            self.spark,
            lambda: treated_total(self.predictions).first().extra_revenue,
            self._interval,
            self._cross_check,
        )
        arms, kept_arms = self.arms, self.kept_arms
        population_stats = (
            arms.total,
            arms.treated,
            arms.control,
            arms.treated / arms.total,
            self.space.size,
        )
        row = (
            *population_stats,
            arms.total - kept_arms.total,
            kept_arms.treated,
            extra_revenue,
            *interval,
            *cross_check,
        )
        summary_df = create_local_dataframe(self.spark, [row], SUMMARY_COLUMNS)
        return summary_df.withColumn(
            "significance", significance(F.col("ci_lower"), F.col("ci_upper"))
        )

    def _score(self) -> DataFrame:
        scored_df = self.propensity_model.score(
            self._inputs.customers, "propensity_score"
        )
        return scored_df.withColumn(
            "kept", in_common_support(self.settings.trim or (0.0, 1.0))
        )

    def _resumed(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return (
            self._progress.table(name, compute) if self._progress.folder else compute()
        )

    def _interval(self) -> tuple[float | None, float | None]:
        if not self.settings.replicates:
            return None, None
        return (
            bootstrap_interval(self.resamples, self.settings.ci_level)
            .select("ci_lower", "ci_upper")
            .first()
        )

    def _cross_check(self) -> tuple[float | None, float | None, float | None]:
        if not self.settings.cross_check:
            return None, None, None
        return self.cross_check.select("ate", "ci_lower", "ci_upper").first()
