"""Propensity scores: how likely each customer was to redeem the code."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.arms import (
    SCORE_BOUNDS,
    clipped_score,
    in_arm,
    inverse_propensity,
)
from liftledger.learners.base import Learner, Model
from liftledger.learners.space import Features, FeatureSpace
from liftledger.operators.analysis import Arms
from liftledger.operators.ranking import with_preceding_total
from liftledger.sources.small import create_local_dataframe

log = logging.getLogger(__name__)


def fit_propensity(
    customers: DataFrame,
    space: Features,
    learner: Learner,
    arms: Arms | None = None,
    balanced: bool = True,
) -> Model:
    """Fit a propensity model that predicts ``treated`` from the features.

    If ``balanced``, treated customers are reweighted so that both arms have equal total weight. Scores then centre on
    0.5 however rare redemption is, as the fixed trimming bounds expect, and are not calibrated redemption rates.
    """
    arms = (arms or Arms.count(customers)).require_both()
    weight = (
        F.when(in_arm(1), arms.control / arms.treated).otherwise(1.0)
        if balanced
        else None
    )
    return learner.fit(customers, space, F.col("treated"), weight)


def in_common_support(bounds: tuple[float, float] = SCORE_BOUNDS) -> Column:
    """Return a predicate for propensity scores within the common support ``bounds`` (inclusive)."""
    return F.col("propensity_score").between(*bounds)


def trim(scored: DataFrame, bounds: tuple[float, float] = SCORE_BOUNDS) -> DataFrame:
    """Filter customers to the common support and log how many are dropped."""
    total_count, kept_count = scored.agg(
        F.count("*"), F.count_if(in_common_support(bounds))
    ).first()
    log.info(
        "Trimming keeps %d of %d customers and removes %d",
        kept_count,
        total_count,
        total_count - kept_count,
    )
    return scored.where(in_common_support(bounds))


def with_inverse_propensity_weights(scored: DataFrame) -> DataFrame:
    """Add ``clipped_score`` and the inverse propensity ``weight`` that reweights each arm to the full population."""
    return scored.withColumns(
        {
            "clipped_score": clipped_score(),
            "weight": inverse_propensity(clipped_score()),
        }
    )


def rank_feature_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Return each model feature with its ``importance`` and ``importance_rank``. Ties are broken by feature name."""
    importances = model.importances(spark)
    importance_type = "bigint" if isinstance(importances[0], int) else "double"
    if not isinstance(model.space, FeatureSpace):
        nonzero = [
            (position, importance)
            for position, importance in enumerate(importances)
            if importance
        ]
        by_position = create_local_dataframe(
            spark, nonzero, f"position int, importance {importance_type}"
        )
        features = (
            model.space.table(spark)
            .join(by_position, "position", "left")
            .fillna(0, "importance")
        )
        indexed, _ = with_preceding_total(
            features, [F.desc("importance"), F.col("feature")], F.lit(1), "before"
        )
        return indexed.select(
            "feature",
            "importance",
            (F.col("before") + 1).cast("int").alias("importance_rank"),
        )
    ranked = sorted(
        zip(model.space.names, importances, strict=True),
        key=lambda entry: (-entry[1], entry[0]),
    )
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, 1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"feature string, importance {importance_type}, importance_rank int",
    )
