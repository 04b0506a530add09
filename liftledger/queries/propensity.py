"""Queries for promo redemption propensity scores, overlap and covariate balance between the arms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.diagnostics.balance import (
    BALANCE_FEATURES,
    mean_balance,
    standardised_balance,
)
from liftledger.diagnostics.overlap import (
    area_under_curve,
    score_overlap,
    score_summary,
)
from liftledger.estimators.matching import match_nearest_controls
from liftledger.estimators.propensity import (
    fit_propensity,
    in_common_support,
    rank_feature_importances,
    trim,
    with_inverse_propensity_weights,
)
from liftledger.estimators.strata import with_strata_propensity
from liftledger.learners.base import Learner, Model
from liftledger.learners.linear import Logistic
from liftledger.operators.features import with_model_features
from liftledger.operators.histogram import histogram
from liftledger.plans.study import Learners, ModelInputs
from liftledger.queries.defaults import materialize_study_table
from liftledger.session import run_concurrently
from liftledger.sources.workspace import materialize

SCORE_BINS = 30
LOGISTIC_LEARNER = Logistic(penalty=1.0, standardise="all")

_SCORED = ("customer_rk", "treated", "propensity_score")


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate propensity scores with gradient-boosted trees. Logs the score range and warns on extreme values."""
    customers_df, model = _fit_propensity_model(
        spark, data_dir, Learners.boosted().propensity
    )
    scored_df = materialize(
        model.score(customers_df, "propensity_score").select(*_SCORED)
    )
    score_summary(scored_df)
    return scored_df


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by split count in the gradient-boosted propensity model."""
    _, model = _fit_propensity_model(spark, data_dir, Learners.boosted().propensity)
    return rank_feature_importances(spark, model)


def propensity_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate propensity scores with a regularised logistic regression on standardised features."""
    customers_df, model = _fit_propensity_model(spark, data_dir, LOGISTIC_LEARNER)
    return model.score(customers_df, "propensity_score").select(*_SCORED)


def propensity_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's propensity score from the redemption rate in their stratum."""
    return _load_scored_customers(spark, data_dir).select(
        "customer_rk", "treated", "stratum_size", "treated_rate", "propensity_score"
    )


def propensity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum stratified propensity score, with a flag for extreme values."""
    return score_summary(_load_scored_customers(spark, data_dir))


def propensity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment/control overlap and ROC AUC of the stratified propensity scores."""
    scored_df = _load_scored_customers(spark, data_dir)
    overlap_df, auc = run_concurrently(
        spark, lambda: score_overlap(scored_df), lambda: area_under_curve(scored_df)
    )
    return overlap_df.withColumn("auc", F.lit(auc))


def propensity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of stratified propensity scores for each arm."""
    histogram_df = histogram(
        _load_scored_customers(spark, data_dir),
        "propensity_score",
        SCORE_BINS,
        by=["treated"],
    )
    return histogram_df.withColumnRenamed("count", "customers")


def trim_by_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose stratified propensity score is within the common support."""
    return trim(_load_scored_customers(spark, data_dir)).select(
        "customer_rk", "treated", "revenue_pre", "y", "propensity_score"
    )


def ipw_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's inverse propensity weight from the clipped stratified propensity score."""
    weighted_df = with_inverse_propensity_weights(
        _load_scored_customers(spark, data_dir)
    )
    return weighted_df.select("customer_rk", "treated", "clipped_score", "weight")


def group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the means of revenue and order features between arms, before and after propensity trimming."""
    scored_df = with_strata_propensity(
        with_model_features(materialize_study_table(spark, data_dir))
    )
    full_balance_df, trimmed_balance_df = (
        mean_balance(customers_df, BALANCE_FEATURES).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, customers_df in (
            ("all", scored_df),
            ("kept", scored_df.where(in_common_support())),
        )
    )
    return full_balance_df.unionByName(trimmed_balance_df)


def weighted_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's standardised mean difference before and after inverse propensity weighting."""
    inputs = ModelInputs.prepare(materialize_study_table(spark, data_dir))
    weighted_df = with_inverse_propensity_weights(
        with_strata_propensity(inputs.customers, inputs.arms)
    )
    balance_df = standardised_balance(weighted_df, inputs.space)
    return balance_df.withColumns(
        {col_name: F.round(col_name, 6) for col_name in ("smd_raw", "smd_weighted")}
    )


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each treated customer to the nearest control in the same segment and home city."""
    return match_nearest_controls(materialize_study_table(spark, data_dir))


def _load_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_strata_propensity(materialize_study_table(spark, data_dir))


def _fit_propensity_model(
    spark: SparkSession, data_dir: str, learner: Learner
) -> tuple[DataFrame, Model]:
    inputs = ModelInputs.prepare(materialize_study_table(spark, data_dir))
    return inputs.customers, fit_propensity(
        inputs.customers, inputs.space, learner, inputs.arms
    )
