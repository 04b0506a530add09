"""Queries for per-customer uplift, including aggregates, confidence intervals and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.diagnostics.uplift import (
    explain_uplift,
    gain_curve,
    top_customers,
    treated_total,
    uplift_breakdown,
)
from liftledger.estimators.bootstrap import bootstrap_extra_revenue, bootstrap_interval
from liftledger.estimators.dml import doubly_robust_effects
from liftledger.estimators.propensity import fit_propensity
from liftledger.estimators.strata import with_strata_propensity
from liftledger.estimators.validation import validate_out_of_time
from liftledger.estimators.xlearner import OutcomeModels, UpliftModel
from liftledger.learners.linear import RidgeRegressor
from liftledger.learners.space import FeatureSpace
from liftledger.operators.analysis import ANALYSIS_COLUMNS, Arms
from liftledger.operators.histogram import histogram
from liftledger.operators.profiles import PROFILE_ATTRIBUTES
from liftledger.plans.inputs import load_analysis_tables
from liftledger.plans.study import Learners, ModelInputs
from liftledger.plans.targeted import score_audience
from liftledger.queries.defaults import CAMPAIGN, STUDY_PERIOD, materialize_study_table
from liftledger.session import run_concurrently
from liftledger.sources.exports import CSV, write_export, read_export
from liftledger.sources.warehouse import Warehouse
from liftledger.sources.workspace import make_unique_path, materialize

# Keep the linear X-learner auditable: four unscaled numeric features, the segment and stratified propensity scores.
LINEAR_FEATURES = ("revenue_pre", "orders_cnt", "avg_check", "discount_share")
LINEAR_LEARNER = RidgeRegressor(penalty=1.0)

REPLICATES = 100
UPLIFT_BINS = 40
DAYS_TO_NEXT_CAMPAIGN = 63

_PREDICTED = ("propensity_score", "tau_0_pred", "tau_1_pred", "uplift")


def xlearner_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's uplift with a boosted-tree X-learner."""
    scored, model = _fit_boosted_model(spark, data_dir)
    return model.predict(scored).select("customer_rk", "treated", *_PREDICTED)


def uplift_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each customer's boosted-tree uplift into a baseline and per-feature Shapley values."""
    return explain_uplift(*_fit_boosted_model(spark, data_dir))


def xlearner_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's linear outcome predictions for both arms and the effect imputed from the opposite arm."""
    scored, feature_space = _prepare_linear_inputs(spark, data_dir)
    imputed = OutcomeModels.fit(scored, feature_space, LINEAR_LEARNER).impute(scored)
    return imputed.select(
        "customer_rk", "treated", "y", "mu_0", "mu_1", "imputed_effect"
    )


def doubly_robust_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average effect by linear outcome regression, propensity weighting and a doubly robust estimator."""
    scored, feature_space = _prepare_linear_inputs(spark, data_dir)
    return doubly_robust_effects(
        OutcomeModels.fit(scored, feature_space, LINEAR_LEARNER).impute(scored)
    )


def xlearner_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's uplift with a ridge regression X-learner."""
    return _predict_linear_uplift(spark, data_dir).select(
        "customer_rk", "treated", *_PREDICTED
    )


def treated_uplift_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue among customers who redeemed the promo code, in total and per customer."""
    return treated_total(_predict_linear_uplift(spark, data_dir))


def uplift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate uplift and incremental revenue by segment, age, gender and home city, highest revenue first."""
    return uplift_breakdown(
        _predict_linear_uplift(spark, data_dir), [*PROFILE_ATTRIBUTES, "home_city"]
    )


def uplift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of uplift across all customers."""
    bins = histogram(_predict_linear_uplift(spark, data_dir), "uplift", UPLIFT_BINS)
    return bins.withColumnRenamed("count", "customers").drop("density")


def top_uplift_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 customers with the highest uplift."""
    predictions = _predict_linear_uplift(spark, data_dir)
    return top_customers(
        predictions.select(
            "customer_rk", "treated", "customer_segment", "home_city", "uplift"
        )
    )


def uplift_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain curve by decile to check whether higher predicted uplift matches higher observed gain."""
    return gain_curve(_predict_linear_uplift(spark, data_dir))


def uplift_temporal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well T-, X- and DR-learners trained on each completed campaign rank later campaigns' customers."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    customers = materialize(load_analysis_tables(warehouse, warehouse.campaigns))
    return validate_out_of_time(
        customers, warehouse.campaigns, LINEAR_FEATURES, LINEAR_LEARNER
    )


def score_next_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save this campaign's models to ``output`` and use them to predict uplift for the next campaign's audience."""
    scored, feature_space = _prepare_linear_inputs(spark, data_dir)
    output = output or make_unique_path(spark, "uplift-models")
    UpliftModel.fit(scored, feature_space, LINEAR_LEARNER).save(spark, output)
    next_campaign = CAMPAIGN.shifted(DAYS_TO_NEXT_CAMPAIGN)
    period = STUDY_PERIOD.shifted(DAYS_TO_NEXT_CAMPAIGN)
    audience = score_audience(
        Warehouse.in_folder(spark, data_dir), output, next_campaign, period
    )
    training_customers = scored.select("customer_rk", F.lit(True).alias("in_training"))
    flagged_audience = audience.join(training_customers, "customer_rk", "left").fillna(
        {"in_training": False}
    )
    return flagged_audience.select(
        "customer_rk", "in_training", "tau_0_pred", "tau_1_pred", "uplift"
    )


def bootstrap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental revenue on 100 bootstrap samples of customers, refitting all four linear models on each."""
    return bootstrap_extra_revenue(
        *_prepare_linear_inputs(spark, data_dir), LINEAR_LEARNER, REPLICATES
    )


def bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the campaign's incremental revenue with a 95% bootstrap confidence interval and significance verdict."""
    scored, feature_space = _prepare_linear_inputs(spark, data_dir)
    total, interval = run_concurrently(
        spark,
        lambda: treated_total(
            UpliftModel.fit(scored, feature_space, LINEAR_LEARNER).predict(scored)
        ).first(),
        lambda: materialize(
            bootstrap_interval(
                bootstrap_extra_revenue(
                    scored, feature_space, LINEAR_LEARNER, REPLICATES
                )
            )
        ),
    )
    return interval.select(F.lit(total.extra_revenue).alias("point_estimate"), "*")


def bootstrap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of bootstrapped incremental revenue, with the confidence bounds on every row."""
    replicate_totals = materialize(bootstrap_distribution(spark, data_dir))
    interval = bootstrap_interval(replicate_totals).first()
    bins = (
        histogram(replicate_totals, "extra_revenue", UPLIFT_BINS)
        .withColumnRenamed("count", "replicates")
        .drop("density")
    )
    return bins.withColumns(
        {
            name: F.lit(interval[name]).cast("double")
            for name in ("ci_lower", "ci_upper")
        }
    )


def predictions_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-customer predictions to ``output`` as CSV for analysts, then read the export back."""
    output = output or make_unique_path(spark, "predictions-csv")
    columns = (
        "customer_rk",
        "customer_id",
        *PROFILE_ATTRIBUTES,
        "home_city",
        "treated",
        "y",
        *_PREDICTED,
    )
    write_export(_predict_linear_uplift(spark, data_dir).select(*columns), output, CSV)
    return read_export(spark, output, CSV)


def predictions_parquet_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the analysis table and its predictions to ``output`` as Parquet, then read the export back."""
    output = output or make_unique_path(spark, "predictions-parquet")
    write_export(
        _predict_linear_uplift(spark, data_dir).select(*ANALYSIS_COLUMNS, *_PREDICTED),
        output,
    )
    return read_export(spark, output)


def _prepare_linear_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSpace]:
    customers = materialize_study_table(spark, data_dir)
    scored, feature_space = run_concurrently(
        spark,
        lambda: with_strata_propensity(customers, Arms.count(customers).require_both()),
        lambda: FeatureSpace.learn(
            customers, LINEAR_FEATURES, ["customer_segment"], drop_first=False
        ),
    )
    return scored, feature_space


def _predict_linear_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, feature_space = _prepare_linear_inputs(spark, data_dir)
    return UpliftModel.fit(scored, feature_space, LINEAR_LEARNER).predict(scored)


def _fit_boosted_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, UpliftModel]:
    """Fit the boosted-tree X-learner. The outcome and propensity models are independent, so they train concurrently."""
    inputs = ModelInputs.prepare(materialize_study_table(spark, data_dir))
    learners = Learners.boosted()
    propensity_model, outcome_models = run_concurrently(
        spark,
        lambda: fit_propensity(
            inputs.customers, inputs.space, learners.propensity, inputs.arms
        ),
        lambda: OutcomeModels.fit(inputs.customers, inputs.space, learners.uplift),
    )
    scored = propensity_model.score(inputs.customers, "propensity_score")
    return scored, UpliftModel.from_outcomes(scored, outcome_models, learners.uplift)
