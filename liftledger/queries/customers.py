"""Queries for customer profiles, order histories, the analysis table and model features."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.diagnostics.audits import order_funnel, profile_coverage
from liftledger.diagnostics.balance import arm_summary
from liftledger.diagnostics.drift import compute_profile_drift
from liftledger.operators.analysis import (
    ANALYSIS_COLUMNS,
    Arms,
    aggregate_active_customers,
)
from liftledger.operators.features import numeric_features, with_model_features
from liftledger.operators.history import (
    aggregate_campaign_activity,
    get_home_cities,
    order_history,
)
from liftledger.operators.orders import REVENUE, filter_orders
from liftledger.operators.profiles import (
    filter_bridge_to_buyers,
    clean_bridge,
    get_latest_snapshots,
    get_profiles_as_of,
)
from liftledger.operators.quantiles import approximate_bounds
from liftledger.plans.inputs import load_analysis_table, load_orders_with_city
from liftledger.plans.study import ModelInputs
from liftledger.queries.defaults import (
    CAMPAIGN,
    STUDY_PERIOD,
    sync_order_history,
    materialize_study_table,
)
from liftledger.session import run_concurrently
from liftledger.sources.exports import write_export
from liftledger.sources.warehouse import Warehouse
from liftledger.sources.workspace import make_unique_path, materialize

log = logging.getLogger(__name__)


def customer_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer bridge rows with both ID columns normalised."""
    return clean_bridge(Warehouse.in_folder(spark, data_dir).bridge)


def active_customer_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bridge rows for customers who ordered in the study period, and log row and customer counts."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    bridge_df = materialize(
        clean_bridge(
            filter_bridge_to_buyers(
                warehouse.bridge, load_orders_with_city(warehouse, STUDY_PERIOD)
            )
        )
    )
    log.info(
        "Loaded %d bridge rows of %d customers",
        *bridge_df.agg(F.count("*"), F.count_distinct("customer_rk")).first()
    )
    return bridge_df


def code_user_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bridge rows for the few customers who used the promo code, filtering before any shuffle."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    redemptions_df = filter_orders(warehouse.orders, STUDY_PERIOD, CAMPAIGN.promo_code)
    return clean_bridge(filter_bridge_to_buyers(warehouse.bridge, redemptions_df))


def segments_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest segment snapshot as of the campaign start."""
    return get_latest_snapshots(
        Warehouse.in_folder(spark, data_dir).snapshots, CAMPAIGN.promo_start
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business ID, segment, age and gender for each customer key as of the campaign start."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return get_profiles_as_of(
        warehouse.bridge, warehouse.snapshots, CAMPAIGN.promo_start
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) for segment, age and gender."""
    return compute_profile_drift(Warehouse.in_folder(spark, data_dir).snapshots)


def period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre- and post-period revenue and a redemption flag per customer who ordered in the campaign window."""
    return aggregate_campaign_activity(
        Warehouse.in_folder(spark, data_dir).orders, CAMPAIGN
    )


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's pre-campaign order count, spend, average order value and discount share."""
    return order_history(
        filter_orders(Warehouse.in_folder(spark, data_dir).orders, CAMPAIGN.history)
    )


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city in which each customer ordered most often before the campaign."""
    return get_home_cities(
        load_orders_with_city(Warehouse.in_folder(spark, data_dir), CAMPAIGN.history)
    )


def promo_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign's analysis table. Raises ``DataCheckError`` if the treatment or control arm is empty."""
    customers_df = materialize_study_table(spark, data_dir)
    Arms.count(customers_df).require_both()
    return customers_df.select(*ANALYSIS_COLUMNS)


def promo_dataset_from_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the analysis table from the order history in ``output``, reading only study dates without a shuffle."""
    orders_df = sync_order_history(spark, data_dir, output).orders
    warehouse = Warehouse.in_folder(spark, data_dir).with_tables(store_orders=orders_df)
    return load_analysis_table(warehouse, CAMPAIGN, STUDY_PERIOD).select(
        *ANALYSIS_COLUMNS
    )


def treatment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the campaign's treated customers (who redeemed the promo code) and controls (who did not)."""
    return arm_summary(_load_active_customers(spark, data_dir))


def population_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts from loaded orders to the campaign population and its treatment and control arms."""
    return order_funnel(
        load_orders_with_city(Warehouse.in_folder(spark, data_dir), STUDY_PERIOD),
        CAMPAIGN,
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of campaign customers matched to a business ID and to a segment, overall and per arm."""
    loaders = (
        lambda: _load_active_customers(spark, data_dir),
        lambda: customer_profiles(spark, data_dir),
    )
    return profile_coverage(*run_concurrently(spark, *loaders))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's treatment, outcome and numeric model features after derivation and winsorisation."""
    input_columns = (
        "customer_rk",
        "treated",
        "y",
        "revenue_pre",
        "revenue_sum",
        "orders_cnt",
        "avg_check",
        "discount_share",
    )
    features_df = with_model_features(
        materialize(_load_active_customers(spark, data_dir).select(*input_columns))
    )
    return features_df.select(
        "customer_rk", "treated", "y", *numeric_features(features_df)
    )


def model_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the feature matrix in long format, one row per customer and feature, omitting zero-valued indicators.

    The ordered feature list is written to ``output``, and also logged unless it is very long.
    """
    inputs = ModelInputs.prepare(materialize_study_table(spark, data_dir))
    inputs.log_features()
    log.info(
        "Saved the features to %s",
        write_export(
            inputs.space.table(spark), output or make_unique_path(spark, "features")
        ),
    )
    return inputs.space.long_table(inputs.customers, ["customer_rk"])


def prepare_for_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix in wide format, with treatment and outcome columns, for use in external tools."""
    inputs = ModelInputs.prepare(materialize_study_table(spark, data_dir))
    return inputs.space.listed.wide_table(
        inputs.customers, ["customer_rk", "treated", "y"]
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model features in order, each with its source column and non-zero row count."""
    inputs = ModelInputs.prepare(materialize_study_table(spark, data_dir))
    return inputs.space.describe(inputs.customers)


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate winsorisation bounds and medians for customer revenue columns and order amounts."""
    customer_bounds_df = approximate_bounds(
        _load_active_customers(spark, data_dir), ["revenue_pre", "revenue_sum", "y"]
    )
    return customer_bounds_df.unionByName(
        approximate_bounds(Warehouse.in_folder(spark, data_dir).orders, [REVENUE])
    )


def _load_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_active_customers(
        load_orders_with_city(Warehouse.in_folder(spark, data_dir), STUDY_PERIOD),
        CAMPAIGN,
    )
