"""Queries that evaluate regional campaigns against control cities."""

from pyspark.sql import DataFrame, SparkSession

from liftledger.estimators.regional import (
    placebo_cities,
    pre_trend_gaps,
    store_level_effects,
)
from liftledger.estimators.similar_cities import find_similar_cities
from liftledger.estimators.synthetic import (
    control_weights,
    estimate_synthetic_control_effects,
)
from liftledger.operators.revenue import build_revenue_series, with_city_arms
from liftledger.plans.inputs import (
    load_regional_design,
    load_regional_panel,
    load_orders_with_city,
)
from liftledger.plans.report import evaluate_regional
from liftledger.queries.defaults import PANEL_PERIOD
from liftledger.sources.exports import write_export
from liftledger.sources.warehouse import Warehouse
from liftledger.sources.workspace import make_unique_path, materialize


def geo_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full revenue history of each regional campaign's cities, labeled as treated or control."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return with_city_arms(
        build_revenue_series(load_orders_with_city(warehouse, PANEL_PERIOD), "city"),
        warehouse.campaigns,
    )


def did_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the city panel to each regional campaign's cities and dates, and add treated and post indicators."""
    return _load_design(Warehouse.in_folder(spark, data_dir))


def geo_solver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each regional campaign's incremental revenue by difference-in-differences. Failures are logged."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return evaluate_regional(warehouse, warehouse.campaigns, PANEL_PERIOD).drop(
        "method", "error"
    )


def geo_store_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each regional campaign's effect per store-day, with standard errors clustered by city."""
    return store_level_effects(
        materialize(_load_design(Warehouse.in_folder(spark, data_dir), "store_rk"))
    )


def geo_parallel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for parallel trends between treated and control cities before each regional campaign."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return pre_trend_gaps(materialize(_load_design(warehouse)), warehouse.campaigns)


def geo_placebo_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a placebo effect for each control city, alongside the campaign's actual effect."""
    return placebo_cities(materialize(did_design(spark, data_dir)))


def control_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidate controls for each treated city, ranked by pre-period revenue correlation."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return find_similar_cities(
        load_regional_panel(warehouse, warehouse.campaigns, PANEL_PERIOD),
        warehouse.campaigns,
    )


def synthetic_control(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each regional campaign's incremental revenue by synthetic control, writing weights to ``output``."""
    design = materialize(did_design(spark, data_dir))
    weights = control_weights(design)
    write_export(weights, output or make_unique_path(spark, "control-weights"))
    return estimate_synthetic_control_effects(design, weights)


def _load_design(warehouse: Warehouse, *by: str) -> DataFrame:
    return load_regional_design(warehouse, warehouse.campaigns, PANEL_PERIOD, *by)
