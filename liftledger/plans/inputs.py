"""Load the warehouse inputs needed to evaluate each campaign type."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.campaigns import (
    Mechanic,
    TargetedCampaign,
    filter_campaigns_by_mechanic,
    get_covering_period,
)
from liftledger.functions.draws import DEFAULT_SEED
from liftledger.functions.times import ALL_TIME, TimestampLike, Period
from liftledger.operators.analysis import (
    aggregate_active_customers,
    build_analysis_tables,
    with_profiles,
    normalize_covariates,
)
from liftledger.operators.orders import (
    ORDER_COLUMNS,
    filter_orders,
    get_store_cities,
    with_city,
)
from liftledger.operators.profiles import build_profile_history, get_profiles_as_of
from liftledger.operators.revenue import build_regional_design, build_revenue_series
from liftledger.operators.sampling import limit_rows, sample_rows
from liftledger.session import run_concurrently
from liftledger.sources.warehouse import Warehouse
from liftledger.sources.workspace import materialize

log = logging.getLogger(__name__)


def load_stores(warehouse: Warehouse) -> DataFrame:
    """Load the city for the current version of each store."""
    return get_store_cities(
        *run_concurrently(
            warehouse.spark, lambda: warehouse.store_versions, lambda: warehouse.cities
        )
    )


def load_orders_with_city(
    warehouse: Warehouse, period: Period = ALL_TIME, only_code: str | None = None
) -> DataFrame:
    """Load the orders in a period, enriched with ``store_rk`` and ``city``."""
    orders, stores = run_concurrently(
        warehouse.spark, lambda: warehouse.orders, lambda: load_stores(warehouse)
    )
    return with_city(filter_orders(orders, period, only_code), stores)


def load_orders(
    warehouse: Warehouse,
    period: Period,
    only_code: str | None = None,
    sample_fraction: float | None = None,
    limit: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load a period's orders with their city, optionally filtered by promo code, sampled or limited. Warn if empty."""
    orders = load_orders_with_city(warehouse, period, only_code).select(
        *ORDER_COLUMNS, "city"
    )
    extract_df = sample_rows(orders, sample_fraction, seed)
    if limit:
        extract_df = materialize(
            limit_rows(
                materialize(extract_df) if sample_fraction else extract_df, limit, seed
            )
        )
    if extract_df.isEmpty():
        log.warning("No orders were loaded for %s to %s", period.start, period.end)
    return extract_df


def load_profiles(
    warehouse: Warehouse, cutoff: TimestampLike | None, bridge: DataFrame | None = None
) -> DataFrame | None:
    """Load profiles as of ``cutoff`` with all available snapshot columns, or None if the warehouse has no bridge."""
    has_bridge, has_snapshots = run_concurrently(
        warehouse.spark,
        lambda: warehouse.has("customer_bridge"),
        lambda: warehouse.has("segment_snapshots"),
    )
    if not has_bridge:
        return None
    snapshots = (
        normalize_covariates(warehouse.wide_snapshots) if has_snapshots else None
    )
    return get_profiles_as_of(
        warehouse.bridge if bridge is None else bridge, snapshots, cutoff
    )


def load_analysis_table(
    warehouse: Warehouse, campaign: TargetedCampaign, period: Period = ALL_TIME
) -> DataFrame:
    """Build a targeted campaign's analysis table from the orders in ``period`` and profiles as of the promo start."""
    customers, profiles = run_concurrently(
        warehouse.spark,
        lambda: aggregate_active_customers(
            load_orders_with_city(warehouse, period), campaign
        ),
        lambda: load_profiles(warehouse, campaign.promo_start),
    )
    return with_profiles(customers, profiles)


def load_analysis_tables(warehouse: Warehouse, campaigns: DataFrame) -> DataFrame:
    """Build the analysis tables for all targeted campaigns in ``campaigns``."""

    def load_profile_history() -> DataFrame | None:
        if not (
            warehouse.has("customer_bridge") and warehouse.has("segment_snapshots")
        ):
            return None
        (latest_start,) = (
            filter_campaigns_by_mechanic(campaigns, Mechanic.CRM)
            .agg(F.max("promo_start"))
            .first()
        )
        return build_profile_history(
            warehouse.bridge,
            normalize_covariates(warehouse.wide_snapshots),
            latest_start,
        )

    orders, profile_history = run_concurrently(
        warehouse.spark, lambda: load_orders_with_city(warehouse), load_profile_history
    )
    return build_analysis_tables(orders, campaigns, profile_history)


def load_open_campaign_revenue(
    warehouse: Warehouse, campaigns: DataFrame, *group_cols: str
) -> DataFrame:
    """Load daily revenue for the date range covering the pre-periods and promo periods of all global campaigns."""
    start = F.least("pre_period_start", "promo_start")
    end = F.greatest("pre_period_end", "promo_end")
    covering_period = get_covering_period(
        filter_campaigns_by_mechanic(campaigns, Mechanic.GLOBAL), start, end
    )
    return build_revenue_series(
        filter_orders(warehouse.orders, covering_period), *group_cols
    )


def load_regional_panel(
    warehouse: Warehouse,
    campaigns: DataFrame,
    period: Period = ALL_TIME,
    *group_cols: str
) -> DataFrame:
    """Load revenue per date and city for the date range covering all regional campaigns, restricted to ``period``."""
    regional_campaigns = filter_campaigns_by_mechanic(campaigns, Mechanic.GEO)
    end = F.greatest("pre_period_end", "promo_end")
    orders, covering_period = run_concurrently(
        warehouse.spark,
        lambda: load_orders_with_city(warehouse, period),
        lambda: get_covering_period(regional_campaigns, F.col("pre_period_start"), end),
    )
    return build_revenue_series(
        filter_orders(orders, covering_period), "city", *group_cols
    )


def load_regional_design(
    warehouse: Warehouse,
    campaigns: DataFrame,
    period: Period = ALL_TIME,
    *group_cols: str
) -> DataFrame:
    """Load the revenue panel for the regional campaigns in ``campaigns`` and apply ``build_regional_design``."""
    return build_regional_design(
        load_regional_panel(warehouse, campaigns, period, *group_cols), campaigns
    )
