"""Build the analysis table for a targeted campaign: one row per customer active in the pre-period.

``treated`` flags customers who redeemed the promo code and ``y`` is their post-campaign revenue. All other columns are
known before the campaign starts, so using them as features does not leak the outcome.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.campaigns import (
    Mechanic,
    TargetedCampaign,
    filter_campaigns_by_mechanic,
)
from liftledger.errors import DataCheckError
from liftledger.functions.arms import in_arm
from liftledger.functions.columns import indicator, money, alias_columns, nan_to_null
from liftledger.functions.times import ALL_TIME, Period, date_literal, start_of_day
from liftledger.operators.features import DERIVED_FEATURES, NON_FEATURE_COLUMNS
from liftledger.operators.history import (
    ORDER_METRICS,
    history_feature_exprs,
    order_metric_exprs,
    is_redemption,
    sum_with_home_city,
    sum_columns,
)
from liftledger.operators.joins import join_date_ranges
from liftledger.operators.orders import (
    filter_orders,
    filter_known_customers,
    normalize_order_types,
)
from liftledger.operators.profiles import SNAPSHOT_COLUMNS, PROFILE_ATTRIBUTES, UNKNOWN
from liftledger.sources.small import collect_bounded

HISTORY_COLUMNS = (
    "home_city",
    "orders_cnt",
    "revenue_sum",
    "avg_check",
    "discount_share",
)

# Approximate limit on (order, campaign) pairs per task, so that the aggregation fits in memory.
PAIRS_PER_TASK = 1_000_000

_FLOAT_TYPES = ("float", "double")
_OPTIONAL_ORDER_COLUMNS = {"city": "string", "discount_amt": "double"}
_PROFILE_COLUMNS = {
    "customer_id": "string",
    **dict.fromkeys(PROFILE_ATTRIBUTES, "string"),
    "report_date": "date",
}

ANALYSIS_COLUMNS = (
    "customer_rk",
    "revenue_pre",
    "y",
    "treated",
    *_PROFILE_COLUMNS,
    *HISTORY_COLUMNS,
)

# Column names reserved by the analysis table and its downstream steps.
_RESERVED_NAMES = frozenset(
    {
        *ANALYSIS_COLUMNS,
        *NON_FEATURE_COLUMNS,
        *DERIVED_FEATURES,
        "promo_start",
        "replaced_on",
        "profile_rk",
        "order_band",
    }
    | {
        "uses_discounts",
        "weight",
        "clipped_score",
        "probability",
        "rawprediction",
        "n0",
        "n1",
    }
)


@dataclass(frozen=True)
class Arms:
    """Customer counts for the treatment and control arms."""

    treated: int
    control: int

    @classmethod
    def count(cls, customers: DataFrame) -> "Arms":
        return cls(*customers.agg(F.count_if(in_arm(1)), F.count_if(in_arm(0))).first())

    @classmethod
    def count_each(cls, customers: DataFrame) -> dict[int, "Arms"]:
        """Return the arm sizes for each ``campaign_id`` that has customers."""
        arm_counts = customers.groupBy("campaign_id").agg(
            F.count_if(in_arm(1)), F.count_if(in_arm(0))
        )
        return {
            campaign_id: cls(*sizes)
            for campaign_id, *sizes in collect_bounded(arm_counts, "campaigns")
        }

    @property
    def total(self) -> int:
        return self.treated + self.control

    def require_both(self, stage: str = "in the analysis table") -> "Arms":
        """Raise ``DataCheckError`` if either arm is empty."""
        if not (self.treated and self.control):
            raise DataCheckError(
                f"Both arms need customers, but there are {self.treated} treated and {self.control} controls {stage}"
            )
        return self


def aggregate_active_customers(
    orders: DataFrame,
    campaign: TargetedCampaign,
    period: Period = ALL_TIME,
    **outcomes: Period,
) -> DataFrame:
    """Compute the order-derived columns of the analysis table in a single scan of the orders in ``period``.

    History features cover all pre-campaign orders in ``period``, with no lookback limit. ``city`` and ``discount_amt``
    are optional. Each entry in ``outcomes`` adds a revenue column for its own period, which may lie outside ``period``.
    """
    scan_period = Period.covering(
        [Period(period.start, campaign.window.end), *outcomes.values()]
    )
    in_period = period.holds()
    return _aggregate_customer_metrics(
        filter_orders(_clean_orders(orders), scan_period),
        ["customer_rk"],
        order_metric_exprs(),
        in_history=in_period & campaign.history.holds(),
        in_pre=in_period & campaign.pre_period.holds(),
        redeemed=in_period & is_redemption(campaign),
        y=in_period & campaign.post_period.holds(),
        **{name: outcome.holds() for name, outcome in outcomes.items()},
    )


def build_analysis_table(
    orders: DataFrame, campaign: TargetedCampaign, profiles: DataFrame | None = None
) -> DataFrame:
    """Build the analysis table for a single campaign."""
    return with_profiles(aggregate_active_customers(orders, campaign), profiles)


def with_profiles(customers: DataFrame, profiles: DataFrame | None) -> DataFrame:
    """Join ``profiles`` to the output of ``aggregate_active_customers`` to produce the analysis table.

    Missing profile attributes default to ``Unknown``. Extra columns in ``profiles`` come last and keep their nulls.
    """
    if profiles is not None:
        customers = customers.join(profiles, "customer_rk", "left")
    filled_df = fill_defaults(_add_missing_columns(customers, _PROFILE_COLUMNS))
    return filled_df.select(
        *ANALYSIS_COLUMNS, *filled_df.drop(*ANALYSIS_COLUMNS).columns
    )


def normalize_covariates(snapshots: DataFrame) -> DataFrame:
    """Normalize the names and values of extra snapshot columns for use in the analysis table.

    Dots and backticks in names become underscores, and names that collide or start with an underscore are prefixed
    with ``snapshot_``. NaN becomes null. Maps are serialized to JSON because Spark cannot sort by them.
    """
    used_names, covariates = set(_RESERVED_NAMES), {}
    for field in snapshots.drop(*SNAPSHOT_COLUMNS).schema:
        name = re.sub("[.`]", "_", field.name)
        value = F.col(f"`{field.name.replace('`', '``')}`")
        while name.lower() in used_names or name.startswith("_"):
            name = f"snapshot_{name}"
        used_names.add(name.lower())
        dtype = field.dataType.simpleString()
        covariates[name] = (
            F.to_json(value)
            if "map<" in dtype
            else nan_to_null(value) if dtype in _FLOAT_TYPES else value
        )
    return snapshots.select(*SNAPSHOT_COLUMNS, *alias_columns(covariates))


def build_analysis_tables(
    orders: DataFrame, campaigns: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build the analysis tables for all targeted campaigns.

    Profile attributes come from ``history`` (see ``build_profile_history``) as of each campaign's start date.

    The cost of scanning and shuffling the orders does not grow with the number of campaigns: orders are pre-aggregated
    by customer, city and day, repartitioned by customer, and only then replicated for each campaign.
    The orders are counted up front to choose the number of partitions.
    """
    targeted_campaigns = filter_campaigns_by_mechanic(campaigns, Mechanic.CRM).select(
        "campaign_id",
        F.col("promo_code").alias("campaign_code"),
        "promo_start",
        "promo_end",
        F.date_sub("promo_start", F.greatest("pre_period_days", F.lit(0))).alias(
            "pre_start"
        ),
        F.date_add("promo_end", F.col("post_period_days")).alias("post_end"),
    )
    last_day = F.greatest("promo_start", "promo_end", "post_end")
    min_date, max_date, promo_codes, num_campaigns = targeted_campaigns.agg(
        F.min("pre_start"),
        F.least(F.max(last_day), date_literal(date.max)),
        F.collect_set("campaign_code"),
        F.count("*"),
    ).first()
    scan_period = Period.whole_days(None, max_date) if min_date else Period.empty()

    # Dates before the earliest pre-period only contribute to history features, so bucket them into a single date.
    floor_date = F.date_sub(date_literal(min_date or max_date), 1)
    order_time = F.col("created_dttm")
    filtered_orders = filter_orders(_clean_orders(orders), scan_period)
    daily_metrics = filtered_orders.groupBy(
        "customer_rk",
        "city",
        F.greatest(order_time.cast("date"), floor_date).alias("date"),
        F.when(F.col("promo_code").isin(promo_codes), F.col("promo_code")).alias(
            "promo_code"
        ),
    ).agg(*sum_columns(order_metric_exprs()), F.min(order_time).alias("first_placed"))
    # Spark would size partitions by shuffle bytes, which ignores the per-campaign fan-out of the following join.
    num_partitions = max(
        orders.sparkSession.sparkContext.defaultParallelism,
        filtered_orders.count() * num_campaigns // PAIRS_PER_TASK + 1,
    )
    order_date = F.col("date")
    customers = _aggregate_customer_metrics(
        join_date_ranges(
            daily_metrics.repartition(num_partitions, "customer_rk"),
            targeted_campaigns,
            floor_date,
            last_day,
        ),
        ["customer_rk", "campaign_id", "promo_start"],
        {name: F.col(name) for name in ORDER_METRICS},
        in_history=order_date < F.col("promo_start"),
        in_pre=(order_date >= F.col("pre_start")) & (order_date < F.col("promo_start")),
        redeemed=(F.col("promo_code") == F.col("campaign_code"))
        & is_during_campaign(F.col("first_placed")),
        y=(order_date >= F.col("promo_end")) & (order_date < F.col("post_end")),
    )
    columns = [
        "campaign_id",
        "customer_rk",
        "revenue_pre",
        "y",
        "treated",
        *PROFILE_ATTRIBUTES,
        *HISTORY_COLUMNS,
    ]
    if history is not None:
        customers = _join_profiles_at_start(customers, history)
        columns += history.drop("customer_rk", "replaced_on", *SNAPSHOT_COLUMNS).columns
    return fill_defaults(_add_missing_columns(customers, _PROFILE_COLUMNS)).select(
        columns
    )


def is_during_campaign(timestamp: Column) -> Column:
    """Check whether a timestamp is between 00:00 on ``promo_start`` and 00:00 on ``promo_end``, inclusive."""
    return timestamp.between(
        start_of_day(F.col("promo_start")), start_of_day(F.col("promo_end"))
    )


def fill_defaults(customers: DataFrame) -> DataFrame:
    """Fill null amounts and counts with 0 and null categories with ``Unknown``. Missing columns are skipped."""
    defaults = {
        **dict.fromkeys(
            (
                "revenue_pre",
                "y",
                "orders_cnt",
                "revenue_sum",
                "avg_check",
                "discount_share",
            ),
            0,
        ),
        **dict.fromkeys(("home_city", *PROFILE_ATTRIBUTES), UNKNOWN),
    }
    fill_values = {
        name: value for name, value in defaults.items() if name in customers.columns
    }
    return customers.fillna(fill_values) if fill_values else customers


def _clean_orders(orders: DataFrame) -> DataFrame:
    return normalize_order_types(
        filter_known_customers(_add_missing_columns(orders, _OPTIONAL_ORDER_COLUMNS))
    )


def _add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in column_types.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def _aggregate_customer_metrics(
    df: DataFrame,
    keys: Sequence[str],
    tallies: Mapping[str, Column],
    *,
    in_history: Column,
    in_pre: Column,
    redeemed: Column,
    **outcome_filters: Column,
) -> DataFrame:
    metrics = {
        **{name: F.when(in_history, metric) for name, metric in tallies.items()},
        "revenue_pre": F.when(in_pre, tallies["revenue_sum"]),
        **{
            name: F.when(condition, tallies["revenue_sum"])
            for name, condition in outcome_filters.items()
        },
        "redemptions": indicator(redeemed),
    }
    totals = sum_with_home_city(
        df.where(reduce(or_, outcome_filters.values(), in_history | redeemed)),
        keys,
        metrics,
    )
    return totals.where(F.col("revenue_pre") > 0).select(
        *keys,
        money(F.col("revenue_pre")).alias("revenue_pre"),
        *[money(F.col(name)).alias(name) for name in outcome_filters],
        indicator(F.col("redemptions") > 0).alias("treated"),
        "home_city",
        *alias_columns(history_feature_exprs()),
    )


def _join_profiles_at_start(customers: DataFrame, history: DataFrame) -> DataFrame:
    start = F.col("promo_start")
    valid_at_start = (F.col("report_date") <= start) & (
        F.isnull("replaced_on") | (start < F.col("replaced_on"))
    )
    profiles = history.withColumnRenamed("customer_rk", "profile_rk")
    return customers.join(
        profiles, (F.col("customer_rk") == F.col("profile_rk")) & valid_at_start, "left"
    )
