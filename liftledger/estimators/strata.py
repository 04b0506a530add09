"""Stratified estimators, which need no model and serve as a baseline for the model-based ones.

A stratum groups customers by segment, number of prior orders (capped at five) and whether they have ever
used a discount.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.functions.arms import in_arm, when_in_arm
from liftledger.functions.columns import alias_columns
from liftledger.operators.analysis import Arms
from liftledger.operators.joins import join_small

STRATUM_COLUMNS = ("customer_segment", "order_band", "uses_discounts")
TOP_ORDER_BAND = 5


def with_stratum(customers: DataFrame) -> DataFrame:
    """Add ``order_band`` and ``uses_discounts``, which together with the segment form the stratum key."""
    return customers.withColumns(
        {
            "order_band": F.least("orders_cnt", F.lit(TOP_ORDER_BAND)),
            "uses_discounts": F.col("discount_share") > 0,
        }
    )


def with_stratum_totals(customers: DataFrame, **aggregates: Column) -> DataFrame:
    """Join the named per-stratum aggregates to each customer. A window would force each stratum into a single task."""
    stratified = with_stratum(customers)
    return join_small(
        stratified,
        stratified.groupBy(*STRATUM_COLUMNS).agg(*alias_columns(aggregates)),
        STRATUM_COLUMNS,
    ).select(*customers.columns, *aggregates)


def with_strata_propensity(customers: DataFrame, arms: Arms | None = None) -> DataFrame:
    """Add ``stratum_size``, the stratum's ``treated_rate``, and a ``propensity_score`` that weights both arms equally.

    No smoothing is applied, so a stratum with only one arm scores 0 or 1.
    """
    arms = arms or Arms.count(customers)
    with_counts = with_stratum_totals(
        customers, _treated=F.count_if(in_arm(1)), _control=F.count_if(in_arm(0))
    )
    n_treated = F.col("_treated")
    n_control = F.col("_control")
    scores = _scores(n_treated, n_control, F.lit(arms.treated), F.lit(arms.control))
    return with_counts.withColumns(
        {"stratum_size": n_treated + n_control, **scores}
    ).drop("_treated", "_control")


def aggregate_campaign_strata(customers: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per ``campaign_id`` and stratum, with the arm sizes ``n0`` and ``n1`` and the named aggregates.

    ``treated_rate`` and ``propensity_score`` match ``with_strata_propensity`` applied to each campaign separately.
    """
    arm_sizes = {f"n{arm}": F.count_if(in_arm(arm)) for arm in (0, 1)}
    strata = (
        with_stratum(customers)
        .groupBy("campaign_id", *STRATUM_COLUMNS)
        .agg(*alias_columns(arm_sizes | aggregates))
    )
    campaign_arm_sizes = [
        F.sum(size_col).over(Window.partitionBy("campaign_id"))
        for size_col in ("n1", "n0")
    ]
    return strata.withColumns(_scores(F.col("n1"), F.col("n0"), *campaign_arm_sizes))


def _scores(*counts: Column) -> dict[str, Column]:
    """Build the score columns from the treated and control counts of a stratum, followed by those of its campaign."""
    n_treated, n_control, total_treated, total_control = (
        count.cast("double") for count in counts
    )
    # Strata with equal odds must get identical scores. Products of counts guarantee this while exact as doubles.
    is_exact = 2 * total_treated * total_control <= 2**53
    weighted_treated = n_treated * total_control
    score = (
        F.when(n_treated == 0, 0.0)
        .when(n_control == 0, 1.0)
        .when(
            is_exact, weighted_treated / (weighted_treated + n_control * total_treated)
        )
        .otherwise(
            total_control / (total_control + n_control / n_treated * total_treated)
        )
    )
    return {
        "treated_rate": n_treated / (n_treated + n_control),
        "propensity_score": score,
    }


def estimate_stratified_effect(
    customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the average treatment effect on the treated (ATT) for each group.

    Each stratum's difference in mean ``y`` is weighted by its treated count. Only strata with both arms are used;
    if there are none, ``extra_revenue``, ``effect`` and ``se`` are null. ``raw_gap`` is the unstratified difference
    in means, so comparing it with ``effect`` shows the selection bias.
    """
    strata = (
        with_stratum(customers)
        .groupBy(*by, *STRATUM_COLUMNS)
        .agg(
            *[F.count_if(in_arm(arm)).alias(f"n{arm}") for arm in (0, 1)],
            *[F.sum(when_in_arm(arm, "y")).alias(f"sum{arm}") for arm in (0, 1)],
            *[
                F.var_pop(when_in_arm(arm, "y")).alias(f"variance{arm}")
                for arm in (0, 1)
            ],
        )
    )
    n0, n1 = F.col("n0"), F.col("n1")
    has_both_arms = (n0 > 0) & (n1 > 0)
    treated_used = F.sum(F.when(has_both_arms, n1))
    extra_revenue = F.sum(
        F.when(has_both_arms, F.col("sum1") - n1 * (F.col("sum0") / n0))
    )
    variance = F.sum(
        F.when(
            has_both_arms,
            F.pow(n1, 2) * (F.col("variance1") / n1 + F.col("variance0") / n0),
        )
    )
    return strata.groupBy(*by).agg(
        F.coalesce(F.sum(n0 + n1), F.lit(0)).alias("n_total"),
        F.coalesce(F.sum(n1), F.lit(0)).alias("n_treated"),
        F.coalesce(treated_used, F.lit(0)).alias("treated_used"),
        extra_revenue.alias("extra_revenue"),
        (extra_revenue / treated_used).alias("effect"),
        (F.sqrt(variance) / treated_used).alias("se"),
        (
            F.try_divide(F.sum("sum1"), F.sum(n1))
            - F.try_divide(F.sum("sum0"), F.sum(n0))
        ).alias("raw_gap"),
    )
