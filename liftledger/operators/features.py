"""Feature engineering and feature selection for the analysis table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from liftledger.functions.columns import (
    clip,
    indicator,
    nan_to_null,
    lookup_by_campaign,
)
from liftledger.operators.quantiles import campaign_quantiles, exact_quantiles

CATEGORICAL_COLUMNS = ("home_city", "customer_segment", "age", "gender")
WINSORISED_COLUMNS = ("revenue_pre", "revenue_sum")
DERIVED_FEATURES = ("log_revenue_pre", "is_new_customer", "revenue_per_order")

# Identifiers, the treatment flag, post-treatment revenue and model outputs.
NON_FEATURE_COLUMNS = frozenset(
    {
        "campaign_id",
        "customer_rk",
        "customer_id",
        "promo_code",
        "treated",
        "y",
        "revenue_post",
    }
    | {
        "propensity_score",
        "stratum_size",
        "treated_rate",
        "kept",
        "fold",
        "tau_0_pred",
        "tau_1_pred",
        "uplift",
    }
    | {"mu_0", "mu_1", "imputed_effect", "y_hat", "t_hat", "y_res", "t_res"}
)


def with_derived_features(customers: DataFrame) -> DataFrame:
    """Add ``log_revenue_pre``, ``is_new_customer`` and ``revenue_per_order``, skipping any with missing inputs."""
    order_count = F.col("orders_cnt")
    feature_specs = {
        "log_revenue_pre": ({"revenue_pre"}, F.log1p("revenue_pre")),
        "is_new_customer": ({"orders_cnt"}, indicator(order_count == 1)),
        "revenue_per_order": (
            {"revenue_sum", "orders_cnt"},
            F.col("revenue_sum") / F.greatest(order_count, F.lit(1)),
        ),
    }
    existing_columns = set(customers.columns)
    return customers.withColumns(
        {
            name: expr
            for name, (inputs, expr) in feature_specs.items()
            if inputs <= existing_columns
        }
    )


def winsorise(
    df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Clip each column to its exact quantiles. Nulls are preserved and missing columns are skipped."""
    bounds = exact_quantiles(
        df, [name for name in columns if name in df.columns], (lower, upper)
    )
    return df.withColumns(
        {
            name: clip(nan_to_null(F.col(name).cast("double")), *limits)
            for name, limits in bounds.items()
        }
    )


def winsorise_by_campaign(
    df: DataFrame,
    campaign_ids: Sequence[int],
    columns: Sequence[str],
    lower: float = 0.01,
    upper: float = 0.99,
) -> DataFrame:
    """Apply ``winsorise`` to each campaign in ``campaign_ids``, using per-campaign quantiles."""
    existing_columns = [name for name in columns if name in df.columns]
    bounds = lookup_by_campaign(
        campaign_quantiles(df, campaign_ids, existing_columns, (lower, upper)),
        "map<string,array<double>>",
    )
    return df.withColumns(
        {
            name: clip(
                nan_to_null(F.col(name).cast("double")),
                bounds[name][0],
                bounds[name][1],
            )
            for name in existing_columns
        }
    )


def with_model_features(customers: DataFrame) -> DataFrame:
    """Add the derived features, computed from unclipped values, then winsorise the revenue features."""
    return winsorise(with_derived_features(customers), WINSORISED_COLUMNS)


def numeric_features(customers: DataFrame) -> list[str]:
    """Return the numeric and boolean feature names: revenue features first, then the rest in schema order."""
    numeric_columns = [
        field.name
        for field in customers.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    return sorted(
        (name for name in numeric_columns if name not in NON_FEATURE_COLUMNS),
        key=lambda name: name not in WINSORISED_COLUMNS,
    )


def categorical_features(customers: DataFrame) -> list[str]:
    """Return the names of the categorical features present in ``customers``."""
    return [name for name in CATEGORICAL_COLUMNS if name in customers.columns]
