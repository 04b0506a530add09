"""Column expressions for confidence intervals, p-values, significance labels and result status."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Abramowitz and Stegun, formula 7.1.26: approximates erfc to an absolute error of 1.5e-7.
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def normal_interval(estimate: Column, std_error: Column) -> dict[str, Column]:
    """Return the 95% confidence interval of a normally distributed estimate."""
    return {
        "ci_lower": estimate - Z_95 * std_error,
        "ci_upper": estimate + Z_95 * std_error,
    }


def percentile_interval(resampled: Column, level: float = 0.95) -> dict[str, Column]:
    """Build aggregates for the percentile interval of resampled values, interpolating linearly and ignoring nulls."""
    if not 0 < level < 1:
        raise ValueError(
            f"The level of an interval must lie between 0 and 1, not {level}"
        )
    tail = (1 - level) / 2
    return {
        "ci_lower": F.percentile(resampled, tail),
        "ci_upper": F.percentile(resampled, 1 - tail),
    }


def is_significant(estimate: Column, std_error: Column) -> Column:
    """Return whether the 95% confidence interval excludes zero."""
    return F.abs(estimate) > Z_95 * std_error


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + _ERFC_SCALE * x)
    return F.exp(-x * x) * sum(
        coef * F.pow(t, power) for power, coef in enumerate(_ERFC_COEFFICIENTS, 1)
    )


def significance(ci_lower: Column, ci_upper: Column) -> Column:
    """Label an effect as positive, negative, not significant or unavailable, based on its confidence interval."""
    return (
        F.when(ci_lower.isNull() | ci_upper.isNull(), "unavailable")
        .when(ci_lower > 0, "positive")
        .when(ci_upper < 0, "negative")
        .otherwise("not significant")
    )


def outcome_columns(
    error: Column, key_metrics: dict[str, Column], details: dict[str, Column]
) -> dict[str, Column]:
    """Build a campaign's result columns. On error, the status is ``FAILED``, key metrics are 0 and details are null."""
    succeeded = error.isNull()
    return {
        "status": F.when(succeeded, SUCCESS).otherwise(FAILED),
        "error": error,
        **{
            name: F.when(succeeded, value).otherwise(0.0)
            for name, value in key_metrics.items()
        },
        **{name: F.when(succeeded, value) for name, value in details.items()},
    }
