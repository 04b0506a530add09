"""Column expressions for the treatment arm (``treated`` = 1) and the control arm (``treated`` = 0)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftledger.functions.columns import clip

# Propensity scores outside these bounds are trimmed or clipped, as such customers lack overlap with the other arm.
SCORE_BOUNDS = (0.05, 0.95)


def in_arm(arm: int) -> Column:
    """Return whether a customer is in the given arm."""
    return F.col("treated") == arm


def when_in_arm(arm: int, value: Column | str) -> Column:
    """Return ``value`` for customers in the given arm and null otherwise, to restrict an aggregate to that arm."""
    return F.when(in_arm(arm), F.col(value) if isinstance(value, str) else value)


def clipped_score(col_name: str = "propensity_score") -> Column:
    """Return the propensity score clipped to ``SCORE_BOUNDS``."""
    return clip(F.col(col_name), *SCORE_BOUNDS)


def inverse_propensity(score: Column) -> Column:
    """Return the inverse propensity weight: ``1 / score`` for the treated and ``1 / (1 - score)`` for controls."""
    return 1 / F.when(in_arm(1), score).otherwise(1 - score)
