"""Deterministic sampling of orders and customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.functions.draws import DEFAULT_SEED, uniform
from liftledger.operators.orders import has_promo_code, filter_known_customers
from liftledger.operators.quantiles import exact_quantiles
from liftledger.sources.workspace import materialize


def _is_sampled(key_cols: Sequence[str], fraction: float | None, seed: int) -> Column:
    if not fraction:
        return F.lit(True)
    if not 0 < fraction <= 1:
        raise ValueError(f"A sampling fraction must lie from 0 to 1, not {fraction}")
    return uniform(seed, "sample", *key_cols) < fraction


def sample_rows(
    df: DataFrame, fraction: float | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``; duplicate rows are sampled together. 0 or None keeps all rows."""
    return df.where(_is_sampled(df.columns, fraction, seed))


def sample_customers(
    orders: DataFrame, fraction: float | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all orders of a random sample of customers, without a shuffle. New orders never change who is sampled."""
    return filter_known_customers(orders).where(
        _is_sampled(["customer_rk"], fraction, seed)
    )


def limit_rows(df: DataFrame, limit: int | None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return a deterministic random sample of at most ``limit`` rows. 0 or None keeps all rows.

    A plain ``orderBy().limit()`` would send up to ``limit`` rows from every task to a single task. Computing the cutoff
    for the random values first means only rows tied at the cutoff are shuffled. ``df`` is scanned several times.
    """
    if not limit or (row_count := df.count()) <= limit:
        return df
    randomized_df = df.withColumn("_draw", uniform(seed, "limit", *df.columns))
    (cutoff,) = exact_quantiles(
        randomized_df, ["_draw"], [(limit - 0.5) / (row_count - 1)]
    )["_draw"]
    below_df = randomized_df.where(F.col("_draw") < cutoff)
    tied_df = randomized_df.where(F.col("_draw") == cutoff)
    return below_df.union(
        tied_df.orderBy(*df.columns).limit(limit - below_df.count())
    ).drop("_draw")


def extract_promo_and_sampled_orders(
    orders: DataFrame,
    promo_code: str,
    fraction: float | None,
    limit: int | None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Extract all orders with the code (``origin`` 'promo') and a capped sample of all orders ('sample') in one scan.

    A promo order that is also sampled appears under both origins.
    """
    is_promo = has_promo_code(promo_code)
    is_sampled = _is_sampled(orders.columns, fraction, seed)
    selected_df = materialize(orders.where(is_promo | is_sampled))
    sample_df = limit_rows(selected_df.where(is_sampled), limit, seed).select(
        F.lit("sample").alias("origin"), "*"
    )
    return (
        selected_df.where(is_promo)
        .select(F.lit("promo").alias("origin"), "*")
        .unionByName(sample_df)
    )
