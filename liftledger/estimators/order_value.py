"""The effect of a campaign's promo code on order value, controlling for customer and store-day fixed effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.campaigns import Mechanic, filter_campaigns_by_mechanic
from liftledger.estimators.absorption import clustered_slopes, residual_products
from liftledger.functions.columns import indicator
from liftledger.functions.times import Period
from liftledger.operators.orders import REVENUE, has_promo_code, filter_known_customers
from liftledger.sources.small import collect_bounded, create_local_dataframe

# Below this residual sum of squares, the promo indicator is considered collinear with the fixed effects.
MIN_VARIATION = 1e-6

MAX_CAMPAIGNS_PER_BATCH = 16

_COUNTS_SCHEMA = "campaign_id bigint, n_rows bigint, promo_rows bigint"


def estimate_order_value_effects(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Fit the fixed-effects model ``revenue = customer + store-day + coefficient * x`` for each targeted campaign.

    ``x`` is 1 for the ``promo_rows`` orders that use the code during the campaign. Each campaign is fitted separately
    on all ``n_rows`` orders with a customer, store, timestamp and revenue. ``clustered_se`` is the standard error
    clustered by customer. It and ``coefficient`` are null if the fixed effects fully absorb ``x``, for example when
    the code was never used.
    """
    spark = orders.sparkSession
    valid_orders = filter_known_customers(
        orders.dropna(subset=["store_rk", "created_dttm", REVENUE])
    )
    valid_orders = valid_orders.withColumn("date", F.col("created_dttm").cast("date"))
    targeted_campaigns = collect_bounded(
        filter_campaigns_by_mechanic(campaigns, Mechanic.CRM), "campaigns"
    )
    effects = create_local_dataframe(
        spark, [], f"{_COUNTS_SCHEMA}, coefficient double, clustered_se double"
    )
    for start in range(0, len(targeted_campaigns), MAX_CAMPAIGNS_PER_BATCH):
        batch = targeted_campaigns[start : start + MAX_CAMPAIGNS_PER_BATCH]
        promo_flags = [
            indicator(
                has_promo_code(row.promo_code)
                & Period(row.promo_start, row.promo_end).holds()
            )
            for row in batch
        ]
        n_rows, *promo_rows = valid_orders.agg(
            F.count("*"), *[F.count_if(flag == 1) for flag in promo_flags]
        ).first()
        counts = [
            (index, row.campaign_id, n_rows, promo_rows[index])
            for index, row in enumerate(batch)
        ]

        products = residual_products(
            valid_orders,
            ["customer_rk"],
            ["store_rk", "date"],
            F.col(REVENUE),
            promo_flags,
        )
        exploded = products.select(
            F.posexplode(F.arrays_zip("xx", "xy")).alias("place", "of")
        ).select("place", "of.*")
        slopes = clustered_slopes(exploded, ["place"], MIN_VARIATION)
        batch_effects = create_local_dataframe(
            spark, counts, f"place int, {_COUNTS_SCHEMA}"
        ).join(slopes, "place", "left")
        effects = effects.union(batch_effects.drop("place"))
    return effects
