"""DuckDB SQL for the expected contents of the ``streams`` tables after all input has been processed."""

from liftledger.queries.regional_sql import DID_DESIGN
from liftledger.queries.shared_sql import (
    AMOUNT,
    VALID_SNAPSHOTS,
    HISTORY_FEATURES,
    ORDERS_WITH_CITY,
    LATEST_SNAPSHOT_ORDERING,
    REDEMPTION_ORDERS,
    home_cities,
    filter_known_customers,
)

STREAM_CITY_DAILY_REVENUE = f"""
SELECT created_dttm::DATE AS date, city, count(*) AS order_rows, sum({AMOUNT})::DOUBLE AS revenue
FROM ({ORDERS_WITH_CITY}) WHERE created_dttm NOTNULL AND city NOTNULL GROUP BY ALL
"""

STREAM_CAMPAIGN_MONITOR = f"""
WITH days AS (
    SELECT campaign_id, date, is_post, avg(revenue) FILTER (is_treated = 1) AS treated_mean,
        avg(revenue) FILTER (is_treated = 0) AS control_mean, treated_mean - control_mean AS gap
    FROM ({DID_DESIGN}) GROUP BY campaign_id, date, is_post
)
SELECT * EXCLUDE (gap),
    CASE WHEN is_post = 1 THEN gap - avg(gap) FILTER (is_post = 0) OVER (PARTITION BY campaign_id) END AS lift
FROM days WHERE gap NOTNULL
"""

STREAM_CUSTOMER_HISTORY = f"""
WITH arrived AS ({filter_known_customers(f'({ORDERS_WITH_CITY})')} AND created_dttm NOTNULL)
SELECT * EXCLUDE (city_orders)
FROM (SELECT customer_rk, {HISTORY_FEATURES}, max(created_dttm) AS last_order FROM arrived GROUP BY 1)
JOIN ({home_cities('arrived')}) USING (customer_rk)
"""

STREAM_PROMO_REDEMPTIONS = f"""
SELECT campaign_id, customer_rk, min(created_dttm) AS first_redeemed, max(created_dttm) AS last_redeemed,
    count(DISTINCT order_id) AS redemptions
FROM ({filter_known_customers(f'({REDEMPTION_ORDERS})')}) GROUP BY ALL
"""

STREAM_LATEST_SEGMENTS = f"""
SELECT * FROM ({VALID_SNAPSHOTS}) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_SNAPSHOT_ORDERING}) = 1
"""
