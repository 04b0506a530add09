"""DuckDB SQL equivalents of the ``orders`` queries."""

from liftledger.queries.shared_sql import (
    AMOUNT,
    BUSINESS_IDS,
    CITY_PANEL,
    IN_PANEL_PERIOD,
    IN_POST,
    IN_PRE,
    IN_PROMO,
    IN_STUDY_PERIOD,
    IS_REDEMPTION,
    STUDY_ORDERS,
    clean_id,
    filter_known_customers,
)

ORDERS_WITH_GEO = f"""
SELECT order_id, customer_rk, created_dttm, {AMOUNT}, discount_amt, promo_code, city FROM ({STUDY_ORDERS})
"""

FILTER_PROMO_ORDERS = f"SELECT * FROM ({ORDERS_WITH_GEO}) WHERE {IS_REDEMPTION}"

SAFE_MERGE = """
SELECT * EXCLUDE (loaded_dttm),
    (SELECT min(city) FROM store_versions v JOIN cities USING (city_dk)
     WHERE v.store_rk = o.store_rk AND valid_to_dt = DATE '5999-01-01') AS city
FROM store_orders o
"""

ORDERS_WITH_CUSTOMER = f"""
SELECT order_id, customer_rk, customer_id, created_dttm, {AMOUNT}
FROM (SELECT * REPLACE ({clean_id('customer_rk')} AS customer_rk) FROM store_orders)
LEFT JOIN ({BUSINESS_IDS}) USING (customer_rk)
"""

CLEAN_ORDER_EXTRACTS = rf"""
WITH typed AS (
    SELECT row_id, order_id,
        CASE WHEN isfinite(customer_rk) THEN printf('%.0f', customer_rk) END AS customer_rk,
        try_cast(regexp_extract(
            created_dttm, '^[\s\pZ]*(\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)[\s\pZ]*$', 1
        ) AS TIMESTAMP) AS created_dttm,
        CASE WHEN NOT isnan({AMOUNT}) THEN {AMOUNT} END AS {AMOUNT},
        CASE WHEN NOT isnan(discount_amt) THEN discount_amt END AS discount_amt, promo_code, city
    FROM order_extracts
)
SELECT *, {IN_PRE} AS in_pre, {IN_PROMO} AS in_promo, {IN_POST} AS in_post
FROM typed WHERE customer_rk NOTNULL AND year(created_dttm) > 0
"""

CYCLICAL_TIME_FEATURES = """
SELECT order_id, created_dttm,
    round(sin(2 * pi() * month(created_dttm) / 12), 12) + 0 AS month_sin,
    round(cos(2 * pi() * month(created_dttm) / 12), 12) + 0 AS month_cos,
    round(sin(2 * pi() * (isodow(created_dttm) - 1) / 7), 12) + 0 AS day_of_week_sin,
    round(cos(2 * pi() * (isodow(created_dttm) - 1) / 7), 12) + 0 AS day_of_week_cos,
    coalesce(isodow(created_dttm) >= 6, false)::INT AS is_weekend
FROM store_orders
"""

CLIP_ORDER_AMOUNTS = f"""
WITH bounds AS (
    SELECT quantile_cont({AMOUNT}::DOUBLE, [0.01, 0.99]) AS paid,
        quantile_cont(discount_amt::DOUBLE, [0.01, 0.99]) AS off
    FROM store_orders
)
SELECT order_id, {AMOUNT}, discount_amt,
    CASE WHEN {AMOUNT} NOTNULL THEN least(greatest({AMOUNT}::DOUBLE, paid[1]), paid[2]) END AS paid_clipped,
    CASE WHEN discount_amt NOTNULL THEN least(greatest(discount_amt::DOUBLE, off[1]), off[2]) END AS discount_clipped
FROM store_orders, bounds
"""

DAILY_REVENUE = f"""
SELECT created_dttm::DATE AS date, sum({AMOUNT})::DOUBLE AS revenue
FROM store_orders WHERE {IN_PANEL_PERIOD} GROUP BY 1 ORDER BY 1
"""

CITY_DAILY_REVENUE = f"{CITY_PANEL} ORDER BY date, city"

GLOBAL_DATASET = f"""
WITH days AS (
    SELECT created_dttm::DATE AS day, sum({AMOUNT})::DOUBLE AS revenue
    FROM store_orders WHERE created_dttm NOTNULL GROUP BY 1
)
SELECT date, revenue, day NOTNULL AS has_orders
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM days)
LEFT JOIN days ON day = date ORDER BY 1
"""

PROMO_SHARE = f"""
SELECT promo_code, count(*) AS order_rows, count(*) / (SELECT count(*) FROM store_orders) AS order_share,
    count(DISTINCT {clean_id('customer_rk')}) AS customers,
    coalesce(sum({AMOUNT}), 0)::DOUBLE AS revenue, coalesce(sum(discount_amt), 0)::DOUBLE AS discount
FROM store_orders WHERE promo_code NOTNULL GROUP BY 1
"""

GEO_JOIN_AUDIT = f"""
WITH open_stores AS (SELECT * FROM store_versions WHERE valid_to_dt = DATE '5999-01-01'),
looked_up AS (
    SELECT store_rk, coalesce({AMOUNT}, 0) AS amount,
        (SELECT count(*) FROM open_stores s WHERE s.store_rk = o.store_rk) AS versions,
        (SELECT count(*) FROM open_stores s JOIN cities USING (city_dk) WHERE s.store_rk = o.store_rk) AS matches
    FROM store_orders o
)
SELECT CASE WHEN store_rk IS NULL THEN 'no_store' WHEN versions = 0 THEN 'no_current_version'
            WHEN matches = 0 THEN 'no_city' WHEN matches = 1 THEN 'matched_once' ELSE 'multiplied' END AS outcome,
    count(*) AS order_rows, sum(amount)::DOUBLE AS revenue,
    sum(matches)::BIGINT AS joined_rows, sum(matches * amount)::DOUBLE AS joined_revenue
FROM looked_up GROUP BY 1
"""

ORDER_HISTORY_TABLE = f"""
SELECT customer_rk, count(*) AS order_rows, count(DISTINCT created_dttm::DATE) AS order_days,
       coalesce(sum({AMOUNT}), 0)::DOUBLE AS revenue, min(created_dttm) AS first_order, max(created_dttm) AS last_order
FROM ({filter_known_customers('store_orders')}) WHERE {IN_STUDY_PERIOD} GROUP BY customer_rk
"""

ORDERS_UPSERT = f"""
SELECT order_id, customer_rk, created_dttm, {AMOUNT}, discount_amt, promo_code, store_rk, loaded_dttm
FROM store_orders WHERE order_id NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_dttm DESC, {AMOUNT} NULLS LAST, discount_amt NULLS LAST, created_dttm NULLS LAST,
        store_rk NULLS LAST, customer_rk NULLS LAST, promo_code NULLS LAST
) = 1
"""

DAILY_REVENUE_REFRESH = f"""
SELECT created_dttm::DATE AS date, count(*) AS order_rows, sum({AMOUNT})::DOUBLE AS revenue,
    (sum({AMOUNT}) FILTER (loaded_dttm < TIMESTAMP '2026-04-01'))::DOUBLE AS revenue_before,
    CASE WHEN min(loaded_dttm) >= TIMESTAMP '2026-04-01' THEN 'inserted'
         WHEN max(loaded_dttm) >= TIMESTAMP '2026-04-01' THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM store_orders WHERE created_dttm NOTNULL GROUP BY 1
"""
