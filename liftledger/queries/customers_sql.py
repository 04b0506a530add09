"""DuckDB SQL equivalents of the ``customers`` queries."""

from liftledger.queries.shared_sql import (
    AMOUNT,
    ANALYSIS_TABLE,
    CODE_USERS,
    VALID_SNAPSHOTS,
    HISTORY_FEATURES,
    IN_HISTORY,
    IN_POST,
    IN_PRE,
    IN_WINDOW,
    ORDERS_WITH_CITY,
    LATEST_SNAPSHOT_ORDERING,
    PROFILES,
    IS_REDEMPTION,
    SNAPSHOTS_AT_START,
    STUDY_ORDERS,
    clean_id,
    home_cities,
    filter_known_customers,
)

CUSTOMER_BRIDGE = f"""
SELECT {clean_id('customer_rk')} AS customer_rk, {clean_id('customer_id')} AS customer_id FROM customer_bridge
"""

ACTIVE_CUSTOMER_BRIDGE = f"""
SELECT customer_rk, {clean_id('customer_id')} AS customer_id FROM ({filter_known_customers('customer_bridge')})
WHERE customer_rk IN (SELECT {clean_id('customer_rk')} FROM ({STUDY_ORDERS}))
"""

CODE_USER_BRIDGE = f"""
SELECT customer_rk, {clean_id('customer_id')} AS customer_id FROM ({filter_known_customers('customer_bridge')})
WHERE customer_rk IN ({CODE_USERS})
"""

SEGMENTS_ASOF = SNAPSHOTS_AT_START

CUSTOMER_PROFILES = PROFILES

FEATURE_DRIFT = f"""
WITH monthly AS (
    SELECT date_trunc('month', report_date)::DATE AS report_month, * FROM ({VALID_SNAPSHOTS})
    QUALIFY row_number() OVER (PARTITION BY customer_id, report_month ORDER BY {LATEST_SNAPSHOT_ORDERING}) = 1
),
counts AS (
    SELECT report_month, feature, coalesce(value, 'Unknown') AS value, count(*) AS n
    FROM monthly UNPIVOT INCLUDE NULLS (value FOR feature IN (customer_segment, age, gender)) GROUP BY ALL
),
paired AS (
    SELECT feature, report_month, coalesce(n, 0) AS now, coalesce(earlier, 0) AS before
    FROM counts FULL JOIN (
        SELECT (report_month + INTERVAL 1 MONTH)::DATE AS report_month, feature, value, n AS earlier FROM counts
    ) USING (report_month, feature, value)
),
shares AS (
    SELECT *, (now + 0.5) / sum(now + 0.5) OVER pair AS p, (before + 0.5) / sum(before + 0.5) OVER pair AS q
    FROM paired WINDOW pair AS (PARTITION BY feature, report_month)
)
SELECT feature, report_month, sum(now)::BIGINT AS customers, sum(before)::BIGINT AS previous_customers,
    sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL HAVING customers > 0 AND previous_customers > 0
"""

PERIOD_REVENUE = f"""
SELECT customer_rk,
    coalesce(sum({AMOUNT}) FILTER ({IN_PRE}), 0)::DOUBLE AS revenue_pre,
    coalesce(sum({AMOUNT}) FILTER ({IN_POST}), 0)::DOUBLE AS revenue_post,
    (count(*) FILTER ({IS_REDEMPTION}) > 0)::INT AS treated, revenue_pre > 0 AS active
FROM ({filter_known_customers('store_orders')}) WHERE {IN_WINDOW} GROUP BY 1
"""

RFM_FEATURES = f"""
SELECT customer_rk, {HISTORY_FEATURES} FROM ({filter_known_customers('store_orders')}) WHERE {IN_HISTORY} GROUP BY 1
"""

HOME_CITY = home_cities(
    f"({filter_known_customers(f'({ORDERS_WITH_CITY})')} AND {IN_HISTORY})"
)

PROMO_DATASET = ANALYSIS_TABLE

POPULATION_FUNNEL = f"""
SELECT * FROM
    (SELECT count(*) AS orders_loaded, avg(coalesce(promo_code = 'THAW26', false)::INT) AS promo_share
     FROM ({STUDY_ORDERS})),
    (SELECT count(*) FILTER ({IN_WINDOW}) AS orders_in_window,
        count(DISTINCT customer_rk) FILTER ({IN_WINDOW}) AS customers_in_window,
        count(DISTINCT customer_rk) FILTER ({IS_REDEMPTION}) AS redeemers,
        count(DISTINCT customer_rk) FILTER ({IN_PRE}) AS active_before
     FROM ({filter_known_customers(f'({STUDY_ORDERS})')})),
    (SELECT count(*) AS n_total, count(*) FILTER (treated = 1) AS n_treated,
        count(*) FILTER (treated = 0) AS n_control, avg(treated) AS treated_share
     FROM ({ANALYSIS_TABLE}))
"""

PROMO_DATASET_FROM_HISTORY = PROMO_DATASET

TREATMENT_SUMMARY = (
    f"SELECT n_total, n_treated, n_control, treated_share FROM ({POPULATION_FUNNEL})"
)

JOIN_COVERAGE = f"""
SELECT arm, count(a.customer_rk) AS customers,
    count(p.customer_id) / nullif(customers, 0) AS id_coverage,
    count(p.customer_segment) / nullif(customers, 0) AS segment_coverage
FROM (VALUES ('all', 0), ('all', 1), ('treated', 1), ('control', 0)) arms (arm, treated)
LEFT JOIN ({ANALYSIS_TABLE}) a USING (treated)
LEFT JOIN ({PROFILES}) p USING (customer_rk)
GROUP BY arm
"""

WINSORISED_ANALYSIS_TABLE = f"""
SELECT * REPLACE (
        least(greatest(revenue_pre, quantile_cont(revenue_pre, 0.01) OVER ()), quantile_cont(revenue_pre, 0.99) OVER ())
            AS revenue_pre,
        least(greatest(revenue_sum, quantile_cont(revenue_sum, 0.01) OVER ()), quantile_cont(revenue_sum, 0.99) OVER ())
            AS revenue_sum
    ),
    ln(1 + revenue_pre) AS log_revenue_pre, (orders_cnt = 1)::INT AS is_new_customer,
    revenue_sum / greatest(orders_cnt, 1) AS revenue_per_order
FROM ({ANALYSIS_TABLE})
"""

_NUMERIC_FEATURES = (
    "revenue_pre, revenue_sum, orders_cnt, avg_check, discount_share, "
    "log_revenue_pre, is_new_customer, revenue_per_order"
)

MODEL_FEATURES = f"SELECT customer_rk, treated, y, {_NUMERIC_FEATURES} FROM ({WINSORISED_ANALYSIS_TABLE})"

MODEL_MATRIX = f"""
WITH customers AS MATERIALIZED ({WINSORISED_ANALYSIS_TABLE})
SELECT customer_rk, feature, value::DOUBLE AS value FROM customers UNPIVOT (value FOR feature IN ({_NUMERIC_FEATURES}))
UNION ALL
SELECT customer_rk, category || '_' || label, 1
FROM customers UNPIVOT (label FOR category IN (home_city, customer_segment, age, gender))
QUALIFY label > min(label) OVER (PARTITION BY category)
"""

SELECT_FEATURES = f"""
WITH sources AS (
    SELECT * FROM unnest(string_split('{_NUMERIC_FEATURES}, home_city, customer_segment, age, gender', ', '))
        WITH ORDINALITY listed (source_column, place)
)
SELECT (row_number() OVER (ORDER BY place, feature) - 1)::INT AS position, feature, source_column,
    count(*) FILTER (value <> 0) AS nonzero_rows
FROM ({MODEL_MATRIX}) JOIN sources ON starts_with(feature || '_', source_column || '_')
GROUP BY feature, source_column, place
"""
