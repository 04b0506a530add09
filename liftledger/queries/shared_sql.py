"""DuckDB SQL fragments shared by the reference queries. They favor clarity and correctness over performance."""

AMOUNT = "paid_wo_bonuses_amt"


def clean_id(column: str) -> str:
    """Build a SQL expression that normalizes a customer ID, mapping empty and placeholder values to NULL."""
    stripped = (
        rf"regexp_replace({column}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
    )
    return rf"nullif(nullif(nullif(regexp_replace({stripped}, '\.0$', ''), ''), 'nan'), 'None')"


def interval_verdict(lower: str, upper: str) -> str:
    """Build a SQL expression that classifies an effect's sign and significance from its confidence interval."""
    return f"""CASE WHEN {lower} IS NULL THEN 'unavailable' WHEN {lower} > 0 THEN 'positive'
                    WHEN {upper} < 0 THEN 'negative' ELSE 'not significant' END"""


def filter_known_customers(relation: str) -> str:
    """Build SQL that normalizes ``customer_rk`` and drops rows where the result is NULL."""
    normalized_sql = (
        f"SELECT * REPLACE ({clean_id('customer_rk')} AS customer_rk) FROM {relation}"
    )
    return f"SELECT * FROM ({normalized_sql}) WHERE customer_rk NOTNULL"


ORDERS_WITH_CITY = """
SELECT o.*, c.city
FROM store_orders o
JOIN store_versions v ON v.store_rk = o.store_rk AND v.valid_to_dt = DATE '5999-01-01'
JOIN cities c ON c.city_dk = v.city_dk
"""

STUDY_ORDERS = f"""
SELECT * FROM ({ORDERS_WITH_CITY}) WHERE created_dttm BETWEEN TIMESTAMP '2026-01-20' AND TIMESTAMP '2026-04-15'
"""

IN_STUDY_PERIOD = (
    "created_dttm BETWEEN TIMESTAMP '2026-01-20' AND TIMESTAMP '2026-04-15'"
)
IN_PANEL_PERIOD = (
    "created_dttm BETWEEN TIMESTAMP '2025-11-01' AND TIMESTAMP '2026-05-01'"
)
IN_HISTORY = "created_dttm < TIMESTAMP '2026-02-26'"
IN_PRE = f"created_dttm >= TIMESTAMP '2026-01-27' AND {IN_HISTORY}"
IN_PROMO = "created_dttm BETWEEN TIMESTAMP '2026-02-26' AND TIMESTAMP '2026-03-26'"
IN_POST = (
    "created_dttm >= TIMESTAMP '2026-03-26' AND created_dttm < TIMESTAMP '2026-04-09'"
)
IN_WINDOW = "created_dttm BETWEEN TIMESTAMP '2026-01-27' AND TIMESTAMP '2026-04-09'"
IS_REDEMPTION = f"{IN_PROMO} AND promo_code = 'THAW26'"

CODE_USERS = f"""
SELECT DISTINCT customer_rk FROM ({filter_known_customers('store_orders')}) WHERE {IN_STUDY_PERIOD} AND promo_code = 'THAW26'
"""

CITY_PANEL = f"""
SELECT created_dttm::DATE AS date, city, sum({AMOUNT})::DOUBLE AS revenue
FROM ({ORDERS_WITH_CITY}) WHERE {IN_PANEL_PERIOD} GROUP BY ALL
"""

BUSINESS_IDS = f"""
SELECT customer_rk, min({clean_id('customer_id')}) AS customer_id FROM ({filter_known_customers('customer_bridge')}) GROUP BY 1
"""

VALID_SNAPSHOTS = f"""
SELECT * FROM (SELECT {clean_id('customer_id')} AS customer_id, customer_segment, age, gender, report_date
               FROM segment_snapshots)
WHERE customer_id NOTNULL AND report_date NOTNULL
"""

LATEST_SNAPSHOT_ORDERING = (
    "report_date DESC, customer_segment NULLS LAST, age NULLS LAST, gender NULLS LAST"
)

SNAPSHOTS_AT_START = f"""
SELECT * FROM ({VALID_SNAPSHOTS}) WHERE report_date <= DATE '2026-02-26'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_SNAPSHOT_ORDERING}) = 1
"""

PROFILES = f"SELECT * FROM ({BUSINESS_IDS}) LEFT JOIN ({SNAPSHOTS_AT_START}) USING (customer_id)"

HISTORY_FEATURES = f"""
count(order_id) AS orders_cnt,
coalesce(sum({AMOUNT}), 0)::DOUBLE AS revenue_sum,
coalesce(avg({AMOUNT}), 0) AS avg_check,
avg(coalesce(discount_amt > 0, false)::INT) AS discount_share
"""


def home_cities(orders: str, keys: str = "customer_rk") -> str:
    """Build SQL that selects the most frequent non-null city per key."""
    return f"""
    SELECT {keys}, coalesce(city, 'Unknown') AS home_city, count(city) AS city_orders
    FROM {orders} GROUP BY {keys}, city
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(city) DESC, city) = 1
    """


def analysis_tables(orders: str, campaigns_sql: str) -> str:
    """Build SQL that returns one row per campaign and customer with positive pre-period revenue."""
    return f"""
    WITH listed AS ({campaigns_sql}),
    seen AS (
        SELECT o.*, c.* EXCLUDE (promo_code), c.promo_code AS campaign_code
        FROM ({filter_known_customers(orders)}) o JOIN listed c ON o.created_dttm <= c.promo_end + c.post_days
    ),
    earlier AS (SELECT * FROM seen WHERE created_dttm < promo_start),
    active AS (
        SELECT campaign_id, customer_rk, promo_start,
            sum({AMOUNT}) FILTER (created_dttm >= promo_start - pre_days AND created_dttm < promo_start) AS revenue_pre,
            sum({AMOUNT}) FILTER (created_dttm >= promo_end AND created_dttm < promo_end + post_days) AS y,
            count(*) FILTER (created_dttm BETWEEN promo_start AND promo_end AND promo_code = campaign_code) AS uses
        FROM seen GROUP BY ALL HAVING revenue_pre > 0
    )
    SELECT campaign_id, customer_rk, revenue_pre::DOUBLE AS revenue_pre, coalesce(y, 0)::DOUBLE AS y,
        (uses > 0)::INT AS treated, b.customer_id, coalesce(s.customer_segment, 'Unknown') AS customer_segment,
        coalesce(s.age, 'Unknown') AS age, coalesce(s.gender, 'Unknown') AS gender, report_date,
        home_city, orders_cnt, revenue_sum, avg_check, discount_share
    FROM active
    JOIN (SELECT campaign_id, customer_rk, {HISTORY_FEATURES} FROM earlier GROUP BY ALL)
        USING (campaign_id, customer_rk)
    JOIN ({home_cities('earlier', 'campaign_id, customer_rk')}) USING (campaign_id, customer_rk)
    LEFT JOIN ({BUSINESS_IDS}) b USING (customer_rk)
    LEFT JOIN ({VALID_SNAPSHOTS}) s ON s.customer_id = b.customer_id AND report_date <= promo_start
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, customer_rk
        ORDER BY report_date DESC, s.customer_segment NULLS LAST, s.age NULLS LAST, s.gender NULLS LAST
    ) = 1
    """


_DEFAULT_CAMPAIGN = """
SELECT 0 AS campaign_id, 'THAW26' AS promo_code, DATE '2026-02-26' AS promo_start, DATE '2026-03-26' AS promo_end,
    30 AS pre_days, 14 AS post_days
"""

ANALYSIS_TABLE = f"SELECT * EXCLUDE (campaign_id) FROM ({analysis_tables(f'({STUDY_ORDERS})', _DEFAULT_CAMPAIGN)})"

STRATUM_KEYS = "customer_segment, least(orders_cnt, 5), discount_share > 0"


def stratified_effect(customers: str, key: str) -> str:
    """Build SQL for the stratified average treatment effect on the treated (ATT), grouped by ``key``."""
    return f"""
    SELECT {key}, sum(t + c)::BIGINT AS n_total, sum(t)::BIGINT AS n_treated,
        coalesce(sum(t) FILTER (t > 0 AND c > 0), 0)::BIGINT AS treated_used,
        sum(t * (mean_1 - mean_0)) AS extra_revenue,
        extra_revenue / treated_used AS effect,
        sqrt(sum(t * t * (variance_1 / t + variance_0 / c))) / treated_used AS se,
        sum(t * mean_1) / sum(t) - sum(c * mean_0) / sum(c) AS raw_gap
    FROM (
        SELECT {key}, count(*) FILTER (treated = 1) AS t, count(*) FILTER (treated = 0) AS c,
            avg(y) FILTER (treated = 1) AS mean_1, avg(y) FILTER (treated = 0) AS mean_0,
            var_pop(y) FILTER (treated = 1) AS variance_1, var_pop(y) FILTER (treated = 0) AS variance_0
        FROM {customers} GROUP BY {key}, {STRATUM_KEYS}
    ) GROUP BY {key}
    """


REDEMPTION_ORDERS = """
SELECT c.campaign_id, o.* FROM store_orders o
JOIN campaigns c ON c.mechanic_type = 'CRM' AND c.promo_code = o.promo_code
WHERE o.created_dttm BETWEEN c.promo_start AND c.promo_end
"""
