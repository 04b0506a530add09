"""DuckDB SQL equivalents of the ``portfolio`` queries that do not require a fitted model."""

from liftledger.queries.regional_sql import DID_DESIGN
from liftledger.queries.shared_sql import (
    ORDERS_WITH_CITY,
    REDEMPTION_ORDERS,
    analysis_tables,
    filter_known_customers,
    stratified_effect,
    interval_verdict,
)

_TARGETED_CAMPAIGNS = """
SELECT campaign_id, promo_code, promo_start, promo_end,
    coalesce(pre_period_days, 30) AS pre_days, coalesce(post_period_days, 30) AS post_days
FROM campaigns WHERE mechanic_type = 'CRM'
"""

MULTI_CAMPAIGN_DATASET = f"""
SELECT * EXCLUDE (customer_id, report_date) FROM ({analysis_tables(f'({ORDERS_WITH_CITY})', _TARGETED_CAMPAIGNS)})
"""

MULTI_CAMPAIGN_EFFECTS = f"""
SELECT campaign_id, coalesce(n_total, 0) AS n_total, coalesce(n_treated, 0) AS n_treated,
    coalesce(treated_used, 0) AS treated_used, extra_revenue, effect, se,
    {interval_verdict('effect - 1.96 * se', 'effect + 1.96 * se')} AS significance,
    coalesce(given, 0)::DOUBLE AS discount_cost,
    CASE WHEN given > 0 THEN extra_revenue / given END AS return_on_discount
FROM ({_TARGETED_CAMPAIGNS})
LEFT JOIN ({stratified_effect(f'({MULTI_CAMPAIGN_DATASET})', 'campaign_id')}) USING (campaign_id)
LEFT JOIN (SELECT campaign_id, sum(discount_amt) AS given FROM ({REDEMPTION_ORDERS}) GROUP BY 1) USING (campaign_id)
"""

CAMPAIGN_INPUT_CHECKS = f"""
WITH design AS MATERIALIZED ({DID_DESIGN}),
days AS (SELECT DISTINCT created_dttm::DATE AS date FROM store_orders),
found (campaign_id, check_name) AS (
    SELECT campaign_id, if(treated = 1, 'treated_customers', 'control_customers') FROM ({MULTI_CAMPAIGN_DATASET})
    UNION ALL
    SELECT campaign_id, 'pre_days' FROM campaigns JOIN days ON date BETWEEN pre_period_start AND pre_period_end
    UNION ALL
    SELECT campaign_id, 'post_days' FROM campaigns JOIN days ON date BETWEEN promo_start AND promo_end
    UNION ALL
    SELECT campaign_id, if(is_treated = 1, 'treated_rows', 'control_rows') FROM design
    UNION ALL
    SELECT campaign_id, 'post_rows' FROM design WHERE is_post = 1
),
checks (mechanic_type, check_name) AS (
    VALUES ('CRM', 'treated_customers'), ('CRM', 'control_customers'), ('GLOBAL', 'pre_days'), ('GLOBAL', 'post_days'),
        ('GEO', 'treated_rows'), ('GEO', 'control_rows'), ('GEO', 'post_rows')
)
SELECT campaign_id, check_name, count(found.campaign_id) AS observed, observed > 0 AS passed
FROM campaigns JOIN checks USING (mechanic_type) LEFT JOIN found USING (campaign_id, check_name)
GROUP BY campaign_id, check_name
"""

CAMPAIGN_AUDIENCE_OVERLAP = f"""
WITH audiences AS (
    SELECT campaign_id, list_distinct(list(customer_rk)) AS redeemers
    FROM ({_TARGETED_CAMPAIGNS}) LEFT JOIN ({filter_known_customers(f'({REDEMPTION_ORDERS})')}) USING (campaign_id) GROUP BY 1
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
    len(a.redeemers) AS redeemers_a, len(b.redeemers) AS redeemers_b,
    len(list_intersect(a.redeemers, b.redeemers)) AS redeemers_both,
    redeemers_both / nullif(redeemers_a + redeemers_b - redeemers_both, 0) AS jaccard
FROM audiences a JOIN audiences b ON a.campaign_id < b.campaign_id
"""

ITEM_CAMPAIGN_EFFECT = """
WITH listed AS (SELECT * FROM campaigns WHERE mechanic_type = 'ITEM'),
sold AS (
    SELECT date, sku, price FROM receipt_lines
    JOIN (SELECT order_id, min(created_dttm)::DATE AS date FROM store_orders GROUP BY 1) USING (order_id)
    WHERE sku NOTNULL
),
products AS (
    SELECT campaign_id, sku, sum(price) FILTER (date < promo_start) AS earlier,
        sum(price) FILTER (date BETWEEN promo_start AND promo_end) AS during,
        sum(price) FILTER (date > promo_end) AS later
    FROM listed JOIN sold
        ON date BETWEEN promo_start - coalesce(pre_period_days, 30) AND promo_end + coalesce(post_period_days, 14)
    GROUP BY ALL
),
promoted AS (SELECT DISTINCT campaign_id, unnest(promo_sku_list) AS sku FROM listed),
growth AS (
    SELECT campaign_id, coalesce(sum(during), 0)::DOUBLE / sum(earlier)::DOUBLE AS factor
    FROM products ANTI JOIN promoted USING (campaign_id, sku) GROUP BY 1 HAVING sum(earlier) > 0
)
SELECT campaign_id, sku, coalesce(earlier, 0)::DOUBLE AS revenue_pre, coalesce(during, 0)::DOUBLE AS revenue_promo,
    coalesce(later, 0)::DOUBLE AS revenue_post, revenue_pre * factor AS expected_promo,
    revenue_promo - expected_promo AS extra_revenue
FROM promoted LEFT JOIN products USING (campaign_id, sku) LEFT JOIN growth USING (campaign_id) WHERE sku NOTNULL
"""
