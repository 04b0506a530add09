"""DuckDB SQL equivalents of the ``regional`` queries that do not require solving a system of equations."""

from liftledger.queries.shared_sql import CITY_PANEL

GEO_DATASET = f"""
SELECT campaign_id, date, city, revenue, coalesce(list_contains(treated_cities, city), false)::INT AS is_treated
FROM ({CITY_PANEL}) JOIN campaigns ON list_contains(treated_cities, city) OR list_contains(control_cities, city)
WHERE mechanic_type = 'GEO' AND city NOTNULL
"""

DID_DESIGN = f"""
SELECT g.*, (date >= promo_start)::INT AS is_post, is_treated * is_post AS did
FROM ({GEO_DATASET}) g JOIN campaigns USING (campaign_id) WHERE date BETWEEN pre_period_start AND promo_end
"""

CONTROL_CITY_RANKING = f"""
WITH days AS (
    SELECT campaign_id, date, city, revenue, list_contains(treated_cities, city) AS is_treated
    FROM ({CITY_PANEL}) JOIN campaigns ON mechanic_type = 'GEO' AND date BETWEEN pre_period_start AND pre_period_end
    WHERE city NOTNULL AND revenue NOTNULL
),
pairs AS (
    SELECT campaign_id, t.city AS treated_city, c.city AS candidate_city, count(*) AS shared_days,
        corr(t.revenue, c.revenue) AS correlation
    FROM days t JOIN days c USING (campaign_id, date) WHERE t.is_treated AND NOT c.is_treated
    GROUP BY ALL HAVING shared_days >= 14 AND min(t.revenue) < max(t.revenue) AND min(c.revenue) < max(c.revenue)
)
SELECT campaign_id, treated_city,
    row_number() OVER (PARTITION BY campaign_id, treated_city ORDER BY round(correlation, 9) DESC, candidate_city)::INT
        AS candidate_rank,
    candidate_city, shared_days, correlation
FROM pairs QUALIFY candidate_rank <= 5
"""
