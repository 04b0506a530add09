"""DuckDB SQL equivalents of the ``propensity`` queries that do not require a fitted model."""

from liftledger.queries.customers_sql import MODEL_FEATURES, MODEL_MATRIX
from liftledger.queries.shared_sql import ANALYSIS_TABLE, STRATUM_KEYS

SCORED_TABLE = f"""
SELECT *, (t + c)::BIGINT AS stratum_size, t / (t + c) AS treated_rate,
    t * all_c / (t * all_c + c * all_t) AS propensity_score
FROM (
    SELECT *, sum(treated) OVER stratum AS t, sum(1 - treated) OVER stratum AS c,
        sum(treated) OVER () AS all_t, sum(1 - treated) OVER () AS all_c
    FROM ({ANALYSIS_TABLE}) WINDOW stratum AS (PARTITION BY {STRATUM_KEYS})
)
"""

PROPENSITY_STRATA = f"SELECT customer_rk, treated, stratum_size, treated_rate, propensity_score FROM ({SCORED_TABLE})"

PROPENSITY_SUMMARY = f"""
SELECT avg(propensity_score) AS score_mean, min(propensity_score) AS score_min, max(propensity_score) AS score_max,
    score_min < 0.01 OR score_max > 0.99 AS extreme_scores
FROM ({SCORED_TABLE})
"""

PROPENSITY_OVERLAP = f"""
WITH scores AS MATERIALIZED (
    SELECT treated, propensity_score AS score, count(*) AS n FROM ({SCORED_TABLE}) GROUP BY ALL
),
ranges AS (
    SELECT sum(score * n) / sum(n) AS score_mean,
        min(score) FILTER (treated = 1) AS treated_min, max(score) FILTER (treated = 1) AS treated_max,
        min(score) FILTER (treated = 0) AS control_min, max(score) FILTER (treated = 0) AS control_max,
        min(score) < 0.01 OR max(score) > 0.99 AS extreme_scores,
        greatest(treated_min, control_min) AS overlap_lower, least(treated_max, control_max) AS overlap_upper,
        overlap_lower < overlap_upper AS overlap_exists
    FROM scores
)
SELECT * FROM ranges,
    (SELECT sum(n * (score BETWEEN overlap_lower AND overlap_upper)::INT) / sum(n) AS overlap_share,
        overlap_share < 0.5 AS low_overlap
     FROM scores, ranges),
    (SELECT sum(a.n * b.n * (sign(a.score - b.score) + 1) / 2) / sum(a.n * b.n) AS auc
     FROM scores a JOIN scores b ON a.treated = 1 AND b.treated = 0)
"""

PROPENSITY_HISTOGRAM = f"""
WITH scores AS MATERIALIZED (SELECT treated, propensity_score AS score FROM ({SCORED_TABLE})),
ranges AS (
    SELECT treated, count(*) AS size, CASE WHEN min(score) = max(score) THEN 0.5 ELSE 0 END AS margin,
        min(score) - margin AS low, max(score) + margin AS high, (high - low) / 30 AS width
    FROM scores GROUP BY treated
),
bins AS (
    SELECT *, low + (bin - 1) * width AS bin_lower, CASE WHEN bin = 30 THEN high ELSE low + bin * width END AS bin_upper
    FROM ranges, range(1, 31) numbers (bin)
)
SELECT b.treated, bin::INT AS bin, bin_lower, bin_upper, count(score) AS customers,
    customers / (size * width) AS density
FROM bins b LEFT JOIN scores s ON s.treated = b.treated AND score >= bin_lower AND (score < bin_upper OR bin = 30)
GROUP BY b.treated, bin, bin_lower, bin_upper, size, width
"""

TRIM_BY_PROPENSITY = f"""
SELECT customer_rk, treated, revenue_pre, y, propensity_score
FROM ({SCORED_TABLE}) WHERE propensity_score BETWEEN 0.05 AND 0.95
"""

IPW_WEIGHTS = f"""
SELECT customer_rk, treated, least(greatest(propensity_score, 0.05), 0.95) AS clipped_score,
    CASE WHEN treated = 1 THEN 1 / clipped_score ELSE 1 / (1 - clipped_score) END AS weight
FROM ({SCORED_TABLE})
"""

GROUP_BALANCE = f"""
WITH features AS MATERIALIZED ({MODEL_FEATURES}),
stages AS (
    SELECT 'all' AS stage, * FROM features
    UNION ALL
    SELECT 'kept', * FROM features SEMI JOIN ({TRIM_BY_PROPENSITY}) USING (customer_rk)
)
SELECT stage, feature, avg(value) FILTER (treated = 0) AS control_mean, avg(value) FILTER (treated = 1) AS treated_mean,
    abs(treated_mean - control_mean) AS abs_diff
FROM stages UNPIVOT (value FOR feature IN (revenue_pre, revenue_sum, orders_cnt, avg_check))
GROUP BY stage, feature
"""

WEIGHTED_BALANCE = f"""
WITH matrix AS MATERIALIZED ({MODEL_MATRIX}),
arms AS (
    SELECT feature, treated, avg(coalesce(value, 0)) AS mean, var_pop(coalesce(value, 0)) AS variance,
        sum(weight * coalesce(value, 0)) / sum(weight) AS weighted_mean
    FROM (SELECT * FROM ({IPW_WEIGHTS}), (SELECT DISTINCT feature FROM matrix))
    LEFT JOIN matrix USING (customer_rk, feature) GROUP BY ALL
)
SELECT feature,
    round(sum((2 * treated - 1) * mean) / nullif(sqrt(avg(variance)), 0), 6) AS smd_raw,
    round(sum((2 * treated - 1) * weighted_mean) / nullif(sqrt(avg(variance)), 0), 6) AS smd_weighted
FROM arms GROUP BY feature
"""

MATCHED_CONTROLS = f"""
WITH customers AS MATERIALIZED (SELECT *, round(revenue_pre * 100)::BIGINT AS cents FROM ({ANALYSIS_TABLE}))
SELECT t.customer_rk, c.customer_rk AS control_rk, abs(t.cents - c.cents) / 100 AS revenue_gap,
    t.y - c.y AS y_difference
FROM customers t
LEFT JOIN customers c ON c.treated = 0 AND c.customer_segment = t.customer_segment AND c.home_city = t.home_city
WHERE t.treated = 1
QUALIFY row_number() OVER (PARTITION BY t.customer_rk ORDER BY abs(t.cents - c.cents), c.customer_rk) = 1
"""
