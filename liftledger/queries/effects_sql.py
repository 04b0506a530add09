"""DuckDB SQL equivalents of the ``effects`` queries that do not require a fitted model."""

from liftledger.queries.shared_sql import (
    AMOUNT,
    ANALYSIS_TABLE,
    ORDERS_WITH_CITY,
    STRATUM_KEYS,
    filter_known_customers,
    stratified_effect,
    interval_verdict,
)

STRATA_EFFECT = f"""
SELECT treated_used, extra_revenue, effect, se, raw_gap
FROM ({stratified_effect(f'(SELECT 0 AS everyone, * FROM ({ANALYSIS_TABLE}))', 'everyone')})
"""

DML_BY_SEGMENT = f"""
WITH residuals AS (
    SELECT customer_segment, treated, y - avg(y) OVER peers AS y_res,
        treated - least(greatest(avg(treated) OVER peers, 0.05), 0.95) AS t_res
    FROM ({ANALYSIS_TABLE})
    WINDOW peers AS (
        PARTITION BY {STRATUM_KEYS} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY y_res NOTNULL
),
slopes AS (
    SELECT customer_segment, sum(t_res * y_res) / sum(t_res * t_res) AS slope
    FROM residuals GROUP BY 1 HAVING min(treated) < max(treated)
),
effects AS (
    SELECT customer_segment, slope, count(*) AS customers,
        sqrt(sum(pow(t_res * (y_res - slope * t_res), 2))) / sum(t_res * t_res) AS spread
    FROM residuals JOIN slopes USING (customer_segment) GROUP BY ALL
)
SELECT customer_segment, customers, round(slope, 6) AS ate, round(spread, 6) AS se,
    round(slope - 1.96 * spread, 6) AS ci_lower, round(slope + 1.96 * spread, 6) AS ci_upper,
    {interval_verdict('ci_lower', 'ci_upper')} AS significance
FROM effects
"""


def _effects_by_period(periods_sql: str) -> str:
    outcomes_sql = f"""(
        SELECT label, a.customer_rk, treated, customer_segment, orders_cnt, discount_share,
            coalesce(sum({AMOUNT}), 0)::DOUBLE AS y
        FROM (SELECT * FROM ({ANALYSIS_TABLE}), ({periods_sql}) periods (label, first_day, days)) a
        LEFT JOIN ({filter_known_customers(f'({ORDERS_WITH_CITY})')}) o
            ON o.customer_rk = a.customer_rk AND created_dttm >= first_day AND created_dttm < first_day + days
        GROUP BY ALL
    )"""
    return stratified_effect(outcomes_sql, "label")


_PLACEBO_PERIODS = "SELECT d::DATE, d::DATE, 14 FROM unnest(['2025-12-09', '2025-12-23', '2026-01-06']) starts (d)"

CRM_PLACEBO_CHECK = f"""
SELECT label AS window_start, treated_used, effect, se, raw_gap, abs(effect) > 1.96 * se AS suspicious
FROM ({_effects_by_period(_PLACEBO_PERIODS)})
"""

_OUTCOME_PERIODS = (
    "SELECT n, DATE '2026-03-26', n FROM unnest([7, 14, 21, 30]) lengths (n)"
)

OUTCOME_WINDOW_SWEEP = f"""
SELECT label AS post_period_days, treated_used, extra_revenue, effect, se FROM ({_effects_by_period(_OUTCOME_PERIODS)})
"""
