"""DuckDB SQL equivalents of the ``series`` queries that do not use bootstrap resampling."""

from liftledger.queries.shared_sql import AMOUNT, CITY_PANEL


def _campaign_days(revenue_sql: str) -> str:
    return f"""
    WITH series AS ({revenue_sql}), listed AS (SELECT * FROM campaigns WHERE mechanic_type = 'GLOBAL')
    SELECT campaign_id, false AS post, series.*
    FROM series JOIN listed ON date BETWEEN pre_period_start AND pre_period_end
    UNION ALL
    SELECT campaign_id, true, series.*
    FROM series JOIN listed ON date BETWEEN promo_start AND promo_end
    """


def _baseline_forecasts(series_sql: str, keys: str) -> str:
    """Build SQL for each series' post-period ridge forecast, solving for the two slopes with Cramer's rule."""
    return f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY post, date) - 1 AS trend, isodow(date) - 1 AS weekday
        FROM ({series_sql}) QUALIFY bool_and(revenue NOTNULL) OVER (PARTITION BY {keys})
    ),
    moments AS (
        SELECT {keys}, count(*) AS pre_days, avg(weekday) AS mean_w, avg(trend) AS mean_t, avg(revenue) AS mean_y,
            pre_days * var_pop(weekday) + 1 AS ww, pre_days * var_pop(trend) + 1 AS tt,
            pre_days * covar_pop(weekday, trend) AS wt,
            pre_days * covar_pop(weekday, revenue) AS wy, pre_days * covar_pop(trend, revenue) AS ty
        FROM numbered WHERE NOT post GROUP BY {keys}
    )
    SELECT {keys}, date, trend, weekday, pre_days, revenue,
        mean_y + ((tt * wy - wt * ty) * (weekday - mean_w) + (ww * ty - wt * wy) * (trend - mean_t))
            / (ww * tt - wt * wt) AS baseline
    FROM numbered JOIN moments USING ({keys}) WHERE post
    """


_TOTAL_DAILY_REVENUE = f"SELECT created_dttm::DATE AS date, sum({AMOUNT})::DOUBLE AS revenue FROM store_orders GROUP BY ALL"

BASELINE_FORECAST = f"""
SELECT campaign_id, date, trend::INT AS trend, weekday::INT AS day_of_week, revenue AS actual, baseline,
    revenue - baseline AS increment,
    sum(revenue - baseline) OVER (PARTITION BY campaign_id ORDER BY date) AS cumulative_increment
FROM ({_baseline_forecasts(_campaign_days(_TOTAL_DAILY_REVENUE), 'campaign_id')})
"""

_STORE_DAILY_REVENUE = f"""
SELECT created_dttm::DATE AS date, store_rk, sum({AMOUNT})::DOUBLE AS revenue
FROM store_orders WHERE store_rk NOTNULL AND {AMOUNT} NOTNULL GROUP BY ALL
"""

STORE_BASELINE_INCREMENTS = f"""
SELECT campaign_id, store_rk, pre_days, count(*) AS post_days, round(avg(revenue), 6) AS avg_daily_actual,
    round(avg(baseline), 6) AS avg_daily_baseline, round(sum(revenue - baseline), 6) AS extra_revenue
FROM ({_baseline_forecasts(_campaign_days(_STORE_DAILY_REVENUE), 'campaign_id, store_rk')}) GROUP BY ALL
"""

_BACKTEST_WINDOWS = f"""
SELECT city, date + shift::INT AS origin, shift <= 0 AS post, date, revenue
FROM ({CITY_PANEL}), range(-13, 57) shifts (shift)
WHERE city NOTNULL AND revenue NOTNULL AND isodow(origin) = 1
"""

BASELINE_BACKTEST = f"""
SELECT city, origin, pre_days, count(*) AS post_days, sum(revenue) AS actual, sum(baseline) AS forecast,
    avg(abs(revenue - baseline)) AS mae
FROM ({_baseline_forecasts(_BACKTEST_WINDOWS, 'city, origin')}) WHERE pre_days >= 14 GROUP BY ALL
"""
