from datetime import date, timedelta

import numpy as np
import pytest

from liftledger import GlobalCampaign
from liftledger.queries.series import global_solver
from liftledger.queries.series_sql import BASELINE_FORECAST
from tests import dense
from tests.support import connect_duckdb, table, to_pandas

MONDAY = date(2026, 1, 5)
THIRD_WEEK_CAMPAIGN = GlobalCampaign(
    "2026-01-05", "2026-01-18", "2026-01-19", "2026-01-25"
)


@pytest.fixture
def revenue(spark):
    """Return three weeks of revenue with a trend, weekly seasonality and daily uplift of 10, 20, ..., 70 in week 3."""
    rows = [
        (MONDAY + timedelta(i), 100.0 + 2 * i + 5 * (i % 7) + 10 * max(0, i - 13))
        for i in range(21)
    ]
    return table(spark, "date date, revenue double", rows)


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_totals_and_confidence_intervals_match_daily_increments(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rng = np.random.default_rng(0)
    effects = to_pandas(global_solver(spark, folder), "campaign_id")
    campaigns = (
        connect_duckdb(folder)
        .sql(f"{BASELINE_FORECAST} ORDER BY date")
        .df()
        .groupby("campaign_id")
    )
    assert set(effects.index[effects.status == "SUCCESS"]) == set(campaigns.groups)
    for campaign_id, daily in campaigns:
        effect = effects.loc[campaign_id]
        assert effect.extra_revenue == pytest.approx(daily.increment.sum())
        percentiles = np.percentile(
            rng.choice(daily.increment, (20_000, len(daily))).sum(axis=1),
            [0.5, 7, 93, 99.5],
        )
        assert percentiles[0] - 1e-6 <= effect.ci_lower <= percentiles[1] + 1e-6
        assert percentiles[2] - 1e-6 <= effect.ci_upper <= percentiles[3] + 1e-6
