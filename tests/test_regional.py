"""Tests for difference-in-differences and synthetic control against dense least-squares references."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from liftledger import GeoCampaign, campaign_table
from liftledger.estimators.synthetic import minimise_on_simplex
from liftledger.learners import sums
from liftledger.operators.revenue import with_city_arms
from liftledger.queries import regional as queries
from liftledger.queries.regional_sql import DID_DESIGN
from liftledger.queries.shared_sql import IN_PANEL_PERIOD, ORDERS_WITH_CITY
from liftledger.sources.exports import read_export
from tests import dense
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    from_pandas,
    settings,
    table,
    to_pandas,
    collect_sorted_rows,
)

LAST_TWO_DAYS_CAMPAIGN = GeoCampaign(
    ["A"], ["A", "B", "C"], "2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"
)
ABSENT = object()


def make_panel(spark, **revenue_by_city):
    rows = [
        (f"2026-01-0{day}", city, value)
        for city, values in revenue_by_city.items()
        for day, value in enumerate(values, 1)
    ]
    return table(
        spark,
        "date date, city string, revenue double",
        [row for row in rows if row[2] is not ABSENT],
    )


@pytest.fixture(scope="module", params=["odd_dir", "tiny_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def design(folder) -> pd.DataFrame:
    return (
        connect_duckdb(folder)
        .sql(f"SELECT * FROM ({DID_DESIGN}) JOIN campaigns USING (campaign_id)")
        .df()
    )


def fit_reference_models(
    pdf: pd.DataFrame, regressor_col: str, unit_cols=("city",)
) -> pd.DataFrame:
    groups = pdf[pdf.revenue.notna()].groupby("campaign_id")
    fits = {
        key: dense.fit_two_way_fixed_effects(group, group[regressor_col], unit_cols)
        for key, group in groups
    }
    return pd.DataFrame({key: fit for key, fit in fits.items() if fit}).T


def assert_close(actual: pd.Series, wanted: pd.Series) -> None:
    assert len(wanted) > 0
    assert actual.to_dict() == pytest.approx(wanted.to_dict(), rel=1e-8, abs=1e-7)


def test_city_level_did_matches_reference(spark, folder, design):
    actual = to_pandas(queries.geo_solver(spark, folder), "campaign_id").query(
        "status == 'SUCCESS'"
    )
    expected = fit_reference_models(design, "did")
    assert_close(actual.did_coefficient, expected.slope)
    assert_close(actual.did_std_error, expected.hc3_se)
    assert_close(actual.model_r_squared, expected.r_squared)
    treated_days = design.groupby("campaign_id").did.sum()[expected.index]
    assert_close(
        actual.ci_lower, (expected.slope - 1.96 * expected.hc3_se) * treated_days
    )


def test_store_level_did_matches_reference(spark, folder, design):
    store_daily_revenue = connect_duckdb(folder).sql(
        f"""
        SELECT created_dttm::DATE AS date, city, store_rk, sum(paid_wo_bonuses_amt)::DOUBLE AS revenue
        FROM ({ORDERS_WITH_CITY}) WHERE {IN_PANEL_PERIOD} GROUP BY ALL HAVING revenue NOTNULL"""
    )
    store_panel = design.drop(columns="revenue").merge(store_daily_revenue.df())
    actual = to_pandas(queries.geo_store_did(spark, folder), "campaign_id")
    expected = fit_reference_models(store_panel, "did", ("city", "store_rk"))
    assert_close(actual.did_coefficient, expected.slope)
    assert_close(actual.clustered_se, expected.clustered_se)
    assert_close(
        actual.extra_revenue,
        (expected.slope * store_panel.groupby("campaign_id").did.sum()).dropna(),
    )
    assert_close(actual.n_rows, store_panel.campaign_id.value_counts()[expected.index])
    distinct_stores = store_panel.drop_duplicates(["campaign_id", "city", "store_rk"])
    assert_close(
        actual.n_stores, distinct_stores.campaign_id.value_counts()[expected.index]
    )


def test_parallel_trends_check_matches_reference(spark, folder, design):
    pre_period = design[(design.is_post == 0) & ~(design.date > design.pre_period_end)]
    expected = fit_reference_models(
        pre_period.assign(
            x=pre_period.is_treated
            * (pre_period.date - pre_period.pre_period_start).dt.days
        ),
        "x",
    )
    actual = to_pandas(queries.geo_parallel_trends(spark, folder), "campaign_id")
    assert_close(actual.trend_gap, expected.slope)
    assert_close(actual.std_error, expected.hc3_se)
    assert actual.diverging.equals(actual.trend_gap.abs() > 1.96 * actual.std_error)


def test_placebo_effects_match_per_city_regressions(spark, folder, design):
    observed_effects = fit_reference_models(design, "did").slope
    expected = {}
    for campaign_id in observed_effects.index:
        controls = design[
            (design.campaign_id == campaign_id)
            & (design.is_treated == 0)
            & design.revenue.notna()
        ]
        fixed_effects = np.hstack(
            [pd.get_dummies(controls[name], dtype=float) for name in ("city", "date")]
        )
        pseudoinverse = np.linalg.pinv(fixed_effects, 1e-10)
        for city in controls.city.unique():
            x = ((controls.city == city) * controls.is_post).to_numpy()
            residual = x - fixed_effects @ (pseudoinverse @ x)
            if residual @ residual > 1e-9:
                expected[campaign_id, city] = (
                    residual @ controls.revenue / (residual @ residual)
                )
    actual = to_pandas(queries.geo_placebo_cities(spark, folder), "campaign_id", "city")
    assert_close(actual.placebo_coefficient, pd.Series(expected))
    assert actual.as_extreme.to_dict() == {
        key: abs(slope) >= abs(observed_effects[key[0]])
        for key, slope in expected.items()
    }


@pytest.mark.parametrize("query", [queries.geo_solver, queries.synthetic_control])
def test_multi_pass_results_match_single_pass(spark, odd_dir, monkeypatch, query):
    single_pass_result = query(spark, odd_dir).toArrow()
    monkeypatch.setattr(sums, "MAX_SUMS_PER_PASS", 1)
    assert_same_rows(query(spark, odd_dir), single_pass_result)


@pytest.mark.parametrize("seed", range(25))
def test_simplex_weights_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    residuals = rng.normal(size=(4, 7)) * rng.lognormal(size=7) + rng.normal(size=7)
    gram = residuals.T @ residuals + 0.01 * np.eye(7)
    candidates = []
    for subset in (
        list(indices)
        for size in range(1, 8)
        for indices in combinations(range(7), size)
    ):
        weights = np.zeros(7)
        weights[subset] = np.linalg.solve(
            gram[np.ix_(subset, subset)], np.ones(len(subset))
        )
        if weights.min() >= 0:
            candidates.append(weights / weights.sum())
    assert minimise_on_simplex(gram) == pytest.approx(
        min(candidates, key=lambda w: w @ gram @ w), abs=1e-9
    )


def test_synthetic_control_weights_are_optimal(spark, folder, design, tmp_path):
    actual = to_pandas(
        queries.synthetic_control(spark, folder, str(tmp_path)), "campaign_id"
    )
    saved_weights = to_pandas(
        read_export(spark, str(tmp_path)), "campaign_id", "city"
    ).weight
    eligible = design.groupby("campaign_id").filter(
        lambda group: group[["is_treated", "is_post"]].nunique().min() == 2
    )
    assert set(actual.index) == set(eligible.campaign_id)
    for campaign_id, group in eligible.groupby("campaign_id"):
        revenue = group.pivot(
            index=["is_post", "date"], columns=["is_treated", "city"], values="revenue"
        ).fillna(0)
        weights = saved_weights[campaign_id]
        target = revenue[1].mean(axis=1)
        n_treated = revenue[1].shape[1]
        residual = revenue[0] @ weights - target
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        # KKT condition: the weights are optimal if every city with positive weight has the minimum gradient.
        gradient = (
            residual[0] @ revenue[0].loc[0]
            + (1 + 0.001 * (target[0] ** 2).sum()) * weights
        )
        assert (
            gradient[weights > 0] - gradient.min()
        ).max() <= 1e-8 * gradient.abs().max()
        observed_revenue = n_treated * target[1].sum()
        extra_revenue = -n_treated * residual[1].sum()
        expected = [
            len(weights),
            math.sqrt((residual[0] ** 2).mean()),
            observed_revenue,
            observed_revenue - extra_revenue,
            extra_revenue,
        ]
        assert actual.loc[campaign_id].tolist() == pytest.approx(expected)


def test_city_listed_in_both_arms_is_treated(spark):
    arms_df = with_city_arms(
        make_panel(spark, A=[1], B=[2], D=[3]),
        campaign_table(spark, {1: LAST_TWO_DAYS_CAMPAIGN}),
    )
    assert collect_sorted_rows(arms_df.select("city", "is_treated")) == [
        ("A", 1),
        ("B", 0),
    ]
