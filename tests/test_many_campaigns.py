"""Tests for multi-campaign jobs keyed by campaign: joint studies, assumption checks and out-of-time validation."""

import logging
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from liftledger.estimators import validation
from liftledger.estimators.validation import (
    evaluate_ranking_quality,
    validate_out_of_time,
)
from liftledger.queries import portfolio_sql, uplift
from tests import dense
from tests.invented import generate_confounded_customers
from tests.support import (
    connect_duckdb,
    from_pandas,
    count_shuffle_records,
    table,
    to_pandas,
)

ESTIMATE_COLUMNS = (
    "extra_revenue",
    "ci_lower",
    "ci_upper",
    "ate_dml",
    "dml_ci_lower",
    "dml_ci_upper",
)


def generate_campaign_data(num_campaigns: int) -> pd.DataFrame:
    """Generate campaigns with different effects and scales, each missing one customer segment."""
    pdfs = [
        generate_confounded_customers(600, 20 * key, key).assign(campaign_id=key)
        for key in range(num_campaigns)
    ]
    pdf = (
        pd.concat(pdfs)
        .drop(columns="propensity_score")
        .eval("revenue_pre = revenue_pre * (1 + campaign_id)")
    )
    return pdf[pdf.customer_segment != np.take(list("abc"), pdf.campaign_id % 3)]


@pytest.fixture(scope="module")
def scored_campaigns(odd_dir) -> dict[int, pd.DataFrame]:
    """Return the analysis table of each campaign with both arms, adding per-stratum treatment rates and scores."""
    tables = {}
    for campaign_id, pdf in (
        connect_duckdb(odd_dir)
        .sql(portfolio_sql.MULTI_CAMPAIGN_DATASET)
        .df()
        .groupby("campaign_id")
    ):
        strata = pdf.groupby(
            [pdf.customer_segment, pdf.orders_cnt.clip(upper=5), pdf.discount_share > 0]
        )
        n_treated = strata.treated.transform("sum")
        stratum_size = strata.treated.transform("size")
        weighted_treated = n_treated * (1 - pdf.treated).sum()
        if pdf.treated.nunique() == 2:
            score = weighted_treated / (
                weighted_treated + (stratum_size - n_treated) * pdf.treated.sum()
            )
            tables[campaign_id] = pdf.assign(rate=n_treated / stratum_size, score=score)
    return tables


def test_out_of_time_validation_matches_brute_force(spark, scored_campaigns):
    def build_features(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
        indicators = [
            pdf.customer_segment == segment
            for segment in train_pdf.customer_segment.unique()
        ]
        return np.column_stack([pdf[list(uplift.LINEAR_FEATURES)], *indicators]).astype(
            float
        )

    def fit_learners(pdf: pd.DataFrame) -> tuple[dict[str, np.ndarray], pd.Series]:
        x = build_features(pdf, pdf)
        t = pdf.treated
        y = pdf.y
        propensity = pdf.rate.clip(0.05, 0.95)
        stages = dense.fit_xlearner(x, t, y, pdf.score)
        mu_0, mu_1 = stages["mu_0"], stages["mu_1"]
        dr_score = (
            mu_1
            - mu_0
            + t * (y - mu_1) / propensity
            - (1 - t) * (y - mu_0) / (1 - propensity)
        )
        coef_diff = dense.fit_ridge(x[t == 1], y[t == 1]) - dense.fit_ridge(
            x[t == 0], y[t == 0]
        )
        return {
            "t": coef_diff,
            "x": (stages["tau_0"] + stages["tau_1"]) / 2,
            "dr": dense.fit_ridge(x, dr_score),
        }, dr_score

    # Campaign 1's outcome period ends just as campaign 2 starts; campaign 2's ends one day too late for campaign 3.
    dates = {1: ("2026-01-01", "2026-01-10", 5), 2: ("2026-01-15", "2026-01-20", None)}
    dates[3] = ("2026-02-18", "2026-02-19", 1)
    dates_pdf = pd.DataFrame(
        [(key, *values) for key, values in dates.items()],
        columns=["campaign_id", "a", "b", "days"],
    )
    campaigns_df = from_pandas(spark, dates_pdf).selectExpr(
        *(
            "campaign_id",
            "'CRM' AS mechanic_type",
            "date(a) AS promo_start",
            "date(b) AS promo_end",
        ),
        *("30 AS pre_period_days", "int(days) AS post_period_days"),
    )
    # Duplicate each customer with a different outcome to create tied predictions.
    tables = {
        key: pd.concat([pdf, pdf.assign(y=pdf.y.to_numpy()[::-1])])
        for key, pdf in scored_campaigns.items()
    }
    customers_df = from_pandas(
        spark, pd.concat(tables.values()).drop(columns=["rate", "score"])
    )
    actual = validate_out_of_time(
        customers_df, campaigns_df, uplift.LINEAR_FEATURES
    ).collect()

    assert sorted(row[:3] for row in actual) == [
        (1, test_id, learner) for test_id in (2, 3) for learner in ("dr", "t", "x")
    ]
    for train_id, test_id, learner, *metrics in actual:
        predictions = (
            dense.add_intercept(build_features(tables[test_id], tables[train_id]))
            @ fit_learners(tables[train_id])[0][learner]
        )
        dr_score, count = fit_learners(tables[test_id])[1].to_numpy(), len(predictions)
        products = ((pd.Series(predictions).round(4).rank() - 0.5) / count - 0.5) * (
            dr_score - dr_score.mean()
        )
        expected = [
            count,
            predictions.mean(),
            dr_score.mean(),
            products.mean(),
            products.std(ddof=0) / np.sqrt(count),
        ]
        assert metrics == pytest.approx(expected)


def test_validation_requires_completed_campaign(spark, odd_dir, tiny_dir):
    empty_df, populated_df = (
        uplift.uplift_temporal_validation(spark, path) for path in (odd_dir, tiny_dir)
    )
    assert empty_df.isEmpty() and empty_df.dtypes == populated_df.dtypes
    assert to_pandas(populated_df).dropna().groupby("learner").size().nunique() == 1


def test_running_prediction_count_is_computed_once(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_fn = validation.with_preceding_total
    counting_udf = F.udf(lambda value: call_count.add(1) or value, "long")

    def preceding_total_spy(df, order, count, into):
        result_df, total = original_fn(df, order, count, into)
        return (
            result_df.withColumn(into, counting_udf(into))
            if "level" in df.columns
            else result_df
        ), total

    monkeypatch.setattr(validation, "with_preceding_total", preceding_total_spy)
    df = spark.range(8).selectExpr(
        "id div 4 AS trial", "double(id) AS prediction", "double(id) AS term"
    )
    assert [row.qini for row in evaluate_ranking_quality(df, ["trial"]).collect()] == [
        0.3125,
        0.3125,
    ]
    assert call_count.value == 8


def test_predictions_are_shuffled_once(spark):
    df = spark.range(30_000).selectExpr(
        "id % 3 AS trial", "sin(id) * 100 AS prediction", "cos(id) AS term"
    )
    assert (
        count_shuffle_records(
            spark, lambda: evaluate_ranking_quality(df, ["trial"]).collect()
        )
        < 33_000
    )


def test_ranks_are_exact_across_buckets_with_skewed_predictions(spark, monkeypatch):
    monkeypatch.setattr(validation, "PREDICTIONS_PER_TASK", 1_000)
    df = spark.range(0, 20_000, 1, 16).selectExpr(
        "id % 2 AS trial",
        "if(id % 5 < 2, 0.01, sin(id) / 20) AS prediction",
        "1e6 + sin(id) + cos(7 * id) AS term",
    )
    actual = to_pandas(evaluate_ranking_quality(df, ["trial"]), "trial")
    for trial, group in to_pandas(df).groupby("trial"):
        products = ((group.prediction.round(4).rank() - 0.5) / len(group) - 0.5) * (
            group.term - group.term.mean()
        )
        expected = [
            len(group),
            group.prediction.mean(),
            group.term.mean(),
            products.mean(),
            products.std(ddof=0) / 100,
        ]
        assert actual.loc[trial].tolist() == pytest.approx(expected, rel=1e-8)

    ranked_df = validation._with_bucketed_ranks(
        df.selectExpr("0 AS trial", "prediction AS level"), "trial", 20_000
    )
    partition_sizes = to_pandas(
        ranked_df.selectExpr("spark_partition_id() AS task")
    ).task.value_counts()
    assert len(partition_sizes) > 16 and partition_sizes.max() < 4_000


def test_ranking_quality_handles_nulls_ties_and_non_finite_values(spark):
    schema = "trial string, prediction double, term double"
    nan = float("nan")
    inf = float("inf")
    rows_by_trial = {
        None: [(1.0, 1.0)],
        "alone": [(1.0, 5.0)],
        "no predictions": [(None, 1.0), (None, 3.0), (-1.0, 8.0), (-1.0, 8.0)],
        "no terms": [(1.0, None), (2.0, None)],
        "some terms": [(1.0, 2.0), (1.0, 6.0), (1.0, None), (2.0, None), (3.0, 8.0)],
        "unbounded": [
            (-inf, 1.0),
            (-0.0, 2.0),
            (0.00001, 4.0),
            (inf, 8.0),
            (nan, 16.0),
            (nan, 5.0),
        ],
    }
    df = table(
        spark,
        schema,
        [(trial, *row) for trial, rows in rows_by_trial.items() for row in rows],
    )
    actual = {
        trial: metrics
        for trial, *metrics in evaluate_ranking_quality(df, ["trial"]).collect()
    }
    expected = {
        "alone": [1, 1.0, 5.0, 0.0, 0.0],
        "no predictions": [4, -0.5, 5.0, 0.75, 0.0883883476],
        "no terms": [2, 1.5, None, None, 0.0],
        "some terms": [5, 1.6, 4.0, 0.32, 0.3179937106],
        "unbounded": [6, nan, 6.0, 1.0416666667, 0.5173494592],
    }
    assert actual == {
        trial: pytest.approx(metrics, nan_ok=True)
        for trial, metrics in expected.items()
    }
    assert evaluate_ranking_quality(df.limit(0), ["trial"]).isEmpty()
