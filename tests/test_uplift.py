"""Test the linear X-learner, its bootstrap and its derived tables against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from liftledger import DataCheckError, Warehouse
from liftledger.estimators.xlearner import OutcomeModels, UpliftModel
from liftledger.learners import sums
from liftledger.learners.linear import RidgeRegressor
from liftledger.learners.space import FeatureSpace
from liftledger.plans.inputs import load_analysis_table
from liftledger.queries import uplift as queries
from liftledger.queries.defaults import CAMPAIGN, STUDY_PERIOD
from liftledger.queries.propensity_sql import SCORED_TABLE
from tests import dense
from tests.invented import generate_confounded_customers
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    from_pandas,
    table,
    to_pandas,
)

FEATURE_SPACE = FeatureSpace(
    ["revenue_pre", "orders_cnt"], {"customer_segment": ["a", "b", "c"]}
)


def build_feature_matrix(pdf: pd.DataFrame, segments) -> np.ndarray:
    indicators = [pdf.customer_segment == segment for segment in segments]
    return np.column_stack([pdf[list(queries.LINEAR_FEATURES)], *indicators]).astype(
        float
    )


def fit_reference_xlearner(pdf: pd.DataFrame, segments) -> dict[str, np.ndarray]:
    return dense.fit_xlearner(
        build_feature_matrix(pdf, segments), pdf.treated, pdf.y, pdf.propensity_score
    )


@pytest.fixture(scope="module")
def expected(odd_dir) -> pd.DataFrame:
    """Return the edge-case warehouse's customers with reference outputs for each X-learner stage."""
    pdf = (
        connect_duckdb(odd_dir)
        .sql(SCORED_TABLE)
        .to_arrow_table()
        .to_pandas()
        .set_index("customer_rk")
        .sort_index()
    )
    stages = fit_reference_xlearner(pdf, pdf.customer_segment.unique())
    return pdf.assign(
        **{name: values for name, values in stages.items() if len(values) == len(pdf)}
    )


def assert_frames_close(actual: pd.DataFrame, wanted: pd.DataFrame) -> None:
    pd.testing.assert_frame_equal(
        actual, wanted[actual.columns], check_dtype=False, atol=1e-7, rtol=1e-8
    )


@pytest.mark.parametrize(
    "name",
    [
        "xlearner_imputed",
        "xlearner_linear",
        "predictions_csv_export",
        "predictions_parquet_export",
    ],
)
def test_per_customer_results(spark, odd_dir, expected, name):
    assert_frames_close(
        to_pandas(getattr(queries, name)(spark, odd_dir), "customer_rk"), expected
    )


def test_total_uplift_and_segment_breakdowns(spark, odd_dir, expected):
    with_gain = expected.assign(gain=expected.uplift * expected.treated)
    total = with_gain.gain.sum()
    count = with_gain.treated.sum()
    assert tuple(queries.treated_uplift_total(spark, odd_dir).first()) == pytest.approx(
        (count, total, total / count)
    )
    breakdowns = to_pandas(queries.uplift_by_segment(spark, odd_dir)).groupby(
        "segment_col"
    )
    assert len(breakdowns) == 4
    for column, actual in breakdowns:
        assert actual.extra_revenue.is_monotonic_decreasing
        expected_breakdown = with_gain.groupby(
            with_gain[column].rename("segment_value")
        ).agg(
            avg_uplift=("uplift", "mean"),
            treated_cnt=("treated", "sum"),
            total_cnt=("y", "size"),
            extra_revenue=("gain", "sum"),
        )
        assert_frames_close(
            actual.drop(columns="segment_col").set_index("segment_value").sort_index(),
            expected_breakdown,
        )


def test_top_customers_and_gain_curve(spark, odd_dir, expected):
    ranked = (
        expected.assign(order=-expected.uplift.round(4))
        .reset_index()
        .sort_values(["order", "customer_rk"])
    )
    top_customers = to_pandas(
        queries.top_uplift_customers(spark, odd_dir), "uplift_rank"
    )
    assert top_customers.customer_rk.to_dict() == dict(
        enumerate(ranked.customer_rk[:20], 1)
    )

    def difference_in_means(pdf: pd.DataFrame) -> float:
        return pdf.y[pdf.treated == 1].mean() - pdf.y[pdf.treated == 0].mean()

    deciles = 10 * np.arange(len(ranked)) // len(ranked) + 1
    curve = to_pandas(queries.uplift_gain_curve(spark, odd_dir), "decile")
    assert list(curve.index) == list(range(1, 11))
    for decile, actual in curve.iterrows():
        in_decile = ranked[deciles == decile]
        cumulative = ranked[deciles <= decile]
        gain = cumulative.treated.sum() * difference_in_means(cumulative)
        expected_row = [
            in_decile.treated.sum(),
            (1 - in_decile.treated).sum(),
            in_decile.uplift.mean(),
            difference_in_means(in_decile),
            gain,
        ]
        assert actual.tolist() == pytest.approx(expected_row, nan_ok=True)


def test_uplift_histogram(spark, odd_dir, expected):
    actual = to_pandas(queries.uplift_histogram(spark, odd_dir), "bin")
    assert actual.customers.tolist() == np.histogram(expected.uplift, 40)[0].tolist()


def test_doubly_robust_estimates(spark, odd_dir, expected):
    t = expected.treated
    y = expected.y
    mu_0 = expected.mu_0
    mu_1 = expected.mu_1
    propensity = expected.treated_rate.clip(0.05, 0.95)
    aipw = (
        mu_1
        - mu_0
        + t * (y - mu_1) / propensity
        - (1 - t) * (y - mu_0) / (1 - propensity)
    )
    terms = {
        "outcome_models": mu_1 - mu_0,
        "ipw": t * y / propensity - (1 - t) * y / (1 - propensity),
        "doubly_robust": aipw,
    }
    actual = to_pandas(queries.doubly_robust_effect(spark, odd_dir), "estimator")
    assert actual.ate.to_dict() == pytest.approx(
        {name: term.mean() for name, term in terms.items()}
    )
    assert actual.se.dropna().to_dict() == pytest.approx(
        {"doubly_robust": aipw.std(ddof=0) / np.sqrt(len(aipw))}
    )


def test_next_audience_is_scored_with_latest_saved_models(
    spark, odd_dir, expected, tmp_path
):
    audience_df = load_analysis_table(
        Warehouse.in_folder(spark, odd_dir),
        CAMPAIGN.shifted(63),
        STUDY_PERIOD.shifted(63),
    )
    audience = to_pandas(audience_df, "customer_rk")
    segments = expected.customer_segment.unique()
    stages = fit_reference_xlearner(expected, segments)
    design_matrix = dense.add_intercept(build_feature_matrix(audience, segments))
    tau_0 = design_matrix @ stages["tau_0"]
    tau_1 = design_matrix @ stages["tau_1"]
    in_training = audience.index.isin(expected.index)
    expected_scores = audience.assign(
        in_training=in_training,
        tau_0_pred=tau_0,
        tau_1_pred=tau_1,
        uplift=(tau_0 + tau_1) / 2,
    )
    UpliftModel.fit(
        from_pandas(spark, generate_confounded_customers(50, 0)),
        FEATURE_SPACE,
        RidgeRegressor(),
    ).save(spark, str(tmp_path))
    assert_frames_close(
        to_pandas(
            queries.score_next_audience(spark, odd_dir, str(tmp_path)), "customer_rk"
        ),
        expected_scores,
    )
    assert UpliftModel.load(spark, str(tmp_path)).tau_0.space.levels == {
        "customer_segment": sorted(segments)
    }


@pytest.mark.parametrize("dropped", [[], ["propensity_score"]])
def test_single_pass_fit_matches_staged_fit(spark, dropped):
    pdf = generate_confounded_customers(600, 50).drop(columns=dropped)
    df = from_pandas(spark, pdf)
    predictions_df = UpliftModel.fit(df, FEATURE_SPACE, RidgeRegressor()).predict(df)
    staged_model = UpliftModel.from_outcomes(
        df, OutcomeModels.fit(df, FEATURE_SPACE, RidgeRegressor()), RidgeRegressor()
    )
    assert_same_rows(predictions_df, staged_model.predict(df))
    features = np.column_stack(
        [pdf.revenue_pre, pdf.orders_cnt, pd.get_dummies(pdf.customer_segment)]
    )
    expected_uplift = dense.fit_xlearner(
        features, pdf.treated, pdf.y, pdf.get("propensity_score")
    )["uplift"]
    assert to_pandas(predictions_df).uplift.to_numpy() == pytest.approx(expected_uplift)


def test_fit_requires_treatment_and_control_groups(spark):
    with pytest.raises(DataCheckError, match="0 treated"):
        UpliftModel.fit(
            from_pandas(spark, generate_confounded_customers(50, 0)).where(
                "treated = 0"
            ),
            FEATURE_SPACE,
            RidgeRegressor(),
        )


def test_bootstrap_matches_resampling_with_replacement(spark, data_dir):
    pdf = connect_duckdb(data_dir).sql(f"{SCORED_TABLE} ORDER BY customer_rk").df()
    rng = np.random.default_rng(0)
    columns = [
        build_feature_matrix(pdf, pdf.customer_segment.unique()),
        pdf.treated,
        pdf.y,
        pdf.propensity_score,
    ]

    def estimate_extra_revenue(indices: np.ndarray) -> float:
        resampled = [np.asarray(column)[indices] for column in columns]
        return dense.fit_xlearner(*resampled)["uplift"] @ resampled[1]

    reference_totals = np.array(
        [
            estimate_extra_revenue(rng.integers(len(pdf), size=len(pdf)))
            for _ in range(600)
        ]
    )
    totals = to_pandas(
        queries.bootstrap_distribution(spark, data_dir), "replicate"
    ).extra_revenue
    assert list(totals.index) == list(range(1, 101))
    assert abs(totals.mean() - reference_totals.mean()) < 0.5 * reference_totals.std()
    assert totals.std() == pytest.approx(reference_totals.std(), rel=0.35)

    interval = queries.bootstrap_ci(spark, data_dir).first()
    assert interval.point_estimate == pytest.approx(
        estimate_extra_revenue(np.arange(len(pdf)))
    )
    assert [interval.ci_lower, interval.ci_upper] == pytest.approx(
        np.quantile(totals, [0.025, 0.975])
    )
    assert (interval.n_bootstrap, interval.significance) == (100, "positive")

    bins = to_pandas(queries.bootstrap_histogram(spark, data_dir), "bin")
    assert bins.replicates.tolist() == np.histogram(totals, 40)[0].tolist()
    assert bins.ci_lower.tolist() == pytest.approx([interval.ci_lower] * 40)
