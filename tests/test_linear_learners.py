import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from liftledger import DataCheckError
from liftledger.estimators.propensity import fit_propensity, rank_feature_importances
from liftledger.learners import sums
from liftledger.learners.linear import LinearModel, Logistic, RidgeRegressor
from liftledger.learners.space import FeatureSpace
from liftledger.learners.sparse import DesignMatrix
from liftledger.queries.customers import prepare_for_model
from liftledger.queries.customers_sql import MODEL_MATRIX, SELECT_FEATURES
from liftledger.queries.propensity import propensity_logistic
from tests import dense
from tests.invented import generate_confounded_customers
from tests.support import connect_duckdb, from_pandas, settings, table, to_pandas

FEATURE_SPACE = FeatureSpace(
    ["revenue_pre", "orders_cnt"], {"customer_segment": ["a", "b", "c", "never seen"]}
)


@pytest.fixture(scope="module")
def customers() -> pd.DataFrame:
    return generate_confounded_customers(900, 50)


def build_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    indicators = [
        pdf.customer_segment == value
        for value in FEATURE_SPACE.levels["customer_segment"]
    ]
    return np.column_stack([pdf.revenue_pre, pdf.orders_cnt, *indicators]).astype(float)


def test_feature_space_encodings_are_consistent(spark):
    values = [
        (0, 1.5, True, "M"),
        (1, None, False, "F"),
        (2, 3.0, None, "m"),
        (3, 4.0, True, "a.`b"),
    ]
    df = table(
        spark, "id int, x double, on boolean, g string", [*values, (4, 5.0, True, None)]
    )
    space = FeatureSpace.learn(df, ["x", "on"], ["g"])
    expected = [
        [1.5, 1, 1, 0, 0],
        [0, 0, 0, 0, 0],
        [3, 0, 0, 0, 1],
        [4, 1, 0, 1, 0],
        [5, 1, 0, 0, 0],
    ]

    assert space.names == ["x", "on", "g_M", "g_a.`b", "g_m"]
    assert (
        space.matrix(df.toArrow().combine_chunks().to_batches()[0]).tolist() == expected
    )
    assert [
        row[0] for row in df.select(vector_to_array(space.vector())).collect()
    ] == expected
    pivoted = to_pandas(space.long_table(df, ["id"])).pivot(
        index="id", columns="feature", values="value"
    )
    assert pivoted[space.names].fillna(0).to_numpy().tolist() == expected
    wide = to_pandas(space.wide_table(df, ["id"]), "id")
    assert list(wide) == ["x", "on", "g_M", "g_a.`b", "g_m_"]
    assert wide.fillna(0).to_numpy().tolist() == expected


def test_wide_model_table_matches_long_format(spark, odd_dir):
    connection = connect_duckdb(odd_dir)
    wide = to_pandas(prepare_for_model(spark, odd_dir), "customer_rk")
    names = connection.sql(f"{SELECT_FEATURES} ORDER BY position").df().feature
    pivoted = (
        connection.sql(MODEL_MATRIX)
        .df()
        .pivot(index="customer_rk", columns="feature", values="value")
    )
    assert wide.drop(columns=["treated", "y"]).to_numpy() == pytest.approx(
        pivoted[names].fillna(0).to_numpy()
    )


def test_feature_space_requires_features_and_supports_high_cardinality(spark):
    df = spark.range(5_000).selectExpr("string(id) AS unique", "'x' AS constant")
    with pytest.raises(DataCheckError, match="no features"):
        FeatureSpace.learn(df, [], ["constant"])
    assert len(FeatureSpace.learn(df, [], ["unique"]).names) == 4_999
    assert FeatureSpace.learn(spark.range(3), ["id"], []) == FeatureSpace(["id"], {})


@pytest.mark.parametrize(("weight_columns", "levels"), [(1, 3), (12, 3), (2, 400)])
def test_sparse_cross_products_and_solver_match_dense(weight_columns, levels):
    rng = np.random.default_rng(0)
    positions = [
        np.where(
            rng.random(500) < 0.2, -1, 3 + levels * i + rng.integers(levels, size=500)
        )
        for i in (0, 1)
    ]
    design = DesignMatrix(
        4 + 2 * levels, rng.normal(size=(500, 3)), [*positions, np.full(500, -1)]
    )
    matrix = design.to_matrix()
    weights = rng.random((weight_columns, 500))
    target = rng.normal(size=design.size)
    products = design.cross_products(weights / 3) + design.cross_products(
        2 * weights / 3
    )
    assert len(products.cells) < 4 * design.size + 500
    for actual, weight in zip(products.matrices(design.size), weights, strict=True):
        expected = matrix.T * weight @ matrix
        assert np.allclose(
            [actual.column(i) for i in range(design.size)],
            expected,
            rtol=1e-9,
            atol=1e-12,
        )
        solution = np.linalg.solve(expected + np.eye(design.size), target)
        assert actual.solve(np.ones(design.size), target) == pytest.approx(
            solution, abs=1e-10
        )


@pytest.mark.parametrize("lanes", [2, 256])
def test_ridge_matches_dense_least_squares_regardless_of_merge_parallelism(
    spark, customers, monkeypatch, lanes
):
    monkeypatch.setattr(sums, "MERGE_LANES", lanes)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        model = RidgeRegressor(3.0).fit(
            from_pandas(spark, customers),
            FEATURE_SPACE,
            F.col("y"),
            F.col("propensity_score"),
        )
    expected = dense.fit_ridge(
        build_feature_matrix(customers), customers.y, customers.propensity_score, 3.0
    )
    assert model.coefficients[0] == pytest.approx(expected, abs=1e-8)
    scored = to_pandas(model.score(from_pandas(spark, customers), "fitted"))
    assert scored.fitted.to_numpy() == pytest.approx(
        dense.add_intercept(build_feature_matrix(scored)) @ expected
    )


def test_standardised_ridge_is_scale_invariant(spark, customers):
    def fit_predict(pdf: pd.DataFrame) -> np.ndarray:
        df = from_pandas(spark, pdf)
        return to_pandas(
            RidgeRegressor(50.0, "numeric")
            .fit(df, FEATURE_SPACE, F.col("y"))
            .score(df, "fitted")
        ).fitted.to_numpy()

    assert fit_predict(
        customers.assign(revenue_pre=customers.revenue_pre / 1e4)
    ) == pytest.approx(fit_predict(customers))


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_logistic_scores_minimise_penalised_loss(spark, request, folder):
    folder = request.getfixturevalue(folder)
    scored = to_pandas(propensity_logistic(spark, folder), "customer_rk")
    matrix = (
        connect_duckdb(folder)
        .sql(MODEL_MATRIX)
        .df()
        .pivot(index="customer_rk", columns="feature", values="value")
    )
    matrix = matrix.fillna(0).loc[scored.index]
    standardised = (
        ((matrix - matrix.mean()) / matrix.std(ddof=0)).dropna(axis=1).to_numpy()
    )
    treated = scored.treated.to_numpy()
    score = scored.propensity_score.to_numpy()
    weighted_residuals = np.where(treated, (1 - treated).sum() / treated.sum(), 1) * (
        treated - score
    )

    # The gradient is 0 at the minimum: weighted residuals sum to 0, and each coefficient equals their dot product with its feature.
    assert weighted_residuals.sum() == pytest.approx(0, abs=1e-5)
    assert (
        np.ptp(
            np.log(score / (1 - score))
            - standardised @ (weighted_residuals @ standardised)
        )
        < 1e-3
    )
    assert scored.groupby("treated").propensity_score.mean().sum() == pytest.approx(
        1, abs=1e-8
    )


def test_logistic_regression_handles_separation_outliers_and_constant_features(spark):
    pdf = pd.DataFrame(
        {"x": [*range(-20, 20), 1e7], "same": 1234.5, "label": [0] * 20 + [1] * 21}
    )
    df = from_pandas(spark, pdf)
    space = FeatureSpace(["x", "same"], {})
    model = Logistic(0.01).fit(df, space, F.col("label"))
    scored = to_pandas(model.score(df, "score"))
    assert scored.score.round().tolist() == scored.label.tolist()
    assert model.coefficients[0][2] == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("learner", [RidgeRegressor(), Logistic()])
def test_fit_rejects_empty_input(spark, customers, learner):
    with pytest.raises(DataCheckError, match="no rows"):
        learner.fit(
            from_pandas(spark, customers).limit(0), FEATURE_SPACE, F.col("treated")
        )


def test_unbalanced_scores_average_to_treated_share_and_model_round_trips(
    spark, customers, tmp_path
):
    df = from_pandas(
        spark, customers[(customers.treated == 0) | (customers.index % 4 == 0)]
    )
    model = fit_propensity(df, FEATURE_SPACE, Logistic(), balanced=False)
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model
    scored = to_pandas(model.score(df, "score"))
    assert scored.score.mean() == pytest.approx(scored.treated.mean())
    ranking = to_pandas(
        rank_feature_importances(spark, model), "importance_rank"
    ).feature
    assert (ranking.iloc[0], ranking.iloc[-1]) == (
        "revenue_pre",
        "customer_segment_never seen",
    )
