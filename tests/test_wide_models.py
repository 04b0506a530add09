"""Linear models whose category values are never fetched, against those solved from sums."""

import logging

import pytest
from pyspark.sql import functions as F

from liftledger import DataCheckError, SizeLimitError
from liftledger.learners import dictionary, wide
from liftledger.learners.dictionary import FeatureDictionary, fit_features
from liftledger.learners.linear import Logistic, RidgeRegressor
from liftledger.learners.space import FeatureSpace
from liftledger.learners.wide import WideModel
from tests.support import to_pandas

NUMERIC = ["spend", "level"]
CATEGORICAL = ["postcode"]


@pytest.fixture(scope="module")
def customers(spark):
    row_id = F.col("id")
    df = spark.range(0, 400, 1, 2).select(
        row_id.cast("string").alias("customer_rk"),
        F.when(row_id % 11 > 0, 5_000 * F.rand(1)).alias("spend"),
        F.lit(3.0).alias("level"),
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 13 > 0, (row_id % 37).cast("string"))
        .alias("postcode"),
        (0.2 + 0.6 * F.rand(2)).alias("propensity_score"),
        (F.rand(3) < 0.2 + row_id % 37 / 60).cast("int").alias("treated"),
        (row_id % 2).cast("int").alias("fold"),
        (row_id % 37 + 10 * F.randn(4)).alias("y"),
    )
    return df.withColumn(
        "y", F.col("y") + 20 * F.col("treated") + F.zeroifnull("spend") / 100
    ).cache()


@pytest.fixture(scope="module")
def spaces(customers):
    return [
        space_cls.learn(customers, NUMERIC, CATEGORICAL)
        for space_cls in (FeatureDictionary, FeatureSpace)
    ]


@pytest.fixture
def few_are_wide(monkeypatch):
    monkeypatch.setattr(dictionary, "MAX_SUMMED_VALUES", 10)
    monkeypatch.setattr(dictionary, "MAX_LISTED_VALUES", 10)


def predictions(model, df):
    return to_pandas(model.score(df, "fitted"), "customer_rk").fitted.tolist()


@pytest.mark.parametrize(
    ("learner", "label"),
    [
        (RidgeRegressor(3.0), "y"),
        (RidgeRegressor(20.0, "all"), "y"),
        (Logistic(2.0, "numeric"), "treated"),
    ],
)
def test_wide_weighted_fit_matches_reference(
    spark, customers, spaces, few_are_wide, learner, label
):
    nullable_label = F.when(F.col("customer_rk") != "7", F.col(label))
    wide_model, reference_model = (
        learner.fit(customers, space, nullable_label, 1 / F.col("propensity_score"))
        for space in spaces
    )
    scoring_df = customers.replace("5", "unseen", "postcode")
    assert isinstance(wide_model, WideModel)
    assert predictions(wide_model, scoring_df) == pytest.approx(
        predictions(reference_model, scoring_df), abs=1e-4
    )
    assert wide_model.importances(spark) == pytest.approx(
        reference_model.importances(spark), abs=1e-4
    )


def test_wide_cross_fit_matches_reference(customers, spaces, few_are_wide):
    actual, expected = (
        predictions(
            RidgeRegressor().cross_fit(customers, space, F.col("y"), 2), customers
        )
        for space in spaces
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_constant_labels_empty_input_and_feature_limit(
    customers, spaces, few_are_wide, monkeypatch
):
    assert set(
        predictions(RidgeRegressor().fit(customers, spaces[0], F.lit(7)), customers)
    ) == {7.0}
    with pytest.raises(DataCheckError, match="no rows"):
        Logistic().fit(customers.where("treated > 1"), spaces[0], F.col("treated"))
    monkeypatch.setattr(wide, "MAX_SLOPES", 20)
    with pytest.raises(SizeLimitError, match="at most 20 features"):
        RidgeRegressor().fit(customers, spaces[0], F.col("y"))


def test_fit_raises_when_not_converged(customers, spaces, few_are_wide, monkeypatch):
    monkeypatch.setattr(wide, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        RidgeRegressor().fit(customers, spaces[0], F.col("y"))


def test_is_wide_accounts_for_pairwise_cardinality():
    assert not FeatureDictionary([], {"store": 5_000, "age": 6}, None).is_wide
    assert FeatureDictionary([], {"store": 5_000, "postcode": 5_000}, None).is_wide


def test_fits_high_cardinality_feature_without_collecting_values(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "MAX_LISTED_VALUES", 0)
    device = F.col("id") % 100_000
    df = spark.range(300_000).select(
        device.alias("device"), (8.0 * (device % 2) - 4).alias("y")
    )
    model = RidgeRegressor(1.0).fit(df, fit_features(df, [], ["device"]), F.col("y"))
    # With 3 rows per device and an L2 penalty of 1, each device's deviation from the mean shrinks to 3/4 of its size.
    error = F.abs(F.col("fitted") - 0.75 * F.col("y"))
    assert (
        model.score(df, "fitted").where("device > 0").agg(F.max(error)).first()[0]
        < 1e-3
    )
