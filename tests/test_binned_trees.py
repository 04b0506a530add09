"""Tests that large fits using per-bin aggregates produce the same trees as MLlib."""

import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from liftledger.estimators.propensity import fit_propensity
from liftledger.learners import binned, trees
from liftledger.learners.space import FeatureSpace
from liftledger.learners.trees import BoostedClassifier, BoostedRegressor, TreeModel
from tests.support import from_pandas, to_pandas

CITIES = [f"city{i:02}" for i in range(20)]
FEATURE_SPACE = FeatureSpace(
    ["spend", "visits"], {"city": CITIES[1:], "segment": ["b", "c", "d"]}
)
SMALL_MODEL_PARAMS = {"trees": 4, "learning_rate": 0.3, "min_leaf": 150}


@pytest.fixture(scope="module")
def customers(spark):
    rng, num_rows = np.random.default_rng(3), 14_000
    pdf = pd.DataFrame(
        {
            "customer_rk": np.arange(num_rows).astype(str),
            "spend": rng.normal(size=num_rows),
        }
    )
    pdf["visits"], pdf["weight"] = rng.poisson(2, num_rows), rng.uniform(
        0.5, 4, num_rows
    )
    pdf["city"], pdf["segment"] = rng.choice(CITIES, num_rows), rng.choice(
        ["a", "b", "c", "d", None], num_rows
    )
    pdf["y"] = (
        pdf.spend * pdf.visits + 4 * (pdf.city == "city07") - 2 * (pdf.segment == "c")
    )
    pdf["y"] += rng.normal(0, 4, num_rows)
    return from_pandas(
        spark, pdf.assign(treated=(pdf.y + rng.normal(0, 9, num_rows) > 2).astype(int))
    )


@pytest.mark.parametrize(
    ("learner", "space", "label"),
    [
        (BoostedRegressor(**SMALL_MODEL_PARAMS, feature_share=0.8), FEATURE_SPACE, "y"),
        (BoostedClassifier(**SMALL_MODEL_PARAMS), FEATURE_SPACE, "treated"),
        (
            BoostedRegressor(trees=22, depth=1),
            FeatureSpace(FEATURE_SPACE.numeric, {}),
            "y",
        ),
        (
            BoostedRegressor(trees=2, depth=2),
            FeatureSpace([], FEATURE_SPACE.levels),
            "y",
        ),
        (BoostedRegressor(trees=2, min_leaf=9_000), FEATURE_SPACE, "y"),
    ],
)
def test_binned_fit_matches_mllib_without_calling_its_estimator(
    spark, customers, monkeypatch, learner, space, label
):
    fit_args = (
        customers,
        space,
        F.when(F.col("visits") != 5, F.col(label)),
        F.col("weight"),
    )
    expected = learner.fit(*fit_args)
    monkeypatch.setattr(trees, "MIN_ROWS_TO_BIN", 10_000)
    monkeypatch.setattr(
        learner.estimator,
        "fit",
        lambda *_: pytest.fail("Every indicator of every row was visited"),
    )
    actual = learner.fit(*fit_args)

    nodes = [
        to_pandas(model.nodes(spark), "tree", "node") for model in (actual, expected)
    ]
    pd.testing.assert_frame_equal(*nodes, rtol=0, atol=1e-9)
    scores = [
        to_pandas(model.score(customers, "score"), "customer_rk").score
        for model in (actual, expected)
    ]
    pd.testing.assert_series_equal(*scores, rtol=0, atol=1e-9)


def test_binned_fit_is_identical_across_task_counts_and_after_reload(
    spark, customers, monkeypatch, tmp_path
):
    monkeypatch.setattr(trees, "MIN_ROWS_TO_BIN", 10_000)
    learner = BoostedRegressor(trees=2, depth=3)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    learner.fit(customers, FEATURE_SPACE, F.col("y"), F.col("weight")).save(
        spark, str(tmp_path)
    )
    monkeypatch.setattr(binned, "MAX_ROWS_PER_TASK", 3_000)
    models = TreeModel.load(spark, str(tmp_path)), learner.fit(
        customers, FEATURE_SPACE, F.col("y"), F.col("weight")
    )
    pd.testing.assert_frame_equal(
        *[to_pandas(model.nodes(spark), "tree", "node") for model in models],
        check_exact=True,
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_label_is_evaluated_once_per_customer(spark, customers):
    call_count = spark.sparkContext.accumulator(0)
    label = F.udf(lambda value: call_count.add(1) or value, "double")("y")
    BoostedRegressor(trees=1, depth=1).fit(customers, FEATURE_SPACE, label)
    assert call_count.value == customers.count()


def test_importance_is_assigned_to_first_of_two_equivalent_features(
    spark, customers, monkeypatch
):
    df = customers.withColumn("mirrored", -F.col("visits"))
    learner = BoostedClassifier(trees=2, depth=3, min_leaf=100)
    spend, visits, *indicators = fit_propensity(df, FEATURE_SPACE, learner).importances(
        spark
    )
    monkeypatch.setattr(trees, "MIN_ROWS_TO_BIN", 10_000)
    model = fit_propensity(
        df,
        FeatureSpace([*FEATURE_SPACE.numeric, "mirrored"], FEATURE_SPACE.levels),
        learner,
    )
    assert visits > 0 and model.importances(spark) == [spend, visits, 0, *indicators]


def test_binned_fit_bounds_cached_bytes_per_customer(spark, customers, monkeypatch):
    cached_sizes, original_persist = [], RDD.persist

    def record_size_and_persist(rdd, storage_level):
        cached_sizes.append(rdd.map(lambda item: len(pickle.dumps(item))).sum())
        return original_persist(rdd, storage_level)

    monkeypatch.setattr(trees, "MIN_ROWS_TO_BIN", 10_000)
    monkeypatch.setattr(RDD, "persist", record_size_and_persist)
    fit_propensity(customers, FEATURE_SPACE, BoostedClassifier(trees=2, depth=1))
    # Per row: one byte each for the four features and the label, plus one double each for the weight and prediction.
    assert len(cached_sizes) == 2 and max(cached_sizes) < 22 * customers.count()


def test_extra_thresholds_do_not_corrupt_bin_sums_of_next_feature(
    spark, customers, monkeypatch
):
    thresholds = [np.linspace(-1, 1, 32).tolist(), [0.5, 1.5, 2.5]]
    monkeypatch.setattr(binned, "candidate_thresholds", lambda *_: thresholds)
    monkeypatch.setattr(trees, "MIN_ROWS_TO_BIN", 10_000)
    model = BoostedRegressor(trees=1, depth=1).fit(
        customers, FeatureSpace(FEATURE_SPACE.numeric, {}), F.col("visits")
    )
    root, left, _ = model.nodes(spark).orderBy("node").collect()
    assert (
        root.feature == 1
        and left.customers == customers.where(F.col("visits") <= root.threshold).count()
    )
