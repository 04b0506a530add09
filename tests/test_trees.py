import math
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftledger import Learners, StudySettings, TargetedStudy
from liftledger.estimators.xlearner import UpliftModel
from liftledger.learners import trees
from liftledger.learners.shapley import TreeExplainer
from liftledger.learners.space import FeatureSpace
from liftledger.learners.trees import BoostedRegressor
from liftledger.queries import effects_sql, propensity, propensity_sql, uplift
from liftledger.session import run_concurrently
from tests import dense
from tests.invented import generate_confounded_customers
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    from_pandas,
    get_physical_plan,
    to_pandas,
)

FEATURE_SPACE = FeatureSpace(
    ["revenue_pre", "orders_cnt"], {"customer_segment": ["b", "c"]}
)
SMALL_MODEL_PARAMS = {"trees": 6, "learning_rate": 0.5, "depth": 3, "min_leaf": 40}
SEGMENT_EFFECTS = {"a": 20.0, "b": 80.0, "c": 20.0}


@pytest.fixture(scope="module")
def customers(spark):
    return from_pandas(spark, generate_confounded_customers(4_000, SEGMENT_EFFECTS))


@pytest.fixture(scope="module")
def model(customers) -> UpliftModel:
    return UpliftModel.fit(
        customers, FEATURE_SPACE, BoostedRegressor(**SMALL_MODEL_PARAMS)
    )


def test_recovers_true_segment_effects_on_holdout(spark, model):
    holdout_df = from_pandas(
        spark,
        generate_confounded_customers(1_000, SEGMENT_EFFECTS, seed=9).drop(
            columns=["y", "treated"]
        ),
    )
    uplift_by_segment = (
        to_pandas(model.predict(holdout_df)).groupby("customer_segment").uplift.mean()
    )
    assert uplift_by_segment.to_dict() == pytest.approx(SEGMENT_EFFECTS, abs=8)


def test_min_leaf_size_is_enforced_and_importances_count_splits(spark, model):
    nodes = to_pandas(model.tau_1.nodes(spark))
    assert nodes.tree.nunique() == SMALL_MODEL_PARAMS["trees"]
    assert nodes.customers.min() >= SMALL_MODEL_PARAMS["min_leaf"]
    assert (
        sum(model.tau_1.importances(spark))
        == (model.tau_1.ensemble.totalNumNodes - SMALL_MODEL_PARAMS["trees"]) / 2
    )


def test_fit_is_independent_of_partitioning(spark):
    df = from_pandas(spark, generate_confounded_customers(15_000, 50))
    learner = BoostedRegressor(trees=2, depth=3, feature_share=0.8)
    original, refitted = (
        learner.fit(train_df, FEATURE_SPACE, F.col("y"))
        for train_df in (df, df.repartition(3, "y"))
    )
    assert_same_rows(original.score(df, "fitted"), refitted.score(df, "fitted"))


def test_save_and_load_preserves_predictions(spark, customers, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert_same_rows(
        UpliftModel.load(spark, str(tmp_path)).predict(customers),
        model.predict(customers),
    )


def test_shapley_values_match_brute_force(spark, customers, model):
    nodes = {
        (node.tree, node.node): node for node in model.tau_0.nodes(spark).collect()
    }
    weights = model.tau_0.ensemble.treeWeights

    def subtree_expectation(node, sample, coalition) -> float:
        if node.feature < 0:
            return node.value
        left = nodes[node.tree, node.left]
        right = nodes[node.tree, node.right]
        if node.feature in coalition:
            return subtree_expectation(
                left if sample[node.feature] <= node.threshold else right,
                sample,
                coalition,
            )
        return (
            sum(
                child.customers * subtree_expectation(child, sample, coalition)
                for child in (left, right)
            )
            / node.customers
        )

    def coalition_value(sample, coalition) -> float:
        return sum(
            weight * subtree_expectation(nodes[tree, 0], sample, coalition)
            for tree, weight in enumerate(weights)
        )

    def shapley_value(sample, feature) -> float:
        other_features = [other for other in range(len(sample)) if other != feature]
        return sum(
            (
                coalition_value(sample, {feature, *coalition})
                - coalition_value(sample, coalition)
            )
            / (len(sample) * math.comb(len(other_features), size))
            for size in range(len(sample))
            for coalition in combinations(other_features, size)
        )

    samples = FEATURE_SPACE.matrix(
        customers.limit(12).toArrow().combine_chunks().to_batches()[0]
    )
    explainer = TreeExplainer.of(spark, model.tau_0)
    assert explainer.baseline == pytest.approx(coalition_value(samples[0], ()))
    expected = np.array(
        [
            [shapley_value(sample, feature) for feature in range(len(sample))]
            for sample in samples
        ]
    )
    assert explainer.contributions(samples) == pytest.approx(expected, abs=1e-9)


def test_targeted_study_end_to_end_with_boosted_trees(customers):
    learners = Learners.boosted(trees=2, learning_rate=1.0, depth=4, min_leaf=40)
    settings = StudySettings(learners, replicates=2, cross_check=True, folds=2)
    summary = TargetedStudy(
        customers.drop("propensity_score"), settings
    ).summary.first()
    assert summary.extra_revenue / summary.treated_kept == pytest.approx(40, abs=6)
    assert summary.ate_dml == pytest.approx(40, abs=6)
    assert 0 < summary.ci_lower < summary.ci_upper


def test_full_size_models_on_sample_warehouse(spark, data_dir):
    queries = (
        propensity.propensity_scores,
        propensity.feature_importance,
        uplift.xlearner_uplift,
    )
    scores, importances, predictions = run_concurrently(
        spark, *[partial(query, spark, data_dir) for query in queries]
    )
    scores = to_pandas(scores, "customer_rk")
    predictions = to_pandas(predictions, "customer_rk")
    connection = connect_duckdb(data_dir)
    strata_auc = connection.sql(propensity_sql.PROPENSITY_OVERLAP).df().auc[0]
    baseline = connection.sql(effects_sql.STRATA_EFFECT).df().iloc[0]

    assert scores.groupby("treated").propensity_score.mean().mean() == pytest.approx(
        0.5, abs=0.05
    )
    assert (
        dense.compute_auc(scores.treated, scores.propensity_score) >= strata_auc - 0.03
    )

    importances = (
        to_pandas(importances, "importance_rank").set_index("feature").importance
    )
    assert importances.is_monotonic_decreasing and 0 < importances.sum() <= 3_100
    assert (
        importances["discount_share"] > 0
        and importances.filter(like="customer_segment_").any()
    )

    assert predictions.propensity_score.to_numpy() == pytest.approx(
        scores.propensity_score.to_numpy()
    )
    assert predictions.tau_0_pred.nunique() > 1 and predictions.tau_1_pred.nunique() > 1
    effect = predictions.uplift[predictions.treated == 1].mean()
    assert abs(effect - baseline.effect) <= 0.15 * baseline.effect + 3 * baseline.se


def test_explanation_contributions_sum_to_predicted_uplift(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        Learners, "boosted", partial(Learners.boosted, **SMALL_MODEL_PARAMS)
    )
    contribution_sums = (
        to_pandas(uplift.uplift_explanations(spark, data_dir))
        .groupby("customer_rk")
        .contribution.sum()
    )
    assert contribution_sums.to_numpy() == pytest.approx(
        to_pandas(uplift.xlearner_uplift(spark, data_dir), "customer_rk").uplift
    )


def test_fits_run_sequentially_when_cache_budget_is_exceeded(customers, monkeypatch):
    folds_df = customers.withColumn("fold", F.pmod(F.hash("customer_rk"), 3))
    cross_fit = partial(
        BoostedRegressor(trees=2, depth=2).cross_fit,
        folds_df,
        FEATURE_SPACE,
        F.col("y"),
        3,
    )
    concurrent_model = cross_fit()
    original_fit = BoostedRegressor.estimator.fit
    events = []

    def spy_fit(estimator, df):
        events.append("began")
        fitted_model = original_fit(estimator, df)
        events.append("ended")
        return fitted_model

    monkeypatch.setattr(BoostedRegressor.estimator, "fit", spy_fit)
    monkeypatch.setattr(trees, "CACHE_BYTES_PER_CORE", 1)
    assert_same_rows(
        cross_fit().score(folds_df, "fitted"),
        concurrent_model.score(folds_df, "fitted"),
    )
    assert events == ["began", "ended"] * 3


def test_dense_scoring_avoids_json_and_matches_sparse_scoring_exactly(
    spark, model, monkeypatch
):
    segment = F.get(
        F.lit(["a", "b", "c", "unseen"]), (F.col("id") % 5).cast("int")
    ).alias("customer_segment")
    revenue = F.when(F.col("id") % 7 > 0, F.col("id") * 1.5).alias("revenue_pre")
    df = spark.range(300).select(
        segment, revenue, (F.col("id") % 9).alias("orders_cnt")
    )
    dense_scores_df = model.tau_1.score(df, "fitted")
    assert "json" not in get_physical_plan(dense_scores_df).lower()
    monkeypatch.setattr(trees, "MAX_DENSE_FEATURES", 0)
    assert dense_scores_df.collect() == model.tau_1.score(df, "fitted").collect()


def test_split_condition_shared_by_leaves_is_evaluated_once(spark, customers, model):
    class ComparisonCountingFloat(float):
        def __gt__(self, other):
            comparisons.append(other)
            return float(self) > other

    samples = FEATURE_SPACE.matrix(
        customers.limit(3).toArrow().combine_chunks().to_batches()[0]
    )
    comparisons = []
    samples = np.frompyfunc(ComparisonCountingFloat, 1, 1)(samples)
    explainer = TreeExplainer.of(spark, model.tau_0)
    expected = 5 * explainer.contributions(samples).astype(float)
    comparisons_per_call = len(comparisons)
    assert TreeExplainer(0.0, explainer.leaves * 5).contributions(samples).astype(
        float
    ) == pytest.approx(expected)
    assert len(comparisons) == 2 * comparisons_per_call > 0
