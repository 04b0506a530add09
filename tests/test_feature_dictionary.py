"""Tests for encoding categorical columns with too many distinct values to collect to the driver."""

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from liftledger import DataCheckError, SizeLimitError
from liftledger.estimators.propensity import rank_feature_importances
from liftledger.learners import dictionary
from liftledger.learners.dictionary import FeatureDictionary, fit_features
from liftledger.learners.linear import RidgeRegressor
from liftledger.learners.space import FeatureSpace
from liftledger.learners.trees import BoostedRegressor, TreeModel
from liftledger.queries import customers, customers_sql, orders
from liftledger.queries.shared_sql import clean_id
from liftledger.sources.exports import read_export
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    table,
    to_pandas,
    collect_sorted_rows,
)


def test_feature_dictionary_matches_feature_space(spark):
    values = [
        (1, 0.1 + 0.2, "b", 10, None),
        (2, None, "", 9, None),
        (3, 0.0, None, 10, None),
        (4, -1.0, "B", 7, None),
    ]
    values += [
        (5, float("inf"), "\N{GRINNING FACE}", None, "only"),
        (6, 1e-300, "￮", 9, "only"),
    ]
    train_df = table(
        spark, "id int, x double, g string, store int, lone string", values
    )
    feature_dict, space = (
        cls.learn(train_df, ["x"], ["g", "lone", "store"])
        for cls in (FeatureDictionary, FeatureSpace)
    )
    assert (
        feature_dict.listed
        == space
        == fit_features(train_df, ["x"], ["g", "lone", "store"])
        and feature_dict.size == 7
    )

    test_df = train_df.union(
        table(spark, train_df.schema, [(7, 2.0, "unseen", 8, "new")])
    )
    assert_same_rows(
        feature_dict.long_table(test_df, ["id"]), space.long_table(test_df, ["id"])
    )
    assert feature_dict.describe(test_df).collect() == space.describe(test_df).collect()
    matrix = space.matrix(
        test_df.toArrow().sort_by("id").combine_chunks().to_batches()[0]
    )
    for features in (feature_dict, space):
        vectors = [
            row.vector
            for row in sorted(features.with_vector(test_df, "vector").collect())
        ]
        assert all(
            isinstance(vector, SparseVector) and vector.values.all()
            for vector in vectors
        )
        assert np.array_equal([vector.toArray() for vector in vectors], matrix)
        subset_rows = sorted(
            features.with_vector(test_df, "vector", only=[2, 6]).collect()
        )
        assert np.array_equal(
            [row.vector.toArray() for row in subset_rows], matrix[:, [0, 2, 6]]
        )


def test_high_cardinality_column_is_encoded_without_collecting_all_values(
    spark, monkeypatch
):
    code = F.when(F.col("id") % 3 > 0, F.format_string("%07d", "id")).otherwise("hot")
    df = spark.range(1_500_000).withColumn("code", code)
    collected = []
    for action in ("collect", "toArrow"):
        original = getattr(type(df), action)
        monkeypatch.setattr(
            type(df),
            action,
            lambda self, original=original: collected.append(original(self))
            or collected[-1],
        )

    features = fit_features(df, [], ["code"])
    encoded = features.with_positions(df, "positions")
    expected = F.when(F.col("code") == "hot", 999_999).when(
        F.col("id") > 1, F.col("id") - F.floor(F.col("id") / 3) - 2
    )
    assert (
        features.size == 1_000_000
        and encoded.where(~F.col("positions")[0].eqNullSafe(expected)).count() == 0
    )
    assert max(
        map(len, collected)
    ) == dictionary.MAX_INLINE_VALUES + 1 and "_piece" in get_physical_plan(encoded)


def test_trees_split_on_frequent_categories_and_exclude_rare_ones(
    spark, tmp_path, monkeypatch
):
    frequent = F.format_string("s%d", F.col("id") % 6)
    rare = F.format_string("r%d", "id")
    store = F.when(F.col("id") % 2 == 0, frequent).otherwise(rare)
    df = spark.range(9_000).select(
        F.col("id").cast("string").alias("customer_rk"), store.alias("store")
    )
    df = df.withColumns(
        {"x": F.lit(1.0), "y": F.when(F.col("store") == "s2", 50.0).otherwise(0.0)}
    )
    features = fit_features(df, ["x"], ["store"])
    model = BoostedRegressor(trees=1, depth=2, min_leaf=20).fit(
        df, features, F.col("y")
    )
    assert (features.size, model.ensemble.numFeatures) == (4_503, 4)

    model.save(spark, str(tmp_path))
    scored = to_pandas(TreeModel.load(spark, str(tmp_path)).score(df, "fitted"))
    assert len(scored) == 9_000 and scored.fitted.equals(scored.y)
    ranking = to_pandas(rank_feature_importances(spark, model), "importance_rank")
    assert len(ranking) == features.size and ranking[:2].to_numpy().tolist() == [
        ["store_s2", 1],
        ["store_r1001", 0],
    ]

    monkeypatch.setattr(dictionary, "MAX_LISTED_VALUES", 100)
    with pytest.raises(SizeLimitError, match="category values"):
        RidgeRegressor().fit(df, features, F.col("y"))


def test_dictionary_encoded_model_matrix_matches_duckdb(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(dictionary, "MAX_INLINE_VALUE_BYTES", 3)
    connection = connect_duckdb(odd_dir)
    matrix = customers.model_matrix(spark, odd_dir, str(tmp_path))
    assert "Join" in get_physical_plan(matrix)
    assert_same_rows(
        matrix, connection.sql(customers_sql.MODEL_MATRIX).to_arrow_table()
    )
    expected_features = (
        connection.sql(customers_sql.SELECT_FEATURES)
        .to_arrow_table()
        .drop_columns("nonzero_rows")
    )
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path))
    ) == collect_sorted_rows(expected_features)


def test_order_vectors_decode_to_source_values(spark, odd_dir, tmp_path):
    vectors = orders.order_feature_vectors(spark, odd_dir, str(tmp_path)).collect()
    names = to_pandas(read_export(spark, str(tmp_path)), "position").feature.tolist()
    columns = ("customer_rk", "store_rk", "promo_code")
    select_clause = f"SELECT order_id, discount_amt::DOUBLE, {clean_id('customer_rk')}, store_rk::VARCHAR, promo_code"
    rows = connect_duckdb(odd_dir).sql(f"{select_clause} FROM store_orders").fetchall()
    levels = {
        name: sorted({row[index] for row in rows} - {None})[1:]
        for index, name in enumerate(columns, 2)
    }
    assert names == FeatureSpace(["discount_amt"], levels).names and {
        row.size for row in vectors
    } == {len(names)}

    def format_expected_features(order_id, discount, *values) -> str:
        indicators = [
            (f"{name}_{value}", 1.0)
            for name, value in zip(columns, values)
            if value in levels[name]
        ]
        return repr(
            (order_id, [("discount_amt", discount)] * bool(discount) + indicators)
        )

    decoded = [
        repr(
            (
                row.order_id,
                [(names[i], value) for i, value in zip(row.indices, row.values)],
            )
        )
        for row in vectors
    ]
    assert sorted(decoded) == sorted(format_expected_features(*row) for row in rows)


def test_empty_input_yields_no_features(spark):
    empty_df = table(spark, "x double, g string", [])
    assert (
        FeatureDictionary.learn(empty_df, ["x"], ["g"])
        .long_table(empty_df, [])
        .isEmpty()
    )
    with pytest.raises(DataCheckError, match="no features"):
        fit_features(empty_df, [], ["g"])
