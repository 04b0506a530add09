"""What a fit from sums takes from MLlib, so that it grows MLlib's trees: the random choices and the model's format.

MLlib has no public way to its random choices, so they come from its JVM helpers, as those are in Spark 4.1.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
from py4j.java_gateway import JavaObject, JavaPackage
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from liftledger.sources.small import create_local_dataframe
from liftledger.sources.workspace import make_unique_path

Booster = GBTRegressor | GBTClassifier
Ensemble = GBTRegressionModel | GBTClassificationModel

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def candidate_thresholds(booster: Booster, rows: DataFrame) -> list[list[float]]:
    """For each feature, the values at which ``booster`` would try to split these rows, which it also validates."""
    jvm = rows.sparkSession._jvm
    ml = jvm.org.apache.spark.ml
    booster._transfer_params_to_java()
    settings = booster._java_obj
    classes = jvm.scala.Option.apply(2 if isinstance(booster, GBTClassifier) else None)
    instances = _get_scala_object(ml.util, "DatasetUtils").extractInstances(
        settings, rows._jdf, classes
    )
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(booster.getMaxBins())
    shape = ml.tree.impl.DecisionTreeMetadata.buildMetadata(instances, strategy)
    splits = _get_scala_object(ml.tree.impl, "RandomForest").findSplits(
        instances, shape, booster.getSeed()
    )
    return [[split.threshold() for split in of_feature] for of_feature in splits]


def sample_feature_subsets(
    spark: SparkSession, booster: Booster, width: int, tree: int
) -> Iterator[np.ndarray]:
    """The features that ``booster`` would try, in order, at one node after the other of the numbered tree."""
    share = booster.getFeatureSubsetStrategy()
    jvm = spark._jvm
    if share == "all":
        yield from repeat(np.arange(width))
    seeds = jvm.java.util.Random(booster.getSeed() + tree)
    count = int(np.ceil(float(share) * width))
    features = _get_scala_object(jvm.scala.collection.immutable, "Range").apply(
        0, width
    )
    whole_numbers = _get_scala_object(jvm.scala.reflect, "ClassTag").Int()
    draw = jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
    as_text = jvm.java.util.Arrays.toString
    while True:
        yield np.array(
            json.loads(
                as_text(
                    draw(
                        features.iterator(), count, seeds.nextLong(), whole_numbers
                    )._1()
                )
            )
        )


def as_ensemble(
    spark: SparkSession,
    booster: Booster,
    width: int,
    trees: Sequence[list[dict]],
    weights: Sequence[float],
) -> Ensemble:
    """The model with these trees, each given as MLlib saves its nodes, and with the settings of ``booster``."""
    settings = {param.name: value for param, value in booster.extractParamMap().items()}

    def described(kind: str, **more: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{kind}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        own = settings if more else {}
        return json.dumps(
            header | {"uid": booster.uid, "paramMap": own, "defaultParamMap": {}} | more
        )

    kind = (
        GBTClassificationModel
        if isinstance(booster, GBTClassifier)
        else GBTRegressionModel
    )
    name = f"{kind.__module__.removeprefix('pyspark.ml.')}.{kind.__name__}"
    folder = make_unique_path(spark, "trees")
    whole = described(name, numFeatures=width, numTrees=len(trees))
    members = [
        (tree, described("regression.DecisionTreeRegressionModel"), share)
        for tree, share in enumerate(weights)
    ]
    nodes = [(number, node) for number, tree in enumerate(trees) for node in tree]
    create_local_dataframe(spark, [[whole]], "value string").coalesce(1).write.text(
        f"{folder}/metadata"
    )
    members = create_local_dataframe(
        spark, members, "treeID int, metadata string, weights double"
    )
    members.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    create_local_dataframe(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/data"
    )
    return kind.load(folder)


def _get_scala_object(package: JavaPackage, name: str) -> JavaObject:
    return getattr(getattr(package, f"{name}$"), "MODULE$")
