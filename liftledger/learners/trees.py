"""MLlib gradient-boosted trees. Large tables are trained from per-bin histograms (see ``binned``)."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Condition
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from liftledger.errors import DataCheckError
from liftledger.functions.columns import constant, indicator, alias_columns
from liftledger.functions.draws import DEFAULT_SEED
from liftledger.learners.base import EMPTY_TRAINING_SET_MESSAGE, FoldModels
from liftledger.learners.binned import Bins, fit_from_bins, grow_forests
from liftledger.learners.dictionary import load_features
from liftledger.learners.ensembles import Booster, candidate_thresholds
from liftledger.learners.forests import Forest
from liftledger.learners.space import Features, FeatureSpace
from liftledger.session import run_concurrently
from liftledger.sources.files import Location
from liftledger.sources.workspace import make_unique_path, materialize, ship_package

# Boosting runs one job per tree level, so tasks must be large enough to amortize their startup cost. Above the minimum,
# task count and task size grow at the same rate until size reaches the maximum, which still fits an executor's cache.
MIN_ROWS_PER_TASK = 2_500
MAX_ROWS_PER_TASK = 500_000

# MLlib caches four bytes per row and feature plus roughly this per-row overhead, and scans them for every tree level.
CACHED_BYTES_PER_ROW = 256
CACHE_BYTES_PER_CORE = 384 * 2**20

# Python passes have a higher startup cost than MLlib's, and break even at about this many rows.
MIN_ROWS_TO_BIN = 750_000

# Fits with fewer total tree levels finish too quickly to benefit from sharing passes over the data.
MIN_PASSES_TO_SHARE = 20

# Limits for models trained in shared passes: the maximum bytes cached per row and model, and the maximum number of
# values aggregated across all models, or scored by one task, at a time.
CACHED_BYTES_PER_SAMPLED_ROW = 48
MAX_SHARED_NUMBERS = 2**21

# Up to this many features, rows are scored as dense vectors, which are never persisted.
MAX_DENSE_FEATURES = 256

_MLLIB_INPUTS = ("_features", "_label", "_weight")

_cache_freed = Condition()
_cached_bytes: list[int] = []


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble and its feature space. If ``indicators`` is set, it uses only those and the numeric features."""

    space: Features
    ensemble: GBTRegressionModel | GBTClassificationModel
    indicators: list[int] | None = None

    @property
    def is_classifier(self) -> bool:
        return isinstance(self.ensemble, GBTClassificationModel)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        if self.indicators is None and 0 < self.space.size <= MAX_DENSE_FEATURES:
            encoded_df = df.withColumn("_features", self.space.listed.dense_vector())
        else:
            encoded_df = self.space.with_vector(df, "_features", self.indicators)
        scored_df = self.ensemble.transform(encoded_df)
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if self.is_classifier
            else F.col("_prediction")
        )
        return scored_df.select(
            *df.drop(output_col).columns, prediction.alias(output_col)
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return all tree nodes. A split routes ``left`` if ``feature`` <= ``threshold``; leaves have feature -1."""
        folder = make_unique_path(spark, "trees")
        self.ensemble.save(folder)
        feature = F.col("nodeData.split.featureIndex")
        if self.indicators is not None:
            feature = constant(
                [*range(-1, len(self.space.numeric)), *self.indicators], "array<int>"
            )[feature + 1]
        return spark.read.parquet(f"{folder}/data").select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("node"),
            F.col("nodeData.prediction").alias("value"),
            F.col("nodeData.rawCount").alias("customers"),
            feature.alias("feature"),
            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
        )

    def importances(self, spark: SparkSession) -> list[int]:
        """Return the number of splits on each feature across all trees."""
        split_counts = dict(self.nodes(spark).groupBy("feature").count().collect())
        return [
            split_counts.get(feature_idx, 0) for feature_idx in range(self.space.size)
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        self.ensemble.save(f"{folder}/ensemble")
        self.space.save(spark, folder)
        metadata = {"is_classifier": self.is_classifier, "indicators": self.indicators}
        Location(spark, f"{folder}/trees.json").create_json(metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        metadata = Location(spark, f"{folder}/trees.json").read_json()
        model_cls = (
            GBTClassificationModel if metadata["is_classifier"] else GBTRegressionModel
        )
        # Models saved by version 0.1 store their feature space in the metadata.
        space = (
            FeatureSpace(**metadata["space"])
            if "space" in metadata
            else load_features(spark, folder)
        )
        return cls(
            space, model_cls.load(f"{folder}/ensemble"), metadata.get("indicators")
        )


@dataclass(frozen=True)
class SampleModels:
    """A collection of models, one per sample of a table."""

    space: FeatureSpace
    forests: list[Forest]

    def score(self, df: DataFrame, copies: str, output_col: str) -> DataFrame:
        """Add an array column of each model's summed tree outputs. Entries stay 0 where the ``copies`` array is 0."""
        broadcast_forests = df.sparkSession.sparkContext.broadcast(self.forests)
        space = self.space
        step = max(MAX_SHARED_NUMBERS // max(space.size, len(self.forests)), 1)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch.slice(start, step)
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                sample_mask = (
                    chunk[copies].flatten().to_numpy().reshape(len(chunk), -1) > 0
                )
                features = np.asfortranarray(space.matrix(chunk))
                scores = np.zeros(sample_mask.shape)
                for model_idx, forest in enumerate(broadcast_forests.value):
                    row_indices = np.flatnonzero(sample_mask[:, model_idx])
                    scores[row_indices, model_idx] = forest.predict(
                        features, row_indices
                    )
                offsets = np.arange(len(chunk) + 1) * scores.shape[1]
                yield chunk.append_column(
                    output_col, pa.ListArray.from_arrays(offsets, scores.ravel())
                )

        ship_package(df.sparkSession)
        return df.mapInArrow(
            score_batches,
            StructType([*df.schema, StructField(output_col, ArrayType(DoubleType()))]),
        )


@dataclass(frozen=True)
class _BoostedLearner:
    """``min_leaf`` is an unweighted customer count; ``feature_share`` is the fraction of features tried per node."""

    estimator: ClassVar[type[GBTRegressor] | type[GBTClassifier]]

    trees: int = 100
    learning_rate: float = 0.05
    depth: int = 5
    min_leaf: int = 200
    feature_share: float = 1.0
    seed: int = DEFAULT_SEED

    def fit(
        self,
        df: DataFrame,
        space: Features,
        label: Column,
        weight: Column | None = None,
    ) -> TreeModel:
        weight = F.lit(1.0) if weight is None else weight
        labelled_df = df.select(
            "customer_rk",
            *space.columns,
            label.alias("_label"),
            weight.alias("_weight"),
        )
        train_df = labelled_df.dropna(subset=["_label", "_weight"])
        booster = self._booster()
        # MLlib bins every feature of every row, so drop indicators too rare to fill a leaf: no split can use them.
        indicators = space.common_indicators(train_df, self.min_leaf)
        encoded_df = space.with_vector(labelled_df, "_features", indicators).select(
            "customer_rk", *_MLLIB_INPUTS
        )
        count = labelled_df.count()
        dim = space.size if indicators is None else len(space.numeric) + len(indicators)
        # Filter after materializing: a label or weight may be a model prediction, which an earlier filter would recompute.
        partitioned_df = _repartition_deterministically(encoded_df, count).dropna(
            subset=["_label", "_weight"]
        )
        if count >= MIN_ROWS_TO_BIN:
            ensemble = fit_from_bins(
                booster,
                partitioned_df,
                count,
                len(space.numeric),
                len(space.categorical),
            )
            return TreeModel(space, ensemble, indicators)
        with _reserve_cache_memory(
            df.sparkSession, count * (4 * dim + CACHED_BYTES_PER_ROW)
        ):
            return TreeModel(space, booster.fit(partitioned_df), indicators)

    def cross_fit(
        self, df: DataFrame, space: Features, label: Column, folds: int
    ) -> FoldModels:
        """Fit one model per fold, sharing passes if their combined training rows reach ``MIN_ROWS_TO_BIN``."""
        if not self.shares_passes(space) or df.count() * (folds - 1) < MIN_ROWS_TO_BIN:
            return FoldModels.fit(self, df, space, label, folds)
        spark = df.sparkSession
        copies = F.array(*[indicator(F.col("fold") != fold) for fold in range(folds)])
        forests = self.fit_samples(df, space, copies, F.array(label)).forests
        ensembles = run_concurrently(
            spark,
            *[
                partial(forest.as_ensemble, spark, self._booster())
                for forest in forests
            ],
        )
        return FoldModels([TreeModel(space, ensemble) for ensemble in ensembles])

    def shares_passes(self, space: Features) -> bool:
        """Return whether ``fit_samples`` supports this feature space and justifies its startup cost."""
        return (
            isinstance(space, FeatureSpace)
            and self.trees * self.depth >= MIN_PASSES_TO_SHARE
        )

    def samples_at_once(self, df: DataFrame, space: FeatureSpace) -> int:
        """Return how many samples of ``df`` one ``fit_samples`` call can train within the memory budget."""
        cache_budget = (
            df.sparkSession.sparkContext.defaultParallelism * CACHE_BYTES_PER_CORE
        )
        bytes_per_sample = max(df.count(), 1) * CACHED_BYTES_PER_SAMPLED_ROW
        hist_size = (
            3
            * 2 ** (self.depth - 1)
            * (len(space.numeric) * self._booster().getMaxBins() + space.size + 1)
        )
        return max(
            min(cache_budget // bytes_per_sample, MAX_SHARED_NUMBERS // hist_size), 1
        )

    def fit_samples(
        self,
        df: DataFrame,
        space: FeatureSpace,
        copies: Column,
        labels: Column,
        weight: Column | None = None,
    ) -> SampleModels:
        """Fit one model per sample of ``df`` in shared passes. Each model gets its own split thresholds and trees.

        The ``copies`` array holds a row's count in each sample. ``labels`` holds one label per sample, or one for all.
        """
        spark = df.sparkSession
        weight = F.lit(1.0) if weight is None else weight
        inputs = {
            "_features": space.vector(),
            "_weight": weight,
            "_copies": copies,
            "_labels": labels,
        }
        encoded_df = materialize(
            df.select("customer_rk", *alias_columns(inputs))
        ).withColumn("_label", F.col("_labels")[0])
        is_valid = F.col("_label").isNotNull() & F.col("_weight").isNotNull()
        exploded_df = encoded_df.select(
            is_valid.alias("usable"), F.posexplode("_copies").alias("sample", "times")
        )
        sizes = (
            exploded_df.groupBy("sample")
            .agg(F.sum("times"), F.bool_or(F.col("usable") & (F.col("times") > 0)))
            .collect()
        )
        if not sizes or not all(has_rows for _, _, has_rows in sizes):
            raise DataCheckError(EMPTY_TRAINING_SET_MESSAGE)

        # Copies of a row are adjacent, so samples with the same partition count can share one layout and still be read
        # in the order their own layout would give.
        counts = {_num_layout_partitions(count): count for _, count, _ in sizes}
        layouts = {
            n_parts: _repartition_deterministically(encoded_df.drop("_labels"), count)
            for n_parts, count in counts.items()
        }

        def find_thresholds(sample: int, count: int) -> list[list[float]]:
            repeats = F.explode(
                F.array_repeat(F.lit(0), F.col("_copies")[sample].cast("int"))
            )
            sample_df = (
                layouts[_num_layout_partitions(count)]
                .where(is_valid)
                .select(*_MLLIB_INPUTS, repeats)
            )
            return candidate_thresholds(self._booster(), sample_df)

        thresholds = run_concurrently(
            spark,
            *[
                partial(find_thresholds, sample, count)
                for sample, count, _ in sorted(sizes)
            ],
        )
        train_df = encoded_df.where(is_valid)
        bins = Bins(thresholds, len(space.numeric), len(space.categorical))
        forests = grow_forests(
            self._booster(),
            train_df,
            train_df.count(),
            bins,
            F.col("_labels"),
            F.col("_copies"),
        )
        return SampleModels(space, forests)

    def _booster(self) -> Booster:
        return self.estimator(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            predictionCol="_prediction",
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            seed=self.seed,
        )


@dataclass(frozen=True)
class BoostedRegressor(_BoostedLearner):
    """Boosted trees with squared loss."""

    estimator = GBTRegressor


@dataclass(frozen=True)
class BoostedClassifier(_BoostedLearner):
    """Boosted trees with logistic loss."""

    estimator = GBTClassifier


@contextmanager
def _reserve_cache_memory(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of executor cache, blocking until no other fit is running or none would be evicted."""
    cache_budget = spark.sparkContext.defaultParallelism * CACHE_BYTES_PER_CORE
    with _cache_freed:
        _cache_freed.wait_for(
            lambda: not _cached_bytes or sum(_cached_bytes) + size <= cache_budget
        )
        _cached_bytes.append(size)
    try:
        yield
    finally:
        with _cache_freed:
            _cached_bytes.remove(size)
            _cache_freed.notify_all()


def _repartition_deterministically(df: DataFrame, count: int) -> DataFrame:
    """Repartition and sort by customer, with a partition count that depends only on the row count.

    MLlib samples split candidates by row position, so this makes results reproducible on any cluster.
    """
    if not count:
        raise DataCheckError(EMPTY_TRAINING_SET_MESSAGE)
    return materialize(
        df.repartition(
            _num_layout_partitions(count), "customer_rk"
        ).sortWithinPartitions("customer_rk")
    )


def _num_layout_partitions(count: int) -> int:
    return math.ceil(
        max(math.sqrt(count / MIN_ROWS_PER_TASK), count / MAX_ROWS_PER_TASK)
    )
