"""Histogram-based training of gradient-boosted trees on large tables.

At each tree level, MLlib scans every feature of every row, even though nearly all features are zero-valued indicators.
Here, tasks scan only the numeric features and active indicators, and only for the smaller of two sibling nodes. The
other sibling's histogram is derived by subtraction from the parent's. Spark aggregates the histograms, whose size
depends only on the features. Models trained on different samples of one table, such as folds or resamples, share the
binned rows and every pass over them.

Thresholds, feature subsets, losses and gains match MLlib's. So do the trees, except where MLlib's result depends on
rounding error: here, ties go to the first split, and a node with constant residuals still consumes a feature subset.
All terms are quantized to a power of two at which doubles add exactly, so results do not depend on summation order.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from liftledger.functions.columns import alias_columns
from liftledger.learners.ensembles import (
    Booster,
    Ensemble,
    candidate_thresholds,
    sample_feature_subsets,
)
from liftledger.learners.forests import Forest, Tree
from liftledger.learners.sums import MAX_SUMS_PER_PASS, MERGE_LANES, to_double_array
from liftledger.sources.workspace import ship_package

# Each pass runs one task per core, provided the number of rows per task stays within these bounds.
MIN_ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 2_000_000

# Every row shard emits histograms for every model, so split the work by model rather than make shards much smaller.
ROWS_PER_SHARD = 100_000
MAX_MODELS_PER_TASK = 32

# Number of Arrow batches that a task holds in memory at a time.
BATCHES_PER_BLOCK = 16

_Split = tuple[int, int, int]
_SumsByModel = dict[int, np.ndarray]
# Maps a model index to the splits of its current tree and the leaves that need histograms.
_LeafRequests = dict[int, tuple[list[_Split], list[int]]]


def fit_from_bins(
    booster: Booster, df: DataFrame, count: int, num_numeric: int, num_categorical: int
) -> Ensemble:
    """Fit the equivalent of ``booster.fit(df)`` using histograms.

    Features must be sparse vectors of ``num_numeric`` numeric values followed by one-hot indicators, with at most one
    active indicator per categorical column.
    """
    bins = Bins([candidate_thresholds(booster, df)], num_numeric, num_categorical)
    (forest,) = grow_forests(
        booster, df, count, bins, F.array(booster.getLabelCol()), F.array(F.lit(1))
    )
    return forest.as_ensemble(df.sparkSession, booster)


def grow_forests(
    booster: Booster,
    df: DataFrame,
    count: int,
    bins: "Bins",
    labels: Column,
    copies: Column,
) -> list[Forest]:
    """Train a forest for each model in ``bins``. ``count`` is the approximate row count of ``df``.

    The ``copies`` array holds the row's multiplicity in each model's sample. The ``labels`` array holds either one
    label per model or a single shared label.
    """
    spark = df.sparkSession
    logistic = isinstance(booster, GBTClassifier)
    model_ids = range(bins.models)
    ship_package(spark)
    groups, shards = _plan_task_grid(
        count, bins.models, spark.sparkContext.defaultParallelism
    )
    vector = F.unwrap_udt(booster.getFeaturesCol())
    weight = F.col(booster.getWeightCol()).cast("double")
    input_cols = {
        "indices": vector["indices"],
        "values": vector["values"],
        "weight": weight,
    }
    input_cols |= {
        "labels": labels.cast("array<double>"),
        "copies": copies.cast("array<smallint>"),
    }
    encode = partial(_encode_batches, bins=bins, groups=groups, shards=shards)
    encoded_df = df.select(*alias_columns(input_cols)).mapInArrow(
        encode, "task int, arrays binary"
    )
    build_blocks = partial(_build_blocks, bins=bins, groups=groups, logistic=logistic)
    blocks = encoded_df.repartitionById(groups * shards, "task").rdd.mapPartitions(
        build_blocks
    )
    initial_blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    shape = (bins.per_number, bins.size)

    def aggregate_sums(
        partition_fn: Callable[[Iterator], Iterator[_SumsByModel]], num_nodes: int = 0
    ) -> _SumsByModel:
        partial_sums = blocks.mapPartitions(
            lambda items: [reduce(_merge_sums, partition_fn(items), {})]
        )
        use_tree_reduce = (
            shards > MERGE_LANES
            or shards * num_nodes * 3 * bins.size > MAX_SUMS_PER_PASS
        )
        return (
            partial_sums.treeReduce(_merge_sums)
            if use_tree_reduce
            else partial_sums.reduce(_merge_sums)
        )

    def compute_histograms(wanted: _LeafRequests) -> np.ndarray:
        num_nodes = sum(len(leaves) for _, leaves in wanted.values())
        sums = aggregate_sums(
            partial(
                _compute_leaf_sums,
                wanted=wanted,
                losses=losses,
                first=not trees_by_iter,
                shape=shape,
            ),
            num_nodes,
        )
        return np.concatenate([sums[model] for model in wanted])

    trees_by_iter = []
    broadcasts = []
    cached_rdds = []
    root_sums = np.zeros((bins.models, 3, bins.size))
    try:
        losses = {
            model: _Loss.of(*totals.tolist())
            for model, totals in aggregate_sums(_compute_magnitudes).items()
        }
        for iteration in range(booster.getMaxIter()):
            if trees_by_iter:
                broadcasts.append(spark.sparkContext.broadcast(trees_by_iter[-1]))
                # Periodically rebuild from the initial blocks to keep the lineage short without checkpointing.
                base_rdd, new_trees = (
                    (blocks, broadcasts[-1:])
                    if iteration % 20
                    else (initial_blocks, list(broadcasts))
                )
                blocks = base_rdd.mapPartitions(
                    partial(_apply_new_trees, added=new_trees)
                ).persist(StorageLevel.MEMORY_AND_DISK)
                cached_rdds.append(blocks)
            # The root's per-bin row counts and weights are the same in every tree, so only the residuals need updating.
            update_slice = np.s_[:, 2:] if trees_by_iter else np.s_[:]
            root_sums[update_slice] = compute_histograms(
                {model: ([], [0]) for model in model_ids}
            )[update_slice]
            feature_subsets = sample_feature_subsets(
                spark, booster, bins.width, iteration
            )
            trees_by_iter.append(
                _grow_trees(
                    root_sums,
                    booster.getStepSize() if trees_by_iter else 1.0,
                    booster,
                    bins,
                    compute_histograms,
                    feature_subsets,
                )
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in (initial_blocks, *cached_rdds):
            rdd.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()
    return [
        Forest([trees[model] for trees in trees_by_iter], bins.thresholds)
        for model in model_ids
    ]


class Bins:
    """Histogram layout: ``per_number`` bins per numeric feature, one per indicator, and a final bin for the total.

    An indicator's bin covers the rows where it is 1. Each model has its own thresholds. Rows are binned by the union of
    all models' thresholds, and cuts are indices into that union.
    """

    def __init__(
        self,
        thresholds_by_model: list[list[list[float]]],
        num_numeric: int,
        num_categorical: int,
    ):
        self.thresholds = [
            np.unique(np.concatenate(per_model))
            for per_model in zip(*thresholds_by_model, strict=True)
        ]
        self.models, self.width = len(thresholds_by_model), len(self.thresholds)
        self.numbers = num_numeric
        self.categories = max(num_categorical, 1 - num_numeric)
        # MLlib creates more bins than requested when its row sample has a higher total weight than expected.
        self.per_number = 1 + max(
            len(model_thresholds)
            for thresholds in thresholds_by_model
            for model_thresholds in thresholds
        )
        self.features = np.append(
            np.arange(num_numeric).repeat(self.per_number),
            np.arange(num_numeric, self.width),
        )
        self.size, self.cuts = len(self.features) + 1, np.full(
            (self.models, len(self.features)), -1, np.int32
        )
        offsets = self.features.searchsorted(np.arange(self.width))
        for cuts, thresholds in zip(self.cuts, thresholds_by_model, strict=True):
            for offset, model_thresholds, shared_thresholds in zip(
                offsets, thresholds, self.thresholds, strict=True
            ):
                cuts[offset : offset + len(model_thresholds)] = (
                    shared_thresholds.searchsorted(model_thresholds)
                )

    def encode(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode an Arrow batch as the ``bins`` and ``ones`` arrays of a ``_Block``."""
        features, values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        lengths = batch["indices"].value_lengths().to_numpy()
        num_indicators = self.width - self.numbers
        row_idx = np.arange(len(batch)).repeat(lengths)
        is_numeric = features < self.numbers
        numeric_values = np.zeros((self.numbers, len(batch)))
        numeric_values[features[is_numeric], row_idx[is_numeric]] = values[is_numeric]
        bins = np.empty(
            numeric_values.shape, np.min_scalar_type(max(map(len, self.thresholds)))
        )
        for feature in range(self.numbers):
            bins[feature] = self.thresholds[feature].searchsorted(
                numeric_values[feature]
            )
        active_indicators = np.full(
            (self.categories, len(batch)),
            num_indicators,
            np.min_scalar_type(num_indicators),
        )
        reverse_idx = lengths.cumsum()[row_idx] - 1 - np.arange(len(row_idx))
        active_indicators[reverse_idx[~is_numeric], row_idx[~is_numeric]] = (
            features[~is_numeric] - self.numbers
        )
        return bins, active_indicators

    def of_model(self, model: int) -> list[np.ndarray]:
        """Return a lookup from shared bin to model bin for each numeric feature, or none if there is only one model."""
        lookups = []
        dtype = np.min_scalar_type(self.per_number)
        for feature in range(self.numbers if self.models > 1 else 0):
            cuts = self.cuts[model, self.features == feature]
            lookups.append(
                cuts[cuts >= 0]
                .searchsorted(np.arange(len(self.thresholds[feature]) + 1))
                .astype(dtype)
            )
        return lookups

    def turns(self, feature_subset: np.ndarray) -> np.ndarray:
        """Return the rank of each bin's feature in ``feature_subset``, or the feature count if it was not sampled."""
        ranks = np.full(self.width, self.width, np.int32)
        ranks[feature_subset] = np.arange(len(feature_subset))
        return ranks[self.features]

    def best_splits(
        self,
        sums: np.ndarray,
        models: np.ndarray,
        feature_ranks: np.ndarray,
        min_leaf: int,
    ) -> Iterator[tuple[int, int, int, list[float], list[float]]]:
        """Return (node index, feature, cut, left totals, right totals) for each node's best split with positive gain."""
        total = sums[..., -1:]
        first_indicator = self.numbers * self.per_number
        cumulative = (
            sums[..., :first_indicator]
            .reshape(len(sums), 3, self.numbers, self.per_number)
            .cumsum(axis=3)
        )
        left = np.dstack(
            [
                cumulative.reshape(len(sums), 3, first_indicator),
                total - sums[..., first_indicator:-1],
            ]
        )
        right = total - left
        is_valid = (np.minimum(left[:, 0], right[:, 0]) >= min_leaf) & (
            np.minimum(left[:, 1], right[:, 1]) > 0
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[:, 1]
                * right[:, 1]
                * (left[:, 2] / left[:, 1] - right[:, 2] / right[:, 1]) ** 2
            )
        gains = np.where(
            is_valid & (self.cuts >= 0)[models] & (feature_ranks < self.width), gains, 0
        )
        max_gain = gains.max(axis=1, keepdims=True)
        node_idx = np.flatnonzero(max_gain)
        best_bins = np.where(gains == max_gain, feature_ranks, self.width).argmin(
            axis=1
        )[node_idx]
        cuts = self.cuts[models[node_idx], best_bins]
        split_fields = (
            node_idx,
            self.features[best_bins],
            cuts,
            left[node_idx, :, best_bins],
            right[node_idx, :, best_bins],
        )
        return zip(*(field.tolist() for field in split_fields), strict=True)


@dataclass(frozen=True)
class _Block:
    """A block of binned rows: numeric bin indices, active indicator indices, and weights (None if all are 1).

    When a row has fewer active indicators than categorical columns, ``ones`` is padded with the indicator count.
    """

    bins: np.ndarray
    ones: np.ndarray
    weight: np.ndarray | None

    def leaves(self, splits: list[_Split]) -> np.ndarray:
        """Return the leaf node ID for each row."""
        dtype, (num_numeric, num_rows) = (
            np.min_scalar_type(2 * len(splits)).type,
            self.bins.shape,
        )
        node_ids = np.zeros(num_rows, dtype)
        for split_idx, (node, feature, cut) in enumerate(splits):
            goes_right = (
                self.bins[feature] > cut
                if feature < num_numeric
                else (self.ones == feature - num_numeric).any(axis=0)
            )
            node_ids += (node_ids == node).view(np.uint8) * (
                goes_right.view(np.uint8) + dtype(2 * split_idx + 1 - node)
            )
        return node_ids


@dataclass(frozen=True)
class _Loss:
    """Quantization steps at which one model's weights and weighted residuals sum exactly."""

    weight_step: float
    term_step: float

    @classmethod
    def of(cls, weight: float, weighted_squares: float) -> "_Loss":
        return cls(
            math.ulp(2 * weight), math.ulp(8 * math.sqrt(weight * weighted_squares))
        )


@dataclass(frozen=True)
class _Sample:
    """One model's sample of the preceding ``_Block``. ``copies`` holds the row multiplicities (None if all are 1).

    ``fitted`` is the running ensemble prediction for the sampled rows. With logistic loss, ``label`` is -1 or 1.
    With squared loss it is None, because the label is subtracted from ``fitted`` at initialization.
    """

    model: int
    own_bins: list[np.ndarray]
    copies: np.ndarray | None
    label: np.ndarray | None
    fitted: np.ndarray

    @property
    def members(self) -> np.ndarray | None:
        return None if self.copies is None else np.flatnonzero(self.copies > 0)

    def boosted(self, block: _Block, trees: list[Tree]) -> "_Sample":
        fitted, row_idx = self.fitted.copy(), self.members
        for tree in trees:
            fitted += (tree.weight * tree.values).take(
                _take_or_all(block.leaves(tree.splits.tolist()), row_idx)
            )
        return replace(self, fitted=fitted)

    def residuals(self, own: np.ndarray | None, first: bool) -> np.ndarray:
        """Return the pseudo-residuals at sample indices ``own`` (all if None), or the labels for the first tree."""
        fitted = _take_or_all(self.fitted, own)
        if self.label is None:
            return -fitted if first else -2 * fitted
        label = _take_or_all(self.label, own)
        return (
            label.astype(float)
            if first
            else 4 * label / (1 + np.exp(2 * label * fitted))
        )

    def sums(
        self,
        block: _Block,
        splits: list[_Split],
        nodes: list[int],
        loss: _Loss,
        first: bool,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Compute histograms of row count, weight and weighted residuals for the given leaf nodes.

        For the root of any tree after the first, only the weighted residuals are computed.
        """
        (bins_per_feature, num_bins), row_idx, sample_idx, offsets = (
            shape,
            self.members,
            None,
            np.zeros(1, np.intp),
        )
        if splits:
            slot_by_node = np.zeros(2 * len(splits) + 1, np.min_scalar_type(len(nodes)))
            slot_by_node[nodes] = np.arange(1, len(nodes) + 1)
            row_slots = slot_by_node.take(_take_or_all(block.leaves(splits), row_idx))
            sample_idx = np.flatnonzero(row_slots > 0)
            row_idx = sample_idx if row_idx is None else row_idx.take(sample_idx)
            offsets = (row_slots.take(sample_idx) - 1).astype(np.intp) * num_bins

        weight = 1.0 if block.weight is None else _take_or_all(block.weight, row_idx)
        row_stats, copies = {
            2: _quantize(weight * self.residuals(sample_idx, first), loss.term_step)
        }, None
        if (first or splits) and block.weight is not None:
            row_stats[1] = _quantize(weight, loss.weight_step)
        if self.copies is not None:
            copies = _take_or_all(self.copies, row_idx).astype(float)
            row_stats = {
                stat_idx: copies * values for stat_idx, values in row_stats.items()
            }
        if first or splits:
            row_stats[0] = copies

        histograms = np.zeros((3, len(nodes), num_bins))
        totals = None
        for col_idx, column in enumerate([*block.bins, *block.ones]):
            bin_idx = _take_or_all(column, row_idx)
            start = min(col_idx, len(block.bins)) * bins_per_feature
            bin_idx = (
                self.own_bins[col_idx].take(bin_idx)
                if col_idx < len(self.own_bins)
                else bin_idx
            ) + offsets
            for stat_idx, values in row_stats.items():
                bin_sums = np.bincount(bin_idx, values)
                histograms[stat_idx].ravel()[start : start + len(bin_sums)] += bin_sums
            totals = histograms.sum(axis=2) if totals is None else totals
        histograms[:, :, -1] = totals
        if block.weight is None:
            histograms[1] = histograms[0]
        return histograms.swapaxes(0, 1)


def _take_or_all(values: np.ndarray, indices: np.ndarray | None) -> np.ndarray:
    return values if indices is None else values.take(indices)


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    return np.rint(values / step) * step


def _merge_sums(sums: _SumsByModel, more: _SumsByModel) -> _SumsByModel:
    return sums | {
        model: sums[model] + model_sums if model in sums else model_sums
        for model, model_sums in more.items()
    }


def _plan_task_grid(count: int, models: int, num_cores: int) -> tuple[int, int]:
    """Return the number of model groups and row shards. Each task processes one (group, shard) pair."""
    num_tasks = min(num_cores, math.ceil(count * models / MIN_ROWS_PER_TASK))
    num_groups = min(models, math.ceil(num_tasks / math.ceil(count / ROWS_PER_SHARD)))
    num_groups = max(num_groups, math.ceil(models / MAX_MODELS_PER_TASK))
    return num_groups, max(
        num_tasks // num_groups, math.ceil(count / MAX_ROWS_PER_TASK)
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], bins: Bins, groups: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one serialized row per batch and model group, assigning batches to shards round-robin."""
    for batch_idx, batch in enumerate(batches, TaskContext.get().partitionId()):
        shared_arrays = *bins.encode(batch), to_double_array(batch, "weight")
        labels, copies = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1).T
            for name in ("labels", "copies")
        )
        for group in range(groups):
            arrays = (
                *shared_arrays,
                labels[group % len(labels) :: groups],
                copies[group::groups],
            )
            task_id = pa.array([batch_idx % shards * groups + group], pa.int32())
            yield pa.record_batch({"task": task_id, "arrays": [pickle.dumps(arrays)]})


def _build_blocks(
    batches: Iterator[Row], bins: Bins, groups: int, logistic: bool
) -> Iterator[_Block | _Sample]:
    """Yield each block of a partition followed by its samples, so that a pass can stream them one at a time."""
    while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
        fields = zip(*(pickle.loads(batch.arrays) for batch in chunk), strict=True)
        binned, active_indicators, weight, labels, copies = (
            np.concatenate(field, axis=-1) for field in fields
        )
        yield _Block(binned, active_indicators, None if (weight == 1).all() else weight)
        model_ids = range(chunk[0].task % groups, bins.models, groups)
        for model, label, row_copies in zip(
            model_ids, np.broadcast_to(labels, copies.shape), copies, strict=True
        ):
            label = label[row_copies > 0]
            initial_state = (
                ((2 * label - 1).astype(np.int8), np.zeros(len(label)))
                if logistic
                else (None, -label)
            )
            row_copies = (
                None
                if (row_copies == 1).all()
                else row_copies.astype(np.min_scalar_type(row_copies.max()))
            )
            yield _Sample(model, bins.of_model(model), row_copies, *initial_state)


@cache
def _gc_freeze_imports() -> None:
    """Exclude imported modules from Spark's per-task worker GC, where scanning them takes longer than a data pass."""
    gc.freeze()


def _iter_block_samples(
    items: Iterable[_Block | _Sample],
) -> Iterator[tuple[_Block, _Sample]]:
    _gc_freeze_imports()
    for item in items:
        if isinstance(item, _Block):
            block = item
        else:
            yield block, item


def _compute_magnitudes(items: Iterable[_Block | _Sample]) -> Iterator[_SumsByModel]:
    for block, sample in _iter_block_samples(items):
        weight = np.ones(block.bins.shape[1]) if block.weight is None else block.weight
        weight = (
            weight
            if sample.copies is None
            else _take_or_all(weight * sample.copies, sample.members)
        )
        yield {
            sample.model: np.array(
                [weight.sum(), (weight * sample.residuals(None, True) ** 2).sum()]
            )
        }


def _compute_leaf_sums(
    items: Iterable[_Block | _Sample],
    wanted: _LeafRequests,
    losses: dict[int, _Loss],
    first: bool,
    shape: tuple[int, int],
) -> Iterator[_SumsByModel]:
    for block, sample in _iter_block_samples(items):
        if sample.model in wanted:
            yield {
                sample.model: sample.sums(
                    block, *wanted[sample.model], losses[sample.model], first, shape
                )
            }


def _apply_new_trees(
    items: Iterable[_Block | _Sample], added: list[Broadcast]
) -> Iterator[_Block | _Sample]:
    _gc_freeze_imports()
    for item in items:
        if isinstance(item, _Block):
            yield (block := item)
        else:
            yield item.boosted(
                block, [broadcast.value[item.model] for broadcast in added]
            )


def _grow_trees(
    sums: np.ndarray,
    weight: float,
    booster: Booster,
    bins: Bins,
    compute_histograms: Callable[[_LeafRequests], np.ndarray],
    feature_subsets: Iterator[np.ndarray],
) -> list[Tree]:
    """Grow one tree per model, level by level, starting from the root histograms in ``sums``.

    Each call to ``compute_histograms`` makes one pass over the data.
    """
    splits = [[] for _ in sums]
    totals = [[root] for root in sums[:, :, -1].tolist()]
    frontier, feature_ranks, min_leaf = (
        [(model, 0, 0) for model in range(len(sums))],
        [],
        booster.getMinInstancesPerNode(),
    )
    for remaining_depth in reversed(range(booster.getMaxDepth())):
        model_ids, _, subset_ids = np.array(frontier).T
        feature_ranks += [
            bins.turns(next(feature_subsets))
            for _ in range(len(feature_ranks), subset_ids.max() + 1)
        ]
        best_splits = bins.best_splits(
            sums, model_ids, np.array(feature_ranks)[subset_ids], min_leaf
        )
        subsets_used, parent_idx, leaf_requests = (
            [len(tree_totals) for tree_totals in totals],
            [],
            {},
        )
        for node_idx, feature, cut, left, right in sorted(
            best_splits, key=lambda split: frontier[split[0]][::2]
        ):
            model, node, _ = frontier[node_idx]
            leaf_requests.setdefault(model, (splits[model], []))[1].append(
                len(totals[model]) + (right < left)
            )
            splits[model].append((node, feature, cut))
            totals[model] += left, right
            parent_idx.append(node_idx)
        if not (leaf_requests and remaining_depth):
            break
        smaller_nodes, smaller_sums = [
            (model, node)
            for model, (_, nodes) in leaf_requests.items()
            for node in nodes
        ], compute_histograms(leaf_requests)
        larger_nodes = [
            (model, node + 1 if node % 2 else node - 1) for model, node in smaller_nodes
        ]
        # MLlib samples a feature subset for the most recently created node first.
        frontier = [
            (model, node, subsets_used[model] + len(totals[model]) - 1 - node)
            for model, node in smaller_nodes + larger_nodes
        ]
        sums = np.concatenate([smaller_sums, sums[parent_idx] - smaller_sums])
    tree_data = zip(splits, totals, strict=True)
    return [
        Tree(
            weight,
            np.array(tree_splits, np.int32).reshape(-1, 3),
            np.array(tree_totals),
        )
        for tree_splits, tree_totals in tree_data
    ]
