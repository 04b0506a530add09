"""Sparse cross-products (Gram matrices) of mostly one-hot features, and solvers for the resulting linear systems.

A row has at most one active indicator per categorical column, so most indicator pairs never co-occur. Only the pairs
that do are stored, aggregated and solved for, so memory scales with the data rather than the squared feature count.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.learners import sums
from liftledger.session import get_shuffle_partitions
from liftledger.sources.workspace import ship_package

# Systems with up to this many unknowns are solved directly; larger ones use conjugate gradients to the same precision.
MAX_DIRECT_UNKNOWNS = 512
RESIDUAL_TOLERANCE = 1e-13

_COLUMN_BITS = 32
_PRODUCTS_SCHEMA = "campaign_id bigint, number int, cells binary, sums binary"

# (campaign ID, fold or resample index)
ProductsKey = tuple[int, int]


@dataclass(frozen=True)
class Symmetric:
    """A sparse symmetric matrix of ``size`` rows, stored as its lower triangle in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        lower = np.bincount(self.rows, self.values * vector[self.columns], self.size)
        upper_terms = self.values * vector[self.rows] * (self.rows != self.columns)
        return lower + np.bincount(self.columns, upper_terms, self.size)

    def column(self, index: int) -> np.ndarray:
        return self @ (np.arange(self.size) == index)

    def diagonal(self) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * (self.rows == self.columns), self.size
        )

    def without_first(self, count: int) -> "Symmetric":
        """Return the submatrix without the first ``count`` rows and columns."""
        mask = self.columns >= count
        return Symmetric(
            self.size - count,
            self.rows[mask] - count,
            self.columns[mask] - count,
            self.values[mask],
        )

    def solve(self, penalties: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve with ``penalties`` added to the diagonal. Scaling keeps revenue and 0/1 features equally precise."""
        scale = np.sqrt(self.diagonal() + penalties)
        is_off_diagonal = self.rows != self.columns
        rows = self.rows[is_off_diagonal]
        columns = self.columns[is_off_diagonal]
        values = self.values[is_off_diagonal] / (scale[rows] * scale[columns])
        if self.size > MAX_DIRECT_UNKNOWNS:
            return (
                _solve_conjugate_gradient(
                    Symmetric(self.size, rows, columns, values), rhs / scale
                )
                / scale
            )
        matrix = np.eye(self.size)
        matrix[rows, columns] = matrix[columns, rows] = values
        return np.linalg.solve(matrix, rhs / scale) / scale


@dataclass(frozen=True)
class Products:
    """A stack of symmetric matrices, one per row of ``values``, sharing the unique coordinates in ``cells``."""

    cells: np.ndarray
    values: np.ndarray

    def __add__(self, other: "Products") -> "Products":
        cells, inverse = np.unique(
            np.concatenate([self.cells, other.cells]), return_inverse=True
        )
        values = np.zeros((len(self.values), len(cells)))
        values[:, inverse[: len(self.cells)]] = self.values
        values[:, inverse[len(self.cells) :]] += other.values
        return Products(cells, values)

    def deal(self, n_groups: int) -> list["Products"]:
        """Split the matrices round-robin into ``n_groups`` groups."""
        return [
            Products(self.cells, self.values[offset::n_groups])
            for offset in range(n_groups)
        ]

    def matrices(self, size: int) -> list[Symmetric]:
        rows, columns = np.divmod(self.cells, 2**_COLUMN_BITS)
        return [Symmetric(size, rows, columns, values) for values in self.values]


@dataclass(frozen=True)
class DesignMatrix:
    """A batch's design matrix with ``size`` columns, starting with the ``dense`` block.

    For each categorical column, ``positions`` holds the index of each row's active indicator, or -1 if it has none.
    """

    size: int
    dense: np.ndarray
    positions: list[np.ndarray]

    def to_matrix(self) -> np.ndarray:
        matrix = np.zeros((len(self.dense), self.size))
        matrix[:, : self.dense.shape[1]] = self.dense
        for positions in self.positions:
            matrix[positions >= 0, positions[positions >= 0]] = 1
        return matrix

    def scores(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``coefficients @ X.T``, giving one row of scores per row of ``coefficients``."""
        dense_scores = coefficients[:, : self.dense.shape[1]] @ self.dense.T
        return sum(
            (
                coefficients[:, positions] * (positions >= 0)
                for positions in self.positions
            ),
            dense_scores,
        )

    def cross_products(self, weights: np.ndarray) -> Products:
        """Compute ``X.T @ diag(w) @ X`` for each row ``w`` of ``weights``."""
        width = self.dense.shape[1]
        weights = np.ascontiguousarray(weights.T)
        rows, columns = np.tril_indices(width)
        cells = [rows << _COLUMN_BITS | columns]
        values = [(self.dense[:, rows] * self.dense[:, columns]).T @ weights]
        for i, positions in enumerate(self.positions):
            unique_positions, order, bounds = _grouped(positions)
            sorted_dense, sorted_weights = self.dense[order], weights[order]
            cells.append(
                (unique_positions[:, None] << _COLUMN_BITS | np.arange(width)).ravel()
            )
            values += [
                sorted_dense[start:end].T @ sorted_weights[start:end]
                for start, end in pairwise(bounds)
            ]
            for other_positions in self.positions[: i + 1]:
                pairs, order, bounds = _grouped(
                    positions << _COLUMN_BITS | other_positions
                )
                cells.append(pairs)
                values.append(np.add.reduceat(weights[order], bounds[:-1]))
        return Products(np.concatenate(cells), np.vstack(values).T)


def sum_products(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[tuple[ProductsKey, Products]]],
) -> DataFrame:
    """Sum by key the products that ``batch_fn`` yields for each batch. Read the result with ``iter_keyed_products``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, buffer_size = {}, 0
        for batch in batches:
            for key, products in batch_fn(batch):
                previous = totals.get(key)
                totals[key] = previous + products if previous else products
                buffer_size += totals[key].values.size - (
                    previous.values.size if previous else 0
                )
                if buffer_size > max_buffer_size:
                    yield from map(_to_record_batch, totals, totals.values())
                    totals, buffer_size = {}, 0
        yield from map(_to_record_batch, totals, totals.values())

    def merge_partials(partials: pa.Table) -> pa.Table:
        keys, products = zip(*iter_keyed_products(partials), strict=True)
        return pa.Table.from_batches([_to_record_batch(keys[0], reduce(add, products))])

    ship_package(df.sparkSession)
    max_buffer_size = sums.MAX_SUMS_PER_PASS
    key_cols = ["campaign_id", "number"]
    partial_df = df.mapInArrow(aggregate_partition, _PRODUCTS_SCHEMA)
    if get_shuffle_partitions(df.sparkSession) > sums.MERGE_LANES:
        salted_df = partial_df.withColumn(
            "lane", F.spark_partition_id() % sums.MERGE_LANES
        )
        partial_df = salted_df.groupBy(*key_cols, "lane").applyInArrow(
            merge_partials, _PRODUCTS_SCHEMA
        )
    return partial_df.groupBy(key_cols).applyInArrow(merge_partials, _PRODUCTS_SCHEMA)


def iter_keyed_products(
    totals: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[ProductsKey, Products]]:
    """Deserialise the output rows of ``sum_products`` into ``(key, products)`` pairs."""
    for row in totals.to_pylist():
        cells = np.frombuffer(row["cells"], np.int64)
        yield (row["campaign_id"], row["number"]), Products(
            cells, np.frombuffer(row["sums"]).reshape(-1, len(cells))
        )


def _to_record_batch(key: ProductsKey, products: Products) -> pa.RecordBatch:
    key_arrays = {
        "campaign_id": pa.array([key[0]], pa.int64()),
        "number": pa.array([key[1]], pa.int32()),
    }
    return pa.record_batch(
        key_arrays
        | {"cells": [products.cells.tobytes()], "sums": [products.values.tobytes()]}
    )


def _grouped(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct non-negative codes, their row indices sorted by code, and the group boundaries."""
    order = np.argsort(codes, kind="stable")[np.count_nonzero(codes < 0) :]
    group_starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
    return codes[order[group_starts]], order, np.append(group_starts, len(order))


def _solve_conjugate_gradient(off_diagonal: Symmetric, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system with a unit diagonal using the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(100 * len(rhs)):
        squared_norm = residual @ residual
        if squared_norm <= RESIDUAL_TOLERANCE**2 * (rhs @ rhs):
            return solution
        matvec = direction + off_diagonal @ direction
        step_size = squared_norm / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + residual @ residual / squared_norm * direction
    raise ArithmeticError(
        "The normal equations are too ill-conditioned to solve; raise the penalty"
    )
