"""The features that a model sees: numeric columns, followed by 0/1 indicators of category values."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.errors import DataCheckError
from liftledger.functions.columns import constant, indicator
from liftledger.functions.vectors import sparse_vector
from liftledger.learners.sparse import DesignMatrix
from liftledger.sources.files import Location
from liftledger.sources.small import collect_bounded, create_local_dataframe

# Maximum number of category values collected to the driver, e.g. to build a table with one column per feature.
MAX_LISTED_VALUES = 2_000_000

# Spark scans a map literal linearly on lookup, so category values are hash-bucketed into maps of about this size.
_VALUES_PER_MAP = 8


def distinct_category_values(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Return each distinct non-null ``value`` as a string, with its column's index in ``categorical`` as ``place``."""
    string_values = F.array(*[F.col(name).cast("string") for name in categorical]).cast(
        "array<string>"
    )
    return (
        df.select(F.posexplode(string_values).alias("place", "value"))
        .dropna(subset="value")
        .distinct()
    )


class Features(ABC):
    """``numeric`` columns followed by one-hot indicators, named ``<column>_<value>``, for categorical columns.

    A value without an indicator, such as one unseen during fitting, is encoded as all zeros.
    Null numeric values are treated as 0.
    """

    numeric: list[str]

    @property
    @abstractmethod
    def categorical(self) -> list[str]:
        """The categorical column names."""

    @property
    @abstractmethod
    def size(self) -> int:
        """The number of features."""

    @property
    @abstractmethod
    def listed(self) -> "FeatureSpace":
        """These features with their values on the driver. Raises ``SizeLimitError`` above ``MAX_LISTED_VALUES``."""

    @abstractmethod
    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its zero-based ``position``, ``feature`` name and ``source_column``."""

    @abstractmethod
    def with_positions(
        self, df: DataFrame, output_col: str, only: Sequence[int] | None = None
    ) -> DataFrame:
        """Add an array with the position of each categorical column's active indicator, or null if it has none.

        If ``only`` is given, keep just the indicators at those ascending positions and reindex them consecutively.
        """

    @abstractmethod
    def common_indicators(self, df: DataFrame, min_rows: int) -> list[int] | None:
        """Return positions of indicators active in at least ``min_rows`` rows, or None to keep all if there are few."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the features to a directory that does not already contain saved features."""

    @property
    def columns(self) -> list[str]:
        """The source columns of the features."""
        return [*self.numeric, *self.categorical]

    @property
    def is_wide(self) -> bool:
        """Whether a linear model must keep the category values and their cross-products on the executors."""
        return False

    def require_any(self) -> Self:
        """Raise ``DataCheckError`` if there are no features."""
        if not self.size:
            raise DataCheckError("There are no features to learn from")
        return self

    def numbers(self) -> list[Column]:
        """Return the numeric features as doubles, with nulls replaced by 0."""
        return [
            F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in self.numeric
        ]

    def with_vector(
        self, df: DataFrame, output_col: str, only: Sequence[int] | None = None
    ) -> DataFrame:
        """Add the features as a sparse MLlib vector. If given, ``only`` restricts which indicators are included."""
        size = self.size if only is None else len(self.numeric) + len(only)
        active = [F.col(output_col)[i] for i in range(len(self.categorical))]
        return self.with_positions(df, output_col, only).withColumn(
            output_col, sparse_vector(size, self.numbers(), active)
        )

    def long_table(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot to one row per input row and ``feature``, with its ``value``. Inactive indicators are omitted."""
        return self._stacked(df, id_cols).drop("_position")

    def describe(self, df: DataFrame) -> DataFrame:
        """Return the feature ``table`` ordered by position, with each feature's count of non-zero rows."""
        counts = self._stacked(df, []).groupBy(F.col("_position").alias("position"))
        counts = counts.agg(F.count_if(F.col("value") != 0).alias("nonzero_rows"))
        return (
            self.table(df.sparkSession)
            .join(counts, "position", "left")
            .fillna(0)
            .orderBy("position")
        )

    def _stacked(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        entries = [
            *zip(
                map(F.lit, range(len(self.numeric))),
                map(F.lit, self.numeric),
                self.numbers(),
                strict=True,
            )
        ]
        for i, column in enumerate(self.categorical):
            name = F.concat(F.lit(f"{column}_"), F.col(column).cast("string"))
            entries.append((F.col("_positions")[i], name, F.lit(1.0)))
        stacked = F.stack(
            F.lit(len(entries)), *[expr for entry in entries for expr in entry]
        )
        long_df = self.with_positions(df, "_positions").select(
            *id_cols, stacked.alias("_position", "feature", "value")
        )
        return long_df.where(F.col("_position").isNotNull())


@dataclass(frozen=True)
class FeatureSpace(Features):
    """Features with few category values. ``levels`` lists, for each column, those that have an indicator."""

    numeric: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        drop_first: bool = True,
    ) -> "FeatureSpace":
        """Fit a one-hot encoding of the category values in ``df``, dropping each column's first value by default."""
        spaces = cls.learn_each(
            df.withColumn("campaign_id", F.lit(0)), numeric, categorical, drop_first
        )
        return spaces.get(
            0, cls(list(numeric), {column: [] for column in categorical})
        ).require_any()

    @classmethod
    def learn_each(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        drop_first: bool = True,
        max_values: int | None = None,
    ) -> dict[int, "FeatureSpace"]:
        """Run ``learn`` for every ``campaign_id`` in ``df`` in one pass. Values are deduplicated before collection."""
        string_values = F.array(*[F.col(name).cast("string") for name in categorical])
        distinct_df = df.select(
            "campaign_id", F.posexplode_outer(string_values)
        ).distinct()
        rows = collect_bounded(
            distinct_df, "category values", max_values or MAX_LISTED_VALUES
        )
        levels = {
            campaign_id: {column: [] for column in categorical}
            for campaign_id in {row[0] for row in rows}
        }
        for campaign_id, column_index, value in sorted(
            row for row in rows if row[2] is not None
        ):
            levels[campaign_id][categorical[column_index]].append(value)
        return {
            campaign_id: cls(
                list(numeric),
                {column: values[drop_first:] for column, values in by_column.items()},
            )
            for campaign_id, by_column in levels.items()
        }

    @classmethod
    def union(cls, spaces: Iterable["FeatureSpace"]) -> "FeatureSpace":
        """Merge feature spaces over the same columns into one containing all their indicators."""
        first, *others = spaces
        merged = {
            name: set(values).union(*[s.levels[name] for s in others])
            for name, values in first.levels.items()
        }
        return cls(
            first.numeric, {name: sorted(values) for name, values in merged.items()}
        )

    @property
    def categorical(self) -> list[str]:
        return list(self.levels)

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(map(len, self.levels.values()))

    @property
    def listed(self) -> "FeatureSpace":
        return self

    @property
    def names(self) -> list[str]:
        """The feature names in model order."""
        return [
            *self.numeric,
            *(
                f"{column}_{value}"
                for column, values in self.levels.items()
                for value in values
            ),
        ]

    @property
    def origins(self) -> list[str]:
        """The source column of each feature."""
        return [
            *self.numeric,
            *(column for column, values in self.levels.items() for _ in values),
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        features = zip(range(self.size), self.names, self.origins, strict=True)
        return create_local_dataframe(
            spark, features, "position int, feature string, source_column string"
        )

    def positions(self, only: Sequence[int] | None = None) -> list[Column]:
        """Return an expression per categorical column for its active indicator's position (see ``with_positions``)."""
        exprs, offset = [], len(self.numeric)
        index_map = {
            old: new
            for new, old in enumerate(
                range(offset, self.size) if only is None else only, offset
            )
        }
        for column, values in self.levels.items():
            key = F.col(column).cast("string")
            maps = [{} for _ in range(len(values) // _VALUES_PER_MAP + 1)]
            for position, value in enumerate(values, offset):
                maps[crc32(value.encode()) % len(maps)][value] = index_map.get(position)
            exprs.append(
                F.try_element_at(
                    constant(maps, "array<map<string,int>>")[F.crc32(key) % len(maps)],
                    key,
                )
            )
            offset += len(values)
        return exprs

    def with_positions(
        self, df: DataFrame, output_col: str, only: Sequence[int] | None = None
    ) -> DataFrame:
        return df.withColumn(
            output_col, F.array(*self.positions(only)).cast("array<int>")
        )

    def common_indicators(self, df: DataFrame, min_rows: int) -> None:
        return None

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, f"{path}/features.json").create_json(asdict(self))

    def linear_score(self, coefficients: Column) -> Column:
        """Build the linear predictor from an array column holding the intercept followed by the slopes."""
        terms = [
            coefficients[i] * feature for i, feature in enumerate(self.numbers(), 1)
        ]
        terms += [
            F.coalesce(coefficients[position + 1], F.lit(0.0))
            for position in self.positions()
        ]
        return sum(terms, coefficients[0])

    def vector(self) -> Column:
        """Return the features as a sparse MLlib vector."""
        return sparse_vector(self.size, self.numbers(), self.positions())

    def dense_vector(self) -> Column:
        """Return the features as a dense MLlib vector, which is faster to build and read for few features."""
        arrays = [F.array(*self.numbers()).cast("array<double>")]
        offset = len(self.numeric)
        for position, n_levels in zip(
            self.positions(), map(len, self.levels.values()), strict=True
        ):
            padded_one_hot = constant(
                [0.0] * n_levels + [1.0] + [0.0] * n_levels, "array<double>"
            )
            arrays.append(
                F.slice(
                    padded_one_hot,
                    F.coalesce(offset + n_levels + 1 - position, F.lit(1)),
                    n_levels,
                )
            )
            offset += n_levels
        return array_to_vector(F.concat(*arrays))

    def design(
        self, batch: pa.RecordBatch, leading: Sequence[np.ndarray | float] = ()
    ) -> DesignMatrix:
        """Build a batch's design matrix: the ``leading`` columns, then the features, with sparse indicators."""
        columns = [
            *leading,
            *(
                batch[name].cast(pa.float64(), False).fill_null(0).to_numpy()
                for name in self.numeric
            ),
        ]
        dense = np.empty((batch.num_rows, len(columns)))
        positions = []
        offset = len(columns)
        for i, values in enumerate(columns):
            dense[:, i] = values
        for column, values in self.levels.items():
            indices = pc.index_in(
                batch[column].cast(pa.string()), pa.array(values, pa.string())
            ).cast(pa.int64())
            positions.append(pc.add(indices, offset).fill_null(-1).to_numpy())
            offset += len(values)
        return DesignMatrix(offset, dense, positions)

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a batch's features as a dense matrix."""
        return self.design(batch).to_matrix()

    def wide_table(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return ``id_cols`` plus one column per feature, with booleans cast to 0 or 1.

        Spark column names are case-insensitive, so a name that collides with an earlier one gets trailing underscores.
        """
        dtypes = dict(df.dtypes)
        exprs = [
            F.col(name).cast("int") if dtypes[name] == "boolean" else F.col(name)
            for name in self.numeric
        ]
        exprs += [
            indicator(F.col(column) == value)
            for column, values in self.levels.items()
            for value in values
        ]
        used_names = {name.lower() for name in id_cols}
        feature_cols = []
        for name, expr in zip(self.names, exprs, strict=True):
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            feature_cols.append(expr.alias(name))
        return df.select(*id_cols, *feature_cols)
