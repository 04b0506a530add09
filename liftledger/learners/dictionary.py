"""One-hot encoding for high-cardinality categorical columns, such as stores, promo codes or postal codes.

Category values are kept in a lookup table that is joined to the input, rather than collected to the driver or inlined
in the query plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.functions.columns import constant
from liftledger.learners.space import (
    MAX_LISTED_VALUES,
    Features,
    FeatureSpace,
    distinct_category_values,
)
from liftledger.operators.joins import join_skewed, join_small
from liftledger.operators.ranking import with_preceding_total
from liftledger.sources.files import Location
from liftledger.sources.small import collect_bounded, create_local_dataframe
from liftledger.sources.workspace import materialize

# Within these count and length limits, values are inlined in the query plan, which avoids a join per categorical column.
MAX_INLINE_VALUES = 4_096
MAX_INLINE_VALUE_BYTES = 2_048

# Limits on category values and potentially co-occurring value pairs for solving a linear model from collected sums.
MAX_SUMMED_VALUES = 2**16
MAX_SUMMED_PAIRS = 2**23

_FEATURES = "position int, feature string, source_column string"


def fit_features(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> Features:
    """The features of ``rows``: a ``FeatureSpace`` if the category values are few and short, or else a dictionary.

    Both have the same features in the same order. Each category's first value gets no indicator.
    """
    inline_value = F.when(
        F.octet_length("value") <= MAX_INLINE_VALUE_BYTES, F.col("value")
    )
    value_rows = (
        distinct_category_values(df, categorical)
        .select("place", inline_value)
        .limit(MAX_INLINE_VALUES + 1)
        .collect()
    )
    if len(value_rows) > MAX_INLINE_VALUES or any(
        value is None for _, value in value_rows
    ):
        return FeatureDictionary.learn(df, numeric, categorical)
    levels = {
        name: sorted(value for col_idx, value in value_rows if col_idx == i)[1:]
        for i, name in enumerate(categorical)
    }
    return FeatureSpace(list(numeric), levels).require_any()


def exceeds_normal_equation_limit(counts: Sequence[int]) -> bool:
    """Return whether these cardinalities are too high to solve a linear model with the normal equations."""
    num_pairs = sum(a * b for a, b in combinations(counts, 2))
    return sum(counts) > MAX_SUMMED_VALUES or num_pairs > MAX_SUMMED_PAIRS


def load_features(spark: SparkSession, folder: str) -> Features:
    """Load the features that ``Features.save`` wrote to ``folder``."""
    metadata = Location(spark, f"{folder}/features.json").read_json()
    if "levels" in metadata:
        return FeatureSpace(**metadata)
    return FeatureDictionary(
        **metadata, entries=spark.read.parquet(f"{folder}/entries")
    )


@dataclass(frozen=True)
class FeatureDictionary(Features):
    """Features whose one-hot encoding is backed by a lookup table.

    ``entries`` holds each indicator's ``source_column``, ``value`` and ``position``. ``counts`` holds the number of
    indicators per categorical column.
    """

    numeric: list[str]
    counts: dict[str, int]
    entries: DataFrame

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        drop_first: bool = True,
    ) -> "FeatureDictionary":
        """Index the category values in ``df`` by column and code point, dropping each column's first by default."""
        values_df = materialize(distinct_category_values(df, categorical))
        col_idx = F.col("place")
        counts_by_idx = dict(values_df.groupBy("place").count().collect())
        cardinalities = [counts_by_idx.get(i, 0) for i in range(len(categorical))]
        counts = [max(cardinality - drop_first, 0) for cardinality in cardinalities]

        ranked_df, _ = with_preceding_total(
            values_df, [col_idx, F.col("value")], F.lit(1), "rank"
        )
        rank_in_column = (
            F.col("rank")
            - constant([0, *accumulate(cardinalities)], "array<bigint>")[col_idx]
            - int(drop_first)
        )
        offsets = constant(
            list(accumulate(counts, initial=len(numeric))), "array<bigint>"
        )
        entries_df = ranked_df.where(rank_in_column >= 0).select(
            constant(list(categorical), "array<string>")[col_idx].alias(
                "source_column"
            ),
            "value",
            (offsets[col_idx] + rank_in_column).cast("int").alias("position"),
        )
        return cls(
            list(numeric),
            dict(zip(categorical, counts, strict=True)),
            materialize(entries_df),
        ).require_any()

    @property
    def categorical(self) -> list[str]:
        return list(self.counts)

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(self.counts.values())

    @property
    def is_wide(self) -> bool:
        return exceeds_normal_equation_limit(list(self.counts.values()))

    @cached_property
    def listed(self) -> FeatureSpace:
        levels = {column: [] for column in self.counts}
        entries_df = self.entries.select("position", "source_column", "value")
        for _, column, value in sorted(
            collect_bounded(entries_df, "category values", MAX_LISTED_VALUES)
        ):
            levels[column].append(value)
        return FeatureSpace(self.numeric, levels)

    def table(self, spark: SparkSession) -> DataFrame:
        numeric_df = create_local_dataframe(
            spark, [(i, name, name) for i, name in enumerate(self.numeric)], _FEATURES
        )
        name = F.concat("source_column", F.lit("_"), "value")
        return numeric_df.union(self.entries.select("position", name, "source_column"))

    def with_positions(
        self, df: DataFrame, output_col: str, only: Sequence[int] | None = None
    ) -> DataFrame:
        entries_df = self.entries
        position_cols = [f"_position_{i}" for i in range(len(self.counts))]
        if only is not None:
            reindex_df = create_local_dataframe(
                df.sparkSession,
                enumerate(only, len(self.numeric)),
                "new int, position int",
            )
            entries_df = join_small(entries_df, reindex_df, ["position"]).withColumn(
                "position", F.col("new")
            )
        joined_df = df
        for column, position_col in zip(self.counts, position_cols, strict=True):
            join_key = F.col(column).cast("string").alias("_value")
            lookup_df = entries_df.where(F.col("source_column") == column).select(
                "value", "position"
            )
            joined_df = join_skewed(
                joined_df.select("*", join_key),
                lookup_df.toDF("_value", position_col),
                ["_value"],
                "left",
                df.select(join_key),
            ).drop("_value")
        return joined_df.withColumn(
            output_col, F.array(*position_cols).cast("array<int>")
        ).drop(*position_cols)

    def common_indicators(self, df: DataFrame, min_rows: int) -> list[int]:
        if not self.counts:
            return []
        join_keys = ["source_column", "value"]
        value_cols = [F.col(name).cast("string").alias(name) for name in self.counts]
        counts_df = (
            df.select(value_cols)
            .unpivot([], self.categorical, *join_keys)
            .groupBy(join_keys)
            .count()
        )
        frequent_df = self.entries.join(
            counts_df.where(F.col("count") >= min_rows), join_keys, "left_semi"
        )
        return sorted(
            row[0]
            for row in collect_bounded(
                frequent_df.select("position"), "common values", MAX_LISTED_VALUES
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.entries.write.parquet(f"{folder}/entries")
        Location(spark, f"{folder}/features.json").create_json(
            {"numeric": self.numeric, "counts": self.counts}
        )
