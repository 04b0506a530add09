"""Equal-width histograms used as chart data for a study."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.functions.columns import indicator
from liftledger.operators.joins import join_small
from liftledger.sources.small import collect_bounded, create_local_dataframe


def histogram(
    df: DataFrame, column: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count a column's non-null values in ``bins`` equal-width bins spanning each group's range.

    Bins include ``bin_lower`` and exclude ``bin_upper``, except for the last bin, which includes both edges.
    A zero-width range is padded by 0.5 on each side. Empty bins are included. ``density`` integrates to 1 per group.
    ``df`` is scanned twice.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    values_df = df.select(*by, F.col(column).cast("double").alias("value")).dropna()
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    stats_df = values_df.groupBy(*by).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
        F.count("*").alias("total"),
    )
    stats_rows = collect_bounded(stats_df, "histogram groups")
    ranges_df = create_local_dataframe(df.sparkSession, stats_rows, stats_df.schema)
    if by:
        values_with_range = join_small(values_df, ranges_df, by)
    else:
        values_with_range = values_df.withColumns(
            {
                name: F.lit(stats_rows[0][name]).cast("double")
                for name in ("low", "high")
            }
        )

    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_width = (high - low) / bins

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + index * bin_width)

    # Floating-point division can be off by one bin near an edge, so correct the index against the reported edges.
    approx_index = F.least(
        F.floor(F.try_divide(value - low, bin_width)), F.lit(bins - 1)
    )
    bin_index = (
        approx_index
        - indicator(value < bin_edge(approx_index))
        + indicator((value >= bin_edge(approx_index + 1)) & (approx_index < bins - 1))
    )
    bin_counts = values_with_range.groupBy(
        *by, (bin_index + 1).cast("int").alias("bin")
    ).count()

    count = F.coalesce("count", F.lit(0))
    all_bins = ranges_df.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return all_bins.join(bin_counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        bin_edge(F.col("bin") - 1).alias("bin_lower"),
        bin_edge(F.col("bin")).alias("bin_upper"),
        count.alias("count"),
        F.try_divide(count, F.col("total") * bin_width).alias("density"),
    )
