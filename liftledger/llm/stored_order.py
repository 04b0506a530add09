"""Recover the row order of a sorted table from its Parquet files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.tables import columns_except, join_lookup, checkpoint_table
from liftledger.operators.ranking import with_preceding_total


def with_storage_position(df: DataFrame) -> DataFrame:
    """Set ``position`` to each row's relative storage position, from 0 to 1, ordered by file path and row index.

    Spark names the files of a sorted table in order, but does not read them in order. Rows not read directly from
    Parquet files have no storage order and get a null position. Column values are neither inspected nor modified, so
    duplicate rows get distinct positions. Empty input gives empty output.
    """
    data_columns = columns_except(df, but=["position"])
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(
            F.struct(*data_columns), metadata["file_path"], metadata["row_index"]
        ).toDF("row", "file", "index")
    except AnalysisException:
        return df.select(*data_columns, F.lit(None).cast("double").alias("position"))

    row_counts_df = checkpoint_table(
        indexed_df.groupBy("file").agg((F.max("index") + 1).alias("size"))
    )
    offsets_df, total_rows = with_preceding_total(
        row_counts_df, [F.col("file")], F.col("size"), "before"
    )
    position = (F.col("before") + F.col("index") + 0.5) / max(total_rows, 1)
    return join_lookup(indexed_df, checkpoint_table(offsets_df), ["file"]).select(
        "row.*", position.alias("position")
    )
