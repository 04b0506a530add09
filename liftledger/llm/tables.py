"""Checkpoint, join and deduplication helpers shared by the corpus operators. All are plain DataFrame operations."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.text import document_key
from liftledger.operators.joins import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    join_skewed,
)
from liftledger.sources.workspace import materialize

# Spark reads this setting when a DataFrame is created, and deletes that DataFrame's shuffle files after its action.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_config_lock = Lock()


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and let Spark clean up the shuffle files it no longer needs."""
    conf = df.sparkSession.conf
    with _config_lock:
        previous_value = conf.get(_FREE_SHUFFLES)
        conf.set(_FREE_SHUFFLES, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_FREE_SHUFFLES, previous_value)
    return materialize(df_with_cleanup)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a checkpointed lookup table with few rows per key: broadcast if its measured size allows, else salted."""
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    n_rows, n_bytes = (
        lookup_df.limit(MAX_BROADCAST_ROWS + 1)
        .agg(F.count("*"), F.sum(row_bytes))
        .first()
    )
    if n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return join_skewed(df, lookup_df, on, how)


def columns_except(df: DataFrame, but: Sequence[str] = ()) -> list[Column]:
    """Return all columns except those in ``but`` (given in lowercase), quoting names to allow special characters."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in but
    ]


def deduplicate_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep one full row for each document whose ``document_key`` is in the ``key`` column of ``keys_df``.

    Dropped and duplicate rows are identified from the keys alone, so texts are shuffled only if those keys are too
    many to broadcast. Among rows with the same id and text, the one whose other values sort first is kept.
    """
    doc_keys_df = docs.select(document_key().alias("key"), F.lit(False).alias("listed"))
    key_stats = doc_keys_df.union(keys_df.select("key", F.lit(True))).groupBy("key")
    key_stats = key_stats.agg(
        F.bool_or("listed").alias("stays"), F.count_if(~F.col("listed")).alias("rows")
    )
    flagged_keys_df = checkpoint_table(
        key_stats.where(~F.col("stays") | (F.col("rows") > 1)).select("key", "stays")
    )

    keyed_df = docs.select(
        document_key().alias("key"),
        F.struct("*").alias("row"),
        F.to_json(
            F.struct(*columns_except(docs, but=["text"]), F.isnull("text"))
        ).alias("other_values"),
    )
    deduped_df = join_lookup(
        keyed_df.drop("other_values"),
        flagged_keys_df.select("key"),
        ["key"],
        "left_anti",
    ).select("row")
    duplicate_keys_df = flagged_keys_df.where("stays").select("key")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = join_lookup(keyed_df, duplicate_keys_df, ["key"], "left_semi")
        deduped_df = deduped_df.union(
            duplicates_df.groupBy("key")
            .agg(F.min_by("row", "other_values"))
            .drop("key")
        )
    return deduped_df.select("row.*")
