"""Streaming sources over Parquet files. Files must be immutable once written."""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftledger.sources.files import Location
from liftledger.sources.schemas import validate_schema

# Caps the input size of a micro-batch, which also bounds the data reprocessed after a restart.
MAX_BATCH_BYTES = 64 * 2**30


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream. Each micro-batch contains at least one whole file."""
    # Spark can only stream a single file if its path is a glob pattern.
    source_path = (
        re.sub(r"(.)$", r"[\1]", path) if Location(spark, path).is_file() else path
    )
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_path)
    )


def read_backfill_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream an existing table in several micro-batches with the given schema, regardless of its file layout or types.

    Each call first copies the files added since the previous call to ``staging``, exactly once, cast to ``schema``
    and split into files small enough for ``num_batches`` micro-batches. A directory of small files that already match
    the schema needs no staging: use ``read_file_stream`` instead.
    """
    source_df = spark.read.parquet(path)
    staging_dir = Location(spark, f"{staging}/files")
    stream_df = validate_schema(
        read_file_stream(spark, path, source_df.schema), schema, path
    ).to(schema)
    writer = stream_df.writeStream.trigger(availableNow=True).options(
        checkpointLocation=f"{staging}/checkpoint",
        maxRecordsPerFile=math.ceil(source_df.count() / num_batches),
    )
    staging_query = writer.start(staging_dir.path, "parquet")
    try:
        staging_query.awaitTermination()
    finally:
        staging_query.stop()
    return read_file_stream(
        spark,
        staging_dir.path,
        schema,
        min(MAX_BATCH_BYTES, staging_dir.size() // num_batches + 1),
    )
