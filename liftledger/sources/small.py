"""Helpers for collecting small DataFrames to the driver and creating them from local data."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftledger.errors import SizeLimitError

MAX_COLLECTED_ROWS = 100_000


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as a campaign list. Raise rather than truncate if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise SizeLimitError(
            f"Expected at most {max_rows:,} {description}, but there are more"
        )
    return rows


def create_local_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | Mapping[str, str] | str,
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow avoids Python workers and gives Spark size statistics."""
    if isinstance(schema, Mapping):
        schema = ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
