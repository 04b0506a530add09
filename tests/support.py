"""Shared test helpers for building small DataFrames, creating DuckDB views and comparing results."""

import contextlib
import io
import math
from collections.abc import Iterator
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from liftledger.sources import schemas
from liftledger.sources.small import create_local_dataframe

TABLE_SCHEMAS = {
    "store_orders": schemas.LOADED_ORDERS,
    "store_versions": schemas.STORE_VERSIONS,
    "cities": schemas.CITIES,
    "customer_bridge": schemas.CUSTOMER_BRIDGE,
    "segment_snapshots": schemas.SEGMENT_SNAPSHOTS,
    "campaigns": schemas.CAMPAIGNS,
    "receipt_lines": schemas.RECEIPT_LINES,
    "order_extracts": schemas.ORDER_EXTRACTS,
}

_VALUE_CONVERTERS = {
    TimestampNTZType: lambda value: datetime.fromisoformat(str(value)),
    DateType: lambda value: date.fromisoformat(str(value)),
    DecimalType: lambda value: Decimal(str(value)),
}


def table(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a small DataFrame. Timestamps, dates and decimals may be given as strings or plain numbers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    converters = [
        _VALUE_CONVERTERS.get(type(field.dataType), lambda value: value)
        for field in struct_type
    ]
    typed = [
        [
            None if v is None else convert(v)
            for convert, v in zip(converters, row, strict=True)
        ]
        for row in rows
    ]
    return create_local_dataframe(spark, typed, struct_type)


def write_warehouse(
    spark: SparkSession, directory: Path, campaigns=(), **tables
) -> str:
    """Write a Parquet test warehouse. Campaigns are dicts; store n defaults to "City n" and other tables to empty."""
    tables = {
        "store_versions": [(i, i, "5999-01-01") for i in range(10)],
        "cities": [(i, f"City {i}") for i in range(10)],
        "campaigns": [
            [
                {"campaign_id": i, "promo_name": "Offer", **overrides}.get(name)
                for name in schemas.CAMPAIGNS.names
            ]
            for i, overrides in enumerate(campaigns, 1)
        ],
        **tables,
    }
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            table(spark, schema, tables.get(name, [])).toArrow(),
            directory / f"{name}.parquet",
        )
    return str(directory)


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def to_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, indexed and sorted by ``index_cols`` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, using floating-point columns as the last sort keys."""
    arrow_table = df if isinstance(df, pa.Table) else df.toArrow()
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = arrow_table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles may differ by one in the sixth decimal."""
    actual, expected = (
        df if isinstance(df, pa.Table) else df.toArrow() for df in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1.01e-6)
    return found == wanted


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a warehouse directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(directory, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_shuffle_records(spark, action) -> int:
    """Run ``action`` and return the number of shuffle records it writes."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_input_records(spark, action) -> int:
    """Run ``action`` and return the number of records it reads from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark, action) -> list:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in scala_sc.statusTracker().getJobIdsForTag(tag)
    ]
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert stage_ids
    return [scala_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
