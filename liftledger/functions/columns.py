"""General-purpose helpers for column expressions."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Build an array or map literal, sent to Spark as one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_by_campaign(values: Mapping[int, Any], data_type: str) -> Column:
    """Look up each row's ``campaign_id`` in ``values``, returning null if it is missing."""
    return F.try_element_at(
        constant(values, f"map<string,{data_type}>"),
        F.col("campaign_id").cast("string"),
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(values: Mapping[str, Column] | Sequence[str]) -> list[Column]:
    """Build a sum aggregate for each expression or column name, aliased with its key or name."""
    columns = (
        values
        if isinstance(values, Mapping)
        else {name: F.col(name) for name in values}
    )
    return [F.sum(column).alias(name) for name, column in columns.items()]


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clip(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip a value to ``[lower, upper]``. Null values stay null, and a null bound is ignored."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.when(~F.isnan(value), value)


def money(amount: Column) -> Column:
    """Cast an exact amount to double for reporting, with null as 0. Sum before casting to preserve precision."""
    return F.coalesce(amount.cast("double"), F.lit(0.0))


def checksum(row: Column) -> Column:
    """Aggregate a struct column into an order-independent checksum of all its values at full precision."""
    microsecond_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    row_json = F.to_json(
        row,
        {
            "timestampFormat": f"{microsecond_format}XXX",
            "timestampNTZFormat": microsecond_format,
        },
    )
    return F.sum(F.xxhash64(row_json).cast("decimal(28,0)"))
