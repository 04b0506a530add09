"""Input table schemas, and schema validation that does not trigger a Spark job."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from liftledger.errors import SchemaError

_KEY = LongType()
_COUNT = IntegerType()
_FLOAT = DoubleType()
_MONEY = DecimalType(18, 2)
_TEXT = StringType()
_DAY = DateType()
_TIME = TimestampNTZType()
_STRING_ARRAY = ArrayType(_TEXT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS = _build_schema(
    order_id=_KEY,
    customer_rk=_TEXT,
    created_dttm=_TIME,
    paid_wo_bonuses_amt=_MONEY,
    discount_amt=_MONEY,
    promo_code=_TEXT,
    store_rk=_KEY,
)
LOADED_ORDERS = StructType([*ORDERS, StructField("loaded_dttm", _TIME)])
STORE_VERSIONS = _build_schema(store_rk=_KEY, city_dk=_KEY, valid_to_dt=_DAY)
CITIES = _build_schema(city_dk=_KEY, city=_TEXT)
CUSTOMER_BRIDGE = _build_schema(customer_rk=_TEXT, customer_id=_TEXT)
SEGMENT_SNAPSHOTS = _build_schema(
    customer_id=_TEXT, customer_segment=_TEXT, age=_TEXT, gender=_TEXT, report_date=_DAY
)
CAMPAIGNS = _build_schema(
    campaign_id=_KEY,
    mechanic_type=_TEXT,
    promo_name=_TEXT,
    promo_start=_DAY,
    promo_end=_DAY,
    promo_code=_TEXT,
    pre_period_days=_COUNT,
    post_period_days=_COUNT,
    pre_period_start=_DAY,
    pre_period_end=_DAY,
    treated_cities=_STRING_ARRAY,
    control_cities=_STRING_ARRAY,
    promo_sku_list=_STRING_ARRAY,
)
RECEIPT_LINES = _build_schema(order_id=_KEY, sku=_TEXT, price=_MONEY)
ORDER_EXTRACTS = _build_schema(
    row_id=_KEY,
    order_id=_KEY,
    customer_rk=_FLOAT,
    created_dttm=_TEXT,
    paid_wo_bonuses_amt=_FLOAT,
    discount_amt=_FLOAT,
    promo_code=_TEXT,
    city=_TEXT,
)

_CUSTOMER_ID_COLUMNS = ("customer_rk", "customer_id")
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)


def validate_table_name(name: str) -> str:
    """Raise ``ValueError`` unless the table name, optionally schema-qualified, is safe to interpolate into SQL."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"Not a table name: {name!r}")
    return name


def validate_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Raise ``SchemaError`` unless every expected column is present with a compatible type.

    Numeric columns accept any numeric type, and customer IDs may be strings or numbers. Dates and timestamps are
    cast to the expected type. Extra columns are preserved.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Table {table_name} cannot be used: {'; '.join(errors)}")
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in expected_schema
        if isinstance(field.dataType, _TIME_TYPES)
        and actual_types[field.name] != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _is_compatible_type(actual_type: DataType, expected_field: StructField) -> bool:
    if expected_field.name in _CUSTOMER_ID_COLUMNS:
        return isinstance(actual_type, StringType | NumericType)
    for type_family in (NumericType, _TIME_TYPES):
        if isinstance(expected_field.dataType, type_family):
            return isinstance(actual_type, type_family)
    return actual_type.simpleString() == expected_field.dataType.simpleString()
