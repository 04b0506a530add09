"""Normalisation of customer ids, which arrive in the warehouse as padded strings, integers or floats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

# Every character with the Unicode White_Space property.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Strings that spreadsheets and scripts write in place of a null id.
MISSING_ID_PLACEHOLDERS = ("nan", "None")

_CLEAN_ID_METADATA_KEY = "clean_id"


def strip_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_id(raw_id: Column) -> Column:
    """Strip whitespace and one trailing ``.0``, then convert empty strings, ``nan`` and ``None`` to null.

    Case and leading zeros are preserved. Most ids start and end with a digit and take a fast path that skips the regex.
    """
    is_clean = (
        _starts_with_digit(raw_id)
        & _starts_with_digit(F.substring(raw_id, -1, 1))
        & ~raw_id.endswith(".0")
    )
    strip_pattern = rf"^({'|'.join(MISSING_ID_PLACEHOLDERS)})(\.0)?\z|\.0\z"
    cleaned = F.regexp_replace(strip_white_space(raw_id), strip_pattern, "")
    return F.when(is_clean, raw_id).otherwise(F.nullif(cleaned, F.lit("")))


def format_numeric_id(number: Column) -> Column:
    """Format a float or decimal id as plain digits: ``12345678.0`` gives ``12345678``, not ``1.2345678E7``."""
    digits = F.regexp_replace(
        number.try_cast("decimal(38,18)").cast("string"), r"\.?0*\z", ""
    )
    overflow_fallback = F.format_string("%.0f", number.cast("double"))
    is_finite = F.abs(number.cast("double")) < float("inf")
    return F.when(
        is_finite,
        F.coalesce(
            digits, number.try_cast("decimal(38,0)").cast("string"), overflow_fallback
        ),
    )


def with_clean_ids(df: DataFrame, *col_names: str) -> DataFrame:
    """Replace the given id columns, of any type, with cleaned strings."""
    return df.withColumns(
        {col_name: _clean_id_column(df, col_name) for col_name in col_names}
    )


def clean_and_filter_ids(df: DataFrame, col_name: str) -> DataFrame:
    """Clean an id column and drop the rows where the result is null."""
    cleaned = _clean_id_column(df, col_name)
    # Spark evaluates the filter and the projection separately, so short-circuit to avoid cleaning most rows twice.
    return df.where(
        _starts_with_digit(F.col(col_name).cast("string")) | cleaned.isNotNull()
    ).withColumn(col_name, cleaned)


def mark_id_clean(df: DataFrame, col_name: str) -> DataFrame:
    """Mark an id column as clean in its metadata. Cleaning it again would defeat bucketing and strip another ``.0``."""
    return df.withMetadata(col_name, {_CLEAN_ID_METADATA_KEY: True})


def _clean_id_column(df: DataFrame, col_name: str) -> Column:
    if df.schema[col_name].metadata.get(_CLEAN_ID_METADATA_KEY):
        return F.col(col_name)
    if isinstance(df.schema[col_name].dataType, FractionalType):
        return format_numeric_id(F.col(col_name))
    return clean_id(F.col(col_name).cast("string"))


def _starts_with_digit(text: Column) -> Column:
    return (text >= "0") & (text < ":")
