"""Type rules: which columns count as numeric, and how types are named."""

from pyspark.sql import types as T

# Types the charts, correlation and feature pickers treat as numeric.
NUMERIC_TYPES = (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
# Byte and decimal columns are numbers too, but only counted when asked for.
EXTENDED_NUMERIC_TYPES = NUMERIC_TYPES + (T.ByteType, T.DecimalType)


def is_numeric(data_type: T.DataType, extended: bool = False) -> bool:
    """True for short, int, bigint, float and double (plus byte and decimal if ``extended``).

    Uses ``isinstance`` rather than the type's text, so ``array<float>`` is not numeric.
    """
    return isinstance(data_type, EXTENDED_NUMERIC_TYPES if extended else NUMERIC_TYPES)


def is_floating(data_type: T.DataType) -> bool:
    """True where NaN can occur and counts as missing."""
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def is_describable(data_type: T.DataType) -> bool:
    """Columns that get count, mean, stddev, min and max: numeric and string ones."""
    return is_numeric(data_type, extended=True) or isinstance(data_type, T.StringType)


def sql_type_name(data_type: T.DataType) -> str:
    """The SQL name of a type: ``bigint``, ``array<string>``, ``struct<a:int>`` ..."""
    return data_type.simpleString()
