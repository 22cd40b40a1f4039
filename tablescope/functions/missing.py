"""What counts as missing, and how gaps are reported."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.types import is_floating


def is_missing(column: str | Column, data_type: T.DataType) -> Column:
    """Null, or NaN for float and double columns. Infinity is a value.

    Nested values count as present when the value itself is present: an empty
    list or a struct whose fields are all null is not missing.
    """
    c = F.col(column) if isinstance(column, str) else column
    if is_floating(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_count(column: str | Column, data_type: T.DataType) -> Column:
    """Aggregate: rows where the column is missing, as bigint."""
    return F.count_if(is_missing(column, data_type)).cast("bigint")


def pct_half_up(part: str | Column, total: str | Column) -> Column:
    """``100 * part / total`` rounded half up to 2 places; 0 when ``total`` is 0.

    Computed on integers, ``(20000 * part + total) div (2 * total) / 100``, so
    that 0.125 % becomes 0.13 and no binary fraction decides a tie.
    """
    p = F.col(part) if isinstance(part, str) else part
    n = F.col(total) if isinstance(total, str) else total
    p = p.cast("long")
    n = n.cast("long")
    scaled = F.lit(20000).cast("long") * p + n
    twice = F.lit(2).cast("long") * n
    # Exact integer division: the numerator below is a multiple of ``twice``,
    # so rounding the quotient only removes floating error.
    quotient = F.round((scaled - F.pmod(scaled, twice)) / twice)
    return F.when(n > 0, quotient / F.lit(100.0)).otherwise(F.lit(0.0)).cast("double")


def severity(pct: str | Column, threshold: float = 10.0) -> Column:
    """Grade a rounded missing percent: ``ok`` at 0, ``low`` under the threshold, else ``high``."""
    c = F.col(pct) if isinstance(pct, str) else pct
    return F.when(c == 0, "ok").when(c < threshold, "low").otherwise("high")
