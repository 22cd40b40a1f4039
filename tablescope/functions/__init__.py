"""Column expressions shared by the operators."""

from tablescope.functions.missing import is_missing, missing_count, pct_half_up, severity
from tablescope.functions.random import key_hash, uniform
from tablescope.functions.types import is_numeric, is_describable, sql_type_name

__all__ = [
    "is_missing",
    "missing_count",
    "pct_half_up",
    "severity",
    "key_hash",
    "uniform",
    "is_numeric",
    "is_describable",
    "sql_type_name",
]
