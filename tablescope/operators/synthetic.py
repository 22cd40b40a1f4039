"""Planting labels, noise and gaps: the steps that make a labelled demo table.

Each step works on any table with a key column. Draws are keyed
(``functions.random``), so a step gives the same rows however the table is
partitioned, and "exactly a tenth" means exactly: the chosen keys come from
:func:`tablescope.operators.sampling.keyed_subset`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.random import uniform
from tablescope.operators.profile import quoted
from tablescope.operators.sampling import keyed_subset, keyed_subsets

# The overdue rule of the lending demo table: (column, test, threshold, weight).
# A late history, a long way home, a young reader and a short loan each add risk.
LOAN_RULES = [
    ("reader_prev_overdue", ">", 3, 0.4),
    ("distance_km", ">", 5, 0.3),
    ("reader_age", "<", 18, 0.15),
    ("loan_period_days", "==", 14, 0.15),
]

# Genres of the demo table, in the order they are drawn from.
GENRES = ["fiction", "science", "history", "children", "tech", "philosophy", "art", "medicine"]


def rule_predicate(df: DataFrame, column: str, op: str, value: float) -> Column:
    """``column op value``, false where the column is null or NaN."""
    c = quoted(column)
    test = {">": c > value, "<": c < value, ">=": c >= value, "<=": c <= value, "==": c == value}[op]
    guard = c.isNotNull()
    if df.schema[column].dataType.typeName() in ("double", "float"):
        guard = guard & ~F.isnan(c)
    return F.coalesce(guard & test, F.lit(False))


def rule_score(df: DataFrame, rules: Sequence[tuple[str, str, float, float]] = LOAN_RULES, out: str = "score") -> DataFrame:
    """Add ``out``: the sum of the weights of the rules that hold for each row.

    Weights are added as decimals, so 0.4 + 0.3 + 0.15 + 0.15 is exactly 1.
    """
    total: Column = F.lit(Decimal("0"))
    for column, op, value, weight in rules:
        total = total + F.when(rule_predicate(df, column, op, value), F.lit(Decimal(str(weight)))).otherwise(F.lit(Decimal("0")))
    return df.withColumn(out, total.cast("double"))


def bernoulli_label(df: DataFrame, prob_col: str, key: Sequence[str], seed: int = 42, out: str = "label") -> DataFrame:
    """Add ``out``: 1 where ``prob_col`` exceeds a uniform draw on [0, 1) keyed on ``key``, else 0."""
    draw = uniform("bernoulli", seed, list(key))
    return df.withColumn(out, F.when(quoted(prob_col) > draw, 1).otherwise(0).cast("int"))


def flip_labels(
    df: DataFrame, col: str, key: Sequence[str], fraction: float = 0.1, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Flip a 0/1 label on exactly ``floor(fraction * d)`` of the ``d`` distinct keys.

    Rows sharing a key are flipped together. ``out`` defaults to ``col``.
    """
    chosen = keyed_subset(df, key, "flip", seed, fraction=fraction, rounding="floor").predicate()
    c = quoted(col)
    return df.withColumn(out or col, F.when(chosen, F.lit(1) - c).otherwise(c).cast(df.schema[col].dataType))


def overdue_fines(
    df: DataFrame,
    flag_col: str,
    key: Sequence[str],
    rate: float = 10.0,
    seed: int = 42,
    days_col: str = "days_overdue",
    fine_col: str = "fine_amount",
    max_days: int = 89,
) -> DataFrame:
    """Add days overdue (uniform 1..``max_days`` where the flag is 1, else 0) and ``rate * days``."""
    draw = uniform("days-overdue", seed, list(key))
    days = F.when(quoted(flag_col) == 1, F.lit(1) + F.floor(draw * F.lit(max_days))).otherwise(F.lit(0)).cast("double")
    return df.withColumn(days_col, days).withColumn(fine_col, F.col(days_col) * F.lit(float(rate)))


def inject_nulls(
    df: DataFrame,
    fractions: Mapping[str, float],
    key: Sequence[str],
    seed: int = 42,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Blank exactly ``floor(f * d)`` distinct keys' values in each column, independently per column.

    ``key_source`` is the table whose distinct keys are counted (``df`` by
    default); pass the raw table when ``df`` is a deduplicated view of it, so
    the key search scans the key column instead of the deduplication.
    """
    columns = list(fractions)
    source = key_source if key_source is not None else df
    subsets = keyed_subsets(source, key, [(f"nulls:{c}", fractions[c], "floor") for c in columns], seed)
    out = df
    for column, subset in zip(columns, subsets):
        out = out.withColumn(column, F.when(~subset.predicate(), quoted(column)))
    return out
