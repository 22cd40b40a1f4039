"""Previews, caps, samples and exact-size keyed subsets.

Exact subsets ("exactly m of the d distinct keys, chosen at random") are
found without sorting the table: each key gets a 60-bit hash, and the m-th
smallest hash is located by counting keys per prefix of four hex digits, narrowing
to the one prefix that holds rank m, and repeating on that prefix only.
Each step collects at most 65,536 counts, and the last step collects only
the keys that share one prefix (a few thousand at most). The subset is then
a plain filter, ``(hash, key) <= cut``, that any task can evaluate alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.random import HASH_BITS, key_digits, uniform
from tablescope.operators.columns import complete_predicate
from tablescope.operators.profile import quoted

# Hashes are compared as hex digits; this many are counted at a time.
PREFIX_DIGITS = 4
# When the prefix holding rank m has at most this many keys, they are
# collected and ranked on the driver instead of narrowing further.
LOCAL_RANK_LIMIT = 50_000
# Working column names, chosen not to meet a key column's name.
HASH_COL = "__subset_hash"
BUCKET_COL = "__subset_bucket"
COUNT_COL = "__subset_count"


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, all columns; with ``order_by`` the choice is repeatable.

    An ordered limit is a per-partition top-n followed by a merge of n rows per
    partition, not a sort of the table.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def first_rows(df: DataFrame, order_by: Sequence[str], m: int, accuracy: int = 10_000) -> DataFrame:
    """The first ``m`` rows in ``order_by`` order (all rows if there are fewer), exactly.

    An ordered limit alone sends up to ``m`` rows from every partition to one
    task. Here an approximate quantile of the first sort column at about
    ``m / n`` gives a bound that keeps slightly more than ``m`` rows; the bound
    is raised until at least ``m`` rows pass, and only those rows are ordered,
    so the final merge handles about ``m`` rows however many partitions
    there are.
    """
    first = quoted(order_by[0])
    ordered = [quoted(c) for c in order_by]
    sizes = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(first.isNull()).alias("nulls")).first()
    n, nulls = sizes["n"], sizes["nulls"]
    if n <= m:
        return df
    # Ascending order puts null sort keys first, so they are always candidates.
    if nulls >= m:
        return df.where(first.isNull()).orderBy(*ordered).limit(m)
    present = n - nulls
    p = min(1.0, 1.02 * (m - nulls) / present + 1.0 / accuracy)
    while True:
        # The bound travels as text, which no session time zone or rounding changes.
        bound = df.agg(F.percentile_approx(first, p, accuracy).cast("string").alias("b")).first()["b"]
        candidates = df.where(first.isNull() | (first <= F.lit(bound).cast(df.schema[order_by[0]].dataType)))
        if candidates.count() >= m:
            return candidates.orderBy(*ordered).limit(m)
        if p >= 1.0:
            return df.orderBy(*ordered).limit(m)
        p = min(1.0, p * 1.5)


def scatter_points(
    df: DataFrame,
    x: str,
    y: str,
    max_points: int = 50_000,
    seed: int = 42,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Up to ``max_points`` complete ``(x, y)`` pairs for a scatter chart.

    All complete pairs when there are at most ``max_points``; otherwise
    ``max_points`` of them (copies count as separate pairs), taken from a
    Bernoulli sample of about 1.2 ``max_points`` rows so that the final limit
    only sees a bounded number of rows. With ``key`` the sample is a function
    of the key and the seed.
    """
    keys = list(key) if key else []
    pairs = df.select(quoted(x).alias("x"), quoted(y).alias("y"), *[quoted(k) for k in keys])
    complete = pairs.where(complete_predicate(pairs, ["x", "y"]))
    n = complete.count()
    if n <= max_points:
        return complete.select("x", "y")
    fraction = 1.2 * max_points / n
    while True:
        if keys:
            sampled = complete.where(uniform("scatter-sample", seed, keys) < F.lit(fraction))
        else:
            sampled = complete.sample(withReplacement=False, fraction=min(1.0, fraction), seed=seed)
        if fraction >= 1.0 or sampled.count() >= max_points:
            return sampled.select("x", "y").limit(max_points)
        fraction *= 1.5


def cap_sample(
    df: DataFrame,
    max_rows: int = 200_000,
    seed: int = 42,
    key: Sequence[str] | None = None,
    total: int | None = None,
) -> DataFrame:
    """Keep ``df`` whole if it has at most ``max_rows`` rows, else a Bernoulli sample of about that size.

    Each row is kept with probability ``max_rows / n``. With ``key`` the draw
    is a function of the key and the seed (rows sharing a key share a draw),
    so the same rows come out however the table is partitioned; without it
    Spark's seeded sampler is used. ``total`` skips the row count when known.
    """
    n = df.count() if total is None else total
    if n <= max_rows:
        return df
    fraction = max_rows / n
    if key:
        return df.where(uniform("cap-sample", seed, key) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


# ------------------------------------------------------- exact keyed subsets


@dataclass(frozen=True)
class KeyedSubset:
    """The ``m`` distinct keys with the smallest ``(hash, key)`` among ``total``."""

    salt: str
    seed: int
    keys: tuple[str, ...]
    m: int
    total: int
    cut_hash: int | None
    cut_key: tuple | None
    key_types: tuple[str, ...] = ()
    rows: int | None = None

    def predicate(self) -> Column:
        """True for rows whose key is in the subset; rows sharing a key agree."""
        if self.m <= 0 or self.cut_hash is None:
            return F.lit(False)
        if self.m >= self.total:
            return F.lit(True)
        h = key_digits(self.salt, self.seed, list(self.keys))
        cut = F.lit(f"{self.cut_hash:0{HASH_BITS // 4}x}")
        # (key...) <= (cut...) in lexicographic order, null keys first.
        at_or_below: Column = F.lit(True)
        for name, value, type_name in reversed(list(zip(self.keys, self.cut_key, self.key_types))):
            c = quoted(name)
            v = F.lit(value).cast(type_name)
            below = F.coalesce(c < v, c.isNull() & v.isNotNull())
            equal = c.eqNullSafe(v)
            at_or_below = below | (equal & at_or_below)
        # The first comparison decides for all rows outside the subset, so these are hashed once.
        return (h <= cut) & ((h < cut) | at_or_below)


def _bucket_counts(hashed: DataFrame, keys: list[str], prefix: str) -> tuple[list[tuple[str, int]], int]:
    """Distinct keys by the next digits of those hashes that start with ``prefix``, and the rows counted."""
    h = F.col(HASH_COL)
    scoped = hashed.where(h.startswith(prefix)) if prefix else hashed
    bucket = F.substring(h, len(prefix) + 1, PREFIX_DIGITS)
    rows = (
        scoped.groupBy(bucket.alias(BUCKET_COL), *[quoted(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(BUCKET_COL)
        .agg(F.count(F.lit(1)).alias(COUNT_COL), F.sum("_copies").alias("_rows"))
        .collect()
    )
    return sorted((r[BUCKET_COL], r[COUNT_COL]) for r in rows), sum(r["_rows"] for r in rows)


def keyed_subset(
    df: DataFrame,
    keys: Sequence[str],
    salt: str,
    seed: int,
    fraction: float | None = None,
    m: int | None = None,
    rounding: str = "floor",
) -> KeyedSubset:
    """Choose exactly ``m`` distinct keys (or ``floor``/``ceil`` of ``fraction * d``) at random.

    The choice depends only on the keys, the salt and the seed: not on row
    order, partitioning or how often a key repeats. The result also carries
    the number of rows counted (``rows``, copies included).
    """
    keys = list(keys)
    types = tuple(df.schema[k].dataType.simpleString() for k in keys)
    hashed = df.select(key_digits(salt, seed, keys).alias(HASH_COL), *[quoted(k) for k in keys])
    prefix = ""
    counts, row_total = _bucket_counts(hashed, keys, prefix)
    total = sum(c for _, c in counts)
    if m is None:
        if fraction is None:
            raise ValueError("give m or fraction")
        raw = Fraction(str(fraction)) * total
        m = math.ceil(raw) if rounding == "ceil" else math.floor(raw)
    m = max(0, min(m, total))
    if m == 0 or m == total:
        return KeyedSubset(salt, seed, tuple(keys), m, total, 0 if m else None, tuple() if m else None, types, row_total)
    rank = m
    while True:
        before = 0
        chosen = None
        for b, c in counts:
            if before + c >= rank:
                chosen = (b, c)
                break
            before += c
        b, c = chosen
        rank -= before
        prefix += b
        if c <= LOCAL_RANK_LIMIT or len(prefix) == HASH_BITS // 4:
            scope = hashed.where(F.col(HASH_COL).startswith(prefix))
            # At most LOCAL_RANK_LIMIT distinct keys: ranked here, not sorted by a job.
            rows = sorted(
                scope.distinct().collect(),
                key=lambda r: (r[HASH_COL], *[(r[k] is not None, r[k]) for k in keys]),
            )
            row = rows[rank - 1]
            return KeyedSubset(
                salt, seed, tuple(keys), m, total, int(row[HASH_COL], 16), tuple(row[k] for k in keys), types, row_total
            )
        counts, _ = _bucket_counts(hashed, keys, prefix)


def _target_size(fraction: float, total: int, rounding: str) -> int:
    raw = Fraction(str(fraction)) * total
    m = math.ceil(raw) if rounding == "ceil" else math.floor(raw)
    return max(0, min(m, total))


def keyed_subsets(
    df: DataFrame,
    keys: Sequence[str],
    requests: Sequence[tuple[str, float, str]],
    seed: int,
) -> list[KeyedSubset]:
    """Several independent exact subsets of the same keys, one per ``(salt, fraction, rounding)``.

    Same choices as calling :func:`keyed_subset` once per salt, but the
    prefix counts of every salt come from one job and the deciding keys of
    every salt from a second one.
    """
    keys = list(keys)
    types = tuple(df.schema[k].dataType.simpleString() for k in keys)
    hashed = df.select(*[quoted(k) for k in keys]).distinct().select(
        *[quoted(k) for k in keys],
        *[key_digits(salt, seed, keys).alias(f"{HASH_COL}{j}") for j, (salt, _, _) in enumerate(requests)],
    )
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(j).alias("s"), F.substring(f"{HASH_COL}{j}", 1, PREFIX_DIGITS).alias("b"))
                for j in range(len(requests))
            ]
        )
    )
    rows = hashed.select(pairs.alias("p")).select("p.s", "p.b").groupBy("s", "b").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict[int, list[tuple[str, int]]] = {j: [] for j in range(len(requests))}
    for r in rows:
        counts[r["s"]].append((r["b"], r["n"]))
    results: dict[int, KeyedSubset] = {}
    pending: dict[int, tuple[str, int, int]] = {}
    for j, (salt, fraction, rounding) in enumerate(requests):
        buckets = sorted(counts[j])
        total = sum(c for _, c in buckets)
        m = _target_size(fraction, total, rounding)
        if m == 0 or m == total:
            results[j] = KeyedSubset(salt, seed, tuple(keys), m, total, 0 if m else None, tuple() if m else None, types)
            continue
        before = 0
        for b, c in buckets:
            if before + c >= m:
                break
            before += c
        if c > LOCAL_RANK_LIMIT:
            results[j] = keyed_subset(df, keys, salt, seed, m=m)
        else:
            pending[j] = (b, m - before, total)
    if pending:
        scope = F.lit(False)
        for j, (b, _, _) in pending.items():
            scope = scope | F.col(f"{HASH_COL}{j}").startswith(b)
        found = hashed.where(scope).collect()
        for j, (b, rank, total) in pending.items():
            salt, fraction, rounding = requests[j]
            h = f"{HASH_COL}{j}"
            ranked = sorted(
                (r for r in found if r[h].startswith(b)),
                key=lambda r: (r[h], *[(r[k] is not None, r[k]) for k in keys]),
            )
            row = ranked[rank - 1]
            m = _target_size(fraction, total, rounding)
            results[j] = KeyedSubset(salt, seed, tuple(keys), m, total, int(row[h], 16), tuple(row[k] for k in keys), types)
    return [results[j] for j in range(len(requests))]


def train_test_split(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    key: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame, KeyedSubset]:
    """Repeatable, unstratified holdout: ``ceil(test_size * d)`` of the ``d`` distinct keys go to test.

    Rows sharing a key stay on one side. Without ``key`` the whole row is the
    key, so identical rows stay together. Returns ``(train, test, subset)``.
    """
    keys = list(key) if key else list(df.columns)
    subset = keyed_subset(df, keys, "split", seed, fraction=test_size, rounding="ceil")
    chosen = subset.predicate()
    return df.where(~chosen), df.where(chosen), subset
