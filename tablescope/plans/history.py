"""Jobs on order and time: reader history, columns that give the label away, drift, value distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import cumulative
from tablescope.operators.columns import complete_predicate
from tablescope.plans import tables
from tablescope.plans.sqlparts import missing_sql, pct_sql

MONTHS = [f"loans_m{m:02d}" for m in range(1, 25)]


def reader_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's earlier loans and earlier late returns of its reader, as known when it was made.

    A late return is known from the due time on. Copies of a loan count once.
    """
    columns = ["loan_id", "reader_id", "loaned_at"]
    loans = tables.loans(spark, data_dir).select(*columns, "loan_period_days", "is_overdue").dropDuplicates(["loan_id"])
    late = F.when(F.col("is_overdue") == 1, F.expr("greatest(loaned_at, loaned_at + make_dt_interval(loan_period_days))"))
    known = {"earlier_loans": F.col("loaned_at"), "earlier_overdue": late}
    return cumulative.counts_before(loans, "reader_id", "loaned_at", known).select(*columns, *known)


READER_HISTORY_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT loan_id, reader_id, loaned_at, is_overdue, loaned_at + loan_period_days * INTERVAL 24 HOUR AS due FROM loans)
SELECT a.loan_id, a.reader_id, a.loaned_at, count(b.loan_id) AS earlier_loans,
       count(b.loan_id) FILTER (b.is_overdue = 1 AND b.due < a.loaned_at) AS earlier_overdue
FROM d a LEFT JOIN d b ON a.reader_id = b.reader_id AND b.loaned_at < a.loaned_at
GROUP BY ALL"""


def leaking_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each numeric column of ``loans`` alone separates late loans from those on time."""
    found = cumulative.separation(tables.loans(spark, data_dir), tables.TARGET)
    return found.withColumnsRenamed({"ones": "late_rows", "zeros": "on_time_rows"})


def _separation_sql(column: str, floating: bool) -> str:
    return f"""
SELECT '{column}' AS column_name, CAST(coalesce(sum(late), 0) AS BIGINT) AS late_rows, CAST(coalesce(sum(on_time), 0) AS BIGINT) AS on_time_rows,
       CASE WHEN sum(late) > 0 AND sum(on_time) > 0 THEN CAST(sum(late * (earlier + on_time / 2)) AS DOUBLE) / (sum(late) * sum(on_time)) END AS auc
FROM (SELECT *, coalesce(sum(on_time) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
      FROM (SELECT {column} AS v, count_if({tables.TARGET} = 1) AS late, count_if({tables.TARGET} = 0) AS on_time
            FROM loans WHERE NOT {missing_sql(column, floating)} GROUP BY v))"""


LEAKING_FEATURE_CHECK_SQL = "\nUNION ALL\n".join(
    _separation_sql(n, t == "double") for n, t in tables.LOANS_SCHEMA if t in tables.NUMERIC_SQL_TYPES and n != tables.TARGET
)


def pending_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's features in returned and in open loans: gaps, means and the largest difference."""
    names = {"a": "trained", "b": "pending"}
    found = cumulative.distribution_gap(tables.loans(spark, data_dir), tables.pending_loans(spark, data_dir), tables.OVERDUE_FEATURES)
    renamed = {f"{side}_{what}": f"{name}_{what}" for side, name in names.items() for what in ("missing_pct", "mean")}
    return found.withColumnsRenamed({"column_name": "feature", **renamed})


def _drift_sql(column: str, floating: bool) -> str:
    missing = missing_sql(column, floating)
    side = {t: f"(SELECT CAST({column} AS DOUBLE) AS v FROM {t} WHERE NOT {missing})" for t in ("loans", "pending_loans")}
    pct = {t: f"(SELECT {pct_sql(f'count_if({missing})', 'count(*)')} FROM {t})" for t in side}
    return f"""
SELECT '{column}' AS feature, {pct['loans']} AS trained_missing_pct, {pct['pending_loans']} AS pending_missing_pct,
       (SELECT avg(v) FROM {side['loans']}) AS trained_mean, (SELECT avg(v) FROM {side['pending_loans']}) AS pending_mean, max(gap) AS max_gap
FROM (SELECT abs(sum(sum(a)) OVER (ORDER BY v) / sum(sum(a)) OVER () - sum(sum(b)) OVER (ORDER BY v) / sum(sum(b)) OVER ()) AS gap
      FROM (SELECT v, 1 AS a, 0 AS b FROM {side['loans']} UNION ALL SELECT v, 0, 1 FROM {side['pending_loans']}) GROUP BY v)"""


PENDING_FEATURE_DRIFT_SQL = "\nUNION ALL\n".join(_drift_sql(c, dict(tables.LOANS_SCHEMA)[c] == "double") for c in tables.OVERDUE_FEATURES)


def column_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, most frequent value and exact quartiles of every column of ``loans``.

    Times have a distinct count and the number of rows with the most frequent one only.
    """
    loans = tables.loans(spark, data_dir)
    times = [name for name, kind in tables.LOANS_SCHEMA if kind == "timestamp_ntz"]
    found = cumulative.value_distribution(loans.withColumns({c: F.col(c).cast("string") for c in times}))
    return found.withColumn("top_str", F.when(~F.col("column_name").isin(times), F.col("top_str")))


def _distribution_sql(column: str, kind: str) -> str:
    numeric = kind in tables.NUMERIC_SQL_TYPES
    rows = f"(SELECT {column} AS v, count(*) AS n FROM loans WHERE NOT {missing_sql(column, kind == 'double')} GROUP BY v)"
    order = 'v COLLATE "binary"' if kind == "string" else "v"
    top = f"(SELECT v FROM {rows} ORDER BY n DESC, {order} LIMIT 1)"
    quartile = "NULL::DOUBLE"
    if numeric:
        quartile = f"(SELECT CAST(quantile_disc({column}, {{}}) AS DOUBLE) FROM loans WHERE NOT {missing_sql(column, kind == 'double')})"
    return f"""
SELECT '{column}' AS column_name, count(*) AS distinct_count, CAST(coalesce(max(n), 0) AS BIGINT) AS top_count,
       {f'CAST({top} AS DOUBLE)' if numeric else 'NULL::DOUBLE'} AS top_num, {top if kind == 'string' else 'NULL::VARCHAR'} AS top_str,
       {quartile.format(0.25)} AS q25, {quartile.format(0.5)} AS median, {quartile.format(0.75)} AS q75
FROM {rows}"""


COLUMN_VALUE_DISTRIBUTION_SQL = "\nUNION ALL\n".join(_distribution_sql(n, t) for n, t in tables.LOANS_SCHEMA)


def reader_stats_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each month's loan counts with the next month's over complete cards, and the means."""
    cards = tables.reader_stats(spark, data_dir)
    complete = cards.select(*MONTHS).where(complete_predicate(cards, MONTHS))
    pairs = list(zip(MONTHS, MONTHS[1:], strict=False))
    found = complete.agg(
        # Null where a month is constant; the built-in correlation fails there.
        *[F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias(f"{a}_corr") for a, b in pairs],
        *[F.avg(m).alias(f"{m}_mean") for m in MONTHS],
    )
    return found.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(i).alias("month"),
                F.col(f"{a}_corr").alias("correlation"),
                F.col(f"{a}_mean").alias("mean_loans"),
                F.col(f"{b}_mean").alias("next_mean_loans"),
            )
            for i, (a, b) in enumerate(pairs, 1)
        ]))
    )


READER_STATS_SEASONALITY_SQL = (
    f"WITH c AS (SELECT * FROM reader_stats WHERE {' AND '.join(f'NOT {missing_sql(m, True)}' for m in MONTHS)})\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i} AS month, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation, "
        f"avg({a}) AS mean_loans, avg({b}) AS next_mean_loans FROM c"
        for i, (a, b) in enumerate(zip(MONTHS, MONTHS[1:], strict=False), 1)
    )
)
