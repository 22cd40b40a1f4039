"""Profile jobs: what the columns are, where the gaps are, what the values look like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import columns as C
from tablescope.operators import metrics as M
from tablescope.operators import profile as P
from tablescope.operators import sampling as S
from tablescope.plans import tables
from tablescope.plans.sqlparts import missing_sql, pct_sql, severity_sql


def _profile_sql(schema: list[tuple[str, str]], table: str, with_nullable: bool = True) -> str:
    parts = []
    for i, (name, sql_type) in enumerate(schema):
        floating = sql_type in ("double", "float")
        numeric = sql_type in tables.NUMERIC_SQL_TYPES
        miss = f"CAST(count_if({missing_sql(name, floating)}) AS BIGINT)"
        n = "CAST(count(*) AS BIGINT)"
        pct = pct_sql(miss, n)
        if numeric:
            stats = (
                f"CAST(count({name}) AS BIGINT), avg(CAST({name} AS DOUBLE)), stddev_samp(CAST({name} AS DOUBLE)), "
                f"min(CAST({name} AS DOUBLE)), max(CAST({name} AS DOUBLE)), NULL::VARCHAR, NULL::VARCHAR"
            )
        elif sql_type == "string":
            stats = (
                f"CAST(count({name}) AS BIGINT), avg(TRY_CAST({name} AS DOUBLE)), stddev_samp(TRY_CAST({name} AS DOUBLE)), "
                f"NULL::DOUBLE, NULL::DOUBLE, min({name}), max({name})"
            )
        else:
            stats = "NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::VARCHAR, NULL::VARCHAR"
        nullable = "true, " if with_nullable else ""
        parts.append(
            f"SELECT {i + 1} AS position, '{name}' AS column_name, '{sql_type}' AS data_type, {nullable}"
            f"{miss} AS missing_count, {pct} AS missing_pct, {severity_sql(pct)} AS severity, {stats} FROM {table}"
        )
    cols = (
        "position, column_name, data_type, " + ("nullable, " if with_nullable else "")
        + "missing_count, missing_pct, severity, count, mean, stddev, min_num, max_num, min_str, max_str"
    )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT * FROM (\n{body}\n) AS t({cols})"


def analyze_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of ``loans`` in one scan: schema, gaps and grade, describe statistics."""
    return P.profile(tables.loans(spark, data_dir))


ANALYZE_DATASET_PROFILE_SQL = _profile_sql(tables.LOANS_SCHEMA, "loans")


def analyze_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, and how many columns have any gap, for ``loans``."""
    return P.table_overview(tables.loans(spark, data_dir))


ANALYZE_DATASET_OVERVIEW_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(%d AS INTEGER) AS column_count, CAST(%s AS BIGINT) AS columns_with_missing FROM loans"
    % (
        len(tables.LOANS_SCHEMA),
        " + ".join(
            f"(CASE WHEN count_if({missing_sql(n, t == 'double')}) > 0 THEN 1 ELSE 0 END)" for n, t in tables.LOANS_SCHEMA
        ),
    )
)


def analyze_dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 loans with the smallest ``loan_id`` (ties by ``recorded_at``), all columns."""
    return S.preview(tables.loans(spark, data_dir), 20, [F.col("loan_id"), F.col("recorded_at")])


ANALYZE_DATASET_PREVIEW_SQL = "SELECT * FROM loans ORDER BY loan_id, recorded_at LIMIT 20"


def missing_profile_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of every other column per genre value as stored (null genre is a group)."""
    df = tables.loans(spark, data_dir)
    return P.grouped_missing_profile(df, F.col("genre"), "genre", exclude=["genre"])


def _grouped_missing_sql(key_expr: str, key_name: str, exclude: str) -> str:
    parts = []
    for name, sql_type in tables.LOANS_SCHEMA:
        if name == exclude:
            continue
        miss = f"CAST(count_if({missing_sql(name, sql_type == 'double')}) AS BIGINT)"
        parts.append(
            f"SELECT {key_expr} AS {key_name}, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"{miss} AS missing_count, {pct_sql(miss, 'count(*)')} AS missing_pct FROM loans GROUP BY 1"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_PROFILE_BY_GENRE_SQL = _grouped_missing_sql("genre", "genre", "genre")


def missing_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of every other column per calendar month of ``loaned_at`` (no time-zone shift)."""
    df = tables.loans(spark, data_dir)
    month = F.trunc(F.col("loaned_at").cast("date"), "month")
    return P.grouped_missing_profile(df, month, "month", exclude=["loaned_at"])


MISSING_PROFILE_BY_MONTH_SQL = _grouped_missing_sql("CAST(date_trunc('month', loaned_at) AS DATE)", "month", "loaned_at")


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, all columns, whose ``distance_km`` is null or NaN."""
    return C.missing_rows(tables.loans(spark, data_dir), "distance_km")


MISSING_ROWS_SQL = "SELECT * FROM loans WHERE distance_km IS NULL OR isnan(distance_km)"

COMPLETE_CASE_COLUMNS = [
    "loan_id", "reader_prev_overdue", "distance_km", "reader_age", "loan_period_days", "reader_total_loans", "is_overdue",
]


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training columns of ``loans`` with every incomplete row dropped."""
    return C.complete_cases(tables.loans(spark, data_dir), COMPLETE_CASE_COLUMNS)


COMPLETE_CASES_SQL = "SELECT {cols} FROM loans WHERE {cond}".format(
    cols=", ".join(COMPLETE_CASE_COLUMNS),
    cond=" AND ".join(
        f"NOT {missing_sql(c, dict(tables.LOANS_SCHEMA)[c] == 'double')}" for c in COMPLETE_CASE_COLUMNS
    ),
)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each ``is_overdue`` value: the majority baseline."""
    return M.label_balance(tables.loans(spark, data_dir), "is_overdue")


LABEL_BALANCE_SQL = (
    "SELECT is_overdue AS label, CAST(count(*) AS BIGINT) AS count, "
    + pct_sql("count(*)", "(SELECT count(*) FROM loans)")
    + " AS pct FROM loans GROUP BY is_overdue"
)


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of ``reader_stats`` with their place in the full schema."""
    return C.numeric_column_report(tables.reader_stats(spark, data_dir))


def nested_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types and gaps of every top-level column of ``reader_stats``, lists and structs included."""
    return P.missing_profile(tables.reader_stats(spark, data_dir))


def wide_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe statistics of each numeric and string column of ``reader_stats``."""
    return P.describe(tables.reader_stats(spark, data_dir))


SELECT_NUMERIC_COLUMNS_SQL = "SELECT * FROM (VALUES {rows}) AS t(position, column_name, data_type)".format(
    rows=", ".join(
        f"({i + 1}, '{n}', '{t}')"
        for i, (n, t) in enumerate(tables.READER_STATS_SCHEMA)
        if t in tables.NUMERIC_SQL_TYPES
    )
)

NESTED_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    "SELECT {pos} AS position, '{n}' AS column_name, '{t}' AS data_type, {miss} AS missing_count, "
    "{pct} AS missing_pct, {sev} AS severity FROM reader_stats".format(
        pos=i + 1,
        n=n,
        t=t,
        miss=f"CAST(count_if({missing_sql(n, t == 'double')}) AS BIGINT)",
        pct=pct_sql(f"count_if({missing_sql(n, t == 'double')})", "count(*)"),
        sev=severity_sql(pct_sql(f"count_if({missing_sql(n, t == 'double')})", "count(*)")),
    )
    for i, (n, t) in enumerate(tables.READER_STATS_SCHEMA)
)

WIDE_DESCRIBE_SQL = "SELECT column_name, count, mean, stddev, min_num, max_num, min_str, max_str FROM ({inner}) AS p".format(
    inner=_profile_sql(
        [(n, t) for n, t in tables.READER_STATS_SCHEMA if t in tables.NUMERIC_SQL_TYPES or t == "string"],
        "reader_stats",
    )
)
