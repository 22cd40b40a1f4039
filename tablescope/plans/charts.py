"""Chart data jobs: the numbers behind the histogram, correlation and scatter charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import columns as C
from tablescope.operators import sampling as S
from tablescope.operators import stats
from tablescope.plans import tables
from tablescope.plans.sqlparts import missing_sql

BINS = 50


def histogram_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 equal-width bins of ``distance_km`` over every non-missing value."""
    return stats.histogram(tables.loans(spark, data_dir), "distance_km", BINS)


def _histogram_sql(values_sql: str, column_name: str | None = None) -> str:
    """Reference statement for equal-width bins over a one-column ``x`` relation."""
    name = f"'{column_name}' AS column_name, " if column_name else ""
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n FROM v),
r AS (SELECT CASE WHEN n = 0 THEN 0.0 WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN n = 0 THEN 1.0 WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM s),
g AS (SELECT v.x, r.lo, r.hi, (r.hi - r.lo) / {BINS} AS step,
             LEAST(CAST(floor((v.x - r.lo) / (r.hi - r.lo) * {BINS}) AS INTEGER), {BINS - 1}) AS guess FROM v, r),
b AS (SELECT CASE WHEN x < lo + guess * step THEN guess - 1
                  WHEN guess < {BINS - 1} AND x >= lo + (guess + 1) * step THEN guess + 1
                  ELSE guess END AS bin FROM g),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, {BINS}) t(i))
SELECT {name}grid.bin AS bin, r.lo + grid.bin * ((r.hi - r.lo) / {BINS}) AS bin_start,
       CASE WHEN grid.bin = {BINS - 1} THEN r.hi ELSE r.lo + (grid.bin + 1) * ((r.hi - r.lo) / {BINS}) END AS bin_end,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM grid CROSS JOIN r LEFT JOIN c ON c.bin = grid.bin
"""


HISTOGRAM_CHART_DATA_SQL = _histogram_sql(
    f"SELECT distance_km AS x FROM loans WHERE NOT {missing_sql('distance_km', True)}"
)


def histogram_all_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histograms of every numeric column of ``loans`` in two scans."""
    return stats.histograms(tables.loans(spark, data_dir), None, BINS)


HISTOGRAM_ALL_NUMERIC_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + _histogram_sql(
        f"SELECT CAST({n} AS DOUBLE) AS x FROM loans WHERE NOT {missing_sql(n, t == 'double')}", n
    ) + ")"
    for n, t in tables.LOANS_SCHEMA
    if t in tables.NUMERIC_SQL_TYPES
)


def histogram_first_rows_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped chart: bins of the first 100,000 non-missing ``distance_km`` by arrival."""
    return stats.histogram(
        tables.loans(spark, data_dir), "distance_km", BINS, max_rows=100_000,
        order_by=["recorded_at", "loan_id"],
    )


HISTOGRAM_FIRST_ROWS_CAP_SQL = _histogram_sql(
    "SELECT distance_km AS x FROM loans WHERE NOT "
    + missing_sql("distance_km", True)
    + " ORDER BY recorded_at, loan_id LIMIT 100000"
)


def approx_histogram_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast ``distance_km`` histogram: exact edges, counts from a ~100,000-value sample."""
    return stats.approx_histogram(
        tables.loans(spark, data_dir), "distance_km", BINS, 100_000, tables.SEED, key=tables.LOAN_KEY
    )


def correlation_heatmap_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of all numeric ``loans`` columns over complete rows."""
    return stats.correlation_matrix(tables.loans(spark, data_dir))


def _correlation_sql(table: str, names: list[str], floating: set[str]) -> str:
    cond = " AND ".join(f"NOT {missing_sql(n, n in floating)}" for n in names)
    cells = []
    for x in names:
        for y in names:
            if x == y:
                value = "CASE WHEN count(*) >= 0 THEN 1.0 END"
            else:
                value = (
                    f"CASE WHEN count(*) >= 2 AND stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
                    f"THEN GREATEST(-1.0, LEAST(1.0, covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})))) END"
                )
            cells.append(f"SELECT '{x}' AS column_x, '{y}' AS column_y, CAST({value} AS DOUBLE) AS correlation FROM c")
    cast = ", ".join(f"CAST({n} AS DOUBLE) AS {n}" for n in names)
    return f"WITH c AS (SELECT {cast} FROM {table} WHERE {cond})\n" + "\nUNION ALL\n".join(cells)


CORRELATION_HEATMAP_DATA_SQL = _correlation_sql(
    "loans", tables.LOANS_NUMERIC, {n for n, t in tables.LOANS_SCHEMA if t == "double"}
)


def approx_correlation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast Pearson matrix of ``loans`` from a sample of ~200,000 complete rows."""
    return stats.approx_correlation_matrix(
        tables.loans(spark, data_dir), None, 200_000, tables.SEED, key=tables.LOAN_KEY
    )


def wide_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the numeric top-level columns of the wide ``reader_stats``."""
    return stats.correlation_matrix(tables.reader_stats(spark, data_dir))


WIDE_CORRELATION_MATRIX_SQL = _correlation_sql(
    "reader_stats", tables.READER_STATS_NUMERIC, {n for n, t in tables.READER_STATS_SCHEMA if t == "double"}
)


def scatter_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 50,000 complete ``(reader_age, distance_km)`` pairs."""
    return S.scatter_points(tables.loans(spark, data_dir), "reader_age", "distance_km", 50_000)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``loan_id`` and the four rule features packed into one ``array<double>``, complete rows only."""
    df = tables.loans(spark, data_dir)
    complete = df.where(C.complete_predicate(df, tables.RULE_FEATURES))
    return C.assemble_features(complete, tables.RULE_FEATURES, "features", as_array=True).select("loan_id", "features")


ASSEMBLE_FEATURES_SQL = "SELECT loan_id, [{arr}] AS features FROM loans WHERE {cond}".format(
    arr=", ".join(f"CAST({c} AS DOUBLE)" for c in tables.RULE_FEATURES),
    cond=" AND ".join(f"NOT {missing_sql(c, dict(tables.LOANS_SCHEMA)[c] == 'double')}" for c in tables.RULE_FEATURES),
)


def histogram_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distance_km`` histograms per genre value as stored, on the column's overall 50-bin range."""
    from pyspark.sql import functions as F

    loans = tables.loans(spark, data_dir)
    return stats.grouped_histogram(loans, "distance_km", F.col("genre"), "genre", BINS)


HISTOGRAM_BY_GENRE_SQL = f"""
WITH v AS (SELECT genre, distance_km AS x FROM loans WHERE NOT {missing_sql('distance_km', True)}),
s AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n FROM v),
r AS (SELECT CASE WHEN n = 0 THEN 0.0 WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN n = 0 THEN 1.0 WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM s),
g AS (SELECT v.genre, v.x, r.lo, (r.hi - r.lo) / {BINS} AS step,
             LEAST(CAST(floor((v.x - r.lo) / (r.hi - r.lo) * {BINS}) AS INTEGER), {BINS - 1}) AS guess FROM v, r),
b AS (SELECT genre, CASE WHEN x < lo + guess * step THEN guess - 1
                  WHEN guess < {BINS - 1} AND x >= lo + (guess + 1) * step THEN guess + 1
                  ELSE guess END AS bin FROM g),
c AS (SELECT genre, bin, count(*) AS cnt FROM b GROUP BY genre, bin),
grid AS (SELECT DISTINCT l.genre, CAST(i AS INTEGER) AS bin FROM loans l, range(0, {BINS}) t(i))
SELECT grid.genre, grid.bin, r.lo + grid.bin * ((r.hi - r.lo) / {BINS}) AS bin_start,
       CASE WHEN grid.bin = {BINS - 1} THEN r.hi ELSE r.lo + (grid.bin + 1) * ((r.hi - r.lo) / {BINS}) END AS bin_end,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM grid CROSS JOIN r LEFT JOIN c ON c.genre IS NOT DISTINCT FROM grid.genre AND c.bin = grid.bin
"""
