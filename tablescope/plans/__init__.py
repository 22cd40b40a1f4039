"""Named jobs over the lending tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns its result lazily. Jobs that write (models, ingested tables) write
under the session's shared folder, see :mod:`tablescope.session`. Where a
job's result can be stated in SQL, the module keeps that statement next to
it as ``<NAME>_SQL``, for checking the job on DuckDB or any SQL engine over
the same tables.
"""
