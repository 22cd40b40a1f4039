"""Structured Streaming versions of the jobs: results kept up to date as files arrive.

Every stream reads new files from a folder (Parquet), keeps its progress and
state in a checkpoint folder, and writes its result through ``foreachBatch``
in a way that is safe to repeat: a batch replayed after a failure rewrites
exactly what it wrote before. So a stop at any point followed by a restart
with the same checkpoint neither loses nor repeats rows.
"""
