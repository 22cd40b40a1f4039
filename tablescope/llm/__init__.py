"""Preparing text for language-model training: deduplication, filters, formatting, tokens.

Each module holds one operator over DataFrames and the job that applies it to a
folder of tables (``documents``, ``benchmark``, ``labels``, ``conversations``).
Text columns may hold nulls, which count as empty, and other columns are ignored.
"""
