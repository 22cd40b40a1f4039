"""Operators: plain functions over DataFrames."""
