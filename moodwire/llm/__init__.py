"""Preparing text corpora for training language models: search, licence
scans, deduplication, filtering, mixing, packing and token files.

Nothing else in the library imports this package. Operators take DataFrames
and column names; each module ends with a query of (spark, tables_dir) that
applies its operator to a whole table.
"""
