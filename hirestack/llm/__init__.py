"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

Each module holds one operator on DataFrames and a ``(spark, tables_dir)`` function that applies
it to a folder of Parquet tables.
"""
