"""Operators for preparing text corpora: deduplication, filtering, search and packing.

Every operator takes DataFrames and returns one; the functions of
``(spark, sf_dir)`` in the same modules apply them to the stored tables.
"""
