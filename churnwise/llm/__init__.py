"""Corpus preparation for language-model training: cleaning, dedup, mixing and packing.

Every operator takes and returns Spark DataFrames.  The functions that take
``(spark, root)`` apply an operator to the stored tables ``<root>/<name>.parquet``.
"""
