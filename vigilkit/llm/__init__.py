"""Operators that turn a document table into training data: cleaning, deduplication, tokens, packing.

Every operator takes and returns DataFrames. ``jobs`` holds one ready-made job
``(spark, data_dir) -> DataFrame`` per operator.
"""
