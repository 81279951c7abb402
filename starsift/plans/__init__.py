"""Batch jobs that read reviews and write datasets.

Each module exposes functions that accept arbitrary DataFrames and paths. Its ``(spark, data_dir)``
entry points run those functions on the standard tables in a data directory, write to a new directory under
``spark.checkpoint.dir`` and return the result.
"""
