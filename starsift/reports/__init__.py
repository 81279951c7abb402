"""Read-only reports on reviews, products and reviewers.

Each module exposes its reports as DataFrame transformations. Functions that take ``(spark, data_dir)``
run them on the standard tables in a data directory.
"""
