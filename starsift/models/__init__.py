"""Statistical models of ratings, helpfulness, text and customers, all fitted on the executors.

Each module exposes a DataFrame API for its model. Functions that take ``(spark, data_dir)`` fit the model to the
standard tables in a data directory; prediction functions hold out recent reviews from training.
"""
