"""Structured Streaming jobs.

Each module has a ``start_*`` function, which takes streaming DataFrames from any source and an output
directory, and a ``read_*`` function that reads the output. The directory also holds the checkpoints, so a
restarted job resumes where it stopped. Without a trigger ``interval``, a job processes all available data
and stops. Functions that take ``(spark, data_dir)`` replay the standard tables through a job.
"""
