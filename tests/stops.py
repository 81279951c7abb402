"""Fault injection for simulating job failures during Parquet writes."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class SimulatedFailure(Exception):
    """A job failure injected by a test."""


@contextmanager
def stopping_in(dataset: str, finished: bool = False):
    """Raise ``SimulatedFailure`` on the next write to the ``dataset`` directory, after its data files are written.

    The ``_SUCCESS`` marker is written only if ``finished`` is true.
    """
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, *args, **kwargs):
        if dataset not in path.split("/")[-2:]:
            return original_write(writer, path, *args, **kwargs)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finished),
            path,
            *args,
            **kwargs,
        )
        raise SimulatedFailure(f"stopped on purpose in {path}")

    with patch.object(DataFrameWriter, "parquet", write_then_fail):
        yield
