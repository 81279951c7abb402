"""Block-partitioned vectors, stored as one row per block with the values serialized as raw bytes."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

VECTOR_SCHEMA = "block int, values binary"


def pack(arrays: Iterable[np.ndarray], dtype: type = np.float64) -> pa.Array:
    """Serialize arrays into a binary column with one row per array."""
    return pa.array(
        [np.asarray(values, dtype).tobytes() for values in arrays], pa.binary()
    )


def unpack(column: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Deserialize a binary column into one concatenated array, skipping null rows."""
    return np.frombuffer(
        b"".join(row.as_buffer() for row in column if row.is_valid), dtype
    )


def vector_block(key: tuple, values: np.ndarray) -> pa.Table:
    """Build a single-row table holding the vector block for a grouping key."""
    return pa.table({"block": pa.array(key), "values": pack([values])})
