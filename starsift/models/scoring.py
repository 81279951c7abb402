"""Score Arrow batches of token lists against a weight matrix of bounded size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sum_per_list(
    lists: pa.Array, weight_indices: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """For each list, sum the rows of ``weights`` that correspond to its elements.

    ``weight_indices`` holds a row index for each element of the flattened lists. Null indices are skipped.
    """
    parent_indices = (
        pc.list_parent_indices(lists).filter(weight_indices.is_valid()).to_numpy()
    )
    element_weights = weights[weight_indices.drop_null().to_numpy()]
    return np.column_stack(
        [
            np.bincount(parent_indices, column, len(lists))
            for column in element_weights.T
        ]
    )
