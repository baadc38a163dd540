"""Vectorized conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa


def flatten_lists(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False),
        list_array.value_lengths().to_numpy(),
    )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(vectors)[0].reshape(-1, width)


def build_struct_lists(lengths: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a list<struct> array with the given list lengths from the flat arrays in `fields`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), structs)
