"""Conversion of Arrow position lists to NumPy arrays, for vectorized checks over a batch of rings."""

import numpy as np
import pyarrow as pa


def flatten_positions(lines: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a batch of position lists into an (n, 2) array of x and y, and return it with the list offsets."""
    positions = lines.flatten()
    ordinates = positions.values.to_numpy()
    offsets = positions.offsets.to_numpy()[: len(positions)]
    lengths = lines.value_lengths().fill_null(0).to_numpy()
    return np.column_stack(
        [ordinates[offsets], ordinates[offsets + 1]]
    ), np.concatenate([[0], np.cumsum(lengths)])
