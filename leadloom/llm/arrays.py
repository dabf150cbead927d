"""NumPy and Arrow helpers for ragged arrays, stored as flat arrays in which each row's values are contiguous."""

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every row."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = (values ^ (values >> np.uint64(31))) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` consecutive ``hashes``."""
    num_windows = max(0, len(hashes) - width + 1)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return mix_hash64(combined)


def build_struct_lists(sizes: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build one list of structs per row from the row sizes and a flat array for each field."""
    values = pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
