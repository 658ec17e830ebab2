"""Helpers for converting between Arrow batches and NumPy within a task, in bounded chunks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield contiguous slices, each exceeding ``max_bytes`` by less than its last text's size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(flag_run_starts(chunk_ids)).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def position_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run, given a mask of run starts."""
    row_indices = np.arange(len(is_run_start))
    return row_indices - np.maximum.accumulate(row_indices * is_run_start)


def gather_ranges(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Concatenate ``values[offsets[i]:offsets[i + 1]]`` for each ``i`` in ``indices``."""
    starts = offsets[indices]
    sizes = offsets[indices + 1] - starts
    shifts = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return values[shifts + np.arange(len(shifts))]


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting them in small chunks."""
    for start in range(0, batch.num_rows, 64):
        yield from zip(
            *(column.to_pylist() for column in batch.slice(start, 64).columns)
        )
