"""NumPy and Arrow helpers for vectorized batch processing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Processing a slice takes about 20 bytes of memory per byte of text.
SLICE_BYTES = 2 * 2**20


class Ragged(NamedTuple):
    """Ragged array of flat values and offsets: list `i` is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list array, which must not contain nulls."""
        return cls(
            to_numpy(pc.list_flatten(list_array)),
            lengths_to_offsets(pc.list_value_length(list_array)),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), self.lengths()
        )

    def lists(self) -> Iterator[np.ndarray]:
        """Iterate over the lists as array views."""
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def cut(self, start: int, stop: int) -> "Ragged":
        """Slice the lists in `[start, stop)` without copying their values."""
        offsets = self.bounds[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def distinct(self) -> "Ragged":
        """Return a copy with each list deduplicated and sorted in ascending order."""
        sorted_lists = Ragged(self.values.copy(), self.bounds)
        for values in sorted_lists.lists():
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.bounds] = True
        return sorted_lists.keep(is_first[:-1])

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter each list using a boolean `mask` over the flat values."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def expand(self, replacements: "Ragged") -> "Ragged":
        """Flat-map each list, replacing value `v` with the elements of list `v` in `replacements`."""
        gathered = Ragged.from_arrow(replacements.to_arrow().take(self.values))
        return Ragged(gathered.values, gathered.bounds[self.bounds])


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array, copying only when necessary."""
    return column.to_numpy(zero_copy_only=False)


def binary_to_ragged(column: pa.Array) -> Ragged:
    """Convert a string or binary column with no nulls to a ragged array of bytes."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_to_binary(ragged: Ragged) -> pa.BinaryArray:
    """Convert each list's raw bytes to a single binary value."""
    offsets_buffer = pa.array(
        ragged.bounds * ragged.values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(ragged.values))
    return pa.Array.from_buffers(
        pa.binary(), len(ragged.bounds) - 1, [None, offsets_buffer, data]
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray | pa.Array) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches evenly by `text` size, exceeding `target_bytes` by at most one document."""
    for batch in filter(len, batches):
        end_offsets = lengths_to_offsets(pc.binary_length(batch["text"]))[1:]
        num_slices = end_offsets[-1] // target_bytes + 1
        for start, stop in pairwise(
            find_run_offsets(end_offsets * num_slices // (end_offsets[-1] + 1))
        ):
            yield batch[start:stop]
    # Python workers are reused across tasks and would otherwise retain peak memory while idle.
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches to group boundaries and yield each batch with its group offsets.

    Input must be sorted by the numeric `keys`. Unlike Spark's grouped map functions, this yields
    thousands of small groups at once.
    """
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        offsets = find_run_offsets(*(to_numpy(batch[key]) for key in keys))
        pending_group = batch[offsets[-2] :]
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
