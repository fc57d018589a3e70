"""NumPy and Arrow helpers for vectorised text processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of this size to keep temporary arrays within a few tens of megabytes.
CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so that each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the maximal runs of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def list_array(
    lengths: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of a text column. A single text is never split."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)[
            :-1
        ]
        for start, length in zip(*find_equal_runs(offsets // target_bytes)):
            yield batch.slice(start, length)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, weight_col: str, target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key_col`` so that ``weight_col`` sums to about ``target_weight``, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        key_starts = np.flatnonzero(changes(combined[key_col].to_numpy()))
        boundaries = key_starts[
            changes(
                lengths_to_offsets(combined[weight_col].to_numpy())[key_starts]
                // target_weight
            )
        ]
        for start, stop in pairwise(boundaries):
            yield combined.slice(start, stop - start)
        pending = [combined.slice(boundaries[-1])]
    yield from pending
