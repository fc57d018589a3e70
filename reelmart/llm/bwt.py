"""Burrows-Wheeler transforms (BWT) of small shards, merged into one suffix array and longest common prefix (LCP) array.

The merge refines an interleave of the shards' rows (Holt and McMillan, "Merging of multi-string BWTs with
applications", 2014) and derives LCP values from blocks of rows with equal prefixes (Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm", 2017). Those algorithms advance one symbol per pass. This
implementation uses prefix doubling, so a depth of 400 bytes takes nine passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import lengths_to_offsets

# Two ranks and a row index must fit in one 64-bit sort key.
MAX_ROWS = 1 << 21


class Shard(NamedTuple):
    """A text's BWT and suffix array: the preceding symbol and start position of each sorted rotation."""

    bwt: np.ndarray
    positions: np.ndarray


class MergedShards(NamedTuple):
    """The sorted rotations of all shards: each one's start position and its LCP with the previous rotation."""

    positions: np.ndarray
    common_prefixes: np.ndarray


def transform(symbols: np.ndarray) -> Shard:
    """Compute the BWT by sorting ever longer prefixes. Symbols must be below ``MAX_ROWS``, and the last one unique."""
    size = len(symbols)
    rank = symbols.astype(np.int64)
    depth = 1
    n_ranks = int(symbols.max()) + 1
    while True:
        rank_bits = n_ranks.bit_length()
        ranks_per_key = (63 - size.bit_length()) // rank_bits
        key = rank.copy()
        for i in range(1, ranks_per_key):
            key <<= rank_bits
            key |= np.roll(rank, -i * depth)
        order, rank = _sort_and_rank(key, "quicksort")
        depth = depth * ranks_per_key
        n_ranks = int(rank[order[-1]]) + 1
        if n_ranks == size:
            return Shard(symbols[order - 1], order)


def merge_shards(shards: Sequence[Shard], depth: int) -> MergedShards:
    """Merge the shards' rotations by their first ``depth`` symbols, capping LCP values at ``depth``.

    Positions are offsets into the concatenated shard texts. Only the BWTs are compared, never the texts, and rows
    keep their relative order within a shard, so each pass merges one sorted run of keys per shard.
    """
    offsets = lengths_to_offsets([len(shard.bwt) for shard in shards])
    size = int(offsets[-1])
    if size >= MAX_ROWS:
        raise ValueError(
            f"Cannot merge {size} rows at once; the limit is {MAX_ROWS - 1}."
        )

    # The inverse last-to-first (LF) mapping gives the row of the rotation that starts one symbol later.
    successors = np.concatenate(
        [
            np.argsort(shard.bwt, kind="stable") + base
            for shard, base in zip(shards, offsets)
        ]
    )
    first_symbols = np.concatenate([shard.bwt for shard in shards]).take(successors)
    interleave, rank = _sort_and_rank(first_symbols.astype(np.int64), "stable")

    passes = []
    while 1 << len(passes) <= depth:
        passes.append((rank.astype(np.int32), successors))
        interleave, rank = _sort_and_rank(
            rank << size.bit_length() | rank.take(successors), "stable"
        )
        successors = successors.take(successors)

    positions = np.concatenate(
        [shard.positions + base for shard, base in zip(shards, offsets)]
    )
    return MergedShards(
        positions.take(interleave), _compute_lcp(interleave, rank, passes, depth)
    )


def _sort_and_rank(key: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in key order and each row's dense rank. A stable sort merges presorted runs."""
    index_bits = len(key).bit_length()
    key <<= index_bits
    key |= np.arange(len(key))
    key.sort(kind=kind)
    order = key & ((1 << index_bits) - 1)
    key >>= index_bits
    rank = np.zeros_like(key)
    rank[order[1:]] = np.cumsum(key[1:] != key[:-1])
    return order, rank


def _compute_lcp(
    interleave: np.ndarray,
    rank: np.ndarray,
    passes: list[tuple[np.ndarray, np.ndarray]],
    depth: int,
) -> np.ndarray:
    """Compute the LCP of adjacent rows by binary lifting: rows with equal rank in a pass advance by its depth."""
    boundaries = np.flatnonzero(np.diff(rank.take(interleave))) + 1
    left = interleave.take(boundaries - 1)
    right = interleave.take(boundaries)
    lcp = np.zeros(len(boundaries), np.int32)
    for level, (level_rank, successors) in reversed(list(enumerate(passes))):
        matches = np.flatnonzero(level_rank.take(left) == level_rank.take(right))
        lcp[matches] += 1 << level
        left[matches], right[matches] = successors.take(
            left.take(matches)
        ), successors.take(right.take(matches))
    lengths = np.full(len(interleave), depth, np.int32)
    lengths[0], lengths[boundaries] = 0, np.minimum(lcp, depth)
    return lengths
