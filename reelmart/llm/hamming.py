"""Shared helpers for SimHash indexes: fingerprint computation and pairwise comparison within buckets of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import find_equal_runs, lengths_to_offsets, rebatch_by_key
from reelmart.operators.skew import summarise_keys
from reelmart.runtime.frames import get_fixed_partition_count

# A bucket of k^2 * BLOCK_SIZE rows is split into k blocks, which are compared pairwise. Both the size of a block and
# its replication factor therefore grow only with the square root of the bucket size.
BLOCK_SIZE = 256
_CHUNK_ROWS = 1 << 15

_SIGNS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def weighted_simhash(
    hashes: np.ndarray,
    group_ids: np.ndarray,
    n_groups: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Compute each group's signed 64-bit SimHash as the weighted bitwise majority of its hashes (integer weights)."""
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    offsets = group_ids * 256
    histograms = [
        np.bincount(offsets + octets[:, i], weights, n_groups * 256).reshape(-1, 256)
        for i in range(8)
    ]
    bits = (
        np.hstack(
            [np.einsum("vo,ob->vb", histogram, _SIGNS) for histogram in histograms]
        )
        > 0
    )
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def as_hex(column: str) -> str:
    """Build SQL that formats a fingerprint as 16 lowercase hexadecimal digits."""
    return f"lower(lpad(hex({column}), 16, '0'))"


def compare_within_buckets(
    fingerprints: DataFrame,
    bucket_keys: Sequence[str],
    compare: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to one bucket per key, and run ``compare`` on batches of complete tiles.

    A tile is a small bucket or a pair of blocks from a large one, which spreads a skewed bucket across many tasks.
    Batches have the columns of ``fingerprints`` and the key's index as ``table``; ``iter_candidate_pairs`` yields
    their pairs.
    """
    postings = fingerprints.selectExpr(
        "*", f"posexplode(array({', '.join(bucket_keys)})) AS (`table`, list_key)"
    )
    large_buckets = summarise_keys(
        postings, ["table", "list_key"], having=f"n_rows > {block_size}"
    )
    sizes = large_buckets.table.selectExpr(
        "`table`", "list_key", f"ceil(sqrt(n_rows / {block_size})) AS n_blocks"
    )
    blocks = large_buckets.spread.join(postings, sizes, "left").selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), coalesce(n_blocks, 1)) AS block",
        "explode(sequence(0L, coalesce(n_blocks, 1) - 1)) AS other",
    )
    tile = "xxhash64(`table`, list_key, least(block, other), greatest(block, other)) AS tile"
    tiles = blocks.selectExpr(
        *fingerprints.columns,
        "`table`",
        tile,
        "CAST(sign(block - other) AS TINYINT) AS side",
    )
    sorted_tiles = tiles.repartition(
        get_fixed_partition_count(fingerprints.sparkSession), "tile"
    ).sortWithinPartitions("tile", "side")

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_key(batches, "tile", "one", _CHUNK_ROWS):
            yield from compare(chunk)

    return sorted_tiles.withColumn("one", F.lit(1)).mapInArrow(compare_batches, schema)


def iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (left, right) row indices of all candidate pairs, with each left row appearing at most once per step.

    Rows of a tile's lower block (side -1) are paired with those of its upper block (side 1). Rows of a single-block
    tile (side 0) are paired with each other.
    """
    side = tiles["side"].to_numpy()
    starts, lengths = find_equal_runs(tiles["tile"].to_numpy())
    n_lower = np.diff(lengths_to_offsets(side < 0)[np.append(starts, len(side))])
    left = np.flatnonzero(side <= 0)
    right = np.maximum(left + 1, np.repeat(starts + n_lower, lengths)[left])
    ends = np.repeat(starts + lengths, lengths)[left]
    while (active := right < ends).any():
        left = left[active]
        right = right[active]
        ends = ends[active]
        yield left, right
        right = right + 1
