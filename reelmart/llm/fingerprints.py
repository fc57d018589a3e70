"""Weighted SimHash document fingerprints and near-duplicate search within a Hamming radius.

A text's terms are its word bigrams, with the first word paired with a start sentinel. Each distinct term adds or
subtracts its weight at each of 64 bits, according to its hash. Terms weigh more if they are long, and so likely rare,
or frequent in the text. A fingerprint depends only on its text and can be compared across corpora.

The search splits fingerprints into blocks. Two fingerprints within radius r differ in at most r blocks, so there is
one table for each combination of the remaining blocks, which are permuted to the front as its key (Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import GOLDEN_GAMMA, split_batches, find_equal_runs, mix64
from reelmart.llm.frames import eager_shuffle_cleanup
from reelmart.llm.hamming import (
    compare_within_buckets,
    iter_candidate_pairs,
    weighted_simhash,
)
from reelmart.llm.words import Words
from reelmart.operators.skew import summarise_keys
from reelmart.runtime.scratch import materialise, working_tables

_MAX_WEIGHTED_LETTERS = 16
_MEAN_LIST_LENGTH = 16
_MAX_LEADING_BLOCKS = 4


def fingerprint(text: Column) -> Column:
    """Compute the 64-bit SimHash of an entire text of any length. Null texts and texts without words give 0."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = split_batches(pa.table({"text": texts}).to_batches(), "text")
        fingerprints = [_simhash(chunk["text"].to_pylist()) for chunk in chunks]
        return pa.chunked_array(fingerprints, pa.int64()).combine_chunks()

    return F.arrow_udf(compute_fingerprints, "long")(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / 64


def find_pairs_within_radius(
    df: DataFrame, radius: int = 3, n_blocks: int | None = None
) -> DataFrame:
    """Return one (``fingerprint``, ``other``, ``distance``) row per pair of distinct fingerprints within the radius.

    Equal fingerprints are deduplicated rather than expanded into pairs, and nulls are dropped. ``n_blocks`` trades the
    number of tables against bucket size, and by default is derived from the number of distinct fingerprints.
    """
    fingerprints = materialise(df.select("fingerprint").dropna().distinct())
    keys, masks = _build_table_keys(fingerprints, radius, n_blocks)

    def emit_pairs(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = tiles["fingerprint"].to_numpy()
        for left, right, distance in _find_tile_matches(tiles, masks, radius):
            pairs = np.sort([values[left], values[right]], axis=0)
            yield pa.record_batch(
                {
                    "fingerprint": pairs[0],
                    "other": pairs[1],
                    "distance": distance.astype(np.int32),
                }
            )

    return compare_within_buckets(
        fingerprints, keys, emit_pairs, "fingerprint long, other long, distance int"
    )


def count_neighbours(
    df: DataFrame, radius: int = 3, n_blocks: int | None = None
) -> DataFrame:
    """Add ``n_neighbours``, the number of other rows whose ``fingerprint`` is within the radius.

    Duplicate rows count as neighbours, and a null fingerprint has none. An existing column of that name is replaced.
    Tasks aggregate the counts without materialising the pairs.
    """
    with eager_shuffle_cleanup(df.sparkSession), working_tables() as retain:
        rows = retain(df.drop("n_neighbours")).selectExpr(
            "struct(*) AS row", "fingerprint"
        )
        summary = summarise_keys(rows, ["fingerprint"])
        fingerprints = summary.table.where("fingerprint IS NOT NULL")
        keys, masks = _build_table_keys(fingerprints, radius, n_blocks)
        count_matches = partial(_count_tile_neighbours, masks=masks, radius=radius)
        near_counts = compare_within_buckets(
            fingerprints, keys, count_matches, "fingerprint long, n_rows long"
        )
        all_counts = near_counts.union(
            fingerprints.selectExpr("fingerprint", "n_rows - 1")
        )
        totals = retain(
            all_counts.groupBy("fingerprint").agg(F.sum("n_rows").alias("total"))
        )
    return summary.spread.join(rows, totals, "left").selectExpr(
        "row.*", "coalesce(total, 0L) AS n_neighbours"
    )


def _simhash(texts: Sequence[str]) -> np.ndarray:
    words = Words(texts)
    prev_hashes = np.roll(words.hashes, 1)
    prev_lengths = np.roll(words.lengths, 1)
    text_starts = words.firsts[words.counts > 0]
    prev_hashes[text_starts], prev_lengths[text_starts] = 0, 0
    terms = mix64(prev_hashes * GOLDEN_GAMMA + words.hashes)

    order = np.argsort(terms + words.owners.astype(np.uint64))
    run_starts, frequency = find_equal_runs(terms[order], words.owners[order])
    distinct = order[run_starts]
    term_lengths = np.minimum(prev_lengths + words.lengths, _MAX_WEIGHTED_LETTERS)[
        distinct
    ]
    return weighted_simhash(
        terms[distinct],
        words.owners[distinct],
        len(texts),
        term_lengths * np.frexp(frequency)[1],
    )


def _build_table_keys(
    fingerprints: DataFrame, radius: int, n_blocks: int | None
) -> tuple[list[str], np.ndarray]:
    """Build each table's SQL key (the permuted fingerprint's leading bits) and the mask of the bits that key uses."""
    if n_blocks is None:
        needed_bits = (fingerprints.count() // _MEAN_LIST_LENGTH).bit_length()
        valid_counts = (
            n
            for n in range(1, _MAX_LEADING_BLOCKS)
            if 64 * n >= needed_bits * (radius + n)
        )
        n_blocks = radius + next(valid_counts, _MAX_LEADING_BLOCKS)
    if not 0 <= radius < n_blocks <= 64:
        raise ValueError("Need 0 <= radius < n_blocks <= 64.")
    blocks = [
        (low, high - low)
        for low, high in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    keys, masks = [], []
    for key_blocks in combinations(blocks, n_blocks - radius):
        key = "0L"
        for low, width in key_blocks:
            block = f"shiftrightunsigned(shiftleft(fingerprint, {64 - low - width}), {64 - width})"
            key = f"shiftleft({key}, {width}) | {block}"
        keys.append(key)
        masks.append(sum(((1 << width) - 1) << low for low, width in key_blocks))
    return keys, np.array(masks, np.uint64)


def _find_tile_matches(
    tiles: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left row indices, right row indices and distances of pairs within the radius.

    To avoid duplicates, a pair is emitted only for the first table in which its keys match.
    """
    values = tiles["fingerprint"].to_numpy().view(np.uint64)
    table_ids = tiles["table"].to_numpy()
    for left, right in iter_candidate_pairs(tiles):
        diff_bits = values[left] ^ values[right]
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        matches = matches[
            (diff_bits[matches, None] & masks == 0).argmax(axis=1)
            == table_ids[left[matches]]
        ]
        if len(matches):
            yield left[matches], right[matches], np.bitwise_count(diff_bits[matches])


def _count_tile_neighbours(
    tiles: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    row_counts = tiles["n_rows"].to_numpy()
    n_neighbours = np.zeros(len(tiles), np.int64)
    for left, right, _ in _find_tile_matches(tiles, masks, radius):
        np.add.at(n_neighbours, left, row_counts[right])
        np.add.at(n_neighbours, right, row_counts[left])
    yield pa.record_batch(
        {"fingerprint": tiles["fingerprint"], "n_rows": n_neighbours}
    ).filter(n_neighbours > 0)
