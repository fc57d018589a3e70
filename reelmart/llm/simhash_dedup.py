"""Cluster near-duplicate documents by SimHash, using an inverted index on fingerprint bytes.

Fingerprints that differ in at most d bits match in at least 8 - d of their eight bytes. Each distinct fingerprint is
indexed by its (position, byte) terms. Pairs that share a posting list are candidates, and those with at least 8 - d
matching byte positions are verified by Hamming distance.

A byte has only 256 values, so its posting lists grow with the corpus. The index therefore intersects as many lists as
needed to keep them short. No match is missed: the first n bytes shared by a matching pair lie within the first d + n
positions. Tasks emit only a spanning forest of the edges they find, rather than every pair in a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import split_batches, lengths_to_offsets, owners, concat_ranges
from reelmart.llm.frames import TEXT_BYTES, TEXT_DIGEST, eager_shuffle_cleanup
from reelmart.llm.hamming import (
    BLOCK_SIZE,
    compare_within_buckets,
    iter_candidate_pairs,
    weighted_simhash,
)
from reelmart.operators.graph import connected_components
from reelmart.operators.skew import summarise_keys
from reelmart.runtime.scratch import materialise, working_tables

_SEED = 42
_MEAN_LIST_LENGTH = 64


def near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    Text is lowercased (A-Z only) and split on ASCII whitespace. Text shorter than a shingle forms a single shingle.
    Null and blank texts have fingerprint 0 and are matched normally. Text length is unlimited, and tied bits are 0.
    Duplicate rows are preserved. ``component_id`` is null only if every ID in the component is null.
    """
    return _find_components(docs_df, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum ID (nulls last) in each ``near_duplicates`` cluster, preserving all columns.

    Ties are broken by text digest, then by the row's JSON representation.
    """
    canonical_agg = F.expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, digest, count)) AS kept"
    )
    with eager_shuffle_cleanup(docs_df.sparkSession), working_tables() as retain:
        counts_df = (
            _find_components(docs_df, shingle_words, max_distance)
            .groupBy("component", "doc_id", "digest")
            .count()
        )
        canonical_df = retain(
            counts_df.groupBy("component")
            .agg(canonical_agg)
            .select("kept.doc_id", "kept.digest", "kept.count")
        )
    keyed_df = docs_df.selectExpr(
        "struct(*) AS doc",
        "CAST(doc_id AS BIGINT) AS id",
        f"{TEXT_DIGEST} AS text_digest",
    )
    join_condition = F.expr("id <=> doc_id AND text_digest = digest")
    unique_df = keyed_df.join(
        canonical_df.where("count = 1").hint("shuffle_hash"),
        join_condition,
        "left_semi",
    )
    if (duplicate_keys_df := canonical_df.where("count > 1")).isEmpty():
        return unique_df.select("doc.*")
    duplicate_groups = keyed_df.join(
        duplicate_keys_df, join_condition, "left_semi"
    ).groupBy("id", "text_digest")
    deduped_df = duplicate_groups.agg(F.expr("min_by(doc, to_json(doc)) AS doc"))
    return unique_df.select("doc.*").union(deduped_df.select("doc.*"))


def build_similarity_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    n_terms: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (node, neighbour) edges with the same connectivity as all fingerprint pairs within ``max_distance``.

    Expects distinct fingerprints. Each index bucket intersects the posting lists of ``n_terms`` (position, byte) terms.
    """
    if not 0 <= max_distance <= 8 - n_terms <= 7:
        raise ValueError(
            "The distance must be 0 to 7 bits, and a list may intersect 1 to 8 - distance terms."
        )
    position_sets = combinations(range(max_distance + n_terms), n_terms)
    masks = np.array(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in position_sets
        ],
        np.uint64,
    )
    bucket_keys = [f"fingerprint & {mask}L" for mask in masks.view(np.int64)]
    compare_fn = partial(_spanning_edges, max_distance=max_distance)
    edges_df = compare_within_buckets(
        fingerprints_df,
        bucket_keys,
        compare_fn,
        "node long, neighbour long",
        block_size,
    )
    return edges_df.distinct()


def _find_components(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    texts_df = docs_df.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{TEXT_DIGEST} AS digest",
        f"{TEXT_BYTES} AS bytes",
    )
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    with eager_shuffle_cleanup(docs_df.sparkSession), working_tables() as retain:
        fingerprints_df = retain(
            texts_df.mapInArrow(
                fingerprint_fn, "doc_id long, digest binary, fingerprint long"
            )
        )
        summary = summarise_keys(
            fingerprints_df, ["fingerprint"], least_id=F.min("doc_id")
        )
        n_fingerprints, n_terms = summary.table.count(), 1
        while (
            n_terms < 8 - max_distance
            and n_fingerprints > _MEAN_LIST_LENGTH * 256**n_terms
        ):
            n_terms += 1
        components_df = connected_components(
            build_similarity_edges(
                summary.table.select("fingerprint"), max_distance, n_terms
            )
        )
        labelled_df = materialise(
            summary.table.join(
                materialise(components_df), F.expr("fingerprint = node"), "left"
            ).selectExpr(
                "fingerprint",
                "least_id",
                "coalesce(component, fingerprint) AS component",
            )
        )
        component_ids_df = summarise_keys(
            labelled_df, ["component"], component_id=F.min("least_id")
        ).attach(labelled_df)
        return summary.spread.join(
            fingerprints_df,
            retain(component_ids_df.select("fingerprint", "component", "component_id")),
        )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "bytes"):
        words_by_doc = [text.lower().split() for text in chunk["bytes"].to_pylist()]
        n_words = np.array(list(map(len, words_by_doc)), np.int64)
        # Append one space to every word so that each shingle is a contiguous slice of the buffer.
        buffer = b"".join(b" ".join(words) + b" " for words in words_by_doc if words)
        word_ends = np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32)

        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        first_word_idx = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
        doc_idx = owners(n_shingles)
        starts, stops = (
            np.append(0, word_ends + 1)[first_word_idx],
            word_ends[first_word_idx + np.minimum(n_words, shingle_words)[doc_idx] - 1],
        )
        shingles = [
            buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
            np.uint64,
            len(shingles),
        )
        fingerprints = pa.array(weighted_simhash(hashes, doc_idx, len(chunk)))
        yield chunk.drop_columns("bytes").append_column("fingerprint", fingerprints)


def _spanning_edges(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    fingerprints = tiles["fingerprint"].to_numpy()
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left_rows, right_rows in iter_candidate_pairs(tiles):
        diff_bits = (fingerprints[left_rows] ^ fingerprints[right_rows]).view(np.uint64)
        n_matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(n_matching_bytes >= 8 - max_distance)
        matches = candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        roots = _union_roots(
            roots, row_to_node[left_rows[matches]], row_to_node[right_rows[matches]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes[non_roots], "neighbour": nodes[roots[non_roots]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the pairs with union-find and return each node's root. The smaller root of a pair becomes the parent."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
