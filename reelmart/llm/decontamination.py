"""Detect benchmark contamination in training documents, including edited or partly paraphrased copies.

Rare word n-grams of the benchmark items serve as seeds. Only documents with n-grams that pass a Bloom filter of the
seeds are shuffled. Those n-grams are joined to the seeds, and when a document matches two seeds of an item, the
surrounding passages are aligned with it word by word (Smith and Waterman, 1981). Case, punctuation and whitespace are
ignored.

An n-gram is rare if its words are rare in the corpus and few other items contain it. Its own corpus frequency is not
used, because frequently copied items would then go undetected. Each filter keeps at least the rarer half of every
item's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import split_batches, list_array, find_true_runs
from reelmart.llm.frames import (
    TEXT_DIGEST,
    VALID_TEXT,
    eager_shuffle_cleanup,
    plan_digest_join,
    drop_by_digest,
)
from reelmart.llm.words import Words
from reelmart.operators.skew import plan_salting, summarise_keys
from reelmart.runtime.scratch import materialise, staged, working_tables

_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Number of hash buckets for word counts, and maximum Bloom filter size in bits (32 MB).
_WORD_BUCKETS, _MAX_FILTER_BITS = 1 << 20, 1 << 28
_FEW_ITEMS = 8
_LEAK_SCHEMA = "doc_id long, digest binary, item_id long, start long, stop long, score long, similarity double"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of ``seed_words`` words with ``seed_bits`` bits of information. An alignment scores 2 per
    matching word and -1 per substitution, insertion or deletion. It is a leak if it reaches ``min_similarity`` of the
    item's maximum score or the score of ``sure_words`` matches, but never below the score of ``min_words`` matches.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    min_similarity: float = 0.5
    min_words: int = 6
    sure_words: int = 13

    def least_score(self, item_length: int) -> float:
        return _MATCH * max(
            self.min_words, min(self.min_similarity * item_length, self.sure_words)
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per passage that aligns with an item of ``benchmark`` (item_id, text).

    The columns are ``doc_id``, the text's ``digest``, ``item_id``, ``start`` and ``stop`` in code points, ``score`` and
    ``similarity``. On either side, null, empty and too-short texts match nothing, and there is no maximum length. Items
    are deduplicated by text, keeping the lowest id. Duplicate documents are each reported, and ids may be null. When an
    item's alignments overlap in a document, the highest-scoring one is kept, with ties broken by earliest end.
    """
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"{TEXT_DIGEST} AS digest",
        f"{VALID_TEXT} AS text",
    )
    with eager_shuffle_cleanup(docs.sparkSession), working_tables() as retain:
        items = materialise(_tokenize_benchmark(benchmark))
        seeds = materialise(
            _select_seeds(items, _compute_word_information(texts, items), criteria)
        )
        with staged(
            docs.sparkSession, _bloom_filter_texts(texts, seeds, criteria)
        ) as prefiltered:
            candidates = materialise(_find_candidates(prefiltered, items, seeds))
            joined = plan_digest_join(prefiltered).join(
                prefiltered.drop("hits"), candidates
            )
            return retain(
                joined.mapInArrow(
                    partial(_align_candidates, criteria=criteria), _LEAK_SCHEMA
                )
            )


def report(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` and ``n_leaks``, with the item and span of its best match.

    ``similarity`` is that of the best match, or 0 if there is none.
    """
    leaks = find_leaks(docs, benchmark, criteria).drop("doc_id").distinct()
    best_match = F.expr(
        "min(struct(-similarity AS order, item_id, start, stop, similarity)) AS closest"
    )
    leak_stats = materialise(
        leaks.groupBy("digest").agg(F.count("*").alias("n_leaks"), best_match)
    )
    return (
        plan_digest_join(docs)
        .join(docs.selectExpr("doc_id", f"{TEXT_DIGEST} AS digest"), leak_stats, "left")
        .selectExpr(
            "doc_id",
            "n_leaks IS NOT NULL AS contaminated",
            "coalesce(n_leaks, 0L) AS n_leaks",
            "coalesce(closest.similarity, 0D) AS similarity",
            *("closest.item_id", "closest.start", "closest.stop"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents that contain a leak, preserving all columns."""
    return drop_by_digest(
        docs,
        materialise(find_leaks(docs, benchmark, criteria).select("digest").distinct()),
    )


def smith_waterman(
    item: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Iterator[tuple[int, int, int]]:
    """Yield non-overlapping local alignments as (score, start, stop) in the passage, highest score first.

    Each cell packs its score in the high bits and its alignment's start in the low bits, so no traceback is needed.
    Gaps along a row are computed as a running maximum, which lets numpy fill a whole row at once.
    """
    empty_row = np.arange(len(passage) + 1)
    gap_costs = -_GAP * empty_row << 32
    row = empty_row
    best_by_end = np.zeros(len(passage), np.int64)
    for word in item:
        is_match = passage == word
        diagonal = row[:-1] + np.where(is_match, _MATCH << 32, _MISMATCH << 32)
        np.maximum(best_by_end, diagonal, out=best_by_end, where=is_match)
        row = np.maximum(empty_row, row + (_GAP << 32))
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs

    scores = best_by_end >> 32
    starts = best_by_end & 0xFFFFFFFF
    covered = np.zeros(len(passage), bool)
    ends = np.flatnonzero(scores >= max(min_score, 1))
    for end in ends[np.argsort(-scores[ends], kind="stable")].tolist():
        if not covered[end] and not covered[starts[end] : end].any():
            covered[starts[end] : end + 1] = True
            yield int(scores[end]), int(starts[end]), end + 1


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = Words(chunk["text"].to_pylist())
            yield chunk.append_column(
                "words", list_array(words.counts, words.hashes.view(np.int64))
            )

    texts = benchmark.selectExpr(
        f"{TEXT_DIGEST} AS item", f"{VALID_TEXT} AS text", "item_id"
    )
    deduped = texts.groupBy("item", "text").agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    return deduped.mapInArrow(
        tokenize_batches, "item binary, text string, item_id long, words array<long>"
    )


def _compute_word_information(texts: DataFrame, items: DataFrame) -> np.ndarray:
    """Compute each benchmark word's self-information in bits from its corpus frequency, indexed by hash bucket."""
    bucket_df = (
        items.selectExpr("explode(words) AS word")
        .selectExpr(f"word & {_WORD_BUCKETS - 1} AS bucket")
        .distinct()
    )
    buckets = bucket_df.toArrow()["bucket"].to_numpy()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_BUCKETS + 1, np.int64)
        for chunk in split_batches(batches, "text"):
            np.add.at(counts, _hash_buckets(Words(chunk["text"].to_pylist())), 1)
        counts[-1], selected = counts.sum(), np.append(buckets, _WORD_BUCKETS)
        yield pa.record_batch({"bucket": selected, "uses": counts[selected]}).filter(
            counts[selected] > 0
        )

    sums = (
        texts.select("text")
        .mapInArrow(count_words, "bucket long, uses long")
        .groupBy("bucket")
        .sum("uses")
        .toArrow()
    )
    smoothed_counts = np.ones(_WORD_BUCKETS + 1)
    smoothed_counts[sums[0].to_numpy()] += sums[1].to_numpy()
    return np.log2(smoothed_counts[-1] / smoothed_counts[:-1]).astype(np.float32)


def _hash_buckets(words: Words) -> np.ndarray:
    return words.hashes.view(np.int64) & (_WORD_BUCKETS - 1)


def _select_seeds(
    items: DataFrame, word_bits: np.ndarray, criteria: LeakCriteria
) -> DataFrame:
    """Select each item's rare n-grams as ``seed``, with their first position (``place``) and the item's seed count."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = Words(chunk["text"].to_pylist())
            starts, hashes = words.ngrams(criteria.seed_words)
            item_indices, bits = words.owners[starts], word_bits[_hash_buckets(words)]
            yield pa.record_batch(
                {
                    "item": chunk["item"].take(item_indices),
                    "item_words": words.counts[item_indices],
                    "seed": hashes.view(np.int64),
                    "bits": sum(bits[starts + i] for i in range(criteria.seed_words)),
                    "place": starts - words.firsts[item_indices],
                }
            )

    schema = "item binary, item_words long, seed long, bits float, place long"
    ngrams = items.select("item", "text").mapInArrow(extract_ngrams, schema)
    deduped = materialise(
        ngrams.groupBy("item", "item_words", "seed", "bits").agg(
            F.min("place").alias("place")
        )
    )
    item_window = "OVER (PARTITION BY item)"
    return (
        summarise_keys(deduped, ["seed"])
        .attach(deduped)
        .selectExpr(
            "*",
            f"n_rows <= greatest({_FEW_ITEMS}, median(n_rows) {item_window}) AS in_few_items",
        )
        .where("in_few_items")
        .selectExpr(
            "*",
            f"bits >= least({criteria.seed_bits}D, median(bits) {item_window}) AS of_rare_words",
        )
        .where("of_rare_words")
        .selectExpr(
            "item", "item_words", "seed", "place", f"count(*) {item_window} AS n_seeds"
        )
    )


def _bloom_filter_texts(
    texts: DataFrame, seeds: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Keep texts with ``hits``: n-grams that pass a Bloom filter of the seeds, probed with both halves of the hash."""
    n_bits = min(1 << (1024 * seeds.count() + 64).bit_length(), _MAX_FILTER_BITS)
    seed_halves = seeds.selectExpr("explode(array(seed, shiftright(seed, 32))) AS half")
    bitmasks = seed_halves.groupBy(F.expr(f"shiftright(half & {n_bits - 1}, 6)"))
    bitmasks = bitmasks.agg(
        F.expr("bit_or(shiftleft(1L, CAST(half & 63 AS INT)))")
    ).toArrow()
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()

    def probe_filter(halves: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            bloom_filter.take((halves & (n_bits - 1)) >> 6) >> (halves & 63) & 1
        )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = Words(chunk["text"].to_pylist())
            starts, hashes = words.ngrams(criteria.seed_words)
            hit_indices = probe_filter(hashes := hashes.view(np.int64))
            hit_indices = hit_indices[probe_filter(hashes[hit_indices] >> 32)]
            text_indices = words.owners[starts[hit_indices]]
            positions = starts[hit_indices] - words.firsts[text_indices]
            hits = pa.StructArray.from_arrays(
                [hashes[hit_indices], positions], ["seed", "position"]
            )
            rows, n_hits = np.unique(text_indices, return_counts=True)
            yield chunk.take(rows).append_column("hits", list_array(n_hits, hits))

    return texts.mapInArrow(
        filter_batches,
        f"{texts.schema.toDDL()}, hits array<struct<seed: long, position: long>>",
    )


def _find_candidates(
    prefiltered: DataFrame, items: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Find the candidate items for each text. ``bands`` holds estimated match starts, in units of the item's length."""
    hits = prefiltered.selectExpr("doc_id", "digest", "inline(hits)")
    seed_matches = plan_salting(hits, ["seed"]).join(hits, seeds)
    pairs = seed_matches.groupBy("digest", "item").agg(
        F.expr("collect_set(floor((position - place) / item_words)) AS bands"),
        F.expr("min(place) < max(place) OR min(n_seeds) = 1 AS seeded_twice"),
    )
    candidate_pairs = materialise(pairs.where("seeded_twice"))
    with_words = plan_salting(candidate_pairs, ["item"]).join(candidate_pairs, items)
    return with_words.groupBy("digest").agg(
        F.expr("collect_list(struct(item_id, words, bands)) AS candidates")
    )


def _align_candidates(
    batches: Iterator[pa.RecordBatch], criteria: LeakCriteria
) -> Iterator[pa.RecordBatch]:
    column_names = ("item_id", "start", "stop", "score")
    for chunk in split_batches(batches, "text"):
        words = Words(chunk["text"].to_pylist())
        leaks = []
        hashes = words.hashes.view(np.int64)
        offsets = words.offsets
        for row, candidates in enumerate(chunk["candidates"]):
            for candidate in candidates.as_py():
                item = np.array(candidate["words"])
                for low, high in (
                    _candidate_ranges(candidate["bands"], len(item), words.counts[row])
                    + words.firsts[row]
                ):
                    for score, start, stop in smith_waterman(
                        item, hashes[low:high], criteria.least_score(len(item))
                    ):
                        span = (
                            offsets[low + start],
                            offsets[low + stop - 1] + words.lengths[low + stop - 1],
                        )
                        leaks.append(
                            (
                                row,
                                candidate["item_id"],
                                *span,
                                score,
                                score / (_MATCH * len(item)),
                            )
                        )
        if leaks:
            rows, *int_columns, similarity = zip(*leaks)
            result = chunk.select(["doc_id", "digest"]).take(list(rows))
            for name, values in zip(column_names, int_columns):
                result = result.append_column(name, pa.array(values, pa.int64()))
            yield result.append_column("similarity", pa.array(similarity))


def _candidate_ranges(
    bands: list[int], item_length: int, text_length: int
) -> np.ndarray:
    """Return the word ranges that could contain a match starting in these bands, padded by half an item at each end."""
    mask = np.zeros(text_length, bool)
    for band in bands:
        mask[
            max(0, band * item_length - item_length // 2) : (band + 2) * item_length
            + item_length // 2
        ] = True
    return np.column_stack(find_true_runs(mask))
