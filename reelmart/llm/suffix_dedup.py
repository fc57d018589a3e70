"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWT).

A *window* is the substring of ``min_bytes`` bytes at a given position. The suffix array of a whole corpus does not fit
on one machine, so Spark first shuffles candidate duplicate windows to the same task:

1. Each window has an *anchor*, a content-defined substring, so equal windows have equal anchors and adjacent windows
   usually share one. A window whose anchor is unique cannot be a duplicate.
2. An anchor's *home* is the bucket of its first occurrence. Runs of windows with the same home bucket are extracted
   and routed there together, so copies of a text are shuffled as long substrings (*pieces*).
3. Each task distributes its pieces across shards, computes the BWT of each shard and merges the results. An interval
   of rows with a longest common prefix (LCP) of at least ``min_bytes`` is a duplicate window. Hashes are used only
   for partitioning; matches are determined by this exact comparison.

An oversized home bucket is split into sub-partitions called *lanes*. Each lane finds its own duplicates and forwards
one occurrence of each window to the next iteration, which uses whole windows as anchors. This repeats until no bucket
is oversized. Joins on skewed text or anchor keys are salted.

A word count does not correspond to a fixed byte length, so passages of ``min_words`` words need a separate search.
It follows the same steps, with words instead of bytes as the *symbols* of a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelmart.llm import bwt
from reelmart.llm.arrays import (
    GOLDEN_GAMMA,
    split_batches,
    find_equal_runs,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_true_runs,
    rebatch_by_key,
)
from reelmart.llm.frames import (
    TEXT_BYTES,
    TEXT_DIGEST,
    key_by_digest,
    eager_shuffle_cleanup,
    plan_digest_join,
)
from reelmart.operators.skew import SaltingPlan, summarise_keys
from reelmart.runtime.frames import get_fixed_partition_count, union_all
from reelmart.runtime.scratch import (
    materialise,
    materialise_with_metrics,
    release,
    staged,
    working_tables,
)

# Texts are split into segments of this many windows, which bounds the length of a piece.
_SEGMENT_SIZE = 8192
_ANCHOR_BATCH_BYTES = 1 << 16
_ANCHOR_BATCH_ROWS = 1 << 16
_SHARD_SYMBOLS = 50_000
_TASK_BYTES = 8 << 20
# Nominal bytes per word, used to size segments and lanes regardless of actual word length.
_WORD_BYTES = 8
_ANCHOR_COLUMNS = [
    "digest",
    "origin",
    "start",
    "stop",
    "start_byte",
    "stop_byte",
    "anchor",
    "occurrences",
]


class _WindowConfig(NamedTuple):
    """Window size in symbols, nominal bytes per symbol, and the functions that extract anchors and symbols."""

    size: int
    symbol_bytes: int
    anchor_batches: Callable[..., Iterator[pa.RecordBatch]]
    symbols: Callable[[bytes, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    lane_bytes: int = 1 << 17,
    report_words: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` UTF-8 byte spans (start, stop) and ``kept`` bytes.

    A byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs at another position, in the
    same or a different text. All occurrences are removed, so duplicate rows of at least that length lose their whole
    text. Null and empty texts have empty ``removed`` and ``kept`` values, and texts may be of any length. IDs are
    passed through and may be null or duplicated. ``lane_bytes`` is the approximate amount of text merged at once; it
    does not affect the result.

    If ``report_words`` is set, a ``passages`` column holds the spans ``strip_repeats`` finds for that ``min_words``.
    These spans are only reported and do not affect the other columns.
    """
    annotated = _with_spans(
        docs.select("doc_id", "text"), min_bytes, lane_bytes, report_words
    )
    return annotated.selectExpr(
        "doc.doc_id",
        "CAST(length(bytes) AS BIGINT) AS n_bytes",
        "removed",
        f"CAST({_remove_spans_sql('removed')} AS BINARY) AS kept",
        *([] if report_words is None else ["passages"]),
    )


def strip_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    lane_bytes: int = 1 << 17,
    min_words: int | None = None,
    spare: DataFrame | None = None,
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from ``text``, preserving all rows and columns.

    Spans are expanded to character boundaries, so texts remain valid UTF-8. Null texts remain null.

    If ``min_words`` is set, every sequence of that many words that also occurs elsewhere in the input is removed too,
    regardless of its byte length. Words are delimited by any kind and amount of ASCII whitespace. Spans in ``spare``
    are exempt from this word-level rule; its rows hold a text's ``digest`` and ``start`` and ``stop`` in code points.
    """

    def align_sql(position: str, step: int) -> str:
        is_continuation = "substring(bytes, at + 1, 1) BETWEEN X'80' AND X'BF'"
        return f"aggregate(array(1, 2, 3), {position}, (at, nth) -> IF(at > 0 AND {is_continuation}, at + {step}, at))"

    widened = f"transform(removed, s -> struct({align_sql('s.start', -1)} AS start, {align_sql('s.stop', 1)} AS stop))"
    annotated = _with_spans(docs, min_bytes, lane_bytes, min_words, spare)
    if min_words is not None:
        bounds = {
            f"{field}s": F.expr(f"sort_array(removed.{field} || passages.{field})")
            for field in ("start", "stop")
        }
        annotated = annotated.withColumns(bounds).withColumn(
            "removed", F.expr(_merge_intervals_sql("starts", "stops"))
        )
    annotated = annotated.withColumn("widened", F.expr(widened))
    text = F.expr(f"IF(size(widened) = 0, doc.text, {_remove_spans_sql('widened')})")
    return annotated.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def repeated_spans(
    docs: DataFrame, min_bytes: int = 400, lane_bytes: int = 1 << 17
) -> DataFrame:
    """Return the ``digest`` and maximal duplicate byte spans (``removed``) of each distinct text that has any."""
    return _repeated_spans(docs, plan_digest_join(docs), min_bytes, lane_bytes)


def _repeated_spans(
    docs: DataFrame, salting_plan: SaltingPlan, min_bytes: int, lane_bytes: int
) -> DataFrame:
    if not 8 <= min_bytes <= lane_bytes // 8 or lane_bytes > bwt.MAX_ROWS // 8:
        raise ValueError(
            f"Need 8 <= min_bytes <= lane_bytes / 8 and lane_bytes <= {bwt.MAX_ROWS // 8}."
        )
    return _repeated_windows(
        docs,
        salting_plan,
        _WindowConfig(min_bytes, 1, _byte_anchor_batches, _byte_symbols),
        lane_bytes,
    )


def _repeated_passages(
    docs: DataFrame, salting_plan: SaltingPlan, min_words: int, lane_bytes: int
) -> DataFrame:
    if not 8 <= min_words <= lane_bytes // (8 * _WORD_BYTES):
        raise ValueError(f"Need 8 <= min_words <= lane_bytes / {8 * _WORD_BYTES}.")
    windows = _WindowConfig(min_words, _WORD_BYTES, _word_anchor_batches, _word_symbols)
    return _repeated_windows(docs, salting_plan, windows, lane_bytes).withColumnRenamed(
        "removed", "passages"
    )


def _repeated_windows(
    docs: DataFrame, salting_plan: SaltingPlan, windows: _WindowConfig, lane_bytes: int
) -> DataFrame:
    passages = docs.where(F.octet_length("text") >= windows.size).selectExpr(
        f"{TEXT_DIGEST} AS digest", "0L AS origin", f"{TEXT_BYTES} AS bytes"
    )
    lane_size = lane_bytes // windows.symbol_bytes
    anchor_size = max(8, windows.size // 2)
    windows_per_bucket = _SEGMENT_SIZE // windows.symbol_bytes
    span_dfs = []
    with eager_shuffle_cleanup(docs.sparkSession), working_tables() as keep:
        while True:
            runs, n_bytes = _partition_runs(
                passages, windows, anchor_size, windows_per_bucket, lane_size
            )
            results, metrics = materialise_with_metrics(
                _search_repeats(
                    _pieces(passages, runs, salting_plan), n_bytes, windows, lane_bytes
                ),
                passages=F.count("bytes"),
            )
            release(runs)
            span_dfs.append(results.where("bytes IS NULL"))
            if not metrics["passages"]:
                return keep(_merge_spans(union_all(span_dfs)))
            passages = results.where("bytes IS NOT NULL").selectExpr(
                "digest", "start AS origin", "bytes"
            )
            # Limit the distinct windows per bucket so that a lane forwards at most a quarter of its size.
            anchor_size, windows_per_bucket = windows.size, lane_size // (
                4 * windows.size
            )


def _with_spans(
    docs: DataFrame,
    min_bytes: int,
    lane_bytes: int,
    min_words: int | None = None,
    spare: DataFrame | None = None,
) -> DataFrame:
    """Return each row as a ``doc`` struct with ``bytes``, ``removed`` and, if ``min_words`` is set, ``passages``."""
    salting_plan = plan_digest_join(docs)
    spans = _repeated_spans(docs, salting_plan, min_bytes, lane_bytes)
    columns = ["coalesce(removed, array()) AS removed"]
    if min_words is not None:
        word_spans = _repeated_passages(docs, salting_plan, min_words, lane_bytes)
        passages_sql = "passages"
        if spare is not None:
            exempt_spans = spare.groupBy("digest").agg(
                F.expr("collect_set(struct(start, stop)) AS spared")
            )
            word_spans = word_spans.join(
                exempt_spans.hint("shuffle_hash"), "digest", "left"
            )
            passages_sql = _subtract_spans_sql(passages_sql, "spared")
        spans = spans.join(word_spans, "digest", "full")
        columns.append(f"coalesce({passages_sql}, array()) AS passages")
    # Spans grow with the corpus, so never broadcast them. A shuffle hash join also avoids sorting the texts.
    return salting_plan.join(
        key_by_digest(docs), spans.hint("shuffle_hash"), "left"
    ).selectExpr("doc", "CAST(coalesce(doc.text, '') AS BINARY) AS bytes", *columns)


def _subtract_spans_sql(spans: str, exclusions: str) -> str:
    """Build SQL that subtracts ``exclusions`` (in code points of ``doc.text``) from ``spans`` (in bytes)."""
    start, stop = (
        f"octet_length(left(doc.text, h.{field})) AS {field}"
        for field in ("start", "stop")
    )
    byte_exclusions = (
        f"transform(coalesce({exclusions}, array()), h -> struct({start}, {stop}))"
    )
    before = "named_struct('start', s.start, 'stop', least(s.stop, hole.start))"
    after = "named_struct('start', greatest(s.start, hole.stop), 'stop', s.stop)"
    remaining = f"filter(flatten(transform(parts, s -> array({before}, {after}))), part -> part.start < part.stop)"
    return f"aggregate({byte_exclusions}, {spans}, (parts, hole) -> {remaining})"


def _remove_spans_sql(spans: str) -> str:
    """Build SQL that concatenates the bytes outside the sorted spans. The resulting string may be invalid UTF-8."""
    starts = f"array_prepend({spans}.stop, 0L)"
    stops = f"array_append({spans}.start, CAST(length(bytes) AS BIGINT))"
    return f"array_join(zip_with({starts}, {stops}, (a, z) -> CAST(substring(bytes, a + 1, z - a) AS STRING)), '')"


def _merge_intervals_sql(starts: str, stops: str) -> str:
    """Build SQL to merge intervals from separately sorted bounds. A start past the previous stop marks a gap."""
    merged_starts = (
        f"filter({starts}, (start, i) -> i = 0 OR start > get({stops}, i - 1))"
    )
    merged_stops = f"filter({stops}, (stop, i) -> i = size({stops}) - 1 OR get({starts}, i + 1) > stop)"
    return f"zip_with({merged_starts}, {merged_stops}, (start, stop) -> named_struct('start', start, 'stop', stop))"


def _merge_spans(spans: DataFrame) -> DataFrame:
    bounds = [
        F.sort_array(F.collect_list(field)).alias(f"{field}s")
        for field in ("start", "stop")
    ]
    return (
        spans.groupBy("digest")
        .agg(*bounds)
        .selectExpr("digest", f"{_merge_intervals_sql('starts', 'stops')} AS removed")
    )


def _partition_runs(
    passages: DataFrame,
    windows: _WindowConfig,
    anchor_size: int,
    windows_per_bucket: int,
    lane_size: int,
) -> tuple[DataFrame, int]:
    """Assign each run of candidate duplicate windows a ``lane``, and return the runs and their total byte size.

    The ``crowded`` column flags runs whose home bucket is split across multiple lanes.
    """
    extract_anchors = partial(windows.anchor_batches, windows.size, anchor_size)
    schema = ", ".join(
        f"{name} {'binary' if name == 'digest' else 'long'}" for name in _ANCHOR_COLUMNS
    )
    with staged(
        passages.sparkSession, passages.mapInArrow(extract_anchors, schema)
    ) as anchors:
        home_bucket = F.expr(
            f"min(shiftleft(xxhash64(digest), 24) ^ (start div {windows_per_bucket}))"
        )
        shared_anchors = summarise_keys(
            anchors,
            ["anchor"],
            having="n_rows > 1",
            n_rows=F.sum("occurrences"),
            home=home_bucket,
        )
        # Duplicate texts produce identical rows, so salting needs the file name and row index to distribute them.
        anchors_with_ids = anchors.selectExpr(
            "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS place"
        )
        runs = materialise(
            _coalesce_windows(shared_anchors.attach(anchors_with_ids), windows)
        )
    lane_counts = summarise_keys(
        runs, ["home"], n_lanes=F.ceil(F.sum("n_symbols") / lane_size)
    )
    assigned_runs = lane_counts.attach(runs).selectExpr(
        *("digest", "origin", "start", "n_bytes", "n_symbols"),
        "xxhash64(home, pmod(xxhash64(digest, start), n_lanes)) AS lane",
        "n_lanes > 1 AS crowded",
    )
    assigned_runs, metrics = materialise_with_metrics(
        assigned_runs, n_bytes=F.sum("n_bytes")
    )
    release(shared_anchors.table, runs, lane_counts.table)
    return assigned_runs, metrics["n_bytes"] or 0


def _coalesce_windows(anchors: DataFrame, windows: _WindowConfig) -> DataFrame:
    """Merge adjacent windows that share a home bucket, within each segment of each distinct passage.

    The returned ``start`` values are byte offsets.
    """
    segments = anchors.groupBy(
        "digest", "origin", F.expr(f"start div {_SEGMENT_SIZE // windows.symbol_bytes}")
    )
    parts = segments.agg(
        F.expr(
            "sort_array(collect_set(struct(start, stop, home, start_byte, stop_byte))) AS parts"
        )
    )
    first_parts = "filter(parts, (p, i) -> NOT (get(parts, i - 1).stop <=> p.start AND get(parts, i - 1).home <=> p.home))"
    last_parts = "filter(parts, (p, i) -> NOT (get(parts, i + 1).start <=> p.stop AND get(parts, i + 1).home <=> p.home))"
    sizes = f"z.stop_byte - a.start_byte AS n_bytes, z.stop - a.start + {windows.size - 1} AS n_symbols"
    run = f"struct(a.start_byte AS start, {sizes}, a.home AS home)"
    return parts.selectExpr(
        "digest",
        "origin",
        f"inline(zip_with({first_parts}, {last_parts}, (a, z) -> {run}))",
    )


def _pieces(
    passages: DataFrame, runs: DataFrame, salting_plan: SaltingPlan
) -> DataFrame:
    """Extract the ``bytes`` of each run, deduplicating across identical texts and counting them in ``copies``."""
    piece_bytes = F.expr("substring(bytes, start - origin + 1, n_bytes) AS bytes")
    hinted_runs = runs.withColumnRenamed("origin", "run_origin").hint("shuffle_hash")
    joined = salting_plan.join(passages, hinted_runs).where("origin = run_origin")
    # Grouping by a single struct does not reuse the join's partitioning, so Spark can still split skewed partitions.
    group_key = F.struct(
        "lane", "crowded", "digest", "start", "n_bytes", "n_symbols", piece_bytes
    ).alias("piece")
    return (
        joined.groupBy(group_key)
        .agg(F.count("*").alias("copies"))
        .select("piece.*", "copies")
    )


def _search_repeats(
    pieces: DataFrame, n_bytes: int, windows: _WindowConfig, lane_bytes: int
) -> DataFrame:
    """Return duplicate spans (with null ``bytes``) and passages from oversized buckets that need another iteration."""
    n_tasks = max(
        1,
        ceil(n_bytes / _TASK_BYTES),
        min(get_fixed_partition_count(pieces.sparkSession), n_bytes // lane_bytes),
    )
    lanes = pieces.repartition(n_tasks, "lane").sortWithinPartitions(
        "lane", "digest", "start"
    )
    search = partial(
        _search_lanes, windows=windows, lane_size=lane_bytes // windows.symbol_bytes
    )
    return lanes.mapInArrow(
        search, "digest binary, start long, stop long, bytes binary"
    )


def _byte_anchor_batches(
    min_bytes: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows (``start``, ``stop``) that share an ``anchor``, with its occurrence count in each run."""
    for batch in batches:
        texts = [memoryview(text.as_buffer()) for text in batch["bytes"]]
        n_segments = np.array(
            [(len(text) - min_bytes) // _SEGMENT_SIZE + 1 for text in texts], np.int64
        )
        rows, offsets = (
            owners(n_segments),
            concat_ranges(np.zeros_like(n_segments), n_segments) * _SEGMENT_SIZE,
        )
        segments = [
            texts[row][offset : offset + _SEGMENT_SIZE + min_bytes - 1]
            for row, offset in zip(rows, offsets)
        ]
        offsets += batch["origin"].to_numpy()[rows]

        buffer, n_buffered = [], 0
        for first, count in zip(
            *find_equal_runs(
                lengths_to_offsets(list(map(len, segments)))[:-1] // _ANCHOR_BATCH_BYTES
            )
        ):
            buffer.append(
                _find_anchors(segments[first : first + count], min_bytes, anchor_bytes)
            )
            buffer[-1][0] += first
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= _ANCHOR_BATCH_ROWS or first + count == len(segments):
                segment_ids, start, stop, anchor, occurrences = np.hstack(buffer)
                keys = (
                    batch.select(["digest", "origin"]).take(rows[segment_ids]).columns
                )
                start = start + offsets[segment_ids]
                stop = stop + offsets[segment_ids]
                columns = [
                    *keys,
                    start,
                    stop,
                    start,
                    stop + min_bytes - 1,
                    anchor,
                    occurrences,
                ]
                yield pa.record_batch(columns, _ANCHOR_COLUMNS)
                buffer, n_buffered = [], 0


def _find_anchors(
    segments: list[memoryview], min_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return a (5, n_runs) array: segment index, start and stop within it, anchor hash and occurrence count.

    A window's anchor starts at the candidate position whose eight bytes have the minimum hash (leftmost on ties).
    """
    text = b"".join(segments)
    offsets = lengths_to_offsets(list(map(len, segments)))
    byte_ngrams = np.ndarray(len(text) - 7, "<u8", text, strides=1).copy()
    minimizers = _find_minimizers(
        byte_ngrams * GOLDEN_GAMMA, min_bytes - anchor_bytes + 1
    )

    windows = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    run_starts, n_windows = find_equal_runs(minimizers.take(windows))
    starts = windows[run_starts]
    columns = np.append(np.arange(0, anchor_bytes - 8, 8), anchor_bytes - 8)
    positions = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
    parts = sliding_window_view(byte_ngrams, anchor_bytes - 7)[
        positions[:, None], columns
    ]
    hashes = (
        mix64(parts + columns.astype(np.uint64) * GOLDEN_GAMMA)
        .sum(axis=1)
        .view(np.int64)
    )

    segment_ids = np.searchsorted(offsets, starts, "right") - 1
    first_idx, occurrences = find_equal_runs(segment_ids, hashes)
    start = starts[first_idx] - offsets[segment_ids[first_idx]]
    return np.stack(
        [
            segment_ids[first_idx],
            start,
            start + np.add.reduceat(n_windows, first_idx),
            hashes[first_idx],
            occurrences,
        ]
    )


def _word_anchor_batches(
    min_words: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of word windows, indexed from their passage's origin, using the minimum hash as the anchor."""
    for batch in split_batches(batches, "bytes"):
        texts = batch["bytes"].to_pylist()
        text = b" ".join(texts)
        offsets = lengths_to_offsets([len(part) + 1 for part in texts])
        word_starts, word_ends = _word_spans(text)
        first_words = np.searchsorted(word_starts, offsets)
        n_windows = np.maximum(np.diff(first_words) - min_words + 1, 0)
        if not n_windows.any():
            continue
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.split()), np.uint64, len(word_starts)
        )
        hashes = _sliding_reduce(
            word_hashes, anchor_words, lambda left, right: mix64(left) + right
        )

        origins = batch["origin"].to_numpy()
        rows = owners(n_windows)
        windows = concat_ranges(first_words[:-1], n_windows)
        positions = (
            _find_minimizers(hashes, min_words - anchor_words + 1).take(windows)
            & 0xFFFFFFFF
        ).astype(np.int64)
        window_ids = concat_ranges(origins, n_windows)
        segment_ids = window_ids // (_SEGMENT_SIZE // _WORD_BYTES)
        run_starts, lengths = find_equal_runs(segment_ids, positions)
        anchors = hashes[positions[run_starts]].view(np.int64)
        first_idx, occurrences = find_equal_runs(
            rows[run_starts], segment_ids[run_starts], anchors
        )

        first = run_starts[first_idx]
        last = first + np.add.reduceat(lengths, first_idx) - 1
        shift = (origins - offsets[:-1])[rows[first]]
        keys = batch.select(["digest", "origin"]).take(rows[first]).columns
        byte_range = (
            word_starts[windows[first]] + shift,
            word_ends[windows[last] + min_words - 1] + shift,
        )
        columns = [
            *keys,
            window_ids[first],
            window_ids[last] + 1,
            *byte_range,
            anchors[first_idx],
            occurrences,
        ]
        yield pa.record_batch(columns, _ANCHOR_COLUMNS)


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's minimum hash prefix (high 32 bits) packed with its first position (low 32 bits)."""
    return _sliding_reduce(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64), width, np.minimum
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The ranges combined in the last step may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in ``text.split()``."""
    codes = np.frombuffer(text, np.uint8)
    return find_true_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))


def _byte_symbols(
    text: bytes, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return byte symbols and their start and end offsets, including a separator symbol after each piece."""
    offsets = np.arange(len(text) + 1)
    return np.frombuffer(text, np.uint8).astype(np.uint16), offsets[:-1], offsets[1:]


def _word_symbols(
    text: bytes, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word symbols and offsets in the ``_byte_symbols`` format. Dictionary encoding rules out collisions."""
    word_ids = (
        pa.array(text.split(), pa.large_binary()).dictionary_encode().indices.to_numpy()
    )
    return tuple(
        np.insert(column, np.cumsum(lengths), 0)
        for column in (word_ids, *_word_spans(text))
    )


def _search_lanes(
    batches: Iterator[pa.RecordBatch], windows: _WindowConfig, lane_size: int
) -> Iterator[pa.RecordBatch]:
    for pieces in rebatch_by_key(batches, "lane", "n_symbols", lane_size):
        # Round-robin assignment spreads duplicates across shards, so each shard sorts in few passes.
        n_shards = min(
            len(pieces), ceil(pieces["n_symbols"].to_numpy().sum() / _SHARD_SYMBOLS)
        )
        shard_ids = np.arange(len(pieces)) % n_shards
        pieces = pieces.take(np.argsort(shard_ids, kind="stable"))
        lengths = pieces["n_symbols"].to_numpy()
        offsets = lengths_to_offsets(lengths + 1)
        text = b" ".join([*pieces["bytes"].to_pylist(), b""])
        symbols, symbol_starts, symbol_ends = windows.symbols(text, lengths)
        shifts = (
            pieces["start"].to_numpy()
            - lengths_to_offsets(pieces["n_bytes"].to_numpy() + 1)[:-1]
        )

        is_duplicate, is_first = _compare_windows(
            symbols, offsets, np.bincount(shard_ids), windows.size
        )
        is_duplicate |= np.repeat(pieces["copies"].to_numpy() > 1, lengths + 1)
        should_forward = is_first & np.repeat(
            pieces["crowded"].to_numpy(zero_copy_only=False), lengths + 1
        )
        out_of_bounds = concat_ranges(
            offsets[1:] - windows.size, np.full(len(pieces), windows.size)
        )
        for mask in (is_duplicate, should_forward):
            mask[out_of_bounds] = False
            starts, stops = find_true_runs(mask)
            piece_ids = np.searchsorted(offsets, starts, "right") - 1
            starts, stops, shift = (
                symbol_starts[starts],
                symbol_ends[stops + windows.size - 2],
                shifts[piece_ids],
            )
            passages = [
                text[start:stop] if mask is should_forward else None
                for start, stop in zip(starts, stops)
            ]
            columns = [
                pieces["digest"].take(piece_ids),
                starts + shift,
                stops + shift,
                pa.array(passages, pa.binary()),
            ]
            yield pa.record_batch(columns, ["digest", "start", "stop", "bytes"])


def _compare_windows(
    text: np.ndarray, offsets: np.ndarray, pieces_per_shard: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over positions: whether the window is duplicated, and whether this is its first occurrence."""
    shard_ends = offsets[np.cumsum(pieces_per_shard)]
    symbols = text + 2
    symbols[offsets[1:] - 1] = 1
    symbols[shard_ends - 1] = 0
    merged = bwt.merge_shards(
        [bwt.transform(shard) for shard in np.split(symbols, shard_ends[:-1])], size
    )

    intervals = np.flatnonzero(merged.common_prefixes < size)
    sizes = np.diff(intervals, append=len(symbols))
    is_duplicate, is_first = np.zeros((2, len(symbols)), bool)
    is_duplicate[merged.positions] = np.repeat(sizes > 1, sizes)
    is_first[np.minimum.reduceat(merged.positions, intervals)] = True
    return is_duplicate, is_first
