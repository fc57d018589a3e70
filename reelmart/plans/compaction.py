"""Storage maintenance as loads accumulate. These steps never change query results, so they can run on any schedule."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import functions as F

from reelmart.operators.dedup import last_per_key
from reelmart.reports.views import recent_facts
from reelmart.runtime.frames import run_concurrently
from reelmart.schema import FACT_DIGEST, Table
from reelmart.sources.store import (
    Replace,
    ReplaceParts,
    TableStore,
    Write,
    distinct_days,
)

log = logging.getLogger(__name__)

# A table or daily partition is compact if it has at most one file plus one more per SMALL_FILE_BYTES of data.
SMALL_FILE_BYTES = 16 << 20
TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class VacuumResult:
    """Files and bytes removed by a vacuum, and the size in bytes of each superseded folder left for manual cleanup."""

    n_files: int
    n_bytes: int
    left: dict[str, int]


def compact(store: TableStore, tables: Iterable[Table]) -> None:
    """Compact small files in one commit, rewriting each whole table or, if partitioned by day, only the affected days.

    Tables whose bucket count differs from the warehouse's current setting are also rewritten.
    """

    def plan_compaction(table: Table) -> Write | None:
        return (
            _plan_partition_compaction(store, table)
            if table.day_column
            else _plan_table_compaction(store, table)
        )

    if writes := list(
        filter(None, run_concurrently(store.spark, plan_compaction, tables))
    ):
        store.commit(writes)


def vacuum(store: TableStore) -> VacuumResult:
    """Remove folders left by deletes, overwrites and interrupted writes. Requires exclusive access to the warehouse.

    Only folders written by the current process are removed; those from earlier processes are reported. Active and
    external files are never touched, so a vacuum is safe to interrupt at any point.
    """
    n_files, n_bytes, remaining_folders = 0, 0, {}
    for name in store.superseded_folders():
        file_sizes = store.folder.data_files(
            location := f"{store.folder.uri}/{name}"
        ).values()
        if store.folder.remove_own(name):
            n_files = n_files + len(file_sizes)
            n_bytes = n_bytes + sum(file_sizes)
        else:
            remaining_folders[location] = sum(file_sizes)
    log.info(
        "freed %d files of %d bytes; %d bytes of earlier jobs can go too",
        n_files,
        n_bytes,
        sum(remaining_folders.values()),
    )
    return VacuumResult(n_files, n_bytes, remaining_folders)


def update_fact_digest(store: TableStore) -> None:
    """Store each movie's latest fact, so that views read this digest and later days instead of the full history."""
    latest_df = last_per_key(recent_facts(store), FACT_DIGEST.key, ["date_id"])
    store.commit([Replace(FACT_DIGEST, latest_df)], digested_version=store.version)


def _plan_table_compaction(store: TableStore, table: Table) -> Write | None:
    parts = store.parts(table)
    n_buckets = store.buckets(table)
    file_sizes = store.files(parts).values()
    is_compact = (
        len(parts) <= 1
        if n_buckets
        else len(file_sizes) <= 1 + sum(file_sizes) // SMALL_FILE_BYTES
    )
    if is_compact and all(part.buckets == n_buckets for part in parts):
        return None
    return Replace(
        table, store.read(table).repartition(1 + sum(file_sizes) // TARGET_FILE_BYTES)
    )


def _plan_partition_compaction(store: TableStore, table: Table) -> Write | None:
    """Plan a rewrite of fragmented partitions. Multi-day files are split by day only if that reduces the file count."""
    parts_by_day, parts_to_compact, target_file_counts = (
        store.parts_by_day(table),
        [],
        {},
    )
    if multi_day_parts := parts_by_day.pop(None, []):
        file_sizes, days = store.files(multi_day_parts).values(), distinct_days(
            store.read_parts(table, multi_day_parts), table.day_column
        )
        if len(file_sizes) > len(days) + sum(file_sizes) // SMALL_FILE_BYTES:
            parts_to_compact, target_file_counts = multi_day_parts, {
                str(day): 1 + sum(file_sizes) // len(days) // TARGET_FILE_BYTES
                for day in days
            }
    for day, parts in parts_by_day.items():
        file_sizes = store.files(parts).values()
        if (
            day in target_file_counts
            or len(file_sizes) > 1 + sum(file_sizes) // SMALL_FILE_BYTES
        ):
            parts_to_compact, target_file_counts[day] = (
                parts_to_compact + parts,
                target_file_counts.get(day, 1) + sum(file_sizes) // TARGET_FILE_BYTES,
            )
    if not parts_to_compact:
        return None
    map_args = (
        ", ".join(f"'{day}', {count}" for day, count in target_file_counts.items())
        or "'', 1"
    )
    file_number = F.expr(
        f"pmod(xxhash64({', '.join(table.key)}), map({map_args})[string({table.day_column})])"
    )
    compacted_df = store.read_parts(table, parts_to_compact).repartition(
        max(1, sum(target_file_counts.values())), table.day_column, file_number
    )
    return ReplaceParts(table, compacted_df, parts_to_compact, arranged=True)
