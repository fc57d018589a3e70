"""Temporary configuration overrides for a caller-owned Spark session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Session config is shared across threads, so an override is unset only when the last block using it exits.
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_SETTINGS_LOCK = Lock()

_SMALL_TASK_SETTINGS = {
    # Spark sizes tasks by compressed bytes, but warehouse rows are 10 to 30 times larger in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Let a task write to a few date partitions concurrently instead of sorting all its rows by date first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply config defaults for the duration of a block, skipping keys that the user has already set."""
    with _SETTINGS_LOCK:
        managed_keys = [
            key
            for key in defaults
            if _override_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, defaults[key])
            _override_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in managed_keys:
                _override_ref_counts[spark, key] -= 1
                if not _override_ref_counts[spark, key]:
                    del _override_ref_counts[spark, key]
                    spark.conf.unset(key)


def use_small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition sizes within a block, so that larger inputs produce more tasks rather than larger ones."""
    return session_defaults(spark, _SMALL_TASK_SETTINGS)
