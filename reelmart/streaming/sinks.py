"""Exactly-once streaming sinks for a table store.

Each micro-batch's writes are committed atomically with its batch ID, so a batch that Spark replays after a failure
is detected and leaves the store unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelmart.operators.dedup import last_per_key
from reelmart.runtime.scratch import staged
from reelmart.runtime.settings import session_defaults
from reelmart.schema import INT, LONG, Table, struct_of
from reelmart.sources.store import Part, ReplaceParts, TableStore, Write, distinct_days

# State grows with the catalogue, so use RocksDB to keep it on disk instead of on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Number of appended parts a table, day partition or bucket can accumulate before a batch compacts the small ones.
COMPACT_AFTER = 32
BUCKET_COLUMN = "slice"


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or updated rows, paired with a function that builds the writes for each micro-batch.

    Every read of a micro-batch recomputes the stream's operators, so ``publish`` receives a materialised copy
    unless ``reads_once`` is set. The optional ``prepare`` step enriches the batch before it is published.
    """

    changes: DataFrame
    publish: Callable[[TableStore, DataFrame], list[Write]]
    reads_once: bool = False
    prepare: Callable[[TableStore, DataFrame], DataFrame] | None = None

    def start(self, folder: str, **trigger) -> StreamingQuery:
        """Start or resume writing to the store in ``folder``, which also holds the stream's checkpoint.

        ``trigger`` is passed to ``DataStreamWriter.trigger``. By default, the job processes available data and stops.
        """
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.commit_batch(folder, batch_df, batch_id)
            )
            .option("checkpointLocation", f"{folder}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
        )
        with session_defaults(self.changes.sparkSession, _STATE_STORE_DEFAULTS):
            return writer.start()

    def commit_batch(self, folder: str, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch, skipping the writes if it is a replay of the last committed batch."""
        store = TableStore(self.changes.sparkSession, folder)
        last_batch_id = store.notes.get("last_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{folder} is at batch {last_batch_id}, but its checkpoint only at {batch_id}"
            )
        if batch_id == last_batch_id:
            # The output is already committed, but stateful operators only save their state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        with (
            nullcontext(batch_df) if self.reads_once else staged(store.spark, batch_df)
        ) as df:
            with (
                staged(store.spark, self.prepare(store, df))
                if self.prepare
                else nullcontext(df)
            ) as prepared_df:
                store.commit(self.publish(store, prepared_df), last_batch=batch_id)


def select_parts_to_compact(
    store: TableStore, table: Table, min_parts: int
) -> list[Part]:
    """Select the small parts to compact in each day partition or bucket that has at least ``min_parts`` parts.

    The largest part is excluded while it exceeds all the others combined and more than two remain. This size-tiered
    compaction aims to at least double a row's part size, so each row is rewritten a logarithmic number of times.
    """
    selected = []
    for parts in store.parts_by_day(table).values():
        if len(parts) >= min_parts:
            part_sizes = sorted(
                (sum(store.files([part]).values()), index)
                for index, part in enumerate(parts)
            )
            while len(part_sizes) > 2 and 2 * part_sizes[-1][0] > sum(
                size for size, _ in part_sizes
            ):
                part_sizes.pop()
            selected += [parts[index] for _, index in part_sizes]
    return selected


def add_bucket_column(df: DataFrame, key: tuple[str, ...], n_slices: int) -> DataFrame:
    """Add the key's hash bucket as a ``slice`` column, which can partition a table in place of a day column."""
    return df.withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(*key), F.lit(n_slices)).cast("int")
    )


class Changelog:
    """A keyed merge-on-read table: micro-batches append their changed rows, and reads return the latest row per key.

    This keeps write cost proportional to batch size. Superseded rows are dropped when small parts are compacted.
    If ``n_slices`` is set, key lookups read only the buckets that those keys hash to.
    """

    def __init__(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...],
        compact_after: int = COMPACT_AFTER,
        n_slices: int = 0,
    ):
        self.key = key
        self.compact_after = compact_after
        self.n_slices = n_slices
        storage_schema = struct_of(
            schema, version=LONG, **({BUCKET_COLUMN: INT} if n_slices else {})
        )
        self.table = Table(
            name,
            storage_schema,
            (*key, "version"),
            day_column=BUCKET_COLUMN if n_slices else None,
        )

    def read(self, store: TableStore, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to ``keys``."""
        buckets = (
            distinct_days(self._sliced(keys), BUCKET_COLUMN)
            if keys is not None and self.n_slices
            else None
        )
        df = store.read(self.table, buckets)
        if keys is not None:
            df = df.join(keys, list(self.key), "left_semi")
        return last_per_key(df, self.key, ["version"]).drop("version", BUCKET_COLUMN)

    def fed_by(self, changes_df: DataFrame) -> StreamJob:
        """Create a job that writes a stream of changed rows to this changelog."""
        return StreamJob(changes_df, self.publish, reads_once=True)

    def publish(self, store: TableStore, changes_df: DataFrame) -> list[Write]:
        """Build the write that appends the changed rows and compacts small parts once the threshold is reached."""
        df = self._sliced(changes_df).withColumn(
            "version", F.lit(store.version + 1).cast("long")
        )
        if small_parts := select_parts_to_compact(
            store, self.table, self.compact_after
        ):
            combined_df = store.read_parts(self.table, small_parts).unionByName(
                df.select(self.table.columns)
            )
            df = last_per_key(combined_df, self.key, ["version"])
        return [ReplaceParts(self.table, df, small_parts)]

    def _sliced(self, df: DataFrame) -> DataFrame:
        return add_bucket_column(df, self.key, self.n_slices) if self.n_slices else df


def apply_watermark(
    df: DataFrame, event_time_column: str, max_delay: str | None
) -> DataFrame:
    """Let Spark evict state and drop rows older than ``max_delay`` (e.g. "7 days"). If None, keep all late rows."""
    return df if max_delay is None else df.withWatermark(event_time_column, max_delay)
