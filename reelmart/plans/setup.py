"""Warehouse initialisation and calendar (date dimension) maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import add_years, date_parts
from reelmart.plans import journal
from reelmart.plans.load import LOAD_LOG, LOAD_PROBLEMS
from reelmart.runtime.scratch import new_scratch_folder
from reelmart.schema import DIM_DATE, DIM_MOVIE, FACT_ARCHIVE, WAREHOUSE_TABLES
from reelmart.sources.store import Append, Replace, TableStore, Write

YEARS_BACK = 3
YEARS_AHEAD = 2


def build_calendar(spark: SparkSession, today: date) -> DataFrame:
    """Build the calendar rows from three years before ``today`` to two years after it, inclusive."""
    dates = F.sequence(
        add_years(F.lit(today), -YEARS_BACK), add_years(F.lit(today), YEARS_AHEAD)
    )
    return spark.tvf.explode(dates).toDF("date_id").withColumns(date_parts("date_id"))


def extend_calendar(store: TableStore, today: date) -> None:
    """Add the absent days of the calendar around ``today``. A run dated outside the calendar cannot be loaded."""
    if writes := _plan_calendar_writes(store, today):
        store.commit(writes)


def initialise(store: TableStore, today: date) -> None:
    """Create the calendar and any missing tables (empty). Keeps existing rows, so it is safe before every load."""
    missing = [
        table
        for table in WAREHOUSE_TABLES
        if table is not DIM_DATE and not store.has(table)
    ]
    if writes := [
        Replace(table, store.read_verbatim(table)) for table in missing
    ] + _plan_calendar_writes(store, today):
        store.commit(writes)


def set_bucket_count(store: TableStore, n_buckets: int) -> None:
    """Bucket future writes of movies, links and the digest by movie into ``n_buckets``; 0 disables bucketing.

    Loads and views then shuffle only new rows, provided that there are at least as many buckets as shuffle
    partitions. Existing tables remain readable as they are, and ``compaction.compact`` converts them.
    """
    if n_buckets < 0:
        raise ValueError(f"the number of buckets cannot be {n_buckets}")
    if n_buckets != store.buckets(DIM_MOVIE):
        store.commit([], buckets=n_buckets)


def create_scratch_clone(
    spark: SparkSession, folder: str, today: date | None = None
) -> TableStore:
    """Clone a warehouse to a scratch folder for a dry run. If it has no calendar, add one around ``today``, if set."""
    tables = (*WAREHOUSE_TABLES, FACT_ARCHIVE, LOAD_LOG, LOAD_PROBLEMS, *journal.TABLES)
    clone = TableStore(spark, folder).clone(
        new_scratch_folder(spark, "warehouse"), tables
    )
    if today is not None and not clone.has(DIM_DATE):
        extend_calendar(clone, today)
    return clone


def create_deep_copy(spark: SparkSession, folder: str, target: str) -> TableStore:
    """Copy the tables in ``folder``, deduplicated, to a new warehouse that shares no files with the source."""
    source = TableStore(spark, folder)
    store = TableStore(spark, target)
    if store.version:
        raise FileExistsError(f"{target} holds a store already")
    store.commit(
        [
            Replace(table, source.read(table).distinct())
            for table in filter(source.has, WAREHOUSE_TABLES)
        ]
    )
    return store


def _plan_calendar_writes(store: TableStore, today: date) -> list[Write]:
    dates = build_calendar(store.spark, today)
    if not store.has(DIM_DATE):
        return [Replace(DIM_DATE, dates)]
    missing_dates = dates.join(store.read(DIM_DATE), "date_id", "left_anti")
    return [] if missing_dates.isEmpty() else [Append(DIM_DATE, missing_dates)]
