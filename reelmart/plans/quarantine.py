"""Lenient load that quarantines invalid documents individually, since a run of millions always contains some."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import collect_distinct_timestamps, to_utc_date
from reelmart.operators.merge import absent_rows
from reelmart.operators.normalise import staged_rows
from reelmart.operators.validation import (
    VIOLATIONS_TYPE,
    is_invalid,
    filter_valid_documents,
    with_violations,
)
from reelmart.plans import journal
from reelmart.runtime.frames import count_rows
from reelmart.runtime.scratch import materialise_in_small_tasks, staged
from reelmart.runtime.settings import use_small_tasks
from reelmart.schema import (
    DIM_DATE,
    DIM_MOVIE,
    FACT_MOVIE_DAILY,
    LOADED_TABLES,
    MOVIE_DOCUMENTS,
    Table,
    struct_of,
)
from reelmart.sources.store import Append, TableStore

log = logging.getLogger(__name__)

QUARANTINE = Table(
    "quarantine",
    struct_of(MOVIE_DOCUMENTS.schema, faults=VIOLATIONS_TYPE),
    key=("fetch_id",),
)


def load_within_calendar(store: TableStore, documents: DataFrame) -> list[datetime]:
    """Merge the runs whose date is in the calendar and return the rejected runs, for which nothing is written."""
    runs = collect_distinct_timestamps(documents, "run_ts")
    calendar = store.read(DIM_DATE).where(
        F.col("date_id").isin([run.date() for run in runs])
    )
    calendar_days = {day for (day,) in calendar.select("date_id").collect()}
    rejected_runs = [run for run in runs if run.date() not in calendar_days]
    for run in rejected_runs:
        log.error(
            "run %s refused: the calendar lacks %s; extend it and offer the run again",
            run,
            run.date(),
        )
    merge_runs(store, documents, [run for run in runs if run.date() in calendar_days])
    return rejected_runs


def merge_runs(
    store: TableStore, documents: DataFrame, runs: Collection[datetime]
) -> None:
    """Merge the runs' valid documents, listed or not, and quarantine the invalid ones in full with their violations.

    Runs may arrive out of order or across several batches; the result is the same as merging everything at once.
    """
    if not runs:
        return
    incoming = documents.where(F.col("run_ts").isin(*runs))
    with use_small_tasks(store.spark), staged(
        store.spark, with_violations(incoming)
    ) as validated:
        change_set = journal.apply_runs(store, validated.where("faults IS NULL"), runs)
        to_quarantine = absent_rows(
            store.read(QUARANTINE),
            validated.where("faults IS NOT NULL"),
            QUARANTINE.key,
        )
        store.commit(
            [*change_set.writes, Append(QUARANTINE, to_quarantine)], **change_set.notes
        )


def load_valid_documents(store: TableStore, documents: DataFrame) -> DataFrame:
    """Merge all runs without checking the calendar and return the ``summarise_merge`` report."""
    before = store.snapshot()
    merge_runs(store, documents, collect_distinct_timestamps(documents, "run_ts"))
    return summarise_merge(before, store, documents)


def summarise_merge(
    before: TableStore, after: TableStore, documents: DataFrame
) -> DataFrame:
    """Return each table's row counts before and after the merge, and how many source keys were inserted or matched."""
    source_rows = {
        table: staged_rows(filter_valid_documents(documents), table)
        for table in LOADED_TABLES
    }
    source_rows[QUARANTINE] = documents.where(is_invalid())
    counts = count_rows(
        "table_name",
        rows_before={table.name: before.read_verbatim(table) for table in source_rows},
        rows_supplied={
            table.name: df.select(*table.key).distinct()
            for table, df in source_rows.items()
        },
        rows_after={table.name: after.read_verbatim(table) for table in source_rows},
    )
    counts = materialise_in_small_tasks(counts)
    return counts.withColumn(
        "rows_inserted", F.expr("rows_after - rows_before")
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_inserted",
        "rows_supplied - rows_inserted AS rows_matched",
        "rows_after",
    )


def summarise_runs(store: TableStore, documents: DataFrame) -> DataFrame:
    """Return the movie, fact and quarantine counts for each input run, and whether its date is in the calendar."""
    calendar = store.read(DIM_DATE)
    movie_counts = (
        store.read(DIM_MOVIE)
        .groupBy(F.col("updated_at").alias("run_ts"))
        .agg(F.count("*").alias("n_movies"))
    )
    fact_counts = (
        store.read(FACT_MOVIE_DAILY)
        .groupBy("date_id")
        .agg(F.count("*").alias("n_facts"))
    )
    quarantine_counts = (
        store.read(QUARANTINE)
        .groupBy("run_ts")
        .agg(F.count("*").alias("n_quarantined"))
    )
    return materialise_in_small_tasks(
        documents.select("run_ts", to_utc_date("run_ts").alias("date_id"))
        .distinct()
        .join(calendar.selectExpr("date_id", "true AS accepted"), "date_id", "left")
        .join(movie_counts, "run_ts", "left")
        .join(fact_counts, "date_id", "left")
        .join(quarantine_counts, "run_ts", "left")
        .fillna(0)
        .fillna(False)
        .drop("date_id")
        .withColumn("calendar_end", calendar.agg(F.max("date_id")).scalar())
    )
