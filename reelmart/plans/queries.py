"""Dry runs of the batch jobs against a data folder.

Each function takes a folder of landed and warehouse tables, runs its job on a scratch clone of the warehouse
tables, and returns the job's output or report. The input folder is never modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import collect_distinct_timestamps
from reelmart.functions.text import is_blank
from reelmart.operators.normalise import with_item_key
from reelmart.operators.validation import filter_valid_documents
from reelmart.plans import (
    compaction,
    deletes,
    export,
    incremental,
    load,
    quarantine,
    scheduled,
    setup,
)
from reelmart.plans.enrich import enrich
from reelmart.reports import crawl
from reelmart.runtime.frames import count_rows, union_all
from reelmart.runtime.scratch import new_scratch_folder
from reelmart.schema import (
    API_RESPONSES,
    CATALOGUE_FACETS,
    CONTINENT_CSV,
    DIM_COMPANY,
    DIM_COUNTRY,
    DIM_DATE,
    DIM_GENRE,
    DIM_MOVIE,
    DISCOVERY_PAGES,
    FACETS,
    FACT_ARCHIVE,
    FACT_MOVIE_DAILY,
    LOADED_TABLES,
    MOVIE_DOCUMENTS,
)
from reelmart.sources.continent_file import write_lines
from reelmart.sources.landed import Crawl, read_landed
from reelmart.sources.store import TableStore

# Default reference date for generating a calendar when the folder has none; covers 2022-01-31 to 2027-01-31.
SETUP_DAY = date(2025, 1, 31)


def _read_raw_crawl(spark: SparkSession, folder: str) -> Crawl:
    return Crawl.from_responses(read_landed(spark, folder, API_RESPONSES))


def _read_valid_documents(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_documents(read_landed(spark, folder, MOVIE_DOCUMENTS))


def _prepare_continent_file(spark: SparkSession, folder: str) -> str:
    path = new_scratch_folder(spark, "continents")
    write_lines(read_landed(spark, folder, CONTINENT_CSV), path)
    return path


def extend_calendar(
    spark: SparkSession, folder: str, first_day: date = date(2024, 2, 29)
) -> DataFrame:
    """Build the calendar around ``first_day``, extend it around the latest fact date, and flag the ``added`` days."""
    store = setup.create_scratch_clone(spark, folder)
    setup.extend_calendar(store, first_day)
    original_dates = store.read(DIM_DATE).selectExpr("date_id", "false AS added")
    if (
        latest_fact_date := store.read(FACT_MOVIE_DAILY)
        .agg(F.max("date_id"))
        .first()[0]
    ):
        setup.extend_calendar(store, latest_fact_date)
    return (
        store.read(DIM_DATE)
        .join(original_dates, "date_id", "left")
        .fillna({"added": True})
    )


def load_summary(
    spark: SparkSession, folder: str, today: date = SETUP_DAY
) -> DataFrame:
    """Report what each pending run of raw API responses would load, or why it would be rejected."""
    return load.validate_pending_runs(
        setup.create_scratch_clone(spark, folder, today), _read_raw_crawl(spark, folder)
    ).report()


def load_problems(
    spark: SparkSession, folder: str, today: date = SETUP_DAY
) -> DataFrame:
    """Return the listed movies each pending run of raw API responses would skip, and any causes for rejection."""
    batch = load.validate_pending_runs(
        setup.create_scratch_clone(spark, folder, today), _read_raw_crawl(spark, folder)
    )
    return batch.problems().drop("run_day")


def refetch_queue(
    spark: SparkSession, folder: str, today: date = SETUP_DAY
) -> DataFrame:
    """Load the raw API responses and return each logged missing item, its reason and any later run that loaded it."""
    store = setup.create_scratch_clone(spark, folder, today)
    load.load(store, _read_raw_crawl(spark, folder))
    return load.build_refetch_queue(store)


def enrich_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the country dimension from the continent file and return it."""
    store = setup.create_scratch_clone(spark, folder)
    enrich(store, _prepare_continent_file(spark, folder))
    return store.read(DIM_COUNTRY)


def load_then_enrich(
    spark: SparkSession, folder: str, today: date = SETUP_DAY
) -> DataFrame:
    """Run the scheduled command for each run of raw API responses and return the invocation log."""
    store = setup.create_scratch_clone(spark, folder, today)
    invocations = scheduled.load_then_enrich(
        store, _read_raw_crawl(spark, folder), _prepare_continent_file(spark, folder)
    )
    return scheduled.build_invocation_log(store, invocations)


def cold_start_to_dashboard(
    spark: SparkSession, folder: str, today: date = SETUP_DAY
) -> DataFrame:
    """Build a warehouse from only the raw API responses and the continent file, and rank its genres and continents."""
    store = TableStore(spark, new_scratch_folder(spark, "warehouse"))
    return scheduled.cold_start(
        store,
        _read_raw_crawl(spark, folder),
        _prepare_continent_file(spark, folder),
        today,
    )


def backfill_runs(
    spark: SparkSession, folder: str, today: date = SETUP_DAY
) -> DataFrame:
    """Backfill the decoded runs and report on each, including the warehouse row counts after it."""
    store = setup.create_scratch_clone(spark, folder, today)
    pages, documents = (
        read_landed(spark, folder, table)
        for table in (DISCOVERY_PAGES, MOVIE_DOCUMENTS)
    )
    batch = load.validate_pending_runs(store, Crawl.from_decoded(pages, documents))
    report = load.build_report_with_row_counts(store, batch)
    load.commit(store, batch)
    return report.drop("rejection", "landed_through", "n_landed", "outcome")


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid documents, quarantine invalid ones and return the merge counts for each table."""
    store = setup.create_scratch_clone(spark, folder)
    return quarantine.load_valid_documents(
        store, read_landed(spark, folder, MOVIE_DOCUMENTS)
    )


def refresh_views_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre aggregates after each run, refreshed incrementally from only those runs' documents."""
    return incremental.refresh(
        setup.create_scratch_clone(spark, folder),
        read_landed(spark, folder, MOVIE_DOCUMENTS),
    )


def cascade_delete_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete movies withdrawn by the source and count the deleted and remaining rows in each table."""
    store = setup.create_scratch_clone(spark, folder)
    tables = [
        DIM_MOVIE,
        *(facet.bridge for facet in CATALOGUE_FACETS),
        FACT_MOVIE_DAILY,
    ]
    before = {table.name: store.read_verbatim(table) for table in tables}
    deletes.cascade_delete(
        store,
        {DIM_MOVIE: crawl.withdrawn_movies(read_landed(spark, folder, API_RESPONSES))},
    )
    compaction.vacuum(store)
    after = {table.name: store.read_verbatim(table) for table in tables}
    movie_ids = {name: df.select("movie_id").distinct() for name, df in after.items()}
    return count_rows(
        "table_name", rows_before=before, rows_after=after, movies_after=movie_ids
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
        "movies_after",
    )


def prune_calendar(
    spark: SparkSession,
    folder: str,
    keep_from: date = date(2025, 1, 1),
    today: date = SETUP_DAY,
) -> DataFrame:
    """Attempt to delete each calendar day before ``keep_from`` and report which were deleted."""
    store = setup.create_scratch_clone(spark, folder, today)
    return deletes.prune_calendar(
        store, store.read(DIM_DATE).where(F.col("date_id") < keep_from)
    )


def movie_catalogue_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the catalogue, read it back and flatten each record into one row."""
    output_path = new_scratch_folder(spark, "catalogue")
    export.export_catalogue(TableStore(spark, folder), output_path)
    return export.read_catalogue(spark, output_path).selectExpr(
        "movie_id",
        "title",
        "array_join(genres.name, '|') AS genres",
        "array_join(companies.name, '|') AS companies",
        "array_join(countries.iso_3166_1, '|') AS countries",
        "latest.snapshot_date",
        "latest.popularity",
    )
