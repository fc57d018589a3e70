"""Scheduler entry points that run the load followed by the enrichment."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from reelmart.operators.continents import countries_with_continent
from reelmart.plans import load
from reelmart.plans.enrich import EnrichmentReport, enrich
from reelmart.plans.setup import initialise
from reelmart.reports.views import run_sql
from reelmart.runtime.frames import create_report_df, run_concurrently
from reelmart.schema import BOOLEAN, DIM_COUNTRY, DIM_MOVIE, LONG, TIMESTAMP, struct_of
from reelmart.sources.landed import Crawl
from reelmart.sources.store import TableStore

INVOCATION_LOG_SCHEMA = struct_of(
    run_ts=TIMESTAMP,
    committed=BOOLEAN,
    n_movies=LONG,
    n_countries=LONG,
    n_placed=LONG,
    updated=LONG,
    skipped=LONG,
)

_RANKINGS_SQL = """
    SELECT 'genre' AS panel, string(genre_id) AS item_key, name, avg_popularity, total_votes, nb_movies AS n_movies
    FROM vw_genre_popularity
    UNION ALL
    SELECT 'continent', continent, continent, avg_popularity, total_votes, n_movies
    FROM vw_continent_popularity
"""


@dataclass(frozen=True)
class Invocation:
    """A run's load report, enrichment report (None if the run was rejected) and resulting warehouse row counts."""

    run: load.RunReport
    enrichment: EnrichmentReport | None
    sizes: dict[str, int]


def load_then_enrich(
    store: TableStore, crawl: Crawl, csv_path: str, reload_from: datetime | None = None
) -> list[Invocation]:
    """Commit the pending runs sequentially, enriching the countries after each accepted run."""
    backlog = load.validate_pending_runs(store, crawl, reload_from)
    invocations = []
    for run in backlog.runs:
        load.commit(store, backlog.only([run]))
        enrichment = enrich(store, csv_path) if run.committed else None
        row_counts = (
            _count_table_rows(store)
            if run.committed or not invocations
            else invocations[-1].sizes
        )
        invocations.append(Invocation(run, enrichment, row_counts))
    return invocations


def build_invocation_log(store: TableStore, invocations: list[Invocation]) -> DataFrame:
    """Return one row per invocation. Enrichment counts are null where the enrichment did not run."""
    rows = [
        {
            "run_ts": invocation.run.run_ts,
            "committed": invocation.run.committed,
            **invocation.sizes,
        }
        | (vars(invocation.enrichment) if invocation.enrichment else {})
        for invocation in invocations
    ]
    return create_report_df(store.spark, rows, INVOCATION_LOG_SCHEMA)


def cold_start(
    store: TableStore, crawl: Crawl, csv_path: str, today: date
) -> DataFrame:
    """Initialise an empty warehouse, load every run, enrich once, and return the genre and continent rankings."""
    initialise(store, today)
    load.load(store, crawl)
    enrich(store, csv_path)
    return run_sql(store, _RANKINGS_SQL)


def _count_table_rows(store: TableStore) -> dict[str, int]:
    countries = store.read(DIM_COUNTRY)
    tables = {
        "n_movies": store.read(DIM_MOVIE),
        "n_countries": countries,
        "n_placed": countries_with_continent(countries),
    }
    return dict(
        zip(
            tables,
            run_concurrently(store.spark, lambda df: df.count(), tables.values()),
        )
    )
