"""Load landed movie runs into the ten warehouse tables, atomically per run.

The listed documents of all pending runs are decoded, validated and written to scratch storage once. Each run is
validated independently, so the accepted runs can be merged in a single batch: a backlog of a hundred runs rewrites
each table only once. A run is pending if it is new or has late-arriving rows, regardless of its age.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import micros_to_datetime, to_utc_date
from reelmart.operators.listing import resolve_listings
from reelmart.operators.normalise import staged_rows
from reelmart.operators.skew import hint_shuffle_hash
from reelmart.operators.validation import with_violations
from reelmart.plans import journal
from reelmart.runtime.frames import create_report_df, run_concurrently, union_all
from reelmart.runtime.scratch import materialise, materialise_in_small_tasks, release
from reelmart.runtime.settings import use_small_tasks
from reelmart.schema import (
    BOOLEAN,
    BRIDGES,
    DATE,
    DIM_DATE,
    DIM_MOVIE,
    FACETS,
    FACT_MOVIE_DAILY,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    Table,
    struct_of,
)
from reelmart.sources.landed import (
    LISTING_ENDPOINT,
    LOOKUP_ENDPOINT,
    Crawl,
    failure_reason_sql,
)
from reelmart.sources.store import Replace, ReplaceDays, TableStore, Write

log = logging.getLogger(__name__)

_OUTSIDE_CALENDAR = "day outside the calendar"
_BATCH_COUNTS = (
    "n_movies",
    "n_faulty",
    "n_skipped",
    *(f"n_{facet.plural}" for facet in FACETS),
)

# Audit tables: one row per run, and one row per missing item or validation failure.
LOAD_LOG = Table(
    "load_log",
    struct_of(
        run_ts=TIMESTAMP,
        committed=BOOLEAN,
        **dict.fromkeys(_BATCH_COUNTS, LONG),
        rejection=TEXT,
        landed_through=TIMESTAMP,
        n_landed=LONG,
        outcome=TEXT,
    ),
    key=("run_ts",),
)
LOAD_PROBLEMS = Table(
    "load_problems",
    struct_of(
        struct_of(
            run_ts=TIMESTAMP, movie_id=LONG, page=LONG, problem=TEXT, fetch_id=LONG
        ),
        struct_of(n_attempts=LONG, last_status=INT, reason=TEXT, run_day=DATE),
    ),
    key=("run_ts", "movie_id", "page", "problem"),
    day_column="run_day",
)


@dataclass(frozen=True)
class RunReport:
    """Input counts and validation result for one run. The counts describe the input, not the rows changed."""

    run_ts: datetime
    landed_through: datetime
    n_landed: int
    in_calendar: bool
    committed_before: bool
    n_missing_pages: int = 0
    n_movies: int = 0
    n_faulty: int = 0
    n_skipped: int = 0
    n_genres: int = 0
    n_companies: int = 0
    n_countries: int = 0
    n_languages: int = 0

    @property
    def day(self) -> date:
        return self.run_ts.date()

    @property
    def rejection(self) -> str | None:
        """The reasons the run is rejected, or None if it can be committed.

        These checks cover all warehouse constraints: valid documents have complete keys and required values, the
        merges keep keys unique, and the run supplies the parent row for every foreign key except the calendar date.
        """
        reasons = {
            f"missing pages: {self.n_missing_pages}": self.n_missing_pages,
            f"faulty documents: {self.n_faulty}": self.n_faulty,
            _OUTSIDE_CALENDAR: not self.in_calendar,
        }
        return (
            "; ".join(reason for reason, applies in reasons.items() if applies) or None
        )

    @property
    def committed(self) -> bool:
        return self.rejection is None

    @property
    def outcome(self) -> str:
        if self.committed:
            return "loaded again" if self.committed_before else "loaded"
        return "undone" if self.committed_before else "rejected"


@dataclass(frozen=True)
class PendingBatch:
    """Validated runs, oldest first, with their pages and listed movies.

    ``listed`` has one row per run and movie, holding the document and its ``faults``, or the outcome of the fetch
    attempts if there is no document.
    """

    runs: Sequence[RunReport]
    pages: DataFrame
    listed: DataFrame

    def only(self, runs: Sequence[RunReport]) -> PendingBatch:
        """Return the batch filtered to the given runs."""
        return PendingBatch(
            runs,
            self.pages.where(_is_in_runs(runs)),
            self.listed.where(_is_in_runs(runs)),
        )

    @property
    def committing(self) -> list[RunReport]:
        return [run for run in self.runs if run.committed]

    def accepted_documents(self) -> DataFrame:
        """Return the valid documents of the accepted runs, one per run and movie."""
        return self.listed.where(_is_in_runs(self.committing)).where(
            "fetch_id IS NOT NULL AND faults IS NULL"
        )

    def report(self) -> DataFrame:
        """Return one load log row per run."""
        rows = [
            {name: getattr(run, name) for name in LOAD_LOG.columns} for run in self.runs
        ]
        return create_report_df(self.listed.sparkSession, rows, LOAD_LOG.schema)

    def problems(self) -> DataFrame:
        """Return one row per problem: 'missing_page', 'no_document', a rule violation or run-level 'outside_calendar'."""
        outside_calendar_rows = [
            {"run_ts": run.run_ts, "problem": "outside_calendar"}
            for run in self.runs
            if not run.in_calendar
        ]
        attempt_cols = ("n_attempts", "last_status")
        reason_sql = failure_reason_sql("last_status")
        skip_reason_sql = f"CASE WHEN n_attempts = 0 THEN 'not_asked' WHEN answered THEN 'other_id' ELSE {reason_sql} END"
        missing_pages = self.pages.where("missing")
        skipped_movies = self.listed.where("fetch_id IS NULL")
        problem_dfs = [
            create_report_df(
                self.listed.sparkSession, outside_calendar_rows, LOAD_PROBLEMS.schema
            ),
            missing_pages.selectExpr(
                "run_ts",
                "page",
                "'missing_page' AS problem",
                *attempt_cols,
                f"{reason_sql} AS reason",
            ),
            skipped_movies.selectExpr(
                "run_ts",
                "movie_id",
                "'no_document' AS problem",
                *attempt_cols,
                f"{skip_reason_sql} AS reason",
            ),
            self.listed.where("fetch_id IS NOT NULL").selectExpr(
                "run_ts", "movie_id", "explode(faults.rule) AS problem", "fetch_id"
            ),
        ]
        return union_all(problem_dfs).withColumn("run_day", to_utc_date("run_ts"))


def load(
    store: TableStore, crawl: Crawl, reload_from: datetime | None = None
) -> PendingBatch:
    """Validate pending runs and merge them into an initialised warehouse. A rejected run does not block later ones.

    The result is independent of arrival order: an older run never overwrites a newer one, and a committed run is
    rolled back if late-arriving rows cause it to be rejected.
    """
    batch = validate_pending_runs(store, crawl, reload_from)
    commit(store, batch)
    return batch


def validate_pending_runs(
    store: TableStore, crawl: Crawl, reload_from: datetime | None = None
) -> PendingBatch:
    """Resolve and validate pending runs, plus all runs from ``reload_from`` onwards, without modifying the warehouse.

    The crawl must contain every row of each pending run; other runs may be omitted.
    """
    with use_small_tasks(store.spark):
        return _validate_runs(
            store, crawl, _find_pending_runs(store, crawl, reload_from)
        )


def _validate_runs(
    store: TableStore, crawl: Crawl, runs: Sequence[RunReport]
) -> PendingBatch:
    crawl = crawl.where(_is_in_runs(runs))
    decoded = crawl.pages, crawl.lookups.drop("fetched_at", "landed_at")
    pages, lookups = run_concurrently(store.spark, materialise, decoded)
    failed_lookups = lookups.where("NOT (usable AND id <=> asked_id)")
    attempts = failed_lookups.groupBy(
        "run_ts", F.col("asked_id").alias("movie_id")
    ).agg(
        F.count_distinct("fetch_id").alias("n_attempts"),
        F.max_by("http_status", "fetch_id").alias("last_status"),
        F.bool_or("usable").alias("answered"),
    )
    resolved = resolve_listings(
        pages, lookups.where("usable").drop("asked_id", "http_status", "usable")
    )
    listed = materialise(
        with_violations(resolved)
        .join(attempts, ["movie_id", "run_ts"], "left")
        .fillna({"n_attempts": 0})
    )
    release(lookups)

    counts_by_run = defaultdict(dict)
    for run_micros, metric, count in _aggregate_run_counts(pages, listed).collect():
        counts_by_run[micros_to_datetime(run_micros)][metric] = count
    return PendingBatch(
        [replace(run, **counts_by_run[run.run_ts]) for run in runs], pages, listed
    )


def plan_warehouse_changes(store: TableStore, batch: PendingBatch) -> journal.ChangeSet:
    """Plan changes to the ten tables and their journal; empty if all runs are rejected and none was committed before."""
    run_timestamps = [
        run.run_ts for run in batch.runs if run.committed or run.committed_before
    ]
    with use_small_tasks(store.spark):
        return journal.apply_runs(
            store, batch.accepted_documents(), run_timestamps, replacing=run_timestamps
        )


def commit(store: TableStore, batch: PendingBatch) -> None:
    """Merge the accepted runs and record all runs in the audit tables, in one atomic commit."""
    if not batch.runs:
        return
    change_set = plan_warehouse_changes(store, batch)
    store.commit(
        change_set.writes + _plan_audit_writes(store, batch), **change_set.notes
    )
    for run in batch.runs:
        counts = ", ".join(f"{name}={getattr(run, name)}" for name in _BATCH_COUNTS)
        if run.committed:
            log.info(
                "run %s %s, any skipped ids are in %s: %s",
                run.run_ts,
                run.outcome,
                LOAD_PROBLEMS.name,
                counts,
            )
        else:
            reason = run.rejection + _format_missing_pages(batch.only([run]))
            log.error(
                "run %s %s (%s), see %s: %s",
                run.run_ts,
                run.outcome,
                reason,
                LOAD_PROBLEMS.name,
                counts,
            )


def build_refetch_queue(store: TableStore) -> DataFrame:
    """Return the pages and movies logged as missing, with the reason and the next run, if any, to load each movie."""
    missing_items = store.read(LOAD_PROBLEMS).where(
        "problem IN ('missing_page', 'no_document')"
    )
    loaded_movies = store.read(journal.LOADED_DOCUMENTS).selectExpr(
        "movie_id", "run_ts", "run_ts AS loaded_at"
    )
    skipped_movies = missing_items.where("movie_id IS NOT NULL")
    later_runs_window = "OVER (PARTITION BY movie_id ORDER BY run_ts DESC, loaded_at ROWS UNBOUNDED PRECEDING)"
    timeline = union_all(
        [
            skipped_movies,
            loaded_movies.join(skipped_movies, "movie_id", "left_semi").distinct(),
        ]
    )
    movies = timeline.selectExpr(
        "*", f"min(loaded_at) {later_runs_window} AS filled_at"
    ).where("problem IS NOT NULL")
    return materialise_in_small_tasks(
        union_all([movies, missing_items.where("movie_id IS NULL")])
        .join(store.read(LOAD_LOG), "run_ts")
        .selectExpr(
            "run_ts",
            f"nvl2(movie_id, '{LOOKUP_ENDPOINT}', '{LISTING_ENDPOINT}') AS endpoint",
            "coalesce(string(movie_id), string(page), '') AS item_key",
            *("n_attempts", "last_status", "reason", "committed", "filled_at"),
        )
    )


def build_report_with_row_counts(store: TableStore, batch: PendingBatch) -> DataFrame:
    """Return the report for an uncommitted batch, with the movie, bridge and fact row counts after each run."""
    documents = batch.accepted_documents()
    days = {run.day for run in batch.committing}
    tables_by_metric = {
        "movies_after": [DIM_MOVIE],
        "links_after": BRIDGES,
        "facts_after": [FACT_MOVIE_DAILY],
    }

    def find_inserts(table: Table, metric: str) -> DataFrame:
        first_runs = (
            staged_rows(documents, table, "run_ts")
            .groupBy(*table.key)
            .agg(F.min("run_ts").alias("run_ts"))
        )
        existing = hint_shuffle_hash(
            store.read_verbatim(table, days if table.day_column else None)
        )
        return first_runs.join(existing, list(table.key), "left_anti").selectExpr(
            "run_ts", f"1 AS {metric}"
        )

    inserts = union_all(
        find_inserts(table, metric)
        for metric, tables in tables_by_metric.items()
        for table in tables
    )
    inserts_per_run = inserts.groupBy("run_ts").agg(
        *(F.count(metric).alias(metric) for metric in tables_by_metric)
    )
    running_totals = {
        metric: union_all(store.read(table).select() for table in tables)
        .agg(F.count("*"))
        .scalar()
        + F.expr(f"sum(coalesce({metric}, 0)) OVER (ORDER BY run_ts)")
        for metric, tables in tables_by_metric.items()
    }
    return materialise_in_small_tasks(
        batch.report()
        .join(inserts_per_run, "run_ts", "left")
        .withColumns(running_totals)
    )


def _is_in_runs(runs: Sequence[RunReport]) -> Column:
    return F.col("run_ts").isin([run.run_ts for run in runs])


def _find_pending_runs(
    store: TableStore, crawl: Crawl, reload_from: datetime | None
) -> list[RunReport]:
    """Return runs that are new, have late-arriving rows or were outside the calendar. Counts are populated later."""
    logged_runs = store.read(LOAD_LOG).selectExpr(
        "run_ts",
        "committed",
        "rejection",
        "n_landed AS n_seen",
        "landed_through AS seen_through",
    )
    pending_condition = F.expr("n_landed > coalesce(n_seen, 0)") | F.col(
        "rejection"
    ).contains(_OUTSIDE_CALENDAR)
    if reload_from is not None:
        pending_condition |= F.col("run_ts") >= reload_from
    candidates = (
        crawl.arrivals.join(logged_runs, "run_ts", "left")
        .join(store.read(DIM_DATE), to_utc_date("run_ts") == F.col("date_id"), "left")
        .withColumn("pending", pending_condition)
        .where("pending OR landed_through > seen_through")
        .selectExpr(
            *("unix_micros(run_ts)", "unix_micros(landed_through)", "n_landed"),
            *("date_id IS NOT NULL", "committed IS TRUE", "pending"),
        )
    )
    runs = []
    for run_micros, landed_micros, *report_fields, is_pending in sorted(
        candidates.collect()
    ):
        if not is_pending:
            raise ValueError(
                f"run {micros_to_datetime(run_micros)} has late rows but lacks earlier ones; offer all its rows or none"
            )
        runs.append(
            RunReport(
                micros_to_datetime(run_micros),
                micros_to_datetime(landed_micros),
                *report_fields,
            )
        )
    return runs


def _format_missing_pages(batch: PendingBatch, limit: int = 20) -> str:
    """Format up to ``limit`` missing pages for a log message. The audit trail has the full list."""
    if not any(run.n_missing_pages for run in batch.runs):
        return ""
    pages = batch.pages.where("missing").select("page").orderBy("page").take(limit)
    labels = (
        "the unnumbered page" if page is None else f"page {page}" for (page,) in pages
    )
    return f"; fetch again: {', '.join(labels)}"


def _aggregate_run_counts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Compute all counts in one aggregation, as (run_ts in microseconds, name, count). Fewer than ten rows per run."""
    outcomes_sql = """
        CASE WHEN fetch_id IS NULL THEN array('n_skipped')
             WHEN faults IS NULL THEN array('n_movies')
             ELSE array('n_movies', 'n_faulty')
        END
    """
    facet_keys = union_all(
        listed.selectExpr(
            "run_ts",
            f"'n_{facet.plural}' AS name",
            f"explode(CAST({facet.listed_keys} AS array<string>)) AS key",
        )
        for facet in FACETS
    )
    metric_dfs = [
        pages.where("missing").selectExpr("run_ts", "'n_missing_pages' AS name"),
        listed.selectExpr("run_ts", f"explode({outcomes_sql}) AS name"),
        facet_keys.dropna().distinct(),
    ]
    return union_all(metric_dfs).groupBy(F.unix_micros("run_ts"), "name").count()


def _plan_audit_writes(store: TableStore, batch: PendingBatch) -> list[Write]:
    not_in_batch = ~_is_in_runs(batch.runs)
    days = {run.day for run in batch.runs}
    load_log = store.read(LOAD_LOG).where(not_in_batch).unionByName(batch.report())
    problems = (
        store.read(LOAD_PROBLEMS, days)
        .where(not_in_batch)
        .unionByName(batch.problems())
    )
    return [
        Replace(LOAD_LOG, load_log.hint("rebalance")),
        ReplaceDays(LOAD_PROBLEMS, problems, days),
    ]
