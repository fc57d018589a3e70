"""Incrementally maintain the latest snapshots and the genre ranking without rescanning the fact history.

The state holds each movie's latest snapshot and each genre's partial aggregates. A refresh computes deltas for the
movies affected by new runs and adds them to the aggregates. A run is reprocessed whenever more rows land for it.
Each snapshot records its source run and fetch, so late or duplicate documents are resolved by comparing recency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import collect_distinct_timestamps
from reelmart.functions.measures import (
    PARTIAL_AGG_SCHEMA,
    merge_partial_aggregates,
    partial_aggregates,
    finalize_aggregates,
)
from reelmart.operators.dedup import last_per_key
from reelmart.operators.merge import absent_rows
from reelmart.operators.normalise import fact_rows
from reelmart.operators.validation import filter_valid_documents
from reelmart.plans.journal import exclude_deleted
from reelmart.reports.views import latest_facts, recent_facts
from reelmart.runtime.frames import create_empty_df, union_all
from reelmart.runtime.scratch import materialise, materialise_with_metrics
from reelmart.schema import (
    BRIDGE_MOVIE_GENRE,
    DATE,
    LONG,
    MEASURES,
    TIMESTAMP,
    Table,
    struct_of,
)
from reelmart.sources.landed import summarise_arrivals
from reelmart.sources.store import Append, Replace, TableStore

LATEST_SNAPSHOT = Table(
    "latest_snapshot",
    struct_of(
        struct_of(movie_id=LONG),
        MEASURES,
        snapshot_date=DATE,
        from_run=LONG,
        fetch_id=LONG,
    ),
    ("movie_id",),
)
AGGREGATED_RUNS = Table(
    "tallied_runs",
    struct_of(run_ts=TIMESTAMP, n_landed=LONG, landed_through=TIMESTAMP),
    ("run_ts",),
)
GENRE_AGGREGATES = Table(
    "genre_tally",
    struct_of(struct_of(genre_id=LONG), PARTIAL_AGG_SCHEMA),
    ("genre_id",),
)
# The movie-genre links included in the aggregates. Tracked separately because a load may have updated the bridge since.
AGGREGATED_LINKS = Table(
    "tallied_links", BRIDGE_MOVIE_GENRE.schema, BRIDGE_MOVIE_GENRE.key
)

# Runs are identified by their start time in microseconds; this sentinel sorts the stored state before all of them.
_BASELINE_RUN = -(2**63)
_RECENCY_COLUMNS = ("snapshot_date", "from_run", "fetch_id")


def rebuild(store: TableStore) -> None:
    """Rebuild the state tables from the stored facts and links. Required initially and after a delete.

    The next refresh reapplies all runs, because the facts may not include every previously aggregated run.
    """
    latest_df = materialise(latest_facts(recent_facts(store)))
    links = store.read(BRIDGE_MOVIE_GENRE)
    aggregates_df = (
        latest_df.join(links, "movie_id")
        .groupBy("genre_id")
        .agg(*partial_aggregates(F.lit(1)))
    )
    store.commit(
        [
            Replace(LATEST_SNAPSHOT, latest_df.to(LATEST_SNAPSHOT.schema)),
            Replace(AGGREGATED_LINKS, links),
            Replace(GENRE_AGGREGATES, aggregates_df),
            Replace(
                AGGREGATED_RUNS, create_empty_df(store.spark, AGGREGATED_RUNS.schema)
            ),
        ]
    )


def genre_ranking(store: TableStore) -> DataFrame:
    """Return the current metrics for each genre."""
    return _compute_genre_metrics(store.read(GENRE_AGGREGATES))


def refresh(store: TableStore, documents: DataFrame) -> DataFrame:
    """Apply the runs that have new rows, and return the genre metrics as of each one that has a valid document."""
    if not store.has(GENRE_AGGREGATES):
        rebuild(store)
    applied_runs_df = store.read(AGGREGATED_RUNS)
    pending_runs_df = materialise(
        summarise_arrivals(documents).subtract(applied_runs_df)
    )
    pending_documents_df = documents.where(
        F.col("run_ts").isin(collect_distinct_timestamps(pending_runs_df, "run_ts"))
    )
    incoming_df, runs = _prepare_incoming_snapshots(
        exclude_deleted(store, filter_valid_documents(pending_documents_df))
    )
    snapshots_df = last_per_key(
        incoming_df.drop("genre_ids"), ["movie_id", "run"], ["fetch_id"]
    )
    snapshots_df = snapshots_df.withColumn("from_run", F.col("run"))
    links = incoming_df.selectExpr("movie_id", "explode(genre_ids) AS genre_id", "run")
    baseline_snapshots_df, baseline_links_df, baseline_aggregates_df = (
        store.read_verbatim(table).withColumn("run", F.lit(_BASELINE_RUN))
        for table in (LATEST_SNAPSHOT, AGGREGATED_LINKS, GENRE_AGGREGATES)
    )

    affected_movies_df = incoming_df.select("movie_id").distinct()
    versions_df = _build_snapshot_versions(
        snapshots_df.unionByName(
            baseline_snapshots_df.join(affected_movies_df, "movie_id")
        )
    )
    deltas_df = _compute_aggregate_deltas(
        versions_df,
        links.unionByName(baseline_links_df.join(affected_movies_df, "movie_id")),
    )
    aggregates_df = materialise(deltas_df.unionByName(baseline_aggregates_df))
    latest_df = last_per_key(
        snapshots_df.unionByName(baseline_snapshots_df),
        LATEST_SNAPSHOT.key,
        _RECENCY_COLUMNS,
    )
    store.commit(
        [
            Replace(LATEST_SNAPSHOT, latest_df),
            Append(
                AGGREGATED_LINKS,
                absent_rows(baseline_links_df, links, AGGREGATED_LINKS.key),
            ),
            Replace(
                GENRE_AGGREGATES,
                aggregates_df.groupBy("genre_id").agg(*merge_partial_aggregates()),
            ),
            Replace(
                AGGREGATED_RUNS,
                applied_runs_df.join(pending_runs_df, "run_ts", "left_anti")
                .union(pending_runs_df)
                .hint("rebalance"),
            ),
        ]
    )
    return _compute_metrics_per_run(runs, aggregates_df)


def _prepare_incoming_snapshots(documents: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return each document's snapshot and genre ids, materialised, along with the sorted distinct runs."""
    extra_columns = (
        F.unix_micros("run_ts").alias("run"),
        "fetch_id",
        F.expr("genres.id AS genre_ids"),
    )
    incoming_df = fact_rows(documents, *extra_columns).withColumnRenamed(
        "date_id", "snapshot_date"
    )
    materialised_df, metrics = materialise_with_metrics(
        incoming_df, runs=F.collect_set("run")
    )
    return materialised_df, sorted(metrics["runs"])


def _build_snapshot_versions(snapshots_df: DataFrame) -> DataFrame:
    """Return the successive versions of each movie's latest snapshot, each valid from ``run`` until ``next_run``."""
    movie_window = Window.partitionBy("movie_id").orderBy("run")
    return (
        snapshots_df.withColumn(
            "newest", F.max(F.struct(*_RECENCY_COLUMNS)).over(movie_window)
        )
        .where(F.struct(*_RECENCY_COLUMNS) == F.col("newest"))
        .withColumn("next_run", F.lead("run").over(movie_window))
    )


def _compute_aggregate_deltas(versions_df: DataFrame, links: DataFrame) -> DataFrame:
    """Compute deltas per genre and run: add a snapshot once both it and its link exist, and retract it when superseded."""
    first_links_df = links.groupBy("movie_id", "genre_id").agg(
        F.min("run").alias("linked")
    )
    add_expr = "struct(greatest(run, linked) AS run, 1 AS weight)"
    retract_expr = "struct(next_run AS run, -1 AS weight)"
    return (
        versions_df.join(first_links_df, "movie_id")
        .where("next_run IS NULL OR linked < next_run")
        .selectExpr(
            "genre_id",
            "popularity",
            "vote_count",
            f"inline(array({add_expr}, {retract_expr}))",
        )
        .where(F.col("run") > _BASELINE_RUN)
        .groupBy("genre_id", "run")
        .agg(*partial_aggregates(F.col("weight")))
    )


def _compute_metrics_per_run(runs: list[int], deltas_df: DataFrame) -> DataFrame:
    genre_runs_df = (
        deltas_df.select("genre_id")
        .distinct()
        .withColumn("run", F.explode(F.lit(runs).cast("array<long>")))
    )
    cumulative_window = Window.partitionBy("genre_id").orderBy("run")
    running_totals_df = (
        union_all([deltas_df, genre_runs_df.withColumn("reported", F.lit(True))])
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in PARTIAL_AGG_SCHEMA.fieldNames()
            }
        )
        .where("reported")
    )
    return _compute_genre_metrics(running_totals_df, "timestamp_micros(run) AS run_ts")


def _compute_genre_metrics(aggregates_df: DataFrame, *leading_exprs: str) -> DataFrame:
    return (
        aggregates_df.where("n_movies > 0")
        .withColumns(finalize_aggregates())
        .selectExpr(
            *leading_exprs,
            "genre_id",
            "avg_popularity",
            "total_votes",
            "n_movies AS nb_movies",
        )
    )
