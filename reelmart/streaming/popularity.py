"""Streaming popularity metrics: latest movie state, continent ranking and spike alerts.

Each job is an order-independent aggregation in update mode. A late document is processed as a normal update, so no
watermark is needed to drop it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import to_utc_date
from reelmart.functions.measures import (
    MEASURE_COLUMNS,
    PARTIAL_AGG_SCHEMA,
    merge_partial_aggregates,
    partial_aggregates,
    finalize_aggregates,
)
from reelmart.functions.text import text_fallback
from reelmart.operators.continents import movie_continents
from reelmart.operators.dedup import last_per_key
from reelmart.operators.normalise import RECENCY_ORDER
from reelmart.operators.validation import filter_valid_documents
from reelmart.schema import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MEASURE,
    MEASURES,
    TEXT,
    Table,
    array_of_structs,
    struct_of,
)
from reelmart.sources.store import (
    Replace,
    ReplaceDays,
    TableStore,
    Write,
    distinct_days,
)
from reelmart.streaming.sinks import (
    BUCKET_COLUMN,
    Changelog,
    StreamJob,
    apply_watermark,
    add_bucket_column,
)

MOVIE_STATE = Changelog(
    "movie_state",
    struct_of(
        struct_of(movie_id=LONG, title=TEXT),
        MEASURES,
        snapshot_date=DATE,
        n_fetches=LONG,
        peak_popularity=MEASURE,
    ),
    key=("movie_id",),
)
_N_BUCKETS = 16
_CONTINENTS = array_of_structs(continent=TEXT, n_countries=LONG)
# Movie-to-continent lookup, partitioned by bucket so that small batches avoid a full scan.
PLACEMENTS = Table(
    "continent_placements",
    struct_of(movie_id=LONG, continents=_CONTINENTS, slice=INT),
    ("movie_id",),
    day_column=BUCKET_COLUMN,
)
# Each movie's current contribution to the ranking, stored so it can be retracted exactly on update.
CONTRIBUTIONS = Changelog(
    "continent_contributions",
    struct_of(
        movie_id=LONG, popularity=MEASURE, vote_count=LONG, continents=_CONTINENTS
    ),
    key=("movie_id",),
    n_slices=_N_BUCKETS,
)
CONTINENT_RANKING = Table(
    "continent_ranking",
    struct_of(
        struct_of(continent=TEXT, avg_popularity=DOUBLE, total_votes=LONG),
        PARTIAL_AGG_SCHEMA,
    ),
    ("continent",),
)
SPIKE_ALERTS = Table(
    "spike_alerts",
    struct_of(
        movie_id=LONG, date_id=DATE, popularity=MEASURE, previous_popularity=MEASURE
    ),
    key=("movie_id", "date_id"),
    day_column="date_id",
)


def movie_latest(documents: DataFrame, max_delay: str | None = None) -> StreamJob:
    """Publish the latest state, fetch count and peak popularity of each movie in a batch to ``MOVIE_STATE``.

    Without ``max_delay``, every fetch id stays in streaming state indefinitely. With it, only one row per movie does.
    """
    fetches = apply_watermark(
        filter_valid_documents(documents), "run_ts", max_delay
    ).select(
        *RECENCY_ORDER,
        F.col("id").alias("movie_id"),
        text_fallback("title", "name").alias("title"),
        *MEASURE_COLUMNS,
        to_utc_date("run_ts").alias("snapshot_date"),
    )
    aggregations = {"n_fetches": F.count("*"), "peak_popularity": F.max("popularity")}
    latest_states = last_per_key(
        fetches.dropDuplicates(list(RECENCY_ORDER)),
        ["movie_id"],
        RECENCY_ORDER,
        **aggregations,
    )
    return MOVIE_STATE.fed_by(latest_states)


def continent_popularity(
    documents: DataFrame, links: DataFrame, countries: DataFrame
) -> StreamJob:
    """Update ``CONTINENT_RANKING`` by retracting each changed movie's old contribution and adding its new one.

    A movie's countries come from the static ``links`` and ``countries`` tables, not from its documents. The per-movie
    lookup is materialised once and rebuilt only if the job restarts with different input files.
    """
    measures = filter_valid_documents(documents).selectExpr(
        "id AS movie_id", *RECENCY_ORDER, "popularity", "vote_count"
    )

    input_files = [sorted(df.inputFiles()) or uuid.uuid4() for df in (links, countries)]
    source_fingerprint = hashlib.sha256(repr(input_files).encode()).hexdigest()

    def enrich_with_continents(store: TableStore, updates: DataFrame) -> DataFrame:
        if store.notes.get("placements_from") != source_fingerprint:
            continent_lookup = (
                movie_continents(links, countries)
                .groupBy("movie_id", "continent")
                .agg(F.count("*").alias("n_countries"))
                .groupBy("movie_id")
                .agg(
                    F.collect_list(F.struct("continent", "n_countries")).alias(
                        "continents"
                    )
                )
            )
            store.commit(
                [
                    Replace(
                        PLACEMENTS,
                        add_bucket_column(continent_lookup, PLACEMENTS.key, _N_BUCKETS),
                    )
                ],
                placements_from=source_fingerprint,
            )
        pruned_lookup = store.read(
            PLACEMENTS,
            distinct_days(
                add_bucket_column(updates, PLACEMENTS.key, _N_BUCKETS), BUCKET_COLUMN
            ),
        ).drop(BUCKET_COLUMN)
        return updates.drop(*RECENCY_ORDER).join(
            pruned_lookup.join(updates, "movie_id", "left_semi"), "movie_id", "left"
        )

    def build_ranking_writes(store: TableStore, updates: DataFrame) -> list[Write]:
        additions = updates.withColumn("sign", F.lit(1))
        retractions = CONTRIBUTIONS.read(store, updates.select("movie_id")).withColumn(
            "sign", F.lit(-1)
        )
        ranking = (
            additions.unionByName(retractions)
            .select("*", F.inline("continents"))
            .groupBy("continent")
            .agg(
                *partial_aggregates(F.expr("sign * n_countries"), movies=F.col("sign"))
            )
            .unionByName(store.read(CONTINENT_RANKING), allowMissingColumns=True)
            .groupBy("continent")
            .agg(*merge_partial_aggregates())
            .where("n_movies > 0")
            .withColumns(finalize_aggregates())
        )
        return [
            *CONTRIBUTIONS.publish(store, additions),
            Replace(CONTINENT_RANKING, ranking),
        ]

    return StreamJob(
        last_per_key(measures, ["movie_id"], RECENCY_ORDER),
        build_ranking_writes,
        prepare=enrich_with_continents,
    )


def popularity_spikes(
    documents: DataFrame, factor: int = 2, max_delay: str | None = None
) -> StreamJob:
    """Record days in ``SPIKE_ALERTS`` when a movie's peak popularity is at least ``factor`` times the previous day's.

    Each document is emitted for its own day and as the baseline for the next. A single aggregation therefore sees
    both sides of the comparison, and a late document for either day updates or retracts the alert.
    """
    current_day_sql = (
        "struct(day AS date_id, value AS popularity, NULL AS previous_popularity)"
    )
    next_day_sql = (
        "struct(day + 1 AS date_id, NULL AS popularity, value AS previous_popularity)"
    )
    observations = (
        documents.select(
            "id", to_utc_date("run_ts").alias("day"), F.col("popularity").alias("value")
        )
        .dropna()
        .selectExpr(
            "id AS movie_id", f"inline(array({current_day_sql}, {next_day_sql}))"
        )
        .withColumn(
            "day_end", F.expr("timestamp_seconds(unix_date(date_id + 1) * 86400L)")
        )
    )
    comparisons = (
        apply_watermark(observations, "day_end", max_delay)
        .groupBy("movie_id", "date_id", "day_end")
        .agg(
            F.max("popularity").alias("popularity"),
            F.max("previous_popularity").alias("previous_popularity"),
        )
        .drop("day_end")
        .where("popularity IS NOT NULL AND previous_popularity > 0")
    )

    def build_alert_writes(store: TableStore, updates: DataFrame) -> list[Write]:
        days = distinct_days(updates, "date_id")
        unchanged_alerts = store.read(SPIKE_ALERTS, days).join(
            updates, list(SPIKE_ALERTS.key), "left_anti"
        )
        triggered_alerts = updates.where(
            F.col("popularity") >= factor * F.col("previous_popularity")
        )
        return [
            ReplaceDays(
                SPIKE_ALERTS, unchanged_alerts.unionByName(triggered_alerts), days
            )
        ]

    return StreamJob(comparisons, build_alert_writes)
