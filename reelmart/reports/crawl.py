"""Crawl quality reports: failed lookups, schema drift, late-arriving documents and listing churn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import to_utc_date
from reelmart.operators.listing import listed_ids
from reelmart.operators.strict_json import field_types
from reelmart.runtime.frames import repartition_across_cores
from reelmart.schema import MOVIE_BODY
from reelmart.sources.landed import (
    LOOKUP_ENDPOINT,
    HTTP_NOT_FOUND,
    filter_ok_responses,
    parse_responses,
    failure_reason_sql,
    filter_by_endpoint,
)

_MICROS_PER_HOUR = 3_600_000_000


def failed_lookups(responses: DataFrame) -> DataFrame:
    """Return each run's movies for which no attempt returned a usable body, with the last failure reason."""
    return (
        parse_responses(responses.where("movie_id IS NOT NULL"), LOOKUP_ENDPOINT)
        .groupBy("run_ts", "movie_id")
        .agg(
            F.bool_or("usable").alias("succeeded"),
            F.count_distinct("response_id").alias("n_attempts"),
            F.max_by("http_status", "response_id").alias("last_status"),
        )
        .where("NOT succeeded")
        .selectExpr(
            "run_ts",
            "movie_id",
            "n_attempts",
            "last_status",
            f"{failure_reason_sql('last_status')} AS reason",
        )
    )


def withdrawn_movies(responses: DataFrame) -> DataFrame:
    """Return the ids of movies whose latest lookup returned HTTP 404."""
    return (
        filter_by_endpoint(responses, LOOKUP_ENDPOINT)
        .where("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            F.max_by("http_status", F.struct("run_ts", "response_id")).alias(
                "last_status"
            )
        )
        .where(F.col("last_status") == HTTP_NOT_FOUND)
        .select("movie_id")
    )


def field_drift(responses: DataFrame) -> DataFrame:
    """Count movie response bodies by run date, top-level field and JSON type."""
    bodies = filter_ok_responses(filter_by_endpoint(responses, LOOKUP_ENDPOINT)).select(
        "response_id", to_utc_date("run_ts").alias("snapshot_date"), "body"
    )
    return (
        field_types(repartition_across_cores(bodies))
        .dropDuplicates(["response_id"])
        .select("snapshot_date", F.inline("fields"))
        .groupBy("snapshot_date", "field", "json_type")
        .agg(F.count("*").alias("n_bodies"))
        .withColumn("known", F.col("field").isin(MOVIE_BODY.fieldNames()))
    )


def run_completeness(
    pages: DataFrame, documents: DataFrame, hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Return each run's share of listed movies with a document within ``hours`` of its start, and the missing count.

    A load skips movies whose document has not landed, so this shows how long to wait and when to reload.
    ``complete_at`` is the time by which every listed movie had a document, and is null while any is missing.
    """
    latency_us = F.unix_micros("landed_at") - F.unix_micros("run_ts")
    shares = [
        F.avg(F.when(latency_us <= n * _MICROS_PER_HOUR, 1).otherwise(0)).alias(
            f"share_{n}h"
        )
        for n in hours
    ]
    arrivals = documents.groupBy("run_ts", F.col("id").alias("movie_id")).agg(
        F.min("landed_at").alias("landed_at")
    )
    return (
        listed_ids(pages)
        .select("run_ts", "movie_id")
        .distinct()
        .join(arrivals, ["run_ts", "movie_id"], "left")
        .groupBy("run_ts")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if(F.isnull("landed_at")).alias("n_missing"),
            *shares,
            F.expr(
                "IF(every(landed_at IS NOT NULL), max(landed_at), NULL) AS complete_at"
            ),
        )
    )


def listing_churn(pages: DataFrame) -> DataFrame:
    """Count the retained, new, returning and dropped movies in each run's listing, relative to the previous run."""
    last_seen_counts = (
        listed_ids(pages)
        .select("run_ts", "movie_id")
        .distinct()
        .withColumn(
            "last_seen",
            F.lag("run_ts").over(Window.partitionBy("movie_id").orderBy("run_ts")),
        )
        .groupBy("run_ts", "last_seen")
        .count()
    )
    # An unpartitioned window is safe here: both uses process only one row per run.
    run_window = Window.orderBy("run_ts")
    return (
        pages.select("run_ts")
        .distinct()
        .withColumn("previous_run", F.lag("run_ts").over(run_window))
        .join(last_seen_counts, "run_ts", "left")
        .groupBy("run_ts")
        .agg(
            F.sum("count").alias("n_listed"),
            F.expr("sum(count) FILTER (WHERE last_seen = previous_run) AS n_kept"),
            F.expr("sum(count) FILTER (WHERE last_seen IS NULL) AS n_new"),
            F.expr("sum(count) FILTER (WHERE last_seen < previous_run) AS n_returned"),
        )
        .fillna(0)
        .withColumn(
            "n_dropped", F.lag("n_listed", 1, 0).over(run_window) - F.col("n_kept")
        )
    )
