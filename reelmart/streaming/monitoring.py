"""Streaming jobs that monitor a running crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.listing import listed_ids
from reelmart.runtime.frames import union_all
from reelmart.schema import LONG, TEXT, TIMESTAMP, struct_of
from reelmart.sources.landed import HTTP_NOT_FOUND, HTTP_OK, HTTP_TOO_MANY_REQUESTS
from reelmart.streaming.sinks import Changelog, StreamJob, apply_watermark

_HEALTH_COUNTS = {
    "n_responses": "true",
    "n_ok": f"http_status = {HTTP_OK}",
    "n_throttled": f"http_status = {HTTP_TOO_MANY_REQUESTS}",
    "n_not_found": f"http_status = {HTTP_NOT_FOUND}",
    "n_other": f"http_status IS NULL OR http_status NOT IN ({HTTP_OK}, {HTTP_TOO_MANY_REQUESTS}, {HTTP_NOT_FOUND})",
    "n_late": "landed_at > replied_at + INTERVAL 1 HOUR",
}

FETCH_HEALTH = Changelog(
    "fetch_health",
    struct_of(
        window_start=TIMESTAMP, endpoint=TEXT, **dict.fromkeys(_HEALTH_COUNTS, LONG)
    ),
    key=("window_start", "endpoint"),
)
LISTING_MATCHES = Changelog(
    "listing_matches",
    struct_of(run_ts=TIMESTAMP, movie_id=LONG, state=TEXT, page=LONG, fetch_id=LONG),
    key=("run_ts", "movie_id"),
)


def fetch_health(responses: DataFrame, max_delay: str | None = None) -> StreamJob:
    """Publish response status and late-arrival counts per ten-minute window and endpoint to ``FETCH_HEALTH``.

    Without ``max_delay``, every response id stays in state indefinitely, so duplicates are never counted.
    """
    timestamped_responses = responses.withColumn(
        "replied_at", F.coalesce("fetched_at", "landed_at")
    )
    windowed_counts = (
        apply_watermark(timestamped_responses, "replied_at", max_delay)
        .select("response_id", "replied_at", "landed_at", "endpoint", "http_status")
        .dropDuplicates(["response_id", "replied_at"])
        .groupBy(F.window("replied_at", "10 minutes"), "endpoint")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _HEALTH_COUNTS.items()
            )
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return FETCH_HEALTH.fed_by(windowed_counts)


def listing_match(
    pages: DataFrame, documents: DataFrame, max_delay: str | None = None
) -> StreamJob:
    """Classify each movie in a run as 'matched', 'missing' or 'unlisted' and publish to ``LISTING_MATCHES``.

    Uses a union and an aggregation, which keeps one small state row per run and movie. A stream-stream outer join
    would require a watermark and would buffer every fetch of a polled movie.
    """
    listed = listed_ids(pages).selectExpr(
        "run_ts", "movie_id", "page", "true AS listed"
    )
    fetched = documents.where("id IS NOT NULL").selectExpr(
        "run_ts", "id AS movie_id", "fetch_id"
    )
    match_state_sql = "CASE WHEN listed IS NULL THEN 'unlisted' WHEN fetch_id IS NULL THEN 'missing' ELSE 'matched' END"
    matches = (
        apply_watermark(union_all([listed, fetched]), "run_ts", max_delay)
        .groupBy("run_ts", "movie_id")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.min("page").alias("page"),
            F.min("fetch_id").alias("fetch_id"),
        )
        .withColumn("state", F.expr(match_state_sql))
    )
    return LISTING_MATCHES.fed_by(matches)
