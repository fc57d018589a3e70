"""Streaming ingestion into tables partitioned by run date.

These jobs are stateless. Each micro-batch is appended and, where needed, deduplicated against stored ids in its own
date partitions and id range. Duplicates and late rows are therefore handled correctly whenever they arrive, and
processing cost scales with batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import to_utc_date
from reelmart.operators import strict_json
from reelmart.operators.dedup import last_per_key
from reelmart.operators.merge import absent_rows
from reelmart.operators.normalise import FACT_KEY, RECENCY_ORDER, fact_rows
from reelmart.operators.validation import filter_valid_documents
from reelmart.runtime.frames import run_concurrently, union_all
from reelmart.schema import (
    API_RESPONSES,
    DATE,
    DISCOVERY_PAGES,
    FACT_MOVIE_DAILY,
    LONG,
    MOVIE_DOCUMENTS,
    TEXT,
    TIMESTAMP,
    Table,
    struct_of,
)
from reelmart.sources import landed
from reelmart.sources.store import ReplaceParts, TableStore, Write
from reelmart.streaming.sinks import COMPACT_AFTER, StreamJob, select_parts_to_compact

PAGES = Table(
    "discovery_pages",
    struct_of(DISCOVERY_PAGES.schema, run_day=DATE),
    ("listing_id",),
    day_column="run_day",
)
DOCUMENTS = Table(
    "movie_documents",
    struct_of(MOVIE_DOCUMENTS.schema, run_day=DATE),
    ("fetch_id",),
    day_column="run_day",
)
QUARANTINED_RESPONSES = Table(
    "set_aside",
    struct_of(API_RESPONSES.schema, outcome=TEXT, run_day=DATE),
    ("response_id",),
    day_column="run_day",
)
# Facts with their source run and fetch. Keys are unique within each part; the latest row across parts wins.
FACTS_WITH_LINEAGE = Table(
    "traced_facts",
    struct_of(FACT_MOVIE_DAILY.schema, run_ts=TIMESTAMP, fetch_id=LONG),
    FACT_MOVIE_DAILY.key,
    day_column="date_id",
)


def ingest_responses(responses: DataFrame) -> StreamJob:
    """Store each response exactly once, either parsed as a page or document, or in quarantine with its raw body.

    Rows in the quarantine table have outcome 'failed' if the status is not 200, or 'quarantined' if the body is invalid.
    """
    replies = responses.withColumnRenamed("body", "raw_body").withColumn(
        "outcome",
        F.when(F.col("http_status") == landed.HTTP_OK, "quarantined").otherwise(
            "failed"
        ),
    )
    for endpoint, schema in landed.BODY_SCHEMAS.items():
        body = F.expr(
            f"IF(endpoint = '{endpoint}' AND outcome != 'failed', raw_body, NULL)"
        )
        decoded = strict_json.decode(replies.withColumn("body", body), schema)
        replies = decoded.withColumn(
            "outcome", F.expr("IF(usable, 'decoded', outcome)")
        ).drop("usable")
    output_columns = {
        "usable": F.expr("outcome = 'decoded'"),
        "body": F.expr("IF(outcome = 'decoded', NULL, raw_body)"),
        "run_day": to_utc_date("run_ts"),
    }
    return StreamJob(
        replies.withColumns(output_columns).drop("raw_body"), _build_response_writes
    )


def _build_response_writes(store: TableStore, replies: DataFrame) -> list[Write]:
    batch_bounds = replies.selectExpr(
        "collect_set(run_day)", "min(response_id)", "max(response_id)"
    ).first()
    rows_by_table = {
        PAGES: landed.to_discovery_pages(
            landed.filter_by_endpoint(replies, landed.LISTING_ENDPOINT)
        ),
        DOCUMENTS: landed.to_movie_documents(
            landed.filter_by_endpoint(replies, landed.LOOKUP_ENDPOINT)
        ),
        QUARANTINED_RESPONSES: replies.where("NOT usable"),
    }
    return run_concurrently(
        store.spark,
        lambda table: _insert_if_absent(
            store, table, rows_by_table[table], *batch_bounds
        ),
        rows_by_table,
    )


def _insert_if_absent(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    days: list,
    least_id: int,
    greatest_id: int,
) -> Write:
    existing_rows = store.read(table, days).where(
        F.col(table.key[0]).between(F.lit(least_id), F.lit(greatest_id))
    )
    new_rows = absent_rows(existing_rows, rows, table.key).withColumn(
        "run_day", to_utc_date("run_ts")
    )
    parts_to_compact = select_parts_to_compact(store, table, COMPACT_AFTER)
    return ReplaceParts(
        table,
        store.read_parts(table, parts_to_compact).unionByName(
            new_rows.select(table.columns)
        ),
        parts_to_compact,
    )


def read_ingested_crawl(
    store: TableStore, max_pages: int | None = None
) -> landed.Crawl:
    """Read the ingested tables as a ``Crawl``, so the batch load does not need to parse the responses again."""
    pages, documents, quarantined = map(
        store.read, (PAGES, DOCUMENTS, QUARANTINED_RESPONSES)
    )
    failed_pages = landed.filter_by_endpoint(quarantined, landed.LISTING_ENDPOINT)
    attempts = [
        pages.selectExpr("run_ts", "page", "listing_id", "results", "false AS missing"),
        failed_pages.selectExpr(
            "run_ts",
            "page",
            "response_id AS listing_id",
            "http_status",
            "true AS missing",
        ),
    ]
    failed_lookups = landed.filter_by_endpoint(
        quarantined, landed.LOOKUP_ENDPOINT
    ).selectExpr(
        "response_id AS fetch_id",
        "run_ts",
        "movie_id AS asked_id",
        "http_status",
        "false AS usable",
    )
    lookups = union_all([landed.documents_to_lookups(documents), failed_lookups])
    arrivals = landed.summarise_arrivals(pages, documents, quarantined)
    return landed.Crawl.from_attempts(arrivals, union_all(attempts), lookups, max_pages)


def get_ingest_totals(store: TableStore) -> DataFrame:
    """Count stored responses and the distinct movie ids in their bodies by run, endpoint and outcome."""
    page_entries = store.read(PAGES).selectExpr(
        "run_ts", "posexplode_outer(results.id) AS (pos, id)"
    )
    ingested_dfs = [
        page_entries.selectExpr("*", f"'{landed.LISTING_ENDPOINT}' AS endpoint"),
        store.read(DOCUMENTS).selectExpr(
            "run_ts", f"'{landed.LOOKUP_ENDPOINT}' AS endpoint", "id"
        ),
        store.read(QUARANTINED_RESPONSES).select("run_ts", "endpoint", "outcome"),
    ]
    return (
        union_all(ingested_dfs)
        .fillna({"outcome": "decoded", "pos": 0})
        .groupBy("run_ts", "endpoint", "outcome")
        .agg(
            F.expr("count_if(pos = 0) AS n_responses"),
            F.count_distinct("id").alias("n_ids"),
        )
    )


def daily_facts(documents: DataFrame) -> StreamJob:
    """Upsert daily facts, replacing a fact only from a newer document. Read the output with ``read_current_facts``."""
    facts = fact_rows(filter_valid_documents(documents), *RECENCY_ORDER).withColumn(
        "inserted_at", F.col("run_ts")
    )
    return StreamJob(facts, _merge_facts, reads_once=True)


def read_current_facts(store: TableStore) -> DataFrame:
    """Return the latest streamed fact for each key, with the ``fact_movie_daily`` schema."""
    return _get_latest_facts(store.read(FACTS_WITH_LINEAGE)).select(
        FACT_MOVIE_DAILY.columns
    )


def _merge_facts(store: TableStore, facts: DataFrame) -> list[Write]:
    parts_to_compact = select_parts_to_compact(store, FACTS_WITH_LINEAGE, COMPACT_AFTER)
    return [
        ReplaceParts(
            FACTS_WITH_LINEAGE,
            _get_latest_facts(
                store.read_parts(FACTS_WITH_LINEAGE, parts_to_compact).unionByName(
                    facts
                )
            ),
            parts_to_compact,
        )
    ]


def _get_latest_facts(facts: DataFrame) -> DataFrame:
    return last_per_key(
        facts, FACT_KEY, RECENCY_ORDER, inserted_at=F.min("inserted_at")
    )
