"""Landed crawl data: raw API responses, and the listing pages and movie documents parsed from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import strict_json
from reelmart.operators.dedup import first_per_key
from reelmart.operators.listing import limit_pages
from reelmart.runtime.frames import repartition_across_cores, union_all
from reelmart.schema import (
    DISCOVERY_PAGES,
    MOVIE_BODY,
    MOVIE_DOCUMENTS,
    PAGE_BODY,
    Table,
)

LISTING_ENDPOINT = "discover"
LOOKUP_ENDPOINT = "movie"
BODY_SCHEMAS = {LISTING_ENDPOINT: PAGE_BODY, LOOKUP_ENDPOINT: MOVIE_BODY}

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_TOO_MANY_REQUESTS = 429


def read_files(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read landed rows from Parquet, ORC or JSON Lines files. Fails on a missing path or a malformed row."""
    return (
        spark.read.schema(table.schema)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(str(path))
    )


def read_landed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a landed table from ``<folder>/<name>.parquet``."""
    return read_files(spark, f"{folder}/{table.name}.parquet", table)


def filter_by_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.where(F.col("endpoint") == endpoint)


def filter_ok_responses(responses: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses, whether or not their body is valid."""
    return responses.where(F.col("http_status") == HTTP_OK)


def parse_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return every request attempt for an endpoint with its parsed body. Only HTTP 200 responses can be ``usable``."""
    attempts = filter_by_endpoint(responses, endpoint).withColumn(
        "body", F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    )
    return strict_json.decode(
        repartition_across_cores(attempts) if endpoint == LOOKUP_ENDPOINT else attempts,
        BODY_SCHEMAS[endpoint],
    )


def to_discovery_pages(parsed_responses: DataFrame) -> DataFrame:
    """Project usable listing responses to the ``discovery_pages`` schema."""
    return parsed_responses.where("usable").selectExpr(
        "response_id AS listing_id", *DISCOVERY_PAGES.columns[1:]
    )


def to_movie_documents(parsed_responses: DataFrame) -> DataFrame:
    """Project usable lookup responses to the ``movie_documents`` schema."""
    return parsed_responses.where("usable").selectExpr(
        "response_id AS fetch_id", *MOVIE_DOCUMENTS.columns[1:]
    )


def failure_reason_sql(status_expr: str) -> str:
    """Build a SQL expression that maps the HTTP status of a failed request's last attempt to a failure reason."""
    return f"""
        CASE WHEN {status_expr} IS NULL THEN 'no_reply'
             WHEN {status_expr} = {HTTP_NOT_FOUND} THEN 'not_found'
             WHEN {status_expr} = {HTTP_OK} THEN 'bad_body'
             ELSE 'http_error'
        END
    """


def summarise_arrivals(*landed_dfs: DataFrame) -> DataFrame:
    """Return the distinct row count and latest landing time per run. Each input's first column must be its id."""
    tagged_dfs = (
        df.selectExpr(
            "run_ts", "landed_at", f"{source_index} AS source", f"{df.columns[0]} AS id"
        )
        for source_index, df in enumerate(landed_dfs)
    )
    aggregates = F.count_distinct("source", "id").alias("n_landed"), F.max(
        "landed_at"
    ).alias("landed_through")
    return union_all(tagged_dfs).groupBy("run_ts").agg(*aggregates)


def documents_to_lookups(documents: DataFrame) -> DataFrame:
    """Convert parsed movie documents to successful lookup attempts."""
    return documents.selectExpr(
        *MOVIE_DOCUMENTS.columns,
        "id AS asked_id",
        f"{HTTP_OK} AS http_status",
        "true AS usable",
    )


@dataclass(frozen=True)
class Crawl:
    """Landed crawl runs, prepared as input for the load.

    ``arrivals`` has one row per run. Failed pages are flagged as ``missing``, with ``n_attempts`` and ``last_status``.
    ``lookups`` holds every attempt for each requested movie (``asked_id``), including the document if ``usable``.
    """

    arrivals: DataFrame
    pages: DataFrame
    lookups: DataFrame

    @classmethod
    def from_responses(
        cls, responses: DataFrame, max_pages: int | None = None
    ) -> Crawl:
        """Build a crawl from raw API responses."""
        page_attempts = parse_responses(responses, LISTING_ENDPOINT).selectExpr(
            "run_ts",
            "page",
            "response_id AS listing_id",
            "results",
            "http_status",
            "NOT usable AS missing",
        )
        lookups = parse_responses(responses, LOOKUP_ENDPOINT).selectExpr(
            "response_id AS fetch_id",
            *MOVIE_DOCUMENTS.columns[1:],
            "movie_id AS asked_id",
            "http_status",
            "usable",
        )
        return cls.from_attempts(
            summarise_arrivals(responses), page_attempts, lookups, max_pages
        )

    @classmethod
    def from_attempts(
        cls,
        arrivals: DataFrame,
        page_attempts: DataFrame,
        lookups: DataFrame,
        max_pages: int | None,
    ) -> Crawl:
        """Build a crawl by deduplicating attempts per run and page, preferring the first that is not ``missing``."""
        pages = first_per_key(
            limit_pages(page_attempts, max_pages),
            ["run_ts", "page"],
            ["missing", "listing_id"],
            n_attempts=F.expr(
                "bigint(size(collect_set(IF(missing, listing_id, NULL))))"
            ),
            last_status=F.max_by("http_status", "listing_id"),
        )
        return cls(arrivals, pages, lookups)

    @classmethod
    def from_decoded(
        cls, pages: DataFrame, documents: DataFrame, max_pages: int | None = None
    ) -> Crawl:
        """Build a crawl from parsed pages and documents. Keeps every page fetch; a run requires at least one."""
        success_columns = (
            "false AS missing",
            "1L AS n_attempts",
            f"{HTTP_OK} AS last_status",
        )
        arrivals = summarise_arrivals(pages, documents).join(
            pages.select("run_ts").distinct(), "run_ts"
        )
        return cls(
            arrivals,
            limit_pages(pages, max_pages).selectExpr("*", *success_columns),
            documents_to_lookups(documents),
        )

    def where(self, condition: Column) -> Crawl:
        """Filter the crawl to the runs matching a condition on ``run_ts``."""
        return Crawl(
            self.arrivals.where(condition),
            self.pages.where(condition),
            self.lookups.where(condition),
        )
