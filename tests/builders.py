"""Builders for small test tables. All movies, companies and API responses in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.schema import MEASURE, Table

_fetch_ids = count(1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Convert dicts, or tuples of the leading columns, to Arrow. Missing values are null; measures become decimals."""
    decimal_columns = {
        field.name for field in table.schema if field.dataType == MEASURE
    }
    row_dicts = (
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    )
    records = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in row_dicts
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_file(path: Path, table: Table, rows: Iterable[Mapping | tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)
    return str(path)


def write_tables(folder: Path, tables: Mapping[Table, Iterable]) -> str:
    for table, rows in tables.items():
        write_file(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def make_document(run: datetime, movie_id: int | None, **overrides) -> dict:
    """Build a ``movie_documents`` row with the next fetch ID and valid defaults, then apply ``overrides``."""
    return {
        "fetch_id": next(_fetch_ids),
        "run_ts": run,
        "landed_at": run,
        "id": movie_id,
        "title": "A film",
    } | overrides


def make_response(run: datetime, endpoint: str, body: object, **overrides) -> dict:
    """Build an ``api_responses`` row. The body is serialised as JSON unless it is a string or None."""
    text = body if isinstance(body, str | None) else json.dumps(body)
    metadata = {
        "response_id": next(_fetch_ids),
        "run_ts": run,
        "fetched_at": run,
        "landed_at": run,
    }
    return (
        metadata | {"endpoint": endpoint, "http_status": 200, "body": text} | overrides
    )


def make_listing_response(
    run: datetime, page: int | None, movie_ids: Iterable[int | None], **overrides
) -> dict:
    return make_response(
        run,
        "discover",
        {"results": [{"id": movie_id} for movie_id in movie_ids]},
        page=page,
        **overrides,
    )


def make_crawl_responses(run: datetime, *bodies: dict) -> list[dict]:
    """Build the responses for one crawl run: a single listing page and a detail response for each movie."""
    movie_responses = [
        make_response(run, "movie", body, movie_id=body["id"]) for body in bodies
    ]
    return [
        make_listing_response(run, 1, [body["id"] for body in bodies]),
        *movie_responses,
    ]
