"""Load, maintain and query a movie warehouse on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import schema
from reelmart.models import queries as model_queries
from reelmart.networks import queries as network_queries
from reelmart.plans import (
    archive,
    compaction,
    deletes,
    export,
    incremental,
    journal,
    load,
    quarantine,
    scheduled,
    setup,
)
from reelmart.plans import queries as job_queries
from reelmart.plans.enrich import enrich
from reelmart.reports import dashboard, integrity, views
from reelmart.reports import queries as report_queries
from reelmart.session import build_session
from reelmart.sources import queries as source_queries
from reelmart.sources.landed import Crawl, read_files
from reelmart.sources.store import ConcurrentWriteError, TableStore
from reelmart.streaming import ingest, monitoring, popularity
from reelmart.streaming import queries as stream_queries
from reelmart.streaming.arrivals import read_file_stream

log = logging.getLogger(__name__)

EXIT_FAILURE = 1
_DIMENSIONS = {"movie": schema.DIM_MOVIE} | {
    facet.name: facet.dimension for facet in schema.FACETS
}
# How the text of a --param becomes a value of the type that a query declares.
_PARAMETER_TYPES = {str: str, int: int, date: date.fromisoformat}
# Each streaming job with the landed tables that it reads.
_STREAMS = {
    "ingest": (ingest.ingest_responses, [schema.API_RESPONSES]),
    "daily-facts": (ingest.daily_facts, [schema.MOVIE_DOCUMENTS]),
    "movie-latest": (popularity.movie_latest, [schema.MOVIE_DOCUMENTS]),
    "continents": (popularity.continent_popularity, [schema.MOVIE_DOCUMENTS]),
    "spikes": (popularity.popularity_spikes, [schema.MOVIE_DOCUMENTS]),
    "fetch-health": (monitoring.fetch_health, [schema.API_RESPONSES]),
    "listing-match": (
        monitoring.listing_match,
        [schema.DISCOVERY_PAGES, schema.MOVIE_DOCUMENTS],
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of all ``queries`` modules."""
    modules = (
        job_queries,
        source_queries,
        report_queries,
        stream_queries,
        network_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    try:
        store = TableStore(spark or build_session(), args.folder)
        # Absent tables read as empty, so a mistyped folder would otherwise pass for an empty warehouse.
        if args.run not in (_init, _dashboard, _stream) and not store.folder.exists():
            raise FileNotFoundError(f"{args.folder} does not exist; run 'init' first")
        return args.run(store, args) or 0
    except (FileNotFoundError, ValueError, ConcurrentWriteError) as error:
        log.error("%s", error)
        return EXIT_FAILURE


def _init(store: TableStore, args: argparse.Namespace) -> None:
    """Create the absent tables and extend the calendar."""
    if args.buckets is not None:
        setup.set_bucket_count(store, args.buckets)
    setup.initialise(store, args.today)


def _load(store: TableStore, args: argparse.Namespace) -> int:
    """Load the runs that are new or have late rows, each all or nothing. Fails if one is rejected."""
    _require_calendar(store)
    crawl = _read_crawl(store.spark, args)
    if args.continents:
        runs = [
            each.run
            for each in scheduled.load_then_enrich(
                store, crawl, args.continents, args.reload_from
            )
        ]
    else:
        runs = load.load(store, crawl, args.reload_from).runs
    return 0 if all(run.committed for run in runs) else EXIT_FAILURE


def _require_calendar(store: TableStore) -> None:
    if not store.has(schema.DIM_DATE):
        raise ValueError(f"{store.folder.uri} has no calendar; run 'init' first")


def _read_crawl(spark: SparkSession, args: argparse.Namespace) -> Crawl:
    if args.ingested:
        return ingest.read_ingested_crawl(
            TableStore(spark, args.ingested), args.max_pages
        )
    if args.responses:
        responses = read_files(spark, args.responses, schema.API_RESPONSES, args.format)
        return Crawl.from_responses(responses, args.max_pages)
    pages = read_files(spark, args.decoded[0], schema.DISCOVERY_PAGES, args.format)
    documents = read_files(spark, args.decoded[1], schema.MOVIE_DOCUMENTS, args.format)
    return Crawl.from_decoded(pages, documents, args.max_pages)


def _load_sound(store: TableStore, args: argparse.Namespace) -> int:
    """Load all sound documents and quarantine the faulty ones. Fails if a run lies outside the calendar."""
    _require_calendar(store)
    documents = read_files(
        store.spark, args.documents, schema.MOVIE_DOCUMENTS, args.format
    )
    before = store.snapshot()
    refused = quarantine.load_within_calendar(store, documents)
    _write_or_show(
        quarantine.summarise_merge(
            before, store, documents.where(~F.col("run_ts").isin(refused))
        ),
        args,
    )
    return EXIT_FAILURE if refused else 0


def _gaps(store: TableStore, args: argparse.Namespace) -> None:
    """List the pages and movies that loads lacked and that still need a new fetch."""
    _write_or_show(load.build_refetch_queue(store).where("filled_at IS NULL"), args)


def _enrich(store: TableStore, args: argparse.Namespace) -> None:
    """Set the continents of the stored countries from a CSV file."""
    enrich(store, args.continents)


def _dashboard(store: TableStore, args: argparse.Namespace) -> None:
    """Produce all panels of the dashboard."""
    _write_or_show(
        dashboard.refresh(store, args.top).orderBy("panel", "scope", "position"), args
    )


def _sql(store: TableStore, args: argparse.Namespace) -> None:
    """Run SQL over the tables and views."""
    _write_or_show(views.run_sql(store, args.statement, dict(args.param)), args)


def _query(store: TableStore, args: argparse.Namespace) -> None:
    """Run a named report, analysis or dry run over the folder."""
    query = discover_queries()[args.name]
    _write_or_show(
        query(
            store.spark, args.folder, **_parse_query_parameters(query, dict(args.param))
        ),
        args,
    )


def _parse_query_parameters(query: Callable, texts: dict[str, str]) -> dict[str, Any]:
    hints = get_type_hints(query)
    offered = list(inspect.signature(query).parameters)[2:]
    values = {}
    for name, text in texts.items():
        if name not in offered:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it takes: {', '.join(offered) or 'none'}"
            )
        kind, *_ = get_args(hints[name]) or [hints[name]]
        values[name] = _PARAMETER_TYPES[kind](text)
    return values


def _check(store: TableStore, args: argparse.Namespace) -> int:
    """Check required values, keys and foreign keys. Fails if one is broken."""
    broken = integrity.violations(store)
    for (table, rule), count in broken.items():
        log.error("%s: %s in %d rows", table, rule, count)
    return EXIT_FAILURE if broken else 0


def _delete(store: TableStore, args: argparse.Namespace) -> None:
    """Delete movies, genres, companies, countries or languages with all that refers to them."""
    table = _DIMENSIONS[args.dimension]
    key = table.schema[table.key[0]]
    keys = store.spark.tvf.explode(F.lit(args.keys)).select(
        F.col("col").cast(key.dataType).alias(key.name)
    )
    deletes.cascade_delete(store, {table: keys})
    if store.has(incremental.GENRE_AGGREGATES):
        incremental.rebuild(store)


def _prune_calendar(store: TableStore, args: argparse.Namespace) -> None:
    """Delete the calendar days before a date that no fact refers to."""
    _write_or_show(
        deletes.prune_calendar(
            store, store.read(schema.DIM_DATE).where(F.col("date_id") < args.before)
        ),
        args,
    )


def _refresh(store: TableStore, args: argparse.Namespace) -> None:
    """Bring the latest snapshots and the genre ranking up to date from new documents alone."""
    incremental.refresh(
        store,
        read_files(store.spark, args.documents, schema.MOVIE_DOCUMENTS, args.format),
    )
    _write_or_show(incremental.genre_ranking(store), args)


def _export(store: TableStore, args: argparse.Namespace) -> None:
    """Write the catalogue as nested JSON lines."""
    export.export_catalogue(store, args.target)


def _archive(store: TableStore, args: argparse.Namespace) -> None:
    """Move old facts to the archive, except each movie's newest."""
    archive.archive_old_facts(store, args.keep_days)


def _compact(store: TableStore, args: argparse.Namespace) -> None:
    """Gather small files, digest the history, and print the folders that are no longer in use."""
    streamed = (ingest.PAGES, ingest.DOCUMENTS, ingest.QUARANTINED_RESPONSES)
    beside = (
        schema.FACT_ARCHIVE,
        quarantine.QUARANTINE,
        incremental.AGGREGATED_LINKS,
        *journal.TABLES,
    )
    written = [table for table in streamed if None not in store.parts_by_day(table)]
    compaction.compact(store, [*schema.WAREHOUSE_TABLES, *beside, *written])
    if store.has(schema.FACT_MOVIE_DAILY):
        compaction.update_fact_digest(store)
    for name in store.superseded_folders():
        print(f"{store.folder.uri}/{name}")


def _vacuum(store: TableStore, args: argparse.Namespace) -> None:
    """Free the superseded folders that this process wrote, and print the bytes and names of those of earlier jobs."""
    for folder, n_bytes in compaction.vacuum(store).left.items():
        print(n_bytes, folder, sep="\t")


def _stream(store: TableStore, args: argparse.Namespace) -> None:
    """Run a streaming job from watched folders into the folder, resuming where it stopped."""
    job, tables = _STREAMS[args.job]
    if len(args.inboxes) != len(tables):
        raise ValueError(
            f"{args.job} needs one folder for each of: {', '.join(table.name for table in tables)}"
        )
    watched = zip(args.inboxes, tables)
    inputs = [
        read_file_stream(store.spark, inbox, table.schema, args.format, args.max_files)
        for inbox, table in watched
    ]
    if job is popularity.continent_popularity:
        if not args.warehouse:
            raise ValueError(f"{args.job} needs --warehouse")
        inputs += map(
            TableStore(store.spark, args.warehouse).read,
            (schema.BRIDGE_MOVIE_COUNTRY, schema.DIM_COUNTRY),
        )
    limits = {"max_delay": args.max_delay} if args.max_delay else {}
    if limits and "max_delay" not in inspect.signature(job).parameters:
        raise ValueError(f"{args.job} has no state that --max-delay could bound")
    trigger = {"processingTime": args.every} if args.every else {}
    job(*inputs, **limits).start(args.folder, **trigger).awaitTermination()


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=60)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    result.add_argument(
        "--show", type=int, default=200, help="rows to print without --output"
    )
    landed = argparse.ArgumentParser(add_help=False)
    landed.add_argument(
        "--format",
        choices=["parquet", "orc", "json"],
        default="parquet",
        help="of the landed files",
    )
    parameters = argparse.ArgumentParser(add_help=False)
    parameters.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        sub.add_argument("folder", help="the warehouse, or a stream's output")
        sub.set_defaults(run=run)
        return sub

    sub = command(_init)
    sub.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    sub.add_argument(
        "--buckets",
        type=int,
        help="keep movies and links in this many buckets, which saves shuffles",
    )

    sub = command(_load, landed)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--responses", help="raw replies")
    source.add_argument(
        "--decoded",
        nargs=2,
        metavar=("PAGES", "DOCUMENTS"),
        help="decoded pages and documents",
    )
    source.add_argument("--ingested", help="the output of the 'ingest' stream")
    sub.add_argument(
        "--continents", help="a CSV file to apply after each committed run"
    )
    sub.add_argument(
        "--max-pages", type=int, help="use only this many listing pages of each run"
    )
    sub.add_argument(
        "--reload-from",
        type=_instant,
        help="load the runs from this instant on again, even if unchanged",
    )

    command(_load_sound, landed, result).add_argument("documents")
    command(_enrich).add_argument("continents")
    command(_dashboard, result).add_argument(
        "--top", type=int, default=dashboard.DEFAULT_MOVIE_LIST_SIZE, help="5 to 50"
    )

    command(_sql, result, parameters).add_argument("statement")
    names = sorted(discover_queries())
    command(_query, result, parameters).add_argument(
        "name", choices=names, metavar="name", help=", ".join(names)
    )
    command(_check)

    sub = command(_delete)
    sub.add_argument("dimension", choices=_DIMENSIONS)
    sub.add_argument("keys", nargs="+")

    command(_prune_calendar, result).add_argument("before", type=date.fromisoformat)
    command(_refresh, landed, result).add_argument("documents")
    command(_export).add_argument("target")
    command(_gaps, result)
    command(_archive).add_argument(
        "--keep-days", type=int, default=30, help="days of history that stay"
    )
    command(_compact)
    command(_vacuum)

    sub = command(_stream, landed)
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument("inboxes", nargs="+")
    sub.add_argument(
        "--warehouse", help="where the 'continents' job finds each movie's countries"
    )
    sub.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of catching up once",
    )
    sub.add_argument(
        "--max-delay",
        help="forget state older than this, such as '7 days', and drop rows as late",
    )
    sub.add_argument("--max-files", type=int, help="files per micro-batch")
    return parser
