"""End-to-end CLI tests, from loading JSON files to querying the warehouse."""

import json

import pytest

from reelmart import cli, schema
from reelmart.sources.store import TableStore
from reelmart.streaming.popularity import SPIKE_ALERTS
from tests.builders import (
    parse_utc,
    make_crawl_responses,
    make_document,
    make_listing_response,
    make_response,
    write_file,
)
from tests.compare import rows

RUN_TS = parse_utc("2025-02-01T03:00")
KITES_MOVIE = {
    "id": 1,
    "title": "Kites",
    "popularity": 4,
    "genres": [{"id": 3, "name": "Drama"}],
    "production_countries": [{"iso_3166_1": "NA"}],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on a folder under `tmp_path` (the warehouse by default)."""

    def run_command(command, *args, folder="warehouse"):
        return cli.main([command, str(tmp_path / folder), *map(str, args)], spark)

    return run_command


def _write_landing_file(folder, name, responses):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(
        "".join(
            json.dumps(row, default=lambda ts: ts.isoformat()) + "\n"
            for row in responses
        )
    )


def test_end_to_end_json_load_query_and_maintenance(spark, run, tmp_path, capsys):
    landing_dir = tmp_path / "inbox"
    lookup_path = tmp_path / "continents.csv"
    _write_landing_file(
        landing_dir, "first.json", make_crawl_responses(RUN_TS, KITES_MOVIE)
    )
    lookup_path.write_text("iso_3166_1,continent\nNA,Africa\n")
    load_args = (
        "load",
        "--responses",
        landing_dir,
        "--format",
        "json",
        "--continents",
        lookup_path,
    )

    assert run(*load_args) == cli.EXIT_FAILURE
    assert run("init", "--today", "2025-02-01") == run(*load_args) == run("check") == 0
    assert (
        run(
            "sql",
            "SELECT continent FROM dim_country WHERE iso_3166_1 = :code",
            "--param",
            "code",
            "NA",
        )
        == 0
    )
    assert "Africa" in capsys.readouterr().out
    assert run("query", "top_genres", "--output", tmp_path / "top") == 0
    assert rows(spark.read.parquet(str(tmp_path / "top"))) == [
        (1, "Drama", 4.0, None, 1)
    ]

    late_responses = [
        make_listing_response(RUN_TS, 2, [2]),
        make_response(
            RUN_TS,
            "movie",
            {"id": 2, "title": "Late"},
            landed_at=parse_utc("2025-02-03"),
        ),
    ]
    _write_landing_file(landing_dir, "late.json", late_responses)
    assert run(*load_args) == run("gaps") == run("archive") == 0
    assert TableStore(spark, tmp_path / "warehouse").read(schema.DIM_MOVIE).count() == 2

    _write_landing_file(
        landing_dir,
        "second.json",
        make_crawl_responses(
            parse_utc("2025-02-02"), KITES_MOVIE | {"release_date": "soon"}
        ),
    )
    assert run(*load_args) == run("enrich", tmp_path / "absent.csv") == cli.EXIT_FAILURE
    assert (
        run("export", tmp_path / "export")
        == run("delete", "movie", 1)
        == run("dashboard")
        == 0
    )
    assert "Kites" not in capsys.readouterr().out
    assert run("prune-calendar", "2025-01-01") == run("compact") == 0
    assert "dim_movie/write_id=" in capsys.readouterr().out
    assert (
        run("vacuum") == 0
        and len(list((tmp_path / "warehouse" / "dim_movie").iterdir())) == 1
    )


def test_load_reads_ingest_stream_output(spark, run, tmp_path):
    _write_landing_file(
        tmp_path / "inbox", "first.json", make_crawl_responses(RUN_TS, KITES_MOVIE)
    )
    assert (
        run(
            "stream", "ingest", tmp_path / "inbox", "--format", "json", folder="decoded"
        )
        == 0
    )
    assert (
        run("init", "--today", "2025-02-01")
        == run("load", "--ingested", tmp_path / "decoded")
        == 0
    )
    assert rows(
        TableStore(spark, tmp_path / "warehouse").read(schema.DIM_MOVIE), "title"
    ) == [("Kites",)]


def test_streams_read_inputs_and_limits_from_cli_arguments(spark, run, tmp_path):
    landing_dir = tmp_path / "inbox"
    spike_documents = [
        make_document(RUN_TS, 1, **KITES_MOVIE),
        make_document(parse_utc("2025-02-02"), 1, popularity=9),
    ]
    write_file(landing_dir / "first.parquet", schema.MOVIE_DOCUMENTS, spike_documents)
    assert (
        run("stream", "spikes", landing_dir, "--max-delay", "7 days", folder="alerts")
        == 0
    )
    assert rows(
        TableStore(spark, tmp_path / "alerts").read(SPIKE_ALERTS), "popularity"
    ) == [(9,)]
    assert (
        run(
            "stream",
            "daily-facts",
            landing_dir,
            "--max-delay",
            "7 days",
            folder="facts",
        )
        == cli.EXIT_FAILURE
    )
    assert (
        run("stream", "listing-match", landing_dir, folder="matches")
        == cli.EXIT_FAILURE
    )
    assert (
        run("stream", "continents", landing_dir, folder="ranking") == cli.EXIT_FAILURE
    )


def test_refresh_after_lenient_load_counts_each_movie_once(spark, run, tmp_path):
    documents_path = write_file(
        tmp_path / "documents.parquet",
        schema.MOVIE_DOCUMENTS,
        [make_document(RUN_TS, 1, **KITES_MOVIE)],
    )
    assert (
        run("load-sound", documents_path) == cli.EXIT_FAILURE
        and run("init", "--today", "2025-02-01") == 0
    )
    assert (
        run("load-sound", documents_path)
        == run("refresh", documents_path, "--output", tmp_path / "ranking")
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "ranking"))) == [(3, 4.0, None, 1)]


def test_queries_accept_typed_parameters_and_missing_folder_fails(
    spark, run, tmp_path, awkward_data, caplog
):
    def run_query(name, parameter, value):
        exit_code = run(
            "query",
            name,
            "--param",
            parameter,
            value,
            "--output",
            tmp_path / name,
            folder=awkward_data,
        )
        return spark.read.parquet(str(tmp_path / name)) if exit_code == 0 else None

    assert run_query("top_n_movies", "size", 3).count() == 3
    assert set(
        rows(run_query("top_movies_by_continent", "continent", "Eldmark"), "continent")
    ) == {("Eldmark",)}
    assert run_query("prune_calendar", "keep_from", "2022-02-02").count() == 2
    assert (
        run_query("genre_freshness", "days", 3) is None
        and "it takes: fresh_days" in caplog.text
    )
    assert run("check", folder="mistyped") == cli.EXIT_FAILURE


def test_all_named_queries_have_docstrings():
    assert all(query.__doc__ for query in cli.discover_queries().values())
