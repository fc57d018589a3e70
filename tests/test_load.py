"""End-to-end tests of the load and enrichment jobs, using a synthetic two-day crawl with hand-computed results."""

import logging
from datetime import date

import pytest

from reelmart import schema
from reelmart.plans import (
    compaction,
    deletes,
    journal,
    load,
    quarantine,
    queries,
    scheduled,
    setup,
)
from reelmart.plans.enrich import EnrichmentReport, enrich
from reelmart.reports import dashboard, views
from reelmart.sources.landed import Crawl
from reelmart.sources.store import TableStore
from tests.builders import (
    parse_utc,
    make_crawl_responses,
    make_document,
    make_df,
    make_listing_response,
    make_response,
    write_tables,
)
from tests.compare import rows

DAY_1 = parse_utc("2024-01-02T03:00")
DAY_2 = parse_utc("2024-01-03T03:00")
DAYS_LATER = parse_utc("2024-01-05T03:00")


def _make_countries(*codes):
    return [{"iso_3166_1": code} for code in codes]


SHARED_MOVIE_FIELDS = {
    "title": "Twin",
    "popularity": 5,
    "vote_average": 6,
    "vote_count": 1,
}
FIRST_RUN_BODIES = [
    {
        **{"id": 1, "title": "Alpha", "release_date": "2020-05-01", "budget": 100},
        **{"popularity": 10, "vote_average": 7, "vote_count": 100},
        "genres": [
            {"id": 1, "name": "Action"},
            {"id": 2, "name": "Drama"},
            {"id": 1, "name": "Again"},
        ],
        "production_companies": [
            {"id": 10, "name": "Studio A", "origin_country": "US"}
        ],
        "production_countries": [
            {"iso_3166_1": "FR", "name": "France"},
            *_make_countries("DE"),
        ],
        "spoken_languages": [
            {"iso_639_1": "fr", "english_name": "French", "name": "Français"}
        ],
    },
    {
        **{
            "id": 2,
            "title": "",
            "name": "Beta",
            "release_date": "",
            "budget": None,
            "adult": None,
        },
        **{"popularity": 40, "vote_average": 8, "vote_count": 10},
        "genres": [{"id": 1, "name": "A later name"}],
        "production_companies": [{"id": 11, "name": "Studio B", "origin_country": ""}],
        "production_countries": _make_countries("FR", "US"),
        "spoken_languages": [
            {"iso_639_1": "en", "english_name": "", "name": "English"}
        ],
    },
    {
        "id": 3,
        "title": "Gamma",
        "genres": [{"id": 3, "name": "Horror"}],
        "production_countries": _make_countries("NA"),
    },
    {
        "id": 4,
        **SHARED_MOVIE_FIELDS,
        "genres": None,
        "production_countries": _make_countries("US", "RU"),
    },
    {
        "id": 5,
        **SHARED_MOVIE_FIELDS,
        "genres": [],
        "production_countries": _make_countries("US"),
    },
]
# Movie 2 is listed twice and movie 6 has no document. Documents are fetched in reverse listing order.
FIRST_RUN = [
    make_listing_response(DAY_1, 2, [2, 4, 5, 6]),
    make_listing_response(DAY_1, 1, [1, 2, None, 3]),
    *(make_response(DAY_1, "movie", body) for body in reversed(FIRST_RUN_BODIES)),
]
UPDATED_MOVIE = {
    **{
        "id": 1,
        "title": "Alpha II",
        "popularity": 70,
        "vote_average": 9,
        "vote_count": 200,
    },
    **{
        "genres": [{"id": 2, "name": "Drame"}],
        "production_countries": _make_countries("FR"),
    },
}
BOTH_RUNS = FIRST_RUN + make_crawl_responses(DAY_2, UPDATED_MOVIE)
CONTINENTS_CSV = """iso_3166_1,continent
 fr , Europe
DE,Oceania
DE,Europe
US,North America
NA,Africa
JP,Asia
,Europe
RU,
"""


def _make_crawl(spark, responses, max_pages=None):
    return Crawl.from_responses(
        make_df(spark, schema.API_RESPONSES, responses), max_pages
    )


def _read_loaded_tables(store):
    return {
        table.name: rows(store.read_verbatim(table)) for table in schema.LOADED_TABLES
    }


@pytest.fixture(scope="module")
def continent_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("lookup") / "continents.csv"
    path.write_text(CONTINENTS_CSV)
    return str(path)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory, continent_file):
    """Return warehouse snapshots (empty, after day 1 with enrichment, after day 2) and the job reports."""
    store = TableStore(spark, tmp_path_factory.mktemp("warehouse"))
    setup.initialise(store, date(2024, 1, 2))
    steps = {
        "empty": store.snapshot(),
        "first_load": load.load(store, _make_crawl(spark, FIRST_RUN)),
    }
    steps |= {"enrichment": enrich(store, continent_file), "day_1": store.snapshot()}
    return steps | {
        "second_load": load.load(store, _make_crawl(spark, BOTH_RUNS)),
        "day_2": store.snapshot(),
    }


@pytest.fixture
def clone_of(history, tmp_path):
    tables = (*schema.WAREHOUSE_TABLES, load.LOAD_LOG, *journal.TABLES)
    return lambda snapshot_name: history[snapshot_name].clone(
        tmp_path / snapshot_name, tables
    )


def test_jobs_report_batch_counts_and_skip_already_loaded_runs(history):
    assert rows(history["day_2"].read(load.LOAD_LOG)) == [
        (DAY_1, True, 5, 0, 1, 3, 2, 5, 2, None, DAY_1, 7, "loaded"),
        (DAY_2, True, 1, 0, 0, 1, 0, 1, 0, None, DAY_2, 2, "loaded"),
    ]
    assert [run.run_ts for run in history["second_load"].runs] == [DAY_2]
    assert rows(history["day_2"].read(load.LOAD_PROBLEMS), "movie_id", "problem") == [
        (6, "no_document")
    ]
    assert history["enrichment"] == EnrichmentReport(
        dropped=2, updated=5, skipped=1, changed=4
    )


def test_dimensions_keep_first_listed_entry_from_latest_run(history):
    assert rows(history["day_1"].read(schema.DIM_GENRE)) == [
        (1, "Action"),
        (2, "Drama"),
        (3, "Horror"),
    ]
    assert rows(history["day_2"].read(schema.DIM_GENRE)) == [
        (1, "Action"),
        (2, "Drame"),
        (3, "Horror"),
    ]
    assert rows(history["day_2"].read(schema.DIM_LANGUAGE)) == [
        ("en", "English"),
        ("fr", "French"),
    ]
    assert rows(history["day_2"].read(schema.DIM_COMPANY)) == [
        (10, "Studio A", "US"),
        (11, "Studio B", ""),
    ]


def test_dashboard_ranks_nulls_first_and_weights_coproductions(history):
    panels = rows(dashboard.refresh(history["day_2"], 5).drop("position"))
    sorted_rows = (
        dashboard.refresh(history["day_2"], 5)
        .orderBy("panel", "scope", "position")
        .collect()
    )
    assert ("kpis", "", None, None, 7.25, 212, 5) in panels
    assert ("continents", "", "Europe", 60.0, None, 410, 2) in panels
    assert ("genres", "", "Action", 55.0, None, 210, 2) in panels
    assert [row.label for row in sorted_rows] == [
        *("Gamma", "Alpha II", "Beta", "Beta", "Twin"),
        *("Africa", "Europe", "North America"),
        *("Horror", "Drame", "Action"),
        None,
        *("Gamma", "Alpha II", "Beta", "Twin", "Twin"),
    ]


def test_continent_filter_is_exact_and_parameters_prevent_sql_injection(history):
    store = history["day_1"]
    latest = views.movie_latest(store)
    europe = dashboard.top_movies_by_continent(store, latest, "Europe")
    assert rows(europe, "position", "title") == [(1, "Beta"), (2, "Alpha")]
    assert dashboard.top_movies_by_continent(store, latest, "europe").isEmpty()
    statement = "SELECT n_movies FROM vw_continent_popularity WHERE continent = :name"
    assert rows(views.run_sql(store, statement, {"name": "North America"})) == [(3,)]
    assert rows(views.run_sql(store, statement, {"name": "x' OR '1' = '1"})) == []


def test_dashboard_handles_empty_warehouse_and_validates_movie_limit(store, caplog):
    assert dashboard.refresh(store).isEmpty()
    assert "no data yet" in caplog.text
    assert rows(dashboard.kpis(store, views.movie_latest(store))) == [
        (False, 0, 0.0, 0)
    ]
    with pytest.raises(ValueError, match="5 to 50"):
        dashboard.refresh(store, 51)


def test_backlog_load_matches_incremental_loads(
    spark, history, clone_of, continent_file
):
    store = clone_of("empty")
    load.load(store, _make_crawl(spark, BOTH_RUNS))
    enrich(store, continent_file)
    assert _read_loaded_tables(store) == _read_loaded_tables(history["day_2"])


def test_reload_is_idempotent(spark, history, clone_of):
    store = clone_of("day_2")
    assert (
        len(
            load.load(
                store, _make_crawl(spark, BOTH_RUNS), reload_from=DAY_1
            ).committing
        )
        == 2
    )
    assert _read_loaded_tables(store) == _read_loaded_tables(history["day_2"])


def _assert_matches_on_time_load(store, on_time_store, crawl):
    load.load(on_time_store, crawl)
    countries = (
        rows(warehouse.read(schema.DIM_COUNTRY).drop("continent"))
        for warehouse in (store, on_time_store)
    )
    actual, expected = (
        _read_loaded_tables(warehouse) | {"dim_country": country_rows}
        for warehouse, country_rows in zip((store, on_time_store), countries)
    )
    assert actual == expected


def test_late_arriving_rows_trigger_reload_matching_on_time_load(spark, clone_of):
    body = {"id": 6, "title": "Late", "genres": [{"id": 2, "name": "An older name"}]}
    responses = [*BOTH_RUNS, make_response(DAY_1, "movie", body, landed_at=DAYS_LATER)]
    store = clone_of("day_2")
    (run,) = load.load(store, _make_crawl(spark, responses)).runs
    assert (run.run_ts, run.outcome) == (DAY_1, "loaded again")
    version = store.version
    assert (
        not load.load(store, _make_crawl(spark, responses * 2)).runs
        and store.version == version
    )
    _assert_matches_on_time_load(
        store, clone_of("empty"), _make_crawl(spark, responses)
    )


def test_out_of_order_run_loads_without_overwriting_newer_data(
    spark, clone_of, history, continent_file
):
    store = clone_of("empty")
    for responses in (make_crawl_responses(DAY_2, UPDATED_MOVIE), FIRST_RUN):
        load.load(store, _make_crawl(spark, responses))
    enrich(store, continent_file)
    assert _read_loaded_tables(store) == _read_loaded_tables(history["day_2"])


def test_committed_run_is_rolled_back_when_late_rows_fail_validation(
    spark, history, clone_of, caplog
):
    store = clone_of("day_1")
    new_movie = {"id": 8, "title": "New", "genres": [{"id": 9, "name": "New"}]}
    second_run = make_crawl_responses(
        DAY_2,
        UPDATED_MOVIE | {"production_countries": _make_countries("FR", "JP")},
        new_movie,
    )
    load.load(store, _make_crawl(spark, second_run))
    compaction.update_fact_digest(store)
    (run,) = load.load(
        store,
        _make_crawl(
            spark, [*second_run, make_listing_response(DAY_2, 3, [], http_status=503)]
        ),
    ).runs
    assert (run.outcome, run.rejection) == (
        "undone",
        "missing pages: 1",
    ) and "page 3" in caplog.text
    assert _read_loaded_tables(store) == _read_loaded_tables(history["day_1"])
    assert rows(views.movie_latest(store)) == rows(views.movie_latest(history["day_1"]))


def test_last_run_of_merged_backlog_can_be_rolled_back_independently(spark, clone_of):
    store = clone_of("empty")
    on_time_store = store.clone(f"{store.folder.uri}-on-time", schema.WAREHOUSE_TABLES)
    load.load(store, _make_crawl(spark, BOTH_RUNS))
    invalid_crawl = _make_crawl(
        spark,
        [
            *BOTH_RUNS,
            make_response(
                DAY_2, "movie", UPDATED_MOVIE | {"release_date": "soon"}, response_id=-1
            ),
        ],
    )
    assert [run.outcome for run in load.load(store, invalid_crawl).runs] == ["undone"]
    _assert_matches_on_time_load(store, on_time_store, invalid_crawl)


def test_late_rows_without_full_run_raise_error(spark, clone_of):
    with pytest.raises(ValueError, match="lacks earlier ones"):
        load.load(
            clone_of("day_2"),
            _make_crawl(
                spark,
                [make_response(DAY_1, "movie", UPDATED_MOVIE, landed_at=DAYS_LATER)],
            ),
        )


def test_deleted_keys_stay_deleted_until_reinserted_by_later_run(spark, clone_of):
    store = clone_of("day_2")
    keys_to_delete = {
        table: make_df(spark, table, [(1,)])
        for table in (schema.DIM_MOVIE, schema.DIM_GENRE)
    }
    deletes.cascade_delete(store, keys_to_delete, deleted_at=DAY_2)
    after_delete = _read_loaded_tables(store)
    load.load(store, _make_crawl(spark, BOTH_RUNS), reload_from=DAY_1)
    assert _read_loaded_tables(store) == after_delete
    load.load(
        store, _make_crawl(spark, make_crawl_responses(DAYS_LATER, UPDATED_MOVIE))
    )
    assert (1, DAYS_LATER) in rows(
        store.read(schema.DIM_MOVIE), "movie_id", "inserted_at"
    )


def test_refetch_queue_lists_each_gap_with_cause_and_resolving_run(spark, clone_of):
    store = clone_of("empty")
    throttled = make_response(DAY_1, "movie", None, movie_id=1, http_status=429)
    responses = [
        make_listing_response(DAY_1, 1, [1, 2, 3, 4]),
        make_listing_response(DAY_1, None, [], http_status=None),
        *(
            throttled,
            throttled,
            make_response(DAY_1, "movie", None, movie_id=1, http_status=404),
        ),
        make_response(DAY_1, "movie", {"id": 99, "title": "Another"}, movie_id=2),
        make_response(DAY_1, "movie", "", movie_id=3),
        *make_crawl_responses(DAY_2, UPDATED_MOVIE),
    ]
    for reload_from in (None, DAY_1):
        load.load(store, _make_crawl(spark, responses), reload_from)
    assert rows(load.build_refetch_queue(store).drop("run_ts")) == [
        ("discover", "", 1, None, "no_reply", False, None),
        ("movie", "1", 2, 404, "not_found", False, DAY_2),
        ("movie", "2", 1, 200, "other_id", False, None),
        ("movie", "3", 1, 200, "bad_body", False, None),
        ("movie", "4", 0, None, "not_asked", False, None),
    ]


def test_dry_run_matches_load_on_expired_calendar(spark, store, tmp_path):
    setup.initialise(store, date(2022, 1, 2))
    folder = write_tables(tmp_path / "warehouse", {schema.API_RESPONSES: BOTH_RUNS})
    assert rows(queries.load_summary(spark, folder), "run_ts", "committed") == [
        (DAY_1, True),
        (DAY_2, False),
    ]
    assert (DAY_2, "outside_calendar") in rows(
        queries.load_problems(spark, folder), "run_ts", "problem"
    )


def test_lenient_load_respects_calendar_range_and_run_order(spark, clone_of):
    store = clone_of("empty")
    out_of_range_ts = parse_utc("2030-01-01")
    newer_documents = [
        make_document(DAY_2, 1, title="Newer"),
        make_document(out_of_range_ts, 2),
        make_document(out_of_range_ts, None),
    ]
    assert quarantine.load_within_calendar(
        store, make_df(spark, schema.MOVIE_DOCUMENTS, newer_documents)
    ) == [out_of_range_ts]
    quarantine.load_within_calendar(
        store,
        make_df(
            spark, schema.MOVIE_DOCUMENTS, [make_document(DAY_1, 1, title="Older")]
        ),
    )
    assert rows(store.read(schema.DIM_MOVIE), "title", "inserted_at", "updated_at") == [
        ("Newer", DAY_1, DAY_2)
    ]
    assert rows(store.read(schema.FACT_MOVIE_DAILY), "date_id") == [
        (DAY_1.date(),),
        (DAY_2.date(),),
    ]
    assert store.read(quarantine.QUARANTINE).isEmpty()


def test_second_run_on_same_day_overwrites_only_matching_facts(spark, clone_of):
    store = clone_of("day_1")
    load.load(
        store,
        _make_crawl(
            spark, make_crawl_responses(parse_utc("2024-01-02T23:59"), UPDATED_MOVIE)
        ),
    )
    facts = rows(
        store.read(schema.FACT_MOVIE_DAILY), "movie_id", "popularity", "inserted_at"
    )
    assert facts == [
        (1, 70, DAY_1),
        (2, 40, DAY_1),
        (3, None, DAY_1),
        (4, 5, DAY_1),
        (5, 5, DAY_1),
    ]


def test_rejected_runs_report_reason_and_skip_writes_and_enrichment(
    spark, clone_of, tmp_path
):
    store = clone_of("day_1")
    days = [parse_utc(f"2024-02-0{day}") for day in range(1, 5)]
    parts_before = [store.parts(table) for table in schema.WAREHOUSE_TABLES]
    responses = [
        *make_crawl_responses(days[0], UPDATED_MOVIE, {"id": 7}),
        *make_crawl_responses(days[1], UPDATED_MOVIE | {"release_date": "2024-02-30"}),
        *make_crawl_responses(days[2], UPDATED_MOVIE | {"genres": [{"name": "No id"}]}),
        *make_crawl_responses(days[3], UPDATED_MOVIE),
        make_listing_response(days[3], 2, [], http_status=503),
        *make_crawl_responses(parse_utc("2026-01-03"), UPDATED_MOVIE),
    ]
    invocations = scheduled.load_then_enrich(
        store, _make_crawl(spark, responses), str(tmp_path / "never read.csv")
    )
    reasons = [
        *["faulty documents: 1"] * 3,
        "missing pages: 1",
        "day outside the calendar",
    ]
    assert [invocation.run.rejection for invocation in invocations] == reasons
    problems = rows(store.read(load.LOAD_PROBLEMS), "run_ts", "problem")
    assert problems == [
        *zip(days, ["title", "release_date", "genre_id", "missing_page"]),
        (parse_utc("2026-01-03"), "outside_calendar"),
    ]
    assert [store.parts(table) for table in schema.WAREHOUSE_TABLES] == parts_before


def test_rejected_run_loads_after_missing_page_arrives(spark, clone_of):
    store = clone_of("empty")
    responses = [
        *make_crawl_responses(DAY_1, UPDATED_MOVIE),
        make_listing_response(DAY_1, 2, [], http_status=None),
    ]
    assert not load.load(store, _make_crawl(spark, responses)).committing
    assert load.load(
        store, _make_crawl(spark, [*responses, make_listing_response(DAY_1, 2, [])])
    ).committing
    assert rows(store.read(load.LOAD_LOG), "committed", "n_movies") == [(True, 1)]


def test_pages_beyond_the_limit_are_ignored(spark, history):
    (run,) = load.validate_pending_runs(
        history["empty"], _make_crawl(spark, FIRST_RUN, max_pages=1)
    ).runs
    assert (run.n_movies, run.n_skipped) == (3, 0)


def test_quarantine_stores_invalid_documents_intact_without_duplicates(spark, store):
    invalid_document = make_document(
        DAY_1, 2, title=None, homepage="kept", genres=[None, None]
    )
    documents = make_df(
        spark,
        schema.MOVIE_DOCUMENTS,
        [make_document(DAY_1, 1), invalid_document, invalid_document],
    )
    quarantine.load_valid_documents(store, documents)
    assert ("quarantine", 1, 0, 1, 1) in rows(
        quarantine.load_valid_documents(store, documents)
    )
    (quarantined_row,) = store.read(quarantine.QUARANTINE).collect()
    assert (quarantined_row.homepage, dict(quarantined_row.faults)) == (
        "kept",
        {"title": 1, "genre_id": 2, "genre_name": 2},
    )
    assert rows(store.read(schema.DIM_MOVIE), "movie_id") == [(1,)]


def test_movie_delete_cascades_to_links_and_facts_and_drops_empty_partition(
    spark, clone_of
):
    store = clone_of("day_2")
    deletes.cascade_delete(
        store,
        {
            schema.DIM_MOVIE: make_df(
                spark, schema.DIM_MOVIE, [(1,), (1,), (None,), (99,)]
            )
        },
    )
    assert [len(table) for table in _read_loaded_tables(store).values()] == [
        4,
        3,
        2,
        5,
        2,
        2,
        1,
        6,
        1,
        4,
    ]
    assert [part.day for part in store.parts(schema.FACT_MOVIE_DAILY)] == ["2024-01-02"]


def test_views_prune_old_partitions_after_compaction_and_reflect_loads_and_deletes(
    spark, clone_of
):
    store = clone_of("day_2")

    def assert_latest_matches_full_scan():
        expected = views.latest_facts(store.read(schema.FACT_MOVIE_DAILY))
        assert rows(views.latest_facts(views.recent_facts(store))) == rows(expected)
        assert rows(views.movie_latest(store), *expected.columns) == rows(expected)

    compaction.update_fact_digest(store)
    load.load(
        store,
        _make_crawl(
            spark,
            make_crawl_responses(
                parse_utc("2024-01-03T20:00"),
                UPDATED_MOVIE | {"popularity": None},
                {"id": 2, **SHARED_MOVIE_FIELDS},
            ),
        ),
    )
    assert not any(
        "2024-01-02" in path for path in views.movie_latest(store).inputFiles()
    )
    assert_latest_matches_full_scan()
    compaction.update_fact_digest(store)
    deletes.cascade_delete(
        store, {schema.DIM_MOVIE: make_df(spark, schema.DIM_MOVIE, [(1,), (2,)])}
    )
    assert_latest_matches_full_scan()


def test_language_delete_cascades_only_to_links_and_date_delete_never_cascades(
    spark, clone_of
):
    store = clone_of("day_2")
    deletes.cascade_delete(
        store, {schema.DIM_LANGUAGE: make_df(spark, schema.DIM_LANGUAGE, [("fr",)])}
    )
    assert [len(table) for table in _read_loaded_tables(store).values()] == [
        5,
        3,
        2,
        5,
        1,
        4,
        2,
        8,
        1,
        6,
    ]
    with pytest.raises(ValueError, match="do not cascade"):
        deletes.cascade_delete(store, {schema.DIM_DATE: store.read(schema.DIM_DATE)})
    deletes.prune_calendar(store, store.read(schema.DIM_DATE))
    assert rows(store.read(schema.DIM_DATE), "date_id") == [
        (DAY_1.date(),),
        (DAY_2.date(),),
    ]


@pytest.mark.parametrize(
    "text", ["", "iso_3166_1,continent\n", "ISO_3166_1,continent\nFR,Asia\n"]
)
def test_enrich_warns_and_skips_write_when_file_has_no_valid_rows(
    clone_of, tmp_path, caplog, text
):
    store = clone_of("day_1")
    path = tmp_path / "lookup.csv"
    path.write_text(text)
    enrich(store, path)
    assert store.version == 1
    assert any(
        record.levelno == logging.WARNING and "no valid row" in record.message
        for record in caplog.records
    )


def test_enrich_resolves_columns_by_name_and_keeps_last_row_across_file_splits(
    clone_of, tmp_path, configure
):
    store = clone_of("day_1")
    path = tmp_path / "lookup.csv"
    path.write_bytes(
        (
            "continent,iso_3166_1\r\n"
            + "".join(f'"Land, {n}",\tfr\r\n' for n in range(500))
        ).encode()
    )
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert enrich(store, path) == EnrichmentReport(
        dropped=0, updated=500, skipped=0, changed=1
    )
    assert ("FR", "France", "Land, 499") in rows(store.read(schema.DIM_COUNTRY))
    assert enrich(store, path).changed == 0


def test_enrich_raises_on_missing_file(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        enrich(store, tmp_path / "absent.csv")
