"""Tests for streaming output across micro-batches. The job restarts from its checkpoint for each new input batch."""

from datetime import timedelta
from functools import partial
from itertools import count

import pytest

from reelmart import schema
from reelmart.plans import load
from reelmart.sources.store import TableStore
from reelmart.streaming import ingest, monitoring, popularity
from reelmart.streaming.arrivals import replay, read_file_stream
from reelmart.streaming.sinks import Changelog, StreamJob
from tests.builders import (
    parse_utc,
    make_crawl_responses,
    make_document,
    make_df,
    make_listing_response,
    make_response,
    write_file,
)
from tests.compare import rows

MORNING = parse_utc("2025-02-01T03:00")
EVENING = parse_utc("2025-02-01T22:00")
NEXT_DAY = parse_utc("2025-02-02T03:00")


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for batch runners that write one file per table, run the job to completion and return its store."""

    def make_runner(job, *tables):
        file_ids = count()

        def run_batch(*records_per_table) -> TableStore:
            for table, records in zip(tables, records_per_table):
                write_file(
                    tmp_path / table.name / f"{next(file_ids)}.parquet", table, records
                )
            streams = [
                read_file_stream(spark, tmp_path / table.name, table.schema)
                for table in tables
            ]
            job(*streams).start(str(tmp_path / "output")).awaitTermination()
            return TableStore(spark, tmp_path / "output")

        return run_batch

    return make_runner


def test_ingest_drops_late_duplicates_quarantines_raw_bodies_and_feeds_load(feeder):
    run_batch = feeder(ingest.ingest_responses, schema.API_RESPONSES)
    # The truncated body and the error page are synthetic.
    responses = [
        *make_crawl_responses(MORNING, {"id": 1, "title": "Kites"}),
        make_response(MORNING, "movie", '{"id": 2, "ti'),
        make_response(
            EVENING, "discover", "<html>busy</html>", page=1, http_status=503
        ),
    ]
    run_batch(responses * 2)
    store = run_batch([*responses, make_listing_response(MORNING, 2, [2])])
    assert rows(store.read(ingest.DOCUMENTS), "id", "title") == [(1, "Kites")]
    assert rows(store.read(ingest.PAGES), "page") == [(1,), (2,)]
    assert rows(store.read(ingest.QUARANTINED_RESPONSES), "outcome", "body") == [
        ("failed", "<html>busy</html>"),
        ("quarantined", '{"id": 2, "ti'),
    ]
    runs = load.validate_pending_runs(store, ingest.read_ingested_crawl(store)).runs
    assert [(run.n_movies, run.n_skipped, run.n_missing_pages) for run in runs] == [
        (1, 1, 0),
        (0, 0, 1),
    ]


def test_ingest_compacts_partitions_with_too_many_folders(feeder, monkeypatch):
    monkeypatch.setattr(ingest, "COMPACT_AFTER", 2)
    run_batch = feeder(ingest.ingest_responses, schema.API_RESPONSES)
    for page, run_timestamps in enumerate(
        [[MORNING, NEXT_DAY], [MORNING], [MORNING, NEXT_DAY]]
    ):
        store = run_batch(
            [make_listing_response(run_ts, page, []) for run_ts in run_timestamps]
        )
    assert rows(store.read(ingest.PAGES), "page") == [(0,), (0,), (1,), (2,), (2,)]
    assert sorted(part.day for part in store.parts(ingest.PAGES)) == [
        "2025-02-01",
        "2025-02-02",
        "2025-02-02",
    ]


def test_out_of_order_document_backdates_fact_without_overwriting_it(feeder):
    run_batch = feeder(ingest.daily_facts, schema.MOVIE_DOCUMENTS)
    other_documents = [make_document(EVENING, movie_id) for movie_id in range(2, 500)]
    before = run_batch(
        [
            make_document(EVENING, 1, popularity=None),
            make_document(NEXT_DAY, 1, popularity=3),
            *other_documents,
        ]
    )
    after = run_batch([make_document(MORNING, 1, popularity=9)])
    facts_df = ingest.read_current_facts(after).where("movie_id = 1")
    assert rows(facts_df, "popularity", "inserted_at") == [
        (None, MORNING),
        (3, NEXT_DAY),
    ]
    assert rows(after.read_since(before, ingest.FACTS_WITH_LINEAGE), "date_id") == [
        (MORNING.date(),)
    ]


def test_movie_state_survives_restarts_and_only_changed_movies_are_published(feeder):
    run_batch = feeder(popularity.movie_latest, schema.MOVIE_DOCUMENTS)
    first_batch = [
        make_document(EVENING, 1, title="New", popularity=2),
        make_document(EVENING, 2),
    ]
    before = run_batch(first_batch)
    after = run_batch(
        [*first_batch, make_document(MORNING, 1, title="Old", popularity=8)]
    )
    published_df = after.read_since(before, popularity.MOVIE_STATE.table)
    assert rows(
        published_df, "movie_id", "title", "popularity", "n_fetches", "peak_popularity"
    ) == [(1, "New", 2, 2, 8)]


def test_watermark_evicts_fetches_but_retains_movie_state(feeder):
    run_batch = feeder(
        partial(popularity.movie_latest, max_delay="1 day"), schema.MOVIE_DOCUMENTS
    )
    first_document = make_document(MORNING, 1, popularity=8)
    later_ts = MORNING + timedelta(days=30)
    run_batch([first_document, make_document(later_ts, 2)])
    store = run_batch([first_document, make_document(later_ts, 1, popularity=2)])
    assert rows(
        popularity.MOVIE_STATE.read(store), "movie_id", "n_fetches", "peak_popularity"
    )[0] == (1, 2, 8)


def test_batch_retry_after_crash_is_idempotent(feeder, monkeypatch):
    run_batch = feeder(popularity.movie_latest, schema.MOVIE_DOCUMENTS)
    commit_batch = StreamJob.commit_batch

    def crash_after_commit(*args):
        commit_batch(*args)
        raise RuntimeError("lost before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost before the checkpoint"
    ):
        patch.setattr(StreamJob, "commit_batch", crash_after_commit)
        run_batch([make_document(MORNING, 1)])
    store = run_batch([make_document(EVENING, 1)])
    assert rows(store.read(popularity.MOVIE_STATE.table), "n_fetches") == [(1,), (2,)]


def test_lost_checkpoint_raises_instead_of_skipping_new_rows(spark, store):
    store.commit([], last_batch=5)
    job = ingest.daily_facts(make_df(spark, schema.MOVIE_DOCUMENTS, []))
    with pytest.raises(RuntimeError, match="at batch 5"):
        job.commit_batch(store.folder.uri, job.changes, 0)


def test_newer_document_replaces_movie_contribution_to_ranking(spark, feeder):
    movie_countries_df = make_df(
        spark, schema.BRIDGE_MOVIE_COUNTRY, [(1, "FR"), (1, "DE"), (2, "FR"), (3, "XX")]
    )
    countries_df = make_df(
        spark,
        schema.DIM_COUNTRY,
        [("FR", None, "Europe"), ("DE", None, "Europe"), ("XX", None, "")],
    )
    run_batch = feeder(
        partial(
            popularity.continent_popularity,
            links=movie_countries_df,
            countries=countries_df,
        ),
        schema.MOVIE_DOCUMENTS,
    )

    def run_and_get_ranking(*documents):
        return rows(
            run_batch(documents).read(popularity.CONTINENT_RANKING),
            "avg_popularity",
            "n_movies",
            "total_votes",
        )

    first_batch = (
        make_document(EVENING, 1, popularity=10, vote_count=5),
        make_document(EVENING, 2, popularity=40),
        make_document(EVENING, 3),
    )
    assert run_and_get_ranking(*first_batch) == [(20.0, 2, 10)]
    assert run_and_get_ranking(
        make_document(NEXT_DAY, 1),
        make_document(MORNING, 2, popularity=1, vote_count=1),
    ) == [(40.0, 2, None)]


def test_late_documents_trigger_update_and_retract_alert(feeder):
    run_batch = feeder(popularity.popularity_spikes, schema.MOVIE_DOCUMENTS)

    def run_and_get_alerts(run_ts, popularity_score):
        store = run_batch([make_document(run_ts, 1, popularity=popularity_score)])
        return rows(
            store.read(popularity.SPIKE_ALERTS), "popularity", "previous_popularity"
        )

    assert run_and_get_alerts(NEXT_DAY, 10) == []
    assert run_and_get_alerts(MORNING, 4) == [(10, 4)]
    assert run_and_get_alerts(EVENING, 5) == [(10, 5)]
    assert run_and_get_alerts(MORNING, 5.000001) == []


@pytest.mark.parametrize(("max_delay", "counted"), [(None, 2), ("1 day", 1)])
def test_late_response_is_counted_unless_behind_watermark(feeder, max_delay, counted):
    run_batch = feeder(
        partial(monitoring.fetch_health, max_delay=max_delay), schema.API_RESPONSES
    )
    first_response = make_response(MORNING, "movie", None)
    run_batch(
        [first_response, make_response(MORNING + timedelta(days=30), "movie", None)]
    )
    run_batch([first_response])
    store = run_batch(
        [first_response, make_response(MORNING + timedelta(minutes=9), "movie", None)]
    )
    assert rows(monitoring.FETCH_HEALTH.read(store), "window_start", "n_responses")[
        0
    ] == (MORNING, counted)


def test_listing_match_handles_either_arrival_order(feeder):
    run_batch = feeder(
        monitoring.listing_match, schema.DISCOVERY_PAGES, schema.MOVIE_DOCUMENTS
    )

    def run_and_get_states(listed_id, fetched_id):
        page = {
            "listing_id": listed_id,
            "run_ts": MORNING,
            "page": listed_id,
            "results": [{"id": listed_id}],
        }
        return rows(
            monitoring.LISTING_MATCHES.read(
                run_batch([page], [make_document(MORNING, fetched_id)])
            ),
            "movie_id",
            "state",
        )

    assert run_and_get_states(listed_id=1, fetched_id=2) == [
        (1, "missing"),
        (2, "unlisted"),
    ]
    assert run_and_get_states(listed_id=2, fetched_id=1) == [
        (1, "matched"),
        (2, "matched"),
    ]


def test_changelog_compacts_automatically(spark, store):
    changelog = Changelog(
        "names", schema.DIM_GENRE.schema, schema.DIM_GENRE.key, compact_after=2
    )
    for changed_rows in ([(1, "a"), (2, "b")], [(1, "c")], [(1, None)]):
        store.commit(
            changelog.publish(store, make_df(spark, schema.DIM_GENRE, changed_rows))
        )
    assert rows(changelog.read(store)) == [(1, None), (2, "b")]
    assert store.read(changelog.table).count() == 2


def test_small_batches_do_not_rewrite_large_folder_or_scan_other_slices(spark, store):
    changelog = Changelog(
        "names",
        schema.DIM_GENRE.schema,
        schema.DIM_GENRE.key,
        compact_after=3,
        n_slices=4,
    )
    store.commit(
        changelog.publish(
            store,
            spark.range(20_000).selectExpr("id AS genre_id", "md5(string(id)) AS name"),
        )
    )
    initial_snapshot = store.snapshot()
    update_df = make_df(spark, schema.DIM_GENRE, [(1, "again")])
    for _ in range(4):
        store.commit(changelog.publish(store, update_df))
    assert store.read_since(initial_snapshot, changelog.table).count() == 2
    matched_df = changelog.read(store, update_df.select("genre_id"))
    assert (
        rows(matched_df) == [(1, "again")]
        and len({path.split("/")[-2] for path in matched_df.inputFiles()}) == 1
    )


def test_replay_runs_multiple_batches_and_preserves_session_conf(spark):
    original_conf = spark.conf.getAll
    documents = [make_document(MORNING + timedelta(days=day), 1) for day in range(9)]
    assert (
        replay(
            ingest.daily_facts,
            make_df(spark, schema.MOVIE_DOCUMENTS, documents),
            batches=3,
        ).version
        == 3
    )
    assert spark.conf.getAll == original_conf
