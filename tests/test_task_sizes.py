"""The number of rows per load task must stay bounded as the total input grows."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from reelmart import schema
from reelmart.plans import journal, quarantine, queries, scheduled, setup
from reelmart.sources.landed import Crawl, read_landed
from reelmart.sources.store import Append
from tests.builders import (
    parse_utc,
    make_crawl_responses,
    make_document,
    make_listing_response,
    write_tables,
)

RUN_TS = parse_utc("2025-02-12T03:00")
SPARK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


@pytest.fixture
def landed(tmp_path):
    """Write raw and decoded input tables for one run that lists two movies but fetches only one."""
    page = {
        "listing_id": 1,
        "run_ts": RUN_TS,
        "landed_at": RUN_TS,
        "page": 1,
        "results": [{"id": 1}, {"id": 2}],
    }
    tables = {
        schema.API_RESPONSES: [
            *make_crawl_responses(RUN_TS, {"id": 1, "title": "A film"}),
            make_listing_response(RUN_TS, 2, [2]),
        ],
        schema.DISCOVERY_PAGES: [page],
        schema.MOVIE_DOCUMENTS: [make_document(RUN_TS, 1)],
        schema.CONTINENT_CSV: [(1, "iso_3166_1,continent"), (2, "FR,Europe")],
    }
    return write_tables(tmp_path / "landed", tables)


@pytest.fixture
def in_small_tasks(spark, landed, monkeypatch):
    """Return a job runner that asserts every write uses ``SPARK_CONF`` and the result scans only materialised files."""
    original_parquet = DataFrameWriter.parquet
    captured_confs = []

    def get_current_conf():
        return {name: spark.conf.get(name, None) for name in SPARK_CONF}

    def capture_conf_and_write(writer, path):
        captured_confs.append(get_current_conf())
        original_parquet(writer, path)

    def run_job(job):
        result_df = job(spark, landed)
        assert captured_confs and all(conf == SPARK_CONF for conf in captured_confs)
        assert all("/step-" in file for file in result_df.inputFiles())
        assert get_current_conf() == dict.fromkeys(SPARK_CONF)
        return result_df

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_conf_and_write)
    return run_job


def test_40_mb_partition_is_written_by_multiple_tasks(spark, store):
    table = journal.REPLACED_ROWS
    day = date(2025, 2, 12)
    title_expr = "array_join(transform(sequence(1, 8), nth -> sha2(concat(id, '-', nth), 512)), '') AS title"
    replaced_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS movie_id", title_expr, f"DATE '{day}' AS run_day"
    )
    store.commit([Append(table, replaced_df.to(table.schema))])
    file_sizes = store.files(store.parts(table)).values()
    assert store.read(table, [day]).count() == 40_000 and max(file_sizes) < 0.6 * sum(
        file_sizes
    )


def test_backfill_uses_small_tasks(in_small_tasks):
    assert in_small_tasks(queries.backfill_runs).select(
        "n_skipped", "movies_after"
    ).collect() == [(1, 1)]


def test_scheduled_load_and_rerun_use_small_tasks(in_small_tasks, tmp_path):
    (continents_path := tmp_path / "continents.csv").write_text(
        "iso_3166_1,continent\nFR,Europe\n"
    )

    def load_twice(spark, folder):
        store = setup.create_scratch_clone(spark, folder, RUN_TS.date())
        crawl = Crawl.from_responses(read_landed(spark, folder, schema.API_RESPONSES))
        first_result, rerun_result = (
            scheduled.load_then_enrich(store, crawl, str(continents_path), RUN_TS)
            for _ in range(2)
        )
        return scheduled.build_invocation_log(store, first_result + rerun_result)

    assert in_small_tasks(load_twice).select("committed", "n_movies").collect() == [
        (True, 1),
        (True, 1),
    ]


def test_single_run_journal_is_written_without_shuffle_by_day(
    spark, store, landed, monkeypatch, capsys
):
    documents_df = read_landed(spark, landed, schema.MOVIE_DOCUMENTS)
    get_writer = type(documents_df).write.fget
    monkeypatch.setattr(
        type(documents_df), "write", property(lambda df: df.explain() or get_writer(df))
    )
    quarantine.merge_runs(store, documents_df, [RUN_TS])
    plans = capsys.readouterr().out
    assert (
        "hashpartitioning(date_id" in plans
        and plans.count("hashpartitioning(run_day") == 0
    )
    assert store.read(journal.LOADED_DOCUMENTS, [RUN_TS.date()]).count() == 1


def test_refetch_queue_uses_small_tasks(in_small_tasks):
    assert in_small_tasks(queries.refetch_queue).select(
        "item_key", "reason"
    ).collect() == [("2", "not_asked")]


def test_load_with_quarantine_uses_small_tasks(in_small_tasks):
    insert_counts_df = in_small_tasks(queries.load_with_quarantine).where(
        "rows_inserted > 0"
    )
    assert sorted(insert_counts_df.select("table_name", "rows_after").collect()) == [
        ("dim_movie", 1),
        ("fact_movie_daily", 1),
    ]
