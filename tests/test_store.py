from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from reelmart.plans import compaction, setup
from reelmart.runtime.scratch import (
    materialise,
    release,
    new_scratch_folder,
    get_checkpoint_folder,
    working_tables,
)
from reelmart.schema import (
    BRIDGE_MOVIE_GENRE,
    DIM_DATE,
    DIM_GENRE,
    FACT_MOVIE_DAILY,
    WAREHOUSE_TABLES,
)
from reelmart.sources.store import (
    Append,
    ConcurrentWriteError,
    Replace,
    ReplaceDays,
    TableStore,
)
from tests.builders import make_df, write_tables
from tests.compare import rows

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


def _make_genres_df(spark, *names):
    return make_df(spark, DIM_GENRE, enumerate(names))


def _make_facts_df(spark, *keys):
    return make_df(spark, FACT_MOVIE_DAILY, keys)


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    store.commit([Replace(DIM_GENRE, _make_genres_df(spark, "old"))], progress=1)
    failing_df = spark.range(1).selectExpr(
        "id AS movie_id", "bigint(raise_error('disk full')) AS genre_id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            [
                Replace(DIM_GENRE, _make_genres_df(spark, "new")),
                Append(BRIDGE_MOVIE_GENRE, failing_df),
            ],
            progress=2,
        )
    reopened_store = TableStore(spark, store.folder.uri)
    assert (rows(reopened_store.read(DIM_GENRE)), reopened_store.notes) == (
        [(0, "old")],
        {"progress": 1},
    )


def test_readers_keep_their_snapshot_and_stale_writer_is_rejected(spark, store):
    store.commit([Replace(DIM_GENRE, _make_genres_df(spark, "old"))])
    stale_store = TableStore(spark, store.folder.uri)
    store.commit([Replace(DIM_GENRE, _make_genres_df(spark, "new"))])
    assert rows(stale_store.read(DIM_GENRE)) == [(0, "old")]
    with pytest.raises(ConcurrentWriteError):
        stale_store.commit([Replace(DIM_GENRE, _make_genres_df(spark, "lost"))])
    assert rows(TableStore(spark, store.folder.uri).read(DIM_GENRE)) == [(0, "new")]
    assert len(store.superseded_folders()) == 2


def test_replace_days_on_plain_parquet_table_does_not_rewrite_other_days(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path / "plain folder",
        {FACT_MOVIE_DAILY: [(MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1)]},
    )
    store = TableStore(spark, folder).clone(tmp_path / "a clone", WAREHOUSE_TABLES)
    for movie_id in (2, 3):
        store.commit(
            [
                ReplaceDays(
                    FACT_MOVIE_DAILY,
                    _make_facts_df(spark, (TUESDAY, movie_id)),
                    [TUESDAY, WEDNESDAY],
                )
            ]
        )
    assert rows(store.read(FACT_MOVIE_DAILY), "date_id", "movie_id") == [
        (MONDAY, 1),
        (TUESDAY, 3),
    ]
    assert [part.day for part in store.parts(FACT_MOVIE_DAILY)] == [None, "2025-01-07"]
    assert [path.name for path in Path(folder).iterdir()] == [
        "fact_movie_daily.parquet"
    ]


def test_date_filter_prunes_partitions(spark, store, capsys):
    for day in (MONDAY, TUESDAY):
        store.commit(
            [ReplaceDays(FACT_MOVIE_DAILY, _make_facts_df(spark, (day, 1)), [day])]
        )
    assert len(store.read(FACT_MOVIE_DAILY, [TUESDAY]).inputFiles()) == 1
    store.read(FACT_MOVIE_DAILY).where("date_id = '2025-01-07'").explain("formatted")
    assert "PartitionFilters: [isnotnull(date_id" in capsys.readouterr().out


def test_compaction_preserves_rows_and_skips_already_compact_partitions(spark, store):
    two_days_df = _make_facts_df(spark, (MONDAY, 1), (TUESDAY, 1))
    store.commit(
        [
            Append(FACT_MOVIE_DAILY, two_days_df),
            Append(DIM_GENRE, _make_genres_df(spark, "a")),
        ]
    )
    store.commit(
        [
            Append(FACT_MOVIE_DAILY, _make_facts_df(spark, (TUESDAY, 2))),
            Append(DIM_GENRE, _make_genres_df(spark)),
        ]
    )
    before = store.snapshot()
    tables = (FACT_MOVIE_DAILY, DIM_GENRE)
    compaction.compact(store, WAREHOUSE_TABLES)
    assert [rows(store.read(table)) for table in tables] == [
        rows(before.read(table)) for table in tables
    ]
    assert [len(store.parts(table)) for table in tables] == [2, 1]
    assert store.parts(FACT_MOVIE_DAILY)[0] == before.parts(FACT_MOVIE_DAILY)[0]
    superseded = [
        folder.rpartition("/")[2].partition("=v")[0]
        for folder in store.superseded_folders()
    ]
    assert sorted(superseded) == [
        "date_id=2025-01-07",
        "write_id",
        "write_id",
        "write_id",
    ]


def test_initialise_is_idempotent(store):
    setup.initialise(store, date(2024, 2, 29))
    setup.initialise(store, date(2024, 2, 29))
    assert store.version == 1 and all(map(store.has, WAREHOUSE_TABLES))
    calendar = rows(store.read(DIM_DATE))
    assert (len(calendar), calendar[0][0], calendar[-1][0]) == (
        1827,
        date(2021, 2, 28),
        date(2026, 2, 28),
    )
    assert (date(2024, 12, 30), 2024, 4, 12, 30, 1, 1) in calendar
    assert (date(2023, 1, 1), 2023, 1, 1, 1, 52, 0) in calendar


def test_scratch_folder_is_under_session_checkpoint_folder(spark):
    assert get_checkpoint_folder(spark).rstrip("/") in new_scratch_folder(spark, "test")


def test_release_deletes_materialised_files_but_not_input_files(spark, tmp_path):
    input_df = spark.read.parquet(
        write_tables(tmp_path, {DIM_GENRE: [(1, "a")]}) + "/dim_genre.parquet"
    )
    materialised_df = materialise(input_df)
    paths = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (input_df, materialised_df)
    ]
    release(input_df, materialised_df)
    assert [path.exists() for path in paths] == [True, False]


def test_missing_checkpoint_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_working_tables_are_released_and_results_move_to_outer_scope(spark):
    def get_folder(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with pytest.raises(InterruptedError), working_tables() as keep_outer:
        with working_tables() as keep_inner:
            intermediate_df = materialise(spark.range(3))
            inner_result_df = keep_inner(intermediate_df)
            folders = [get_folder(intermediate_df), get_folder(inner_result_df)]
        assert [folder.exists() for folder in folders] == [False, True]
        result_df = keep_outer(inner_result_df)
        raise InterruptedError
    assert not any(folder.exists() for folder in folders) and result_df.count() == 3
