"""Tests for deletes, vacuum, archiving and compaction, verified against the files in storage."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.plans import compaction, deletes
from reelmart.reports.views import latest_facts
from reelmart.schema import (
    DIM_GENRE,
    DIM_MOVIE,
    FACT_ARCHIVE,
    FACT_MOVIE_DAILY,
    WAREHOUSE_TABLES,
)
from reelmart.sources.store import Append, Replace, TableStore
from tests.builders import make_df, write_file, write_tables
from tests.compare import rows

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


def _read_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_delete_and_vacuum_purge_movie_and_empty_partitions(spark, tmp_path):
    tables = {
        DIM_MOVIE: [(1, "Gone"), (2, "Kept")],
        FACT_MOVIE_DAILY: [(MONDAY, 1), (TUESDAY, 1), (TUESDAY, 2)],
    }
    folder = write_tables(tmp_path / "input", tables)
    input_files = _read_files(folder)
    store = TableStore(spark, folder).clone(tmp_path / "warehouse", WAREHOUSE_TABLES)
    store.commit(
        [Append(FACT_MOVIE_DAILY, make_df(spark, FACT_MOVIE_DAILY, [(WEDNESDAY, 1)]))]
    )
    store.write_files([Replace(DIM_MOVIE, store.read(DIM_MOVIE))])
    deletes.cascade_delete(store, {DIM_MOVIE: make_df(spark, DIM_MOVIE, [(1,)])})

    vacuum_result = compaction.vacuum(store)
    assert (
        vacuum_result.n_files == 2
        and vacuum_result.n_bytes > 0
        and compaction.vacuum(store) == compaction.VacuumResult(0, 0, {})
    )
    files = [
        path
        for table in tables
        for path in (tmp_path / "warehouse" / table.name).rglob("*.parquet")
    ]
    assert [pq.read_table(path)["movie_id"].to_pylist() for path in files] == [[2], [2]]
    assert (
        files[1].parent.name == f"date_id={TUESDAY}"
        and _read_files(folder) == input_files
    )
    assert not any(
        "input" in path for table in tables for path in store.files(store.parts(table))
    )


def test_vacuum_reports_but_does_not_delete_files_from_other_processes(
    spark, store, tmp_path
):
    store.commit([Replace(DIM_GENRE, make_df(spark, DIM_GENRE, [(1, "a")]))])
    for name in (f"write_id=v1-{'0' * 32}", "a backup"):
        write_file(
            tmp_path / "warehouse" / "dim_genre" / name / "rows.parquet", DIM_GENRE, []
        )
    files_before = _read_files(tmp_path)
    assert [Path(folder).name for folder in compaction.vacuum(store).left] == [
        f"write_id=v1-{'0' * 32}"
    ]
    assert _read_files(tmp_path) == files_before


def test_small_files_in_one_folder_are_compacted_once(spark, tmp_path):
    for movie_id in range(6):
        write_file(
            tmp_path / f"fact_movie_daily.parquet/{movie_id}.parquet",
            FACT_MOVIE_DAILY,
            [(MONDAY, movie_id)],
        )
        write_file(
            tmp_path / "dim_movie.parquet" / f"{movie_id}.parquet",
            DIM_MOVIE,
            [(movie_id, "A film")],
        )
    store = TableStore(spark, tmp_path)
    for _ in range(2):
        compaction.compact(store, WAREHOUSE_TABLES)
    assert store.version == 1
    for table in (DIM_MOVIE, FACT_MOVIE_DAILY):
        assert (
            len(store.files(store.parts(table))) == 1 and store.read(table).count() == 6
        )
