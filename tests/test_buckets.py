"""Tests that a bucketed warehouse holds the same rows as an unbucketed one and never shuffles its large tables."""

import re

import pytest
from pyspark.sql import functions as F

from reelmart import schema
from reelmart.operators.validation import filter_valid_documents
from reelmart.plans import compaction, setup
from reelmart.sources.landed import read_landed
from reelmart.sources.store import Append, TableStore
from tests.awkward import RUNS
from tests.builders import make_df
from tests.compare import rows

N_BUCKETS = 4


@pytest.fixture(scope="module")
def documents(spark, awkward_data):
    return filter_valid_documents(
        read_landed(spark, awkward_data, schema.MOVIE_DOCUMENTS)
    ).where(F.col("run_ts") == RUNS[-1])


@pytest.fixture
def shuffled_tables(configure, capsys):
    """Disable automatic broadcast joins and return a function that finds the tables a plan shuffles before any join."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def find_shuffled_tables(df) -> set[str]:
        df.explain()
        shuffled_scan_pattern = r"Exchange hashpartitioning.*\n(?:(?!.*(?:Join|Exchange|Scan)).*\n)*.*FileScan(.*)"
        scans = re.findall(shuffled_scan_pattern, capsys.readouterr().out)
        return {re.search(r"/(\w+)(?:\.parquet|/write_id)", scan)[1] for scan in scans}

    return find_shuffled_tables


def test_bucket_count_can_change_between_writes(spark, tmp_path):
    store = TableStore(spark, tmp_path / "the studio's warehouse")
    bridge = schema.BRIDGE_MOVIE_GENRE
    for genre_id, n_buckets in enumerate([0, 2, 5, 5]):
        setup.set_bucket_count(store, n_buckets)
        store.commit(
            [
                Append(
                    bridge,
                    make_df(
                        spark, bridge, [(movie_id, genre_id) for movie_id in range(20)]
                    ),
                )
            ]
        )
    before_compaction = store.snapshot()
    compaction.compact(store, [bridge])
    for state in (before_compaction, store):
        assert rows(state.read(bridge).groupBy("movie_id").count()) == [
            (movie_id, 4) for movie_id in range(20)
        ]
    assert len(store.read(bridge).inputFiles()) == 5
