"""Tasks that fail partway and are retried, as after executor loss, must not affect any result."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelmart.runtime.scratch import materialise_with_metrics
from reelmart.schema import BRIDGE_MOVIE_GENRE, FACT_MOVIE_DAILY
from reelmart.sources.store import Append

N_ROWS = 60_000


@pytest.fixture
def flaky_ids(spark, tmp_path):
    """Yield a DataFrame of IDs below ``N_ROWS`` whose two tasks each emit some rows, then fail on their first attempt."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and not task_context.attemptNumber():
                (failure_marker_dir / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("a made-up failure")
            yield batch

    yield spark.range(N_ROWS, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    assert any(failure_marker_dir.iterdir())


def test_materialise_with_metrics_counts_each_row_once_after_task_retry(flaky_ids):
    materialised_df, metrics = materialise_with_metrics(
        flaky_ids, n=F.count("*"), total=F.sum("id")
    )
    assert (materialised_df.count(), metrics) == (
        N_ROWS,
        {"n": N_ROWS, "total": sum(range(N_ROWS))},
    )


def test_commit_writes_each_row_once_after_task_retry(store, flaky_ids):
    movie_genres_df = flaky_ids.selectExpr("id AS movie_id", "1L AS genre_id")
    facts_df = flaky_ids.selectExpr(
        "id AS movie_id", "date_from_unix_date(int(id % 3)) AS date_id"
    )
    store.commit(
        [
            Append(BRIDGE_MOVIE_GENRE, movie_genres_df),
            Append(FACT_MOVIE_DAILY, facts_df.to(FACT_MOVIE_DAILY.schema)),
        ]
    )
    for table in (BRIDGE_MOVIE_GENRE, FACT_MOVIE_DAILY):
        assert store.read_verbatim(table).agg(
            F.count("*"), F.count_distinct("movie_id")
        ).first() == (N_ROWS, N_ROWS)
