"""Tests for the pipeline's Python worker count and Arrow batch sizes. All texts are synthetic."""

import pyarrow as pa

import corpus_pipeline
from reelmart.llm import toxicity

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _measure_max_batch_bytes(session):
    """Plan a pipeline stage over 12 MB of text, then return the size of the largest Arrow batch in bytes."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs_df = session.range(3000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 800) AS text"
    )
    corpus_pipeline.tokenise(session, docs_df, "")
    return max(
        size for (size,) in docs_df.mapInArrow(get_batch_sizes, "size long").collect()
    )


def test_arrow_batch_size_is_capped_by_default(spark):
    assert _measure_max_batch_bytes(spark.newSession()) < 3 << 20


def test_respects_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, str(8 << 20))
    assert 7 << 20 < _measure_max_batch_bytes(session) < 9 << 20


def test_training_snippet_sampling_uses_one_python_worker_per_task(
    spark, monkeypatch, capsys
):
    docs_df = spark.range(20).selectExpr(
        "id AS doc_id", "concat('some words and ', id) AS text", "id % 2 AS toxic"
    )
    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda df: df.explain() or to_arrow(df)
    )
    toxicity.train(docs_df.drop("toxic"), docs_df.drop("text"))
    assert (
        max(
            plan.count("MapInArrow")
            for plan in capsys.readouterr().out.split("Physical Plan")
        )
        == 1
    )
