"""Tests for multi-stage pipelines: scratch space cleanup and resuming from checkpoints."""

import pytest

from reelmart.llm.stages import run_in_scratch, run_with_checkpoints
from reelmart.runtime.scratch import materialise
from tests.compare import rows
from tests.llm.corpus import documents, list_scratch_tables, table


def _drop_empty(spark, docs, folder):
    return materialise(docs).where("text != ''")


def _count_chars(spark, docs, folder):
    return docs.selectExpr("doc_id", "length(text) AS n_chars")


def _fail_while_writing(spark, docs, folder):
    return docs.selectExpr(
        "doc_id", "IF(doc_id = 4, raise_error('made-up failure'), 1) AS n_chars"
    )


STAGES = [("filled", _drop_empty), ("measured", _count_chars)]


@pytest.fixture
def folder(spark, tmp_path):
    docs = documents(spark, [(1, None), (2, ""), (3, "né"), (3, "né"), (4, "a")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_only_final_result_remains_in_scratch_space(spark, folder):
    tables_before = list_scratch_tables(spark)
    assert rows(run_in_scratch(spark, STAGES, folder), "doc_id", "n_chars") == [
        (3, 2),
        (3, 2),
        (4, 1),
    ]
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_failed_job_resumes_from_last_checkpoint(spark, folder):
    output_path = f"{folder}/out"
    tables_before = list_scratch_tables(spark)
    with pytest.raises(Exception, match="made-up failure"):
        run_with_checkpoints(
            spark, [STAGES[0], ("measured", _fail_while_writing)], folder, output_path
        )
    report = run_with_checkpoints(
        spark, [("filled", _fail_while_writing), STAGES[1]], folder, output_path
    )
    assert rows(report, "stage", "n_rows", "text_bytes", "reused") == [
        ("filled", 3, 7, True),
        ("measured", 3, None, False),
    ]
    _, final_location = rows(report, "position", "location")[-1]
    assert rows(spark.read.parquet(final_location), "doc_id", "n_chars") == [
        (3, 2),
        (3, 2),
        (4, 1),
    ]
    assert list_scratch_tables(spark) == tables_before


def test_rejects_checkpoints_when_input_or_stages_change(spark, folder):
    output_path = f"{folder}/out"
    labels_writer = table(spark, "doc_id long, toxic int", [(1, 0)]).write.mode(
        "append"
    )
    labels_writer.parquet(f"{folder}/labels.parquet")
    run_with_checkpoints(spark, STAGES, folder, output_path, ["labels"])
    with pytest.raises(ValueError, match="2-measured made from other input"):
        run_with_checkpoints(
            spark,
            [("renamed", _drop_empty), STAGES[1]],
            folder,
            output_path,
            ["labels"],
        )
    labels_writer.parquet(f"{folder}/labels.parquet")
    with pytest.raises(ValueError, match="1-filled made from other input"):
        run_with_checkpoints(spark, STAGES, folder, output_path, ["labels"])


def test_empty_corpus_produces_empty_stage_outputs(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    report = run_with_checkpoints(spark, STAGES, str(tmp_path), str(tmp_path / "out"))
    assert rows(report, "n_rows", "text_bytes") == [(0, None), (0, None)]
