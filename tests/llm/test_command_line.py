"""Tests for running queries from the command line. All texts and turns are synthetic."""

from reelmart.llm.__main__ import main
from tests.compare import rows
from tests.llm.corpus import documents, table


def test_document_fingerprints_reports_neighbour_counts(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (1, "the same few words"),
            (2, "The same, few words!"),
            (3, "something else entirely"),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "document_fingerprints",
            str(tmp_path),
            str(tmp_path / "out"),
            "--radius",
            "2",
        ],
        spark,
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "n_neighbours"
    ) == [(1, 1), (2, 1), (3, 0)]


def test_chat_examples_loss_mask_covers_response_and_end_token(spark, tmp_path):
    turns = [(1, 0, "user", "ready"), (1, 1, "assistant", "yes")]
    conversations_df = table(
        spark, "conv_id long, turn long, role string, text string", turns
    )
    conversations_df.write.parquet(str(tmp_path / "conversations.parquet"))
    main(["chat_examples", str(tmp_path), str(tmp_path / "out")], spark)
    ((mask,),) = rows(spark.read.parquet(str(tmp_path / "out")), "loss_mask")
    assert mask[-2:] == [True, True] and not any(mask[:-2])
