"""End-to-end pipeline tests that check each stage against the previous stage's output."""

import hashlib
from random import Random

import pytest

import corpus_pipeline
from reelmart.llm.queries import read_table
from reelmart.runtime.scratch import materialise
from tests.compare import rows
from tests.llm.corpus import (
    generate_text,
    list_scratch_tables,
    table,
    add_conflicting_columns,
)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, generated_data):
    stage_dfs = [read_table(spark, generated_data, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], generated_data)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, stripped, clean = (
        dict(rows(df, "doc_id", "text")) for df in stage_dfs[:-1]
    )

    labels = rows(read_table(spark, generated_data, "labels"), "doc_id", "toxic")
    assert sum((doc_id in non_toxic) != toxic for doc_id, toxic in labels) > 0.97 * len(
        labels
    )
    assert deduplicated.items() < non_toxic.items() < raw.items()
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        > 0.9 * len(set(non_toxic.values()))
    )
    assert (
        stripped.keys() == deduplicated.keys()
        and 0
        < sum(stripped[doc_id] != deduplicated[doc_id] for doc_id in stripped)
        < len(stripped) / 4
    )
    assert stage_dfs[3].where("n_chars != length(text)").isEmpty()
    items = [
        text for (text,) in rows(read_table(spark, generated_data, "benchmark"), "text")
    ]
    assert not any(
        item in text for item in items for text in clean.values()
    ) and 0.9 * len(stripped) < len(clean) < len(stripped)
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in clean.items()
    ]
    assert rows(stage_dfs[-1], "doc_id", "decoded_sha256") == digests


def test_removes_duplicate_passages_over_50_words_without_masking_leaks(
    spark, tmp_path
):
    # The passages and the benchmark item are synthetic.
    rng = Random(1)
    passage, boundary_passage, item = (
        " ".join(f"{prefix}{n}" for n in range(k))
        for prefix, k in [("p", 51), ("f", 50), ("i", 55)]
    )
    texts = [
        f"{generate_text(rng, 300)} <{n} {shared} {n}> {generate_text(rng, 300)}"
        for n, shared in enumerate(
            [passage, passage, boundary_passage, boundary_passage, item, item]
        )
    ]
    table(spark, "item_id long, text string", [(1, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = table(
        spark,
        "doc_id long, text string, n_chars long",
        zip(range(6), texts, map(len, texts)),
    )
    stripped_df = materialise(
        corpus_pipeline.cut_repeats(spark, docs_df, str(tmp_path))
    )
    assert rows(stripped_df, "doc_id", "text") == [
        (n, text.replace(passage, "")) for n, text in enumerate(texts)
    ]
    assert rows(
        corpus_pipeline.drop_contaminated(spark, stripped_df, str(tmp_path)), "doc_id"
    ) == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize(
    ("docs", "kept"),
    [
        ([], []),
        (
            [
                (1, None),
                (2, ""),
                (3, "a b"),
                (3, "a b"),
                (None, "c d"),
                (4, "long " * 200_000),
            ],
            [None, 1, 3, 4],
        ),
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, docs, kept):
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            docs,
        ),
        "labels": ("doc_id long, toxic int", [(1, None), (3, 0)]),
        "benchmark": ("item_id long, text string", [(None, None)]),
    }
    for name, (schema, records) in tables.items():
        add_conflicting_columns(table(spark, schema, records)).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    scratch_tables_before = list_scratch_tables(spark)
    assert rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == list(zip(kept))
    assert len(list_scratch_tables(spark) - scratch_tables_before) == 1


def test_cli_reports_stages_and_rerun_reuses_output(
    spark, generated_data, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([generated_data, str(tmp_path)], spark)
    assert "1-byte_level_bpe-" in capsys.readouterr().out
    report_df = corpus_pipeline.run_pipeline(spark, generated_data, str(tmp_path))
    assert rows(report_df, "n_rows", "reused") == [
        (read_table(spark, generated_data, "documents").count(), True)
    ]
