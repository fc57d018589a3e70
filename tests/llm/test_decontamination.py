"""Tests for alignment against a reference Smith-Waterman, and for detecting injected leaks with synthetic edits."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import decontamination, queries
from tests.compare import connect, rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def _best_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            candidates = (
                scores[i, j] + (2 if item_word == passage_word else -1),
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
            scores[i + 1, j + 1] = max(0, *candidates)
    return scores.max()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 4), max_size=30)
)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    alignments = list(decontamination.smith_waterman(np.array(item), np.array(passage)))
    score, start, stop = alignments[0] if alignments else (0, 0, 0)
    assert score == _best_score(item, passage) == _best_score(item, passage[start:stop])
    assert all(
        score <= _best_score(item, passage[start:stop])
        for score, start, stop in alignments
    )
    covered_positions = [
        position for _, start, stop in alignments for position in range(start, stop)
    ]
    assert len(covered_positions) == len(set(covered_positions))


def test_reports_all_adjacent_matches(spark):
    rng = Random(3)
    item = generate_text(rng, 30)
    first, *middle, last = item.split()
    copies = [
        item,
        item,
        " ".join([first, *middle[:12], "changed", *middle[13:], last]),
        item,
    ]
    text = f"{generate_text(rng, 50)} {' '.join(copies)} {generate_text(rng, 50)}"
    leaks_df = decontamination.find_leaks(
        documents(spark, [(1, text)]), table(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert [
        text[start:stop] for start, stop in rows(leaks_df, "start", "stop")
    ] == copies


def test_detects_fuzzy_matches_and_preserves_clean_documents(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(1)
    items = [generate_text(rng, 40) for _ in range(6)]
    gapped = " ".join(
        word if i % 7 else f"{word} added"
        for i, word in enumerate(items[2].split())
        if i % 11
    )
    leaks = [
        items[0],
        replace_random_words(rng, items[1], 10),
        gapped,
        items[3].upper().replace(" ", ",\n"),
        items[4][:160],
    ]
    prefix = generate_text(rng, 90_000)
    contaminated_rows = [
        (n, f"{prefix[: 600_000 // 10**n]} — {leak} — {generate_text(rng, 30)}")
        for n, leak in enumerate(leaks)
    ]
    shuffled = " ".join(rng.sample(items[0].split(), 40))
    clean_rows = [
        *enumerate(
            [
                None,
                "",
                "too short",
                shuffled,
                " ".join(items[5].split()[:5]),
                generate_text(rng, 900),
            ],
            10,
        )
    ]
    docs_df = documents(
        spark, [*contaminated_rows, *clean_rows, contaminated_rows[4], (None, items[5])]
    )
    edge_case_items = [(9, items[0]), (7, None), (8, "too short"), (None, "")]
    benchmark_df = add_conflicting_columns(
        table(spark, ITEMS_SCHEMA, [*enumerate(items), *edge_case_items])
    )

    report_df = decontamination.report(docs_df, benchmark_df)
    assert rows(report_df.where("contaminated"), "doc_id", "item_id") == [
        (None, 5),
        *((n, n) for n in (0, 1, 2, 3, 4, 4)),
    ]
    exact_match = report_df.where("doc_id = 0").first()
    assert (
        contaminated_rows[0][1][exact_match.start : exact_match.stop],
        exact_match.similarity,
        exact_match.n_leaks,
    ) == (items[0], 1, 1)
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and rows(clean_df, "doc_id", "text") == clean_rows
    )


def test_detects_high_frequency_benchmark_item(spark):
    rng = Random(2)
    item = generate_text(rng, 30)
    edited_item = replace_random_words(rng, item, 5)
    docs_df = documents(
        spark,
        [
            (
                i,
                f"{generate_text(rng, 5)} {generate_text(rng, 30) if i % 3 else edited_item}",
            )
            for i in range(900)
        ],
    )
    leaks_df = decontamination.find_leaks(
        docs_df, table(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert rows(leaks_df, "doc_id") == list(zip(range(0, 900, 3)))


def test_handles_empty_tables(spark):
    assert (
        rows(
            decontamination.report(
                documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a b c d e f g")])
            )
        )
        == []
    )
    report_df = decontamination.report(
        documents(spark, [(1, "a b c")]), table(spark, ITEMS_SCHEMA, [])
    )
    assert rows(report_df, "contaminated") == [(False,)]


def test_benchmark_leaks_flags_all_exact_matches_and_few_others(spark, generated_data):
    with connect(generated_data) as connection:
        exact_matches = connection.sql(
            "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
        )
        exact_match_ids = set(exact_matches.fetchall())
    flagged_ids = set(rows(queries.benchmark_leaks(spark, generated_data), "doc_id"))
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 2 * len(exact_match_ids)
    )
