"""Tests for the CRF against brute-force enumeration, and toxicity scores on held-out labels. Insults are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from reelmart.llm import crf, queries, toxicity
from reelmart.llm.words import Words
from tests.compare import rows
from tests.llm.corpus import documents, generate_text, table, generate_words

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, docs = Random(1), []
    for doc_id in range(400):
        words = generate_words(rng, 60)
        for position in rng.sample(range(60), 3 * (doc_id % 5 == 0)):
            words[position] = rng.choice(
                ["grubnik", "snarfle blort", "zorg" + generate_words(rng, 1)[0]]
            )
        docs.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (5, 1),
    ]
    return toxicity.train(
        documents(spark, [*docs, docs[0], (400, None)]),
        table(spark, LABELS_SCHEMA, labels),
    )


def test_tokenisation_ignores_case_and_punctuation_and_tracks_offsets():
    words = Words(["Héllo, wörld—HÉLLO", "", "…", "漢字 x1"])
    assert (words.counts.tolist(), words.offsets.tolist()) == (
        [3, 0, 0, 3],
        [0, 7, 13, 0, 1, 3],
    )
    assert (
        words.lengths.tolist() == [5, 5, 5, 1, 1, 2]
        and words.hashes[0] == words.hashes[2] != words.hashes[1]
    )
    assert (words.prefixes(3)[0], words.suffixes(2)[1]) == tuple(
        Words(["hél ld"]).hashes
    )
    assert words.ngrams(3)[0].tolist() == [0, 3]


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    rng = np.random.default_rng(2)
    sequences = [rng.normal(size=length) * 2 for length in rng.integers(1, 9, 60)]
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for scores in sequences:
        taggings = np.array(list(product([0, 1], repeat=len(scores))))
        pair_counts = (taggings[:, 1:] * taggings[:, :-1]).sum(axis=1)
        weights = np.exp(taggings @ scores + coupling * pair_counts)
        marginals.extend(weights @ taggings / weights.sum())
        expected_pairs = expected_pairs + weights @ pair_counts / weights.sum()
        log_partition = log_partition + np.log(weights.sum())
    has_previous = np.concatenate([np.arange(len(scores)) > 0 for scores in sequences])
    actual = crf.forward_backward(np.concatenate(sequences), coupling, has_previous)
    assert actual == (
        pytest.approx(marginals),
        pytest.approx(expected_pairs),
        pytest.approx(log_partition),
    )


def test_tagger_learns_positive_coupling_from_labelled_spans(spark):
    rng = Random(3)
    examples = [(None, None), ("no spans", None)]
    for _ in range(200):
        prefix = generate_text(rng, 10)
        insult = "grubnik " + generate_text(rng, 4)
        examples.append(
            (
                f"{prefix} {insult} {generate_text(rng, 10)}",
                [(len(prefix) + 1, len(prefix) + 1 + len(insult))],
            )
        )
    tagger = toxicity.train_tagger(
        table(
            spark, "text string, spans array<struct<start: int, stop: int>>", examples
        )
    )
    assert tagger.coupling > 2


def test_scores_and_spans_for_unseen_and_edge_case_texts(spark, model):
    rng = Random(4)
    toxic_text = f"😀 {generate_text(rng, 20)} Snarfle Blort! {generate_text(rng, 20)} zorgnewword, {generate_text(rng, 9)} GRUBNIK"
    long_text = generate_text(rng, 120_000)
    docs = documents(
        spark,
        [
            (1, toxic_text),
            (1, toxic_text),
            (None, None),
            (2, ""),
            (3, long_text),
            (4, long_text + " grubnik"),
        ],
    )
    results = {row.doc_id: row for row in toxicity.score(docs, model).collect()}
    assert [toxic_text[start:stop] for start, stop in results[1].spans] == [
        "Snarfle Blort",
        "zorgnewword",
        "GRUBNIK",
    ]
    assert results[4].spans == [(len(long_text) + 1, len(long_text) + 8)]
    assert (
        results[1].score > 0.9
        and 0 < results[None].score == results[2].score < 0.1
        and results[3].score < 0.5
    )
    filtered_df = toxicity.drop_toxic(docs.where("NOT doc_id <=> 4"), model)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (None,),
        (2,),
        (3,),
    ]


def test_model_trained_on_empty_input_drops_nothing(spark):
    untrained_model = toxicity.train(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert rows(toxicity.score(documents(spark, []), untrained_model)) == []
    assert (
        toxicity.drop_toxic(
            documents(spark, [(1, "any words at all")]), untrained_model
        ).count()
        == 1
    )


def test_held_out_recall_and_false_positive_rate(spark, generated_data):
    scored_df = queries.toxicity_scores(spark, generated_data).where("held_out")
    labels = queries.read_table(spark, generated_data, "labels")
    outcomes = np.array(rows(scored_df.join(labels, "doc_id"), "toxic", "predicted"))
    is_toxic = outcomes[:, 0] == 1
    assert outcomes[is_toxic, 1].mean() >= 0.8 and outcomes[~is_toxic, 1].mean() <= 0.03
