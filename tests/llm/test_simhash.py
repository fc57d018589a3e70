"""Tests for both SimHash operators against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelmart.llm import fingerprints, queries, simhash_dedup
from tests.compare import rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    table,
    add_conflicting_columns,
)


def _to_signed_int64(value):
    return value - (value >> 63 << 64)


def _hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def _reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return _to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def _find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def _generate_clustered_fingerprints():
    """Generate a dense cluster, chains whose neighbours differ by about four bits, and isolated fingerprints."""
    rng = Random(1)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    values = [flip_bits(centre, rng.randrange(6)) for _ in range(600)] + [
        0,
        1,
        2**63,
        2**64 - 1,
    ]
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(rng.randrange(4)):
            values.append(flip_bits(values[-1], rng.choice([3, 4, 4, 5])))
    return sorted(set(map(_to_signed_int64, values)))


def test_fingerprints_and_components_match_reference_on_edge_cases(spark):
    rng = Random(2)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "É b",
        "é b",
        "a\u00a0b c\x0bd\x0ce\x1cf",
        "a b c d e",
    ]
    texts.append(generate_text(rng, 40_000))
    for original in (generate_text(rng, 400) for _ in range(5)):
        texts += [
            original,
            original,
            *(
                replace_random_words(rng, original, n_edits)
                for n_edits in (1, 1, 2, 3, 40)
            ),
        ]
    docs = [
        *enumerate(texts, -3),
        (7, texts[10]),
        (None, texts[10]),
        (None, "a text without any id"),
    ]
    values = [_reference_simhash(text) for _, text in docs]
    components = _find_connected_components(
        values,
        (pair for pair in combinations(values, 2) if _hamming_distance(*pair) <= 4),
    )

    def get_min_doc_id(value):
        return min(
            (
                i
                for (i, _), other in zip(docs, values)
                if other in components[value] and i is not None
            ),
            default=None,
        )

    docs_df = documents(spark, docs)
    expected = sort_rows(
        (doc_id, value, get_min_doc_id(value))
        for (doc_id, _), value in zip(docs, values)
    )
    assert rows(simhash_dedup.near_duplicates(docs_df)) == expected
    deduplicated_df = simhash_dedup.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == sort_rows(
        {(get_min_doc_id(value),) for value in values}
    )


@pytest.mark.parametrize("n_terms", [1, 2, 4])
def test_similarity_edges_preserve_components_without_emitting_all_pairs(
    spark, n_terms
):
    values = _generate_clustered_fingerprints()
    similar_pairs = [
        pair for pair in combinations(values, 2) if _hamming_distance(*pair) <= 4
    ]
    edges = rows(
        simhash_dedup.build_similarity_edges(
            table(spark, "fingerprint long", zip(values)), 4, n_terms, block_size=100
        )
    )
    assert _find_connected_components(values, edges) == _find_connected_components(
        values, similar_pairs
    )
    assert len(edges) < len(similar_pairs) / 2


@pytest.mark.parametrize(("radius", "n_blocks"), [(0, None), (3, None), (3, 6), (5, 7)])
def test_finds_each_pair_within_radius_exactly_once(spark, radius, n_blocks):
    values = _generate_clustered_fingerprints()
    fingerprints_df = table(
        spark, "fingerprint long", zip([*values, *values[:5], None])
    )
    expected = [
        (*pair, _hamming_distance(*pair))
        for pair in combinations(values, 2)
        if _hamming_distance(*pair) <= radius
    ]
    assert (
        rows(fingerprints.find_pairs_within_radius(fingerprints_df, radius, n_blocks))
        == expected
    )


def test_count_neighbours_includes_duplicates_and_ignores_nulls(spark):
    values = _generate_clustered_fingerprints()
    values += values[::7]
    fingerprints_df = add_conflicting_columns(
        table(spark, "doc_id long, fingerprint long", enumerate([*values, None, None]))
    )
    expected = [
        sum(_hamming_distance(value, other) <= 3 for other in values) - 1
        for value in values
    ] + [0, 0]
    assert rows(
        fingerprints.count_neighbours(fingerprints_df), "doc_id", "n_neighbours"
    ) == list(enumerate(expected))


def test_similarity_decreases_with_edits_and_ignores_case_and_punctuation(spark):
    rng = Random(3)
    originals = [generate_text(rng, 300) for _ in range(20)]
    pairs = [
        (n_edits, text, replace_random_words(rng, text, n_edits))
        for text in originals
        for n_edits in (3, 60, 300)
    ]
    long_text = generate_text(rng, 150_000)
    pairs += [
        (0, text, text.upper().replace(" ", ", ")) for text in (*originals, long_text)
    ]
    pairs += [(0, None, "?!"), (0, "", None)]
    similarity = fingerprints.hamming_similarity(
        *(fingerprints.fingerprint(F.col(name)) for name in "ab")
    )
    means = dict(
        table(spark, "edits int, a string, b string", pairs)
        .groupBy("edits")
        .agg(F.avg(similarity))
        .collect()
    )
    assert 1 == means[0] > means[3] > 0.9 > means[60] > 0.65 and means[
        300
    ] == pytest.approx(0.5, abs=0.06)


def test_frequent_term_dominates_fingerprint(spark):
    texts = [
        ("alpha " * 2,),
        ("alpha " * 64 + "beta",),
        ("alpha " * 128 + "gamma",),
        (None,),
    ]
    actual = (
        table(spark, "text string", texts)
        .select(fingerprints.fingerprint(F.col("text")))
        .toArrow()[0]
        .to_numpy()
    )
    assert len(np.unique(actual[:3])) == 1 and actual[0] != 0 == actual[3]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(queries.near_duplicates(spark, str(tmp_path))) == []
    fingerprints_df = documents(spark, []).select(
        fingerprints.fingerprint(F.col("text")).alias("fingerprint")
    )
    assert rows(fingerprints.count_neighbours(fingerprints_df)) == []
