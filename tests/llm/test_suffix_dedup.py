"""Tests for BWT merging against sorted rotations, and substring deduplication against brute-force window counts."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import bwt, queries
from reelmart.llm.frames import TEXT_DIGEST
from reelmart.llm.suffix_dedup import remove_repeats, strip_repeats
from tests.compare import rows
from tests.llm.corpus import documents, replace_random_words, sort_rows, generate_text


def _brute_force_duplicates(docs, min_bytes):
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    expected = []
    for (doc_id, _), text in zip(docs, texts):
        is_duplicate = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            is_duplicate[i : i + min_bytes] |= counts[text[i : i + min_bytes]] > 1
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        expected.append(
            (
                doc_id,
                len(text),
                boundaries[::2],
                boundaries[1::2],
                np.frombuffer(text, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return sort_rows(expected)


def _brute_force_strip_duplicates(docs, min_bytes, min_words):
    def extract_ngrams(text):
        words = list(re.finditer(rb"\S+", (text or "").encode()))
        windows = (words[i : i + min_words] for i in range(len(words) - min_words + 1))
        return [
            (tuple(word[0] for word in window), window[0].start(), window[-1].end())
            for window in windows
        ]

    counts = Counter(ngram for _, text in docs for ngram, _, _ in extract_ngrams(text))
    byte_duplicates = _brute_force_duplicates(
        [(i, text) for i, (_, text) in enumerate(docs)], min_bytes
    )
    expected = []
    for (doc_id, text), (_, n_bytes, starts, stops, _) in zip(docs, byte_duplicates):
        is_duplicate = np.zeros(n_bytes, bool)
        for start, stop in [
            *zip(starts, stops),
            *(span for ngram, *span in extract_ngrams(text) if counts[ngram] > 1),
        ]:
            is_duplicate[start:stop] = True
        byte_offsets = np.cumsum(
            [0, *(len(character.encode()) for character in text or "")]
        )
        expected.append(
            (
                doc_id,
                text
                and "".join(
                    c
                    for c, lo, hi in zip(text, byte_offsets, byte_offsets[1:])
                    if not is_duplicate[lo:hi].any()
                ),
            )
        )
    return sort_rows(expected)


def _run_suffix_dedup(spark, docs, *args):
    result = remove_repeats(documents(spark, docs), *args)
    return rows(result, "doc_id", "n_bytes", "removed.start", "removed.stop", "kept")


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_merged_bwt_matches_sorted_rotations_and_common_prefixes(texts, depth):
    texts = [[*text, 0] for text in texts]
    merged = bwt.merge_shards(
        [bwt.transform(np.array(text, np.uint16)) for text in texts], depth
    )
    rotations = [
        ((text[i:] + text[:i]) * depth)[:depth]
        for text in texts
        for i in range(len(text))
    ]
    assert sorted(merged.positions) == list(range(len(rotations)))
    ordered = [rotations[position] for position in merged.positions]
    assert ordered == sorted(rotations)
    assert merged.common_prefixes.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])),
    ]


def test_matches_brute_force_on_edge_cases_and_at_min_bytes_boundary(spark):
    rng = Random(1)
    passage = "".join(rng.choices("abc", k=400))
    short_passage = "".join(rng.choices("xyz", k=399))
    long_text = generate_text(rng, 9000)
    duplicate_text = generate_text(rng, 90)
    docs = [
        *enumerate(
            [
                None,
                "",
                "a" * 400,
                "é" * 201,
                f"1{passage}2",
                f"3{passage}4",
                f"1{short_passage}2",
                f"3{short_passage}4",
            ]
        ),
        *enumerate(
            [
                long_text,
                long_text[8000:8700] + "!" + long_text[30_000:50_000],
                "\0\1" * 30_000,
            ],
            10,
        ),
        *enumerate([passage[:200], passage[200:]], 13),
        *[
            (20, duplicate_text),
            (20, duplicate_text),
            (None, passage),
            (21, generate_text(rng, 200)),
            (21, "other"),
        ],
    ]
    assert _run_suffix_dedup(spark, docs) == _brute_force_duplicates(docs, 400)


def test_skewed_partitions_are_split_without_missing_duplicates(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(2)
    original = generate_text(rng, 60)
    line = "the same line, a bit too short"
    texts = [replace_random_words(rng, original, 6) for _ in range(150)]
    texts += [
        "".join(rng.choices("ab", k=9)) + line + "".join(rng.choices("ab", k=9))
        for _ in range(400)
    ]
    docs = list(enumerate(texts))
    assert _run_suffix_dedup(spark, docs, 40, 2048) == _brute_force_duplicates(docs, 40)


def test_strip_repeats_preserves_columns_and_character_boundaries(spark):
    shared = "this stretch of text is shared"
    docs = documents(
        spark,
        [
            (1, f"one é{shared}é two"),
            (2, f"three ©{shared}è four"),
            (3, None),
            (4, "alone"),
        ],
    )
    stripped_df = strip_repeats(docs, min_bytes=20)
    assert stripped_df.columns == docs.columns
    assert rows(stripped_df, "doc_id", "text", "bytes") == [
        (1, "one  two", "mine"),
        (2, "three  four", "mine"),
        (3, None, "mine"),
        (4, "alone", "mine"),
    ]


def test_min_words_ignores_byte_length_and_whitespace(spark):
    rng = Random(4)
    passage = " ".join(rng.choices("abcé", k=51))
    short_passage = " ".join(rng.choices("wxyz", k=50))
    long_text = generate_text(rng, 3000)
    duplicate_text = generate_text(rng, 51)
    in_doc_repeat = generate_text(rng, 51)
    token_parts = generate_text(rng, 99).split()
    texts = [
        None,
        "",
        " \n",
        f"1 {passage} 2",
        "3\t" + passage.replace(" ", "\r\n\x0b\x0c"),
        f"x{passage}",
    ]
    texts += [
        f"1 {short_passage} 2",
        f"3 {short_passage} 4",
        passage[:60],
        passage[60:],
        passage.replace(" ", "\xa0", 1),
    ]
    texts += [
        long_text,
        "\n".join(long_text.split()[1000:2100]),
        f"{in_doc_repeat} ! {in_doc_repeat}",
        "o " * 51,
        "u " * 52,
        "\0 \1 " * 9000,
    ]
    texts += [
        f"é{''.join(token_parts)} {passage} 5",
        f"©{''.join(token_parts)} {passage[:20]}!",
    ]
    docs = [
        *enumerate(texts),
        (30, duplicate_text),
        (30, duplicate_text),
        (None, passage),
    ]
    stripped_df = strip_repeats(documents(spark, docs), min_words=51)
    assert rows(stripped_df, "doc_id", "text") == _brute_force_strip_duplicates(
        docs, 400, 51
    )


def test_finds_duplicates_with_skewed_passages_and_words_exceeding_lane_bytes(spark):
    rng = Random(5)
    original = generate_text(rng, 60)
    line = "the same line, which is one word short of a passage"
    texts = [replace_random_words(rng, original, 6) for _ in range(100)]
    texts += [f"{rng.randrange(300)} {line} {rng.randrange(300)}" for _ in range(200)]
    texts += [f"{n} {line} {'-'.join(map(str, range(2000)))} {n}" for n in (-1, -2)]
    docs = list(enumerate(texts))
    stripped_df = strip_repeats(documents(spark, docs), lane_bytes=4096, min_words=12)
    assert rows(stripped_df, "doc_id", "text") == _brute_force_strip_duplicates(
        docs, 400, 12
    )


def test_strip_repeats_preserves_only_protected_spans_of_a_passage(spark):
    docs = documents(spark, [(1, "éé a b ç d e f g h 1"), (2, "a b ç d e f g h 2")])
    protected_spans = docs.where("doc_id = 1").selectExpr(
        f"{TEXT_DIGEST} AS digest", "stack(2, 7, 10, 13, 14) AS (start, stop)"
    )
    assert rows(
        strip_repeats(docs, min_words=8, spare=protected_spans), "doc_id", "text"
    ) == [(1, "éé ç df 1"), (2, " 2")]


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert _run_suffix_dedup(spark, []) == []
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), min_bytes=4)


def test_repeated_strings_reports_counts_and_digest(spark, tmp_path):
    passage = "".join(Random(3).choices("abcdef", k=450))
    documents(spark, [(1, f"<{passage}|{passage}>"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(queries.repeated_strings(spark, str(tmp_path))) == [
        (1, 903, 900, 2, hashlib.sha256(b"<|>").hexdigest()),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest()),
    ]


def test_query_reports_passages_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"{n:02}" for n in range(51))
    substring = "".join(Random(6).choices("abcdef", k=450))
    texts = [
        f"a {passage} b",
        f"c {passage} <{substring}|{substring}>",
        passage[3:],
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_digests = [
        hashlib.sha256((text or "").replace(substring, "").encode()).hexdigest()
        for text in texts
    ]
    result = queries.repeated_strings_and_passages(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_passage_bytes",
    ]
    assert rows(result) == [
        (0, 156, 0, 0, expected_digests[0], 152),
        (1, 1058, 900, 2, expected_digests[1], 152),
        (2, 149, 0, 0, expected_digests[2], 0),
        (3, 0, 0, 0, expected_digests[3], 0),
    ]
