"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import base64
import hashlib
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import bpe, queries
from tests.compare import rows
from tests.llm.corpus import documents, sort_rows, generate_text, table


def _make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _load_tokenizer_and_reference(filename):
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return bpe.Tokenizer.from_file(path), _make_tiktoken_encoding(ranks)


@pytest.fixture(
    scope="module", params=[bpe.DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    return _load_tokenizer_and_reference(request.param)


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.text("aabe'stl  \n\t\x00\x1c\x85\u00a0.=é漢😀٣1", max_size=80), max_size=20
    )
)
def test_encoding_matches_tiktoken_and_round_trips(encoders, texts):
    tokenizer, reference = encoders
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert tokenizer.decode(ids) == list(map(str.encode, texts))


def test_unicode_splitting_matches_tiktoken():
    tokenizer, reference = _load_tokenizer_and_reference(bpe.DEFAULT_RANKS_FILE)
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{character}'s" for character in characters]
    encoded = zip(texts, tokenizer.encode(texts).to_pylist())
    assert [
        text for text, ids in encoded if ids != reference.encode_ordinary(text)
    ] == []


def test_encodes_words_below_and_above_matrix_length_limit(encoders):
    (tokenizer, reference), rng = encoders, Random(1)
    texts = [
        "".join(rng.choices("etaoin", k=length))
        for length in (*range(1, 70), 1023, 1024, 1025, 5000)
    ]
    texts += ["a" * 20_001, "=" * 3000, " " * 2000 + "x", "漢" * 700]
    assert tokenizer.encode(texts).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_handles_arbitrary_rank_order_and_unreachable_tokens():
    rng = Random(2)
    for _ in range(10):
        merged_tokens = dict.fromkeys(
            bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
        )
        tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        texts = ["".join(rng.choices("abc", k=length)) for length in (*range(40), 1500)]
        texts += map(bytes.decode, merged_tokens)
        reference = _make_tiktoken_encoding(
            {token: rank for rank, token in enumerate(tokens)}
        )
        assert bpe.Tokenizer(tokens).encode(texts).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_case_rows_and_empty_input(spark, packed):
    tokenizer = bpe.Tokenizer.from_file()
    docs = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|>"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(Random(3), 350_000)),
    ]
    for input_rows in (docs, docs[:2], []):
        decoded_df = bpe.decode(
            bpe.encode(documents(spark, input_rows), tokenizer, packed), tokenizer
        )
        assert rows(decoded_df, "doc_id", "decoded") == sort_rows(
            (i, (text or "").encode()) for i, text in input_rows
        )


def test_null_token_ids_decode_to_empty_bytes(spark):
    encoded_df = table(
        spark, "doc_id long, token_ids array<int>", [(1, None), (2, [64, None, 65])]
    )
    assert rows(bpe.decode(encoded_df, bpe.Tokenizer.from_file()), "decoded") == [
        (b"",),
        (b"ab",),
    ]


def test_round_trip_query_matches_tiktoken_on_generated_data(spark, generated_data):
    _, reference = _load_tokenizer_and_reference(bpe.DEFAULT_RANKS_FILE)
    expected = []
    for doc in pq.read_table(f"{generated_data}/documents.parquet").to_pylist():
        ids = np.array(reference.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.token_round_trip(spark, generated_data)) == sorted(expected)
