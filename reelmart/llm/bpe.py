"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Each task pre-tokenises its texts into pieces and encodes each distinct piece once. Pieces of similar length are padded
into a matrix of token ids. Each iteration merges the leftmost lowest-ranked pair in every row and shifts the remaining
tokens left. Rows with no mergeable pairs are removed from the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from reelmart.llm.arrays import (
    GOLDEN_GAMMA,
    split_batches,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from reelmart.llm.frames import select_texts

# The pre-tokenisation pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Letters and numbers added after Unicode 16. The regex module recognises them, but tiktoken does not.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_CODE_POINTS}]"
)
_UNASSIGNED = "\uffff"

# Sentinel used for matrix padding and as the rank of an unmergeable pair.
_NO_RANK = np.iinfo(np.int32).max
# Matrix merging is quadratic in row length, so the rare longer pieces use an equivalent heap-based merge.
_MAX_MATRIX_WIDTH = 1024
# Larger chunks contain more duplicates of each piece, which only needs encoding once.
_CHUNK_BYTES = 2 << 20


class PairRanks:
    """An open-addressing hash table from two adjacent token ids to the id of their concatenation."""

    def __init__(self, tokens: Sequence[bytes]):
        ids = {token: rank for rank, token in enumerate(tokens)}
        merges = {
            ids[token[:split_pos]] << 32 | ids[token[split_pos:]]: rank
            for token, rank in ids.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ids and token[split_pos:] in ids
        }
        self._bits = len(merges).bit_length() + 2
        self._keys, self._ranks = np.full(1 << self._bits, -1, np.int64), np.full(
            1 << self._bits, _NO_RANK, np.int32
        )
        keys = np.fromiter(merges, np.int64)
        ranks = np.fromiter(merges.values(), np.int32)
        slots = self._slots(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. The result has the same shape as the inputs."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        stored_keys = self._keys.take(slots)
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            stored_keys = self._keys.take(slots[probing])
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self._ranks.take(slots).reshape(left.shape)


class Tokenizer:
    """A byte-level BPE tokenizer. A token's index in ``tokens`` is its rank and id; ``special`` tokens get the next ids."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        pattern: str = SPLIT_PATTERN,
        special: Sequence[str] = (),
    ):
        byte_to_id = {
            token[0]: rank for rank, token in enumerate(tokens) if len(token) == 1
        }
        if len(byte_to_id) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.special = tuple(special)
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self._tokens = pa.array(
            [*tokens, *(token.encode() for token in special)], pa.large_binary()
        )
        self._pairs = PairRanks(tokens)
        self._pattern = regex.compile(pattern)
        self._markers = (
            regex.compile(f"({'|'.join(map(regex.escape, special))})")
            if special
            else None
        )
        self.token_lengths: np.ndarray = pc.binary_length(self._tokens).to_numpy()

    @classmethod
    def from_file(
        cls,
        path: str | None = None,
        pattern: str = SPLIT_PATTERN,
        special: Sequence[str] = (),
    ) -> Tokenizer:
        """Load a file with one base64 token and its rank per line. Defaults to the 50k file in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)],
            pattern,
            special,
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        has_newer_chars = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), _NEWER_CHARACTER
        ).to_pylist()
        pieces_by_text = pa.array(
            list(map(self._pieces, texts, has_newer_chars)), pa.list_(pa.large_string())
        )
        pieces = pieces_by_text.values.cast(pa.large_binary()).dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        n_tokens = np.diff(
            lengths_to_offsets(counts[indices])[pieces_by_text.offsets.to_numpy()]
        )
        return list_array(
            n_tokens, ids[concat_ranges(starts[indices], counts[indices])]
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to bytes. A null list or id decodes to empty bytes; an unknown id raises an error."""
        tokens = self._tokens.take(ids.flatten()).fill_null(b"")
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(
            list_array(lengths, tokens), pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _pieces(self, text: str, has_newer_chars: bool) -> list[str]:
        split = self._split_by_unicode_16 if has_newer_chars else self._pattern.findall
        if self._markers is None:
            return split(text)
        parts = enumerate(self._markers.split(text))
        return [
            piece for i, part in parts for piece in ([part] if i % 2 else split(part))
        ]

    def _split_by_unicode_16(self, text: str) -> list[str]:
        matches = self._pattern.finditer(regex.sub(_NEWER_CHARACTER, _UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids with each piece's start offset and token count. Merged ids overwrite byte ids in place."""
        counts = pc.binary_length(pieces).to_numpy().copy()
        starts = lengths_to_offsets(counts)[:-1]
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, counts.sum())
        ]

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab = (vocab_ids >= 0) & (counts > 0)
        ids[starts[in_vocab]], counts[in_vocab] = vocab_ids[in_vocab], 1

        buckets = np.where(
            counts > _MAX_MATRIX_WIDTH, -1, np.ceil(2 * np.log2(np.maximum(counts, 1)))
        )
        for bucket in np.unique(buckets[buckets > 0]):
            self._merge_matrix(ids, starts, counts, np.flatnonzero(buckets == bucket))
        for piece in np.flatnonzero(buckets < 0):
            merged = self._merge_long(
                ids[starts[piece] : starts[piece] + counts[piece]]
            )
            ids[starts[piece] : starts[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )
        return ids, starts, counts

    def _merge_matrix(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Encode the given pieces in place. A padding column on each side gives every token two neighbours."""
        columns = np.arange(counts[pieces].max() + 2)
        matrix = np.full((len(pieces), len(columns)), _NO_RANK, np.int32)
        matrix[(columns > 0) & (columns <= counts[pieces, None])] = ids[
            concat_ranges(starts[pieces], counts[pieces])
        ]
        ranks = self._pairs.of(matrix[:, :-1], matrix[:, 1:])
        while len(pieces):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pieces)), pos]
            if (done := merged == _NO_RANK).any():
                finished = matrix[done]
                ids[concat_ranges(starts[pieces[done]], counts[pieces[done]])] = (
                    finished[finished != _NO_RANK]
                )
                pieces, matrix, ranks, pos, merged = (
                    array[~done] for array in (pieces, matrix, ranks, pos, merged)
                )
            rows = np.arange(len(pieces))
            left_mask = columns[: ranks.shape[1]] < pos[:, None]
            matrix = np.where(left_mask, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(left_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            matrix[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.of(matrix[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.of(merged, matrix[rows, pos + 1])
            counts[pieces] -= 1

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Encode one piece in the same merge order, using a linked list and a heap of pairs keyed by rank and position."""
        tokens = [_NO_RANK, *piece.tolist(), _NO_RANK]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        rank_cache: dict[tuple[int, int], int] = {}

        def get_rank(left: int, right: int) -> int:
            if (left, right) not in rank_cache:
                rank_cache[left, right] = int(
                    self._pairs.of(np.array([left]), np.array([right]))[0]
                )
            return rank_cache[left, right]

        heap = sorted(
            (get_rank(*pair), pos) for pos, pair in enumerate(pairwise(tokens))
        )
        while heap[0][0] != _NO_RANK:
            merged, pos = heapq.heappop(heap)
            if get_rank(tokens[pos], tokens[right_pos := next_pos[pos]]) == merged:
                (
                    tokens[pos],
                    tokens[right_pos],
                    next_pos[pos],
                    prev_pos[next_pos[right_pos]],
                ) = (merged, _NO_RANK, next_pos[right_pos], pos)
                for left_pos in (prev_pos[pos], pos):
                    heapq.heappush(
                        heap,
                        (
                            get_rank(tokens[left_pos], tokens[next_pos[left_pos]]),
                            left_pos,
                        ),
                    )
        return [token for token in tokens if token != _NO_RANK]


def encode(docs: DataFrame, tokenizer: Tokenizer, packed: bool = False) -> DataFrame:
    """Encode each row's full text without a shuffle, returning ``doc_id`` and ``token_ids``.

    The ids are an array or, if ``packed``, the little-endian 32-bit integers that training loaders read. Null and empty
    texts produce no tokens, and texts and words may be of any length. ``doc_id`` may be null or duplicated.
    """
    encode_partition = partial(_encode_batches, tokenizer=tokenizer, packed=packed)
    return select_texts(docs).mapInArrow(encode_partition, _token_schema(packed))


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` (array or packed) and ``decoded`` bytes, which are empty for null ids."""
    packed = dict(encoded.dtypes)["token_ids"] == "binary"
    ids_expr = "coalesce(token_ids, X'')" if packed else "CAST(token_ids AS ARRAY<INT>)"
    df = encoded.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{ids_expr} AS token_ids"
    )
    return df.mapInArrow(
        partial(_decode_batches, tokenizer=tokenizer, packed=packed),
        f"{_token_schema(packed)}, decoded binary",
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Apply ``encode`` then ``decode``, using one Python worker per task instead of two."""

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_batches(
            _encode_batches(batches, tokenizer, packed), tokenizer, packed
        )

    return select_texts(docs).mapInArrow(
        encode_and_decode, f"{_token_schema(packed)}, decoded binary"
    )


def _token_schema(packed: bool) -> str:
    return f"doc_id long, token_ids {'binary' if packed else 'array<int>'}"


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, packed: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        ids = tokenizer.encode(chunk["text"].to_pylist())
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "token_ids": _pack(ids) if packed else ids}
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in (
        split_batches(batches, "token_ids", _CHUNK_BYTES) if packed else batches
    ):
        decoded = tokenizer.decode(
            _unpack(batch["token_ids"]) if packed else batch["token_ids"]
        )
        yield batch.append_column("decoded", pa.array(decoded, pa.binary()))


def _pack(ids: pa.ListArray) -> pa.Array:
    values = ids.values.to_numpy().astype("<u4")
    return pa.array(
        [
            values[start:stop].tobytes()
            for start, stop in pairwise(ids.offsets.to_pylist())
        ],
        pa.binary(),
    )


def _unpack(packed: pa.Array) -> pa.ListArray:
    return list_array(
        pc.binary_length(packed).to_numpy() // 4,
        np.frombuffer(b"".join(packed.to_pylist()), "<u4"),
    )
