"""Render conversations for fine-tuning, with a loss mask over the assistant's messages.

Each conversation is rendered in full and tokenized once. Token lengths give the byte offsets, and a binary search
over those offsets finds the token span of each turn's text. The template's markers are special tokens, so no token
crosses a text boundary and the mask is exact.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import list_array, lengths_to_offsets, owners, concat_ranges
from reelmart.llm.bpe import Tokenizer
from reelmart.llm.frames import VALID_TEXT

# Start-of-turn marker, role/text separator and end-of-turn marker.
MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
# Control tokens of other common chat templates, also escaped to prevent injection.
RESERVED_TOKENS = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

SECTION_TURNS = 4096
_SCHEMA = (
    "conv_id long, section long, part long, text string, token_ids array<int>, loss_mask array<boolean>, "
    "turns array<struct<role: string, start: long, stop: long>>"
)
_ENCODE_BATCH_SIZE = 1 << 20

Turn = tuple[str, str]


class ChatTemplate:
    """Renders turns as marker-delimited text and parses them back.

    A control token in a role or text is escaped with a backslash after its first character. One that already has
    backslashes there gets another, which makes escaping reversible and leaves all other text unchanged.
    """

    def __init__(
        self,
        markers: tuple[str, str, str] = MARKERS,
        reserved: Sequence[str] = RESERVED_TOKENS,
    ):
        tokens = [*markers, *reserved]
        tails = "".join(token[1:] for token in tokens)
        if "\\" in "".join(tokens) or any(
            len(token) < 2 or token[0] in tails for token in tokens
        ):
            raise ValueError(
                "Control strings need a first character that no tail has, a tail, and no backslash."
            )
        self.markers = markers
        patterns = [(re.escape(token[0]), re.escape(token[1:])) for token in tokens]
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in patterns)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in patterns)
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def pieces(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as its prefix, escaped text and suffix."""
        opening, separator, closing = self.markers
        return opening + self.escape(role) + separator, self.escape(text), closing

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation into its original (role, text) pairs."""
        opening, separator, closing = self.markers
        pairs = (
            turn.removeprefix(opening).split(separator)
            for turn in rendered.split(closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in pairs]


def section_index(turn: Column, section_turns: int = SECTION_TURNS) -> Column:
    return F.coalesce(F.floor(turn / section_turns), F.lit(0)).cast("long")


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
    part_chars: int = 16 << 20,
    train_closing: bool = False,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as ``text``, ``token_ids``, ``loss_mask`` and ``turns`` per conversation.

    The ``turns`` column holds each turn's role and the token span of its text. The template's markers must be special
    tokens of the tokenizer. A typical conversation produces one row, with ``section`` and ``part`` 0. A very long one
    is split at turn boundaries: into sections of ``section_turns`` turn numbers, rendered by different tasks, and into
    parts of about ``part_chars`` characters. Concatenating the rows in that order reproduces the full text and token
    ids exactly. With ``train_closing``, the mask also covers each trained turn's end marker, so a model learns to stop.

    Null roles and texts are treated as empty, and texts may be of any length. Ties on turn number are broken by role
    and text, nulls last, and duplicate rows are kept. Turns with a null number go at the end of section 0. Rows with
    a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    if not set(template.markers) <= set(tokenizer.special):
        raise ValueError(
            "The tokenizer must have the template's markers as special tokens."
        )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_chars = [], 0
        for key, part, size in _parts(batches, part_chars):
            buffer.append((key, part))
            if (n_chars := n_chars + size) >= _ENCODE_BATCH_SIZE:
                yield _encode_conversations(
                    buffer, tokenizer, template, trained_roles, train_closing
                )
                buffer, n_chars = [], 0
        if buffer:
            yield _encode_conversations(
                buffer, tokenizer, template, trained_roles, train_closing
            )

    section = section_index(F.col("turn"), section_turns).alias("section")
    return (
        turns.select(F.col("conv_id").cast("long"), section, "turn", "role", "text")
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", *map(F.asc_nulls_last, ("turn", "role", "text"))
        )
        .selectExpr(
            "conv_id",
            "section",
            "make_valid_utf8(coalesce(role, '')) AS role",
            f"{VALID_TEXT} AS text",
        )
        .mapInArrow(format_batches, _SCHEMA)
    )


def _parts(
    batches: Iterable[pa.RecordBatch], part_chars: int
) -> Iterator[tuple[tuple, list[Turn], int]]:
    """Yield the (conv_id, section, part) key, turns and approximate character count of each output row."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for section_key, section_rows in groupby(rows, key=lambda row: row[:2]):
        part_index, part, size = 0, [], 0
        for *_, role, text in section_rows:
            if size >= part_chars:
                yield (*section_key, part_index), part, size
                part_index, part, size = part_index + 1, [], 0
            part.append((role, text))
            size += len(role) + len(text) + 1
        yield (*section_key, part_index), part, size


def _encode_conversations(
    conversations: list[tuple[tuple, list[Turn]]],
    tokenizer: Tokenizer,
    template: ChatTemplate,
    trained_roles: Collection[str],
    train_closing: bool,
) -> pa.RecordBatch:
    keys, turns = zip(*conversations)
    pieces = [
        [piece for turn in part for piece in template.pieces(*turn)] for part in turns
    ]
    texts = list(map("".join, pieces))
    token_ids = tokenizer.encode(texts)

    token_bounds = lengths_to_offsets(
        tokenizer.token_lengths[token_ids.values.to_numpy()]
    )
    piece_bounds = lengths_to_offsets(
        [len(piece.encode()) for part in pieces for piece in part]
    )
    starts = np.searchsorted(token_bounds, piece_bounds[1::3])
    stops = np.searchsorted(token_bounds, piece_bounds[2::3])
    roles = [role for part in turns for role, _ in part]
    is_trained = np.array([role in trained_roles for role in roles])
    loss_mask = np.zeros(len(token_ids.values), bool)
    loss_mask[
        concat_ranges(starts[is_trained], (stops - starts)[is_trained] + train_closing)
    ] = True

    n_turns = list(map(len, turns))
    row_offsets = token_ids.offsets.to_numpy()
    base = row_offsets[owners(n_turns)]
    spans = pa.StructArray.from_arrays(
        [pa.array(roles), starts - base, stops - base], ["role", "start", "stop"]
    )
    return pa.record_batch(
        {
            name: pa.array(values, pa.int64())
            for name, values in zip(("conv_id", "section", "part"), zip(*keys))
        }
        | {
            "text": texts,
            "token_ids": token_ids,
            "loss_mask": list_array(np.diff(row_offsets), loss_mask),
            "turns": list_array(n_turns, spans),
        }
    )
