"""Vectorised tokenisation of a batch of texts into hashed words.

A word is a run of letters, marks and digits in any script, compared case-insensitively. In scripts written without
spaces, each character is treated as a word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import regex

from reelmart.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, owners

_LETTER = regex.compile(r"[\p{L}\p{M}\p{N}]")
_UNSPACED = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_INVERSE_HASH_BASE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


class Words:
    """The words of a batch of texts, in order. ``counts`` and ``firsts`` are per text; other arrays are per word."""

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        casefolded, is_unspaced = _classify(code_points)
        is_word_char = casefolded != 0
        same_word = (
            is_word_char[:-1] & is_word_char[1:] & ~(is_unspaced[:-1] | is_unspaced[1:])
        )
        self._starts = np.flatnonzero(is_word_char[1:] & ~same_word) + 1
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.lengths = np.flatnonzero(is_word_char[:-1] & ~same_word) + 1 - self._starts
        self.firsts = np.searchsorted(self._starts, self._text_starts[:-1])
        self.counts = np.diff(self.firsts, append=len(self._starts))
        self.owners = owners(self.counts)

        # Prefix sums of a polynomial hash give the hash of any substring with one subtraction.
        low, high = _power_tables(GOLDEN_GAMMA, len(code_points))
        self._sums = np.cumsum(
            casefolded * np.outer(high, low).ravel()[: len(code_points)]
        )
        self._inverse_powers = _power_tables(_INVERSE_HASH_BASE, len(code_points))
        self.hashes = self._hashed(self._starts, self.lengths)

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each word within its text, in code points."""
        return self._starts - self._text_starts[self.owners]

    def prefixes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word, or the whole word if it is shorter."""
        return self._hashed(self._starts, np.minimum(self.lengths, length))

    def suffixes(self, length: int) -> np.ndarray:
        """Hash the last ``length`` characters of each word, or the whole word if it is shorter."""
        suffix_lengths = np.minimum(self.lengths, length)
        return self._hashed(
            self._starts + self.lengths - suffix_lengths, suffix_lengths
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each word n-gram. N-grams do not cross text boundaries."""
        count = max(len(self) - n + 1, 0)
        hashes = self.hashes[:count]
        for i in range(1, n):
            hashes = hashes * GOLDEN_GAMMA + self.hashes[i : i + count]
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[n - 1 :])
        return start_indices, hashes[start_indices]

    def _hashed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        low, high = self._inverse_powers
        range_sums = self._sums.take(starts + lengths - 1) - self._sums.take(starts - 1)
        return mix64(range_sums * low.take(starts & 1023) * high.take(starts >> 10))


def _classify(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points (0 for non-word characters) and a mask of those in unspaced scripts."""
    occurrences = np.bincount(code_points)
    casefolded = np.zeros(len(occurrences), np.uint64)
    is_unspaced = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences).tolist():
        if _LETTER.match(char := chr(code_point)):
            casefolded[code_point], is_unspaced[code_point] = ord(
                char.casefold()[0]
            ), bool(_UNSPACED.match(char))
    return casefolded.take(code_points), (
        is_unspaced.take(code_points)
        if is_unspaced.any()
        else np.zeros(len(code_points), bool)
    )


def _power_tables(base: np.uint64, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables such that ``low[n % 1024] * high[n // 1024]`` equals ``base**n`` modulo ``2**64``."""
    low = np.power(base, np.arange(1025, dtype=np.uint64))
    return low[:-1], np.power(low[-1], np.arange(size // 1024 + 1, dtype=np.uint64))
