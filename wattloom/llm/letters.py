"""Encode texts as arrays of lowercase code points and hash the character n-grams in their words."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def all_characters() -> str:
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def folding_table() -> np.ndarray:
    """Map each letter or mark to one lowercase code point, preserving offsets, and all other code points to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_characters()):
        table[match.start() : match.end()] = [
            ord(letter.lower()[0]) for letter in match[0]
        ]
    return table


@dataclass(frozen=True)
class Letters:
    """A batch of texts in one code point array, with 0 for word separators and before and after each text."""

    codes: np.ndarray
    bounds: np.ndarray
    """Text ``i`` lies between the zeros at ``bounds[i]`` and ``bounds[i + 1]``."""

    @classmethod
    def of(cls, texts: list[bytes], folding: np.ndarray) -> Letters:
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), "<u4"
        )
        return cls(
            folding.take(code_points),
            np.cumsum([0, *(len(text) + 1 for text in decoded)]),
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def ngrams(self, lengths: range, hash_bits: int) -> Iterator[np.ndarray]:
        """For each length, yield the hash bucket of the n-gram starting at each position.

        An n-gram spans at most one word and the separator on either side. Positions with no n-gram get bucket 0.
        """
        is_letter = self.codes != 0
        hashes = np.ones(len(self.codes), np.uint32)
        is_valid = np.ones(len(self.codes), bool)
        for length in range(1, lengths.stop):
            count = max(len(self.codes) - length + 1, 0)
            hashes[:count] ^= self.codes[length - 1 :]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
            is_valid[count:] = False
            if length > 2:
                is_valid[:count] &= is_letter[length - 2 : -1]
            if length in lengths:
                buckets = (hashes * _HASH_MULTIPLIER) >> np.uint32(32 - hash_bits)
                buckets *= is_valid
                if length <= 2:
                    buckets[:count] *= is_letter[:count] | is_letter[length - 1 :]
                yield buckets
