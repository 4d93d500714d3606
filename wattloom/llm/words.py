"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 constants.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_SHORT_WORD_BYTES = 32


def hash_each(buffers: list) -> np.ndarray:
    """Return a 64-bit hash of each byte string or array."""
    return np.fromiter(map(xxh3_64_intdigest, buffers), np.uint64, len(buffers))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` word hashes, or the whole sequence if it is shorter."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 1)
    ngram_hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, min(ngram_size, len(word_hashes))):
        ngram_hashes *= _STEP
        ngram_hashes += word_hashes[offset : offset + n_ngrams]
    return ngram_hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace, as ``starts`` and exclusive ``ends`` byte offsets into the concatenated ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """The start offset of each text in ``data``."""
    bounds: np.ndarray
    """The words of text ``i`` have indices from ``bounds[i]`` to ``bounds[i + 1]``, exclusive."""

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_space = (data == 32) | (data >= 9) & (data <= 13)
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(data, starts, ends, offsets, np.searchsorted(starts, offsets))

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, vectorised over 8-byte chunks. Long words are hashed individually."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes, pending = lengths.view(np.uint64) * _STEP, slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(
                np.uint64
            )
            chunk = uint64_view[self.starts[pending] + offset] << excess_bits
            hashes[pending] = _mix_bits(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        hashes[pending] = hash_each(
            [self.data[self.starts[index] : self.ends[index]] for index in pending]
        )
        return hashes
