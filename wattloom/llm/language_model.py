"""Word-level language labelling using script ranges, n-gram scores and Viterbi smoothing."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from wattloom.llm.batches import to_list_array, to_struct_array
from wattloom.llm.letters import Letters, all_characters

UNDETERMINED = "und"
NGRAM_LENGTHS, NGRAM_BITS = range(2, 5), 17
# Unicode scripts the model distinguishes. All other scripts share one additional code.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew "
    "Hiragana Kannada Katakana Khmer Lao Latin Malayalam Myanmar Oriya Sinhala Tamil Telugu Thai Tibetan"
).split()
SCRIPT_CODES = len(SCRIPTS) + 2
_EXCLUDED_SCORE = -1e6


@cache
def script_table() -> np.ndarray:
    """Map each code point to a script code: 0 for non-letters, 1 for unlisted scripts, and 2 onwards for ``SCRIPTS``."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    letters = "".join(regex.findall(r"\p{L}+", all_characters()))
    code_points = np.frombuffer(letters.encode("utf-32-le"), "<u4")
    table[code_points] = 1
    for code, script in enumerate(SCRIPTS, start=2):
        for match in regex.finditer(rf"\p{{Script={script}}}+", letters):
            table[code_points[match.start() : match.end()]] = code
    return table


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximise the total word score minus ``switch_penalty`` per switch within a text.

    ``scores`` has a row per language and a column per word, with the texts concatenated. Each step is vectorised
    across texts, sorted longest first, so the loops run once per word of the longest text.
    """
    order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    offsets = np.cumulative_sum(n_active, include_initial=True)
    step_idx = np.repeat(np.arange(len(n_active)), n_active)
    word_idx = (np.cumsum(lengths) - lengths)[order][
        np.arange(len(step_idx)) - offsets[step_idx]
    ] + step_idx
    steps = list(
        zip(
            offsets[:-2].tolist(),
            offsets[1:-1].tolist(),
            n_active[1:].tolist(),
            strict=True,
        )
    )

    path_scores = scores[:, word_idx].astype(np.float64, order="C")
    for prev_offset, offset, count in steps:
        prev_scores = path_scores[:, prev_offset : prev_offset + count]
        path_scores[:, offset : offset + count] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores) - switch_penalty
        )

    labels = path_scores.argmax(axis=0)
    positions = np.arange(len(word_idx))
    keep_label = path_scores >= path_scores.max(axis=0) - switch_penalty
    for prev_offset, offset, count in reversed(steps):
        step_labels = labels[offset : offset + count]
        prev_slice = slice(prev_offset, prev_offset + count)
        np.copyto(
            labels[prev_slice],
            step_labels,
            where=keep_label[step_labels, positions[prev_slice]],
        )
    ordered_labels = np.empty_like(labels)
    ordered_labels[word_idx] = labels
    return ordered_labels


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_likelihoods: np.ndarray
    """Indexed by language and n-gram bucket."""
    writes: np.ndarray
    """Mask indexed by language and script: whether the language is a candidate for words in that script."""
    folding: np.ndarray
    scripts: np.ndarray

    def _words(self, letters: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and script of each run of same-script letters, including combining marks."""
        script_codes = self.scripts.take(letters.codes)
        marks = np.flatnonzero((script_codes == 0) & (letters.codes != 0))
        script_codes[marks] = script_codes[
            np.maximum.accumulate(
                np.where(np.diff(marks, prepend=-1) > 1, marks - 1, 0)
            )
        ]
        boundaries = np.flatnonzero(script_codes[1:] != script_codes[:-1]) + 1
        is_word = script_codes[boundaries[:-1]] != 0
        starts = boundaries[:-1][is_word]
        return starts, boundaries[1:][is_word], script_codes[starts]

    def _scores(
        self,
        letters: Letters,
        starts: np.ndarray,
        script_codes: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Sum n-gram log-likelihoods per candidate and word, from the word's leading separator up to the next word's."""
        segment_starts = starts - (letters.codes[starts - 1] == 0)
        ngrams = [
            buckets.astype(np.intp)
            for buckets in letters.ngrams(NGRAM_LENGTHS, NGRAM_BITS)
        ]
        tables = (self.log_likelihoods[language] for language in candidates)
        scores = [
            np.add.reduceat(
                sum(table.take(buckets) for buckets in ngrams), segment_starts
            )
            for table in tables
        ]
        return np.where(
            self.writes[candidates][:, script_codes],
            scores,
            np.float32(_EXCLUDED_SCORE),
        )

    def label(self, texts: list[bytes], switch_penalty: float) -> pa.Array:
        """Return ``lang_pred``, ``score`` and ``spans`` for each text."""
        letters = Letters.of(texts, self.folding)
        starts, ends, script_codes = self._words(letters)
        candidates = np.flatnonzero(
            self.writes[:, np.unique(script_codes)].any(axis=1) | (len(starts) == 0)
        )
        scores = self._scores(letters, starts, script_codes, candidates)
        text_idx = letters.text_of(starts)
        n_words = np.bincount(text_idx, minlength=len(texts))
        labels = viterbi(scores, n_words, switch_penalty)

        shape = (len(texts), len(candidates))
        letter_counts = np.bincount(
            text_idx * shape[1] + labels, ends - starts, shape[0] * shape[1]
        ).reshape(shape)
        dominant_label = letter_counts.argmax(axis=1)
        is_dominant = labels == dominant_label[text_idx]
        text_scores = np.stack(
            [np.bincount(text_idx, row * is_dominant, len(texts)) for row in scores]
        )
        likelihoods = np.exp(text_scores - text_scores.max(axis=0))
        confidence = likelihoods[
            dominant_label, np.arange(len(texts))
        ] / likelihoods.sum(axis=0)

        is_span_start = (np.diff(labels, prepend=-1) != 0) | (
            np.diff(text_idx, prepend=-1) != 0
        )
        text_offsets = letters.bounds[text_idx[is_span_start]] + 1
        names = pa.array(
            [*(self.languages[language] for language in candidates), UNDETERMINED]
        )
        spans = to_struct_array(
            start=starts[is_span_start] - text_offsets,
            end=ends[np.roll(is_span_start, -1)] - text_offsets,
            lang=names.take(labels[is_span_start]),
        )
        return to_struct_array(
            lang_pred=names.take(
                np.where(n_words > 0, dominant_label, len(candidates))
            ),
            score=confidence
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1),
            spans=to_list_array(
                spans, np.bincount(text_idx[is_span_start], minlength=len(texts))
            ),
        )
