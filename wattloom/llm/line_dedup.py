"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence.

Units are compared by a digest of their lowercased words, so case and spacing are ignored. Digests are
grouped over the whole corpus, the first-ranked occurrence is kept, and the others are removed.

A duplicated passage often starts and ends mid-line, so word n-grams are also selected as seeds by
winnowing (Schleimer, Wilkerson and Aiken, 2003). Selection depends only on the words, so every copy of a
passage yields the same seeds, and each passage of ``passage_words`` words contains at least one. A seed and its
surrounding context also form a unit. Where the context differs between occurrences, all n-grams in it are
compared, which extends each match to its first and last word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    struct,
    xxhash64,
)

from wattloom.functions.columns import alias_columns
from wattloom.llm.batches import (
    as_bytes,
    to_list_array,
    apply_text_udf,
    to_struct_array,
    slice_texts_by_size,
)
from wattloom.llm.spans import merge_spans, replace_spans
from wattloom.llm.tables import temp_column_name, stored, tidy
from wattloom.llm.words import Words, hash_each, hash_ngrams
from wattloom.operators.lookup import broadcast_if_small

# Minimum number of newlines between two words that ends a unit.
_NEWLINES_BY_UNIT = {"line": 1, "paragraph": 2}
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def _sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window. Each pass doubles the width covered."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys.astype(np.uint32).astype(np.intp)


def _tokenize_and_hash(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Return the words of the texts, with code point offsets, and the hashes of their lowercase forms."""
    decoded = [text.decode(errors="replace") for text in texts]
    hashes = Words.of([text.lower().encode() for text in decoded]).hashes()
    # Dropping UTF-8 continuation bytes leaves one byte per character, so byte offsets equal code point offsets.
    return (
        Words.of(
            [text.encode().translate(None, _UTF8_CONTINUATIONS) for text in decoded]
        ),
        hashes,
    )


def _hash_ranges(
    hashes: np.ndarray, start_idx: np.ndarray, stop_idx: np.ndarray
) -> np.ndarray:
    return hash_each(
        [hashes[start:end] for start, end in zip(start_idx.tolist(), stop_idx.tolist())]
    )


def _group_units_by_text(
    words: Words, start_idx: np.ndarray, ends: np.ndarray, **hashes: np.ndarray
) -> pa.Array:
    """Build each text's list of unit spans and hashes from the units' first word indices and end offsets in the buffer."""
    text_idx = words.texts()[start_idx]
    text_offsets = words.offsets[text_idx]
    signed_hashes = {name: values.view(np.int64) for name, values in hashes.items()}
    spans = to_struct_array(
        start=words.starts[start_idx] - text_offsets,
        end=ends - text_offsets,
        **signed_hashes,
    )
    return to_list_array(
        spans.take(np.argsort(start_idx, kind="stable")),
        np.bincount(text_idx, minlength=len(words.bounds) - 1),
    )


@dataclass(frozen=True)
class _TextSegmenter:
    """Splits texts into line (or paragraph) and passage units, each with a first word index, end offset, seed and digest."""

    breaks: int
    min_words: int
    passage_words: int | None

    @property
    def _run_words(self) -> int:
        return max(1, self.passage_words * 2 // 3)

    def _lines(
        self, words: Words, hashes: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        newlines_before = np.bincount(
            np.searchsorted(words.starts, np.flatnonzero(words.data == 10))
        )
        bounds = np.union1d(
            np.flatnonzero(newlines_before >= self.breaks), words.bounds
        )
        has_min_words = np.diff(bounds) >= self.min_words
        start_idx = bounds[:-1][has_min_words]
        stop_idx = bounds[1:][has_min_words]
        # Include trailing whitespace so that removing a unit does not leave an empty line.
        ends = np.minimum(
            np.append(words.starts, len(words.data))[stop_idx],
            words.offsets[text_idx[start_idx] + 1] - 1,
        )
        digests = _hash_ranges(hashes, start_idx, stop_idx)
        return start_idx, ends, digests, digests

    def _passages(
        self, words: Words, hashes: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Select the n-gram with the smallest hash in each window of ``passage_words`` words as a seed.

        A seed is two thirds of a window long. Its unit covers every window that contains the seed.
        """
        ngram_size = self._run_words
        context_size = self.passage_words - self._run_words
        ngram_hashes = hash_ngrams(hashes, ngram_size)
        end_text_idx = text_idx[self.passage_words - 1 :]
        window_starts = np.flatnonzero(text_idx[: len(end_text_idx)] == end_text_idx)
        seed_idx = _sliding_window_argmin(ngram_hashes, context_size + 1)[window_starts]
        seed_idx = seed_idx[np.diff(seed_idx, prepend=-1) != 0]
        start_idx = np.maximum(
            seed_idx - context_size, words.bounds[text_idx[seed_idx]]
        )
        stop_idx = np.minimum(
            seed_idx + ngram_size + context_size, words.bounds[text_idx[seed_idx] + 1]
        )
        return (
            start_idx,
            words.ends[stop_idx - 1],
            ngram_hashes[seed_idx],
            _hash_ranges(hashes, start_idx, stop_idx),
        )

    def __call__(self, texts: list[bytes]) -> pa.Array:
        words, hashes = _tokenize_and_hash(texts)
        text_idx = words.texts()
        extractors = (
            [self._lines]
            if self.passage_words is None
            else [self._lines, self._passages]
        )
        units = zip(
            *(extract(words, hashes, text_idx) for extract in extractors), strict=True
        )
        start_idx, ends, seeds, digests = map(np.concatenate, units)
        return _group_units_by_text(words, start_idx, ends, seed=seeds, digest=digests)

    def runs_within(self, texts: list[bytes], spans: pa.Array) -> pa.Array:
        """Return every seed-length n-gram that lies inside one of its text's spans."""
        words, hashes = _tokenize_and_hash(texts)
        text_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
        flat_spans = spans.flatten()
        start_idx, stop_idx = (
            np.searchsorted(
                words.starts, text_offsets + flat_spans.field(name).to_numpy()
            )
            for name in ("start", "end")
        )
        start_counts, stop_counts = (
            np.bincount(idx, minlength=len(hashes) + 1)
            for idx in (start_idx, stop_idx - self._run_words + 1)
        )
        ngram_idx = np.flatnonzero(np.cumsum(start_counts - stop_counts))
        digests = hash_ngrams(hashes, self._run_words)[ngram_idx]
        return _group_units_by_text(
            words,
            ngram_idx,
            words.ends[ngram_idx + self._run_words - 1],
            digest=digests,
        )


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _filter_duplicate_keys(units: DataFrame, key: str) -> DataFrame:
    """Keep units whose ``key`` occurs more than once. Keys are counted before any other column is shuffled."""
    duplicate_keys = units.groupBy(key).count().filter("count > 1").select(key)
    return units.join(broadcast_if_small(duplicate_keys), key)


def _split_first_and_duplicates(
    units: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the first-ranked unit for each combination of ``keys``, and the ``row`` and span of its duplicates."""
    first_units = stored(
        units.groupBy(*keys).agg(
            F.min(struct("precedence", "row", "start", "end")).alias("kept")
        )
    )
    duplicates = units.join(first_units, list(keys)).filter(
        "NOT row <=> kept.row OR start <> kept.start"
    )
    return first_units.select(*keys, "kept.*"), duplicates.select("row", "start", "end")


def _merge_spans_by_row(units: DataFrame) -> DataFrame:
    return units.groupBy("row").agg(
        merge_spans(collect_set(struct("start", "end"))).alias("spans")
    )


def _extract_unit_ngrams(
    rows: DataFrame, units: DataFrame, cutter: _TextSegmenter
) -> DataFrame:
    """Re-read the rows containing ``units`` and return every word n-gram inside those units."""

    @arrow_udf("array<struct<start: long, end: long, digest: long>>")
    def extract_ngrams(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in slice_texts_by_size(texts):
                yield cutter.runs_within(texts[chunk].to_pylist(), spans[chunk])

    matched_rows = rows.join(broadcast_if_small(_merge_spans_by_row(units)), "row")
    with_ngrams = matched_rows.withColumn(
        "runs", extract_ngrams.asNondeterministic()("text", "spans")
    )
    return stored(with_ngrams.select("row", "precedence", inline("runs")))


@tidy
def _find_duplicate_spans(
    docs: DataFrame, cutter: _TextSegmenter, precedence: Column
) -> DataFrame:
    """Return the key and merged duplicate ``spans`` of each row that repeats an earlier unit."""
    units_col = apply_text_udf(
        cutter, "array<struct<start: long, end: long, seed: long, digest: long>>"
    )
    rows = docs.select(
        *alias_columns(row=_row_key(), precedence=precedence, text=as_bytes("text"))
    )
    units = stored(
        rows.withColumn("units", units_col).select("row", "precedence", inline("units"))
    )

    first_units, duplicates = _split_first_and_duplicates(
        stored(_filter_duplicate_keys(units, "seed")), "seed", "digest"
    )
    if cutter.passage_words is not None:
        # Units with the same seed but different digests contain a match boundary. One unit per digest is enough to find it.
        ngrams = _extract_unit_ngrams(
            rows, _filter_duplicate_keys(first_units, "seed"), cutter
        )
        duplicates = duplicates.unionByName(
            _split_first_and_duplicates(
                _filter_duplicate_keys(ngrams, "digest"), "digest"
            )[1]
        )
    return _merge_spans_by_row(duplicates)


def remove_duplicate_spans(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate units from ``text`` and add ``removed``: their merged spans as code point offsets in the original.

    ``unit`` is ``line`` or ``paragraph``. All non-blank units are considered; raise ``min_words`` to skip shorter
    ones. ``passage_words=None`` disables passage deduplication. The occurrence kept is the one with the smallest
    ``rank``, then ``doc_id``, then offset, with nulls last, so duplicates within a document are also removed.
    All rows are returned: null texts stay null, and a copy of an earlier document ends up nearly empty. Rows
    with the same id and text are treated as one document and get the same result.
    """
    sort_keys = [col("doc_id")] if rank is None else [rank, col("doc_id")]
    precedence = struct(
        *(field for sort_key in sort_keys for field in (sort_key.isNull(), sort_key))
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    duplicate_spans = _find_duplicate_spans(
        docs,
        _TextSegmenter(_NEWLINES_BY_UNIT[unit], min_words, passage_words),
        precedence,
    ).toDF(key_col, spans_col)
    output_columns = {
        "text": replace_spans(col("text"), col(spans_col), ""),
        "removed": coalesce(spans_col, array()),
    }
    return (
        docs.withColumn(key_col, _row_key())
        .join(broadcast_if_small(duplicate_spans), key_col, "left")
        .withColumns(output_columns)
        .drop(key_col, spans_col)
    )
