"""Language identification for corpora in which one text may switch between languages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wattloom.llm.batches import (
    SLICE_BYTES,
    as_bytes,
    apply_text_udf,
    share,
    slice_texts_by_size,
)
from wattloom.llm.language_model import (
    NGRAM_BITS,
    NGRAM_LENGTHS,
    SCRIPT_CODES,
    UNDETERMINED,
    LanguageModel,
    script_table,
)
from wattloom.llm.letters import Letters, folding_table
from wattloom.llm.tables import expand_struct

_BUCKETS = 2**NGRAM_BITS
# Weight of the all-language mean when smoothing each language's n-gram frequencies.
_SMOOTHING = 0.02


def _count_features(examples: DataFrame) -> DataFrame:
    """Return the ``features`` (n-gram buckets followed by scripts) and their ``counts`` for each ``lang``."""
    lookup_tables = share(examples.sparkSession, (folding_table(), script_table()))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding, scripts = lookup_tables.value
        totals = defaultdict(lambda: np.zeros(_BUCKETS + SCRIPT_CODES, np.int64))
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_texts_by_size(batch["text"])
        ):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                rows["lang"].to_pylist(), rows["text"].to_pylist(), strict=True
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                letters = Letters.of(texts, folding)
                totals[language][_BUCKETS:] += np.bincount(
                    scripts.take(letters.codes), minlength=SCRIPT_CODES
                )
                for buckets in letters.ngrams(NGRAM_LENGTHS, NGRAM_BITS):
                    totals[language][:_BUCKETS] += np.bincount(
                        buckets, minlength=_BUCKETS
                    )
        for language, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": [language],
                    "features": [feature_ids],
                    "counts": [counts[feature_ids]],
                }
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS + SCRIPT_CODES, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                batch["features"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": [key[0].as_py()],
                "features": [feature_ids],
                "counts": [counts[feature_ids]],
            }
        )

    # Aggregate in two stages with a salted key, so no task reads all the partial counts of a common language.
    schema = "lang string, features array<long>, counts array<long>"
    partial_counts = examples.mapInArrow(count_partition, schema).withColumn(
        "branch", pmod(xxhash64("counts"), lit(256))
    )
    return (
        partial_counts.groupBy("lang", "branch")
        .applyInArrow(merge_counts, schema)
        .groupBy("lang")
        .applyInArrow(merge_counts, schema)
    )


def fit_languages(
    docs: DataFrame, min_script_fraction: float = 0.02, max_languages: int = 256
) -> LanguageModel:
    """Learn n-gram frequencies and scripts from all documents whose ``lang`` is not null.

    A language is a candidate for scripts that make up at least ``min_script_fraction`` of its letters. The model
    uses 0.5 MB per language; exceeding ``max_languages`` raises ``ValueError``. With no training examples, the
    model predicts only ``und``.
    """
    examples = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), as_bytes("text").alias("text")
    )
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    feature_counts = _count_features(examples).toArrow().sort_by("lang")
    languages = feature_counts["lang"].to_pylist() or [UNDETERMINED]
    counts = np.zeros((len(languages), _BUCKETS + SCRIPT_CODES), np.float32)
    for row, features, values in zip(
        counts, feature_counts["features"], feature_counts["counts"]
    ):
        row[features.values.to_numpy()] = values.values.to_numpy()
    # Bucket 0 and script 0 represent word separators.
    counts[:, [0, _BUCKETS]] = 0
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_BUCKETS])
    )

    background = ngram_freqs.mean(axis=0) + 1 / _BUCKETS
    # N-grams of different lengths carry redundant evidence, so average their scores.
    log_likelihoods = np.log(
        (1 - _SMOOTHING) * ngram_freqs / background + _SMOOTHING
    ) / len(NGRAM_LENGTHS)
    log_likelihoods[:, 0] = 0
    uses_script = script_freqs >= min_script_fraction
    uses_script[:, ~uses_script.any(axis=0)] = True
    return LanguageModel(
        languages, log_likelihoods, uses_script, folding_table(), script_table()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``spans`` (``start``, ``end`` in code points, and ``lang``), ``lang_pred`` and ``score``.

    ``lang_pred`` is the language whose spans cover the most letters. ``score`` is the fraction of letters they
    cover times the probability of the language given those spans. Each language switch costs ``switch_penalty``
    in log-likelihood. Text that is null or has no letters is ``und`` with score 0 and no spans. For a script that
    no language uses, all languages are candidates. Rows are labelled independently, and ties go to the language
    name that sorts first.
    """
    shared_model = share(docs.sparkSession, model)
    result_schema = "struct<lang_pred: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"
    max_slice_bytes = 2 * SLICE_BYTES // (1 + len(model.languages) // 8)
    return expand_struct(
        docs,
        apply_text_udf(
            lambda texts: shared_model.value.label(texts, switch_penalty),
            result_schema,
            limit=max_slice_bytes,
        ),
    )
