"""A fastText-style toxicity classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).

Each text is represented as a bag of the character n-grams in its words. Their embeddings are averaged and passed
to a linear softmax layer, and both are trained jointly. An unseen misspelling still shares most n-grams, and thus
most embeddings, with the intended word.

Toxic content is typically a few words in a long text, so a model with an embedding for every n-gram would
overfit to the other words. Only n-grams that are significantly more frequent in toxic examples therefore get
their own embedding. All others share a single out-of-vocabulary (OOV) embedding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, try_divide

from wattloom.llm.batches import (
    as_bytes,
    to_list_array,
    apply_text_udf,
    to_struct_array,
    share,
    slice_texts_by_size,
)
from wattloom.llm.letters import Letters, folding_table
from wattloom.llm.tables import sample_labelled_documents, stored

_NGRAM_LENGTHS, _BITS = range(3, 7), 22
# Pad every bag with this many OOV n-grams so that one chance match cannot dominate a very short text.
_PADDING = 400
# Minimum G statistic for an n-gram to get its own embedding; about one in 4,000 reaches it by chance.
_MIN_G_STATISTIC = 12.0


@dataclass(frozen=True)
class _SubwordMatrix:
    """A sparse COO matrix of the relative frequency (``share``) of each ``subword`` in each ``text``."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray

    def averages(self, embeddings: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(self.text, self.share * column[self.subword])
                for column in embeddings.T
            ],
            axis=1,
        )

    def spread(self, text_values: np.ndarray, vocab_size: int) -> np.ndarray:
        """Multiply the transposed matrix by ``text_values``, giving a frequency-weighted sum per subword."""
        return np.bincount(
            self.subword, self.share * text_values[self.text], vocab_size
        )


@dataclass(frozen=True)
class _Vocabulary:
    subword_of: np.ndarray
    """Maps each n-gram hash bucket to its embedding row. Row 0 is the shared OOV embedding."""
    size: int
    folding: np.ndarray

    def bags(self, texts: list[bytes]) -> _SubwordMatrix:
        letters = Letters.of(texts, self.folding)
        bag_sizes = np.full(len(texts), _PADDING)
        flat_indices = []
        for buckets in letters.ngrams(_NGRAM_LENGTHS, _BITS):
            bag_sizes += np.add.reduceat(
                buckets != 0, letters.bounds[:-1], dtype=np.int32
            )
            subwords = self.subword_of.take(buckets)
            in_vocab = np.flatnonzero(subwords != 0)
            flat_indices.append(
                letters.text_of(in_vocab) * self.size + subwords[in_vocab]
            )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        text_ids, subword_ids = np.divmod(unique_indices, self.size)
        n_oov = bag_sizes - np.bincount(text_ids, counts, len(texts))
        text_ids = np.concatenate([np.arange(len(texts)), text_ids])
        return _SubwordMatrix(
            text_ids,
            np.pad(subword_ids, (len(texts), 0)),
            np.concatenate([n_oov, counts]) / bag_sizes[text_ids],
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: _Vocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return _softmax(
            self.vocabulary.bags(texts).averages(self.embeddings) @ self.output
            + self.bias
        )[:, 1]


def _choose_vocabulary(
    examples: DataFrame, n_toxic: float, n_examples: int
) -> _Vocabulary:
    """Select the n-grams associated with toxicity, using a G-test on their document frequencies."""
    shared_folding = share(examples.sparkSession, folding_table())

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq, toxic_freq = np.zeros((2, 2**_BITS), np.float32)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts_by_size(batch["text"])
        ):
            letters = Letters.of(chunk["text"].to_pylist(), shared_folding.value)
            buckets = np.stack(list(letters.ngrams(_NGRAM_LENGTHS, _BITS)), axis=1)
            for doc_buckets, label in zip(
                np.split(buckets, letters.bounds[1:-1]),
                chunk["label"].to_pylist(),
                strict=True,
            ):
                # NumPy increments a duplicate index only once, so each bucket counts once per document.
                doc_freq[doc_buckets] += 1
                if label:
                    toxic_freq[doc_buckets] += label
        seen = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            {"bucket": seen, "holders": doc_freq[seen], "toxic": toxic_freq[seen]}
        )

    doc_freq = col("holders")
    toxic_freq = col("toxic")
    toxic_rate = n_toxic / max(n_examples, 1)
    cells = [
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (n_toxic - toxic_freq, (n_examples - doc_freq) * toxic_rate),
        (
            n_examples - n_toxic - doc_freq + toxic_freq,
            (n_examples - doc_freq) * (1 - toxic_rate),
        ),
    ]
    g_stat = 2 * sum(
        coalesce(observed * log(try_divide(observed, expected)), lit(0))
        for observed, expected in cells
    )
    # Lower the threshold when there are too few toxic examples for any n-gram to reach it.
    selected = (
        examples.select(as_bytes("text").alias("text"), "label")
        .mapInArrow(count_doc_frequencies, "bucket long, holders float, toxic float")
        .groupBy("bucket")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
        .filter(
            (col("bucket") != 0)
            & (toxic_freq > doc_freq * toxic_rate)
            & (g_stat >= min(_MIN_G_STATISTIC, 2 * n_toxic))
        )
        .select("bucket", g_stat.alias("evidence"))
        .toArrow()
        .sort_by([("evidence", "descending"), ("bucket", "ascending")])
    )
    bucket_to_subword = np.zeros(2**_BITS, np.min_scalar_type(len(selected)))
    bucket_to_subword[selected["bucket"].to_numpy()] = np.arange(1, len(selected) + 1)
    return _Vocabulary(bucket_to_subword, len(selected) + 1, folding_table())


def _collect_subword_matrix(
    examples: DataFrame, vocabulary: _Vocabulary
) -> tuple[_SubwordMatrix, np.ndarray]:
    shared_vocabulary = share(examples.sparkSession, vocabulary)

    def encode_texts(texts: list[bytes]) -> pa.Array:
        bags = shared_vocabulary.value.bags(texts)
        order = np.argsort(bags.text, kind="stable")
        entries = to_struct_array(
            subword=bags.subword[order].astype(np.int32),
            share=bags.share[order].astype(np.float32),
        )
        return to_list_array(entries, np.bincount(bags.text))

    bag = apply_text_udf(
        encode_texts, "array<struct<subword: int, share: float>>"
    ).alias("bag")
    table = examples.select("doc_id", "label", bag).toArrow().sort_by("doc_id")
    entries = table["bag"].combine_chunks()
    subword_ids, frequencies = (
        field.to_numpy() for field in entries.flatten().flatten()
    )
    return (
        _SubwordMatrix(
            pc.list_parent_indices(entries).to_numpy(), subword_ids, frequencies
        ),
        table["label"].to_numpy(),
    )


def _train(
    bags: _SubwordMatrix,
    labels: np.ndarray,
    vocab_size: int,
    dimensions: int,
    epochs: int,
    decay: float,
) -> list[np.ndarray]:
    """Fit the embeddings, output weights and bias with full-batch Adam, minimising cross-entropy with weight decay.

    Each embedding is scaled by a factor that grows with how overrepresented its n-gram is in toxic texts. This
    lets rare, discriminative n-grams be learned as fast as common ones.
    """
    targets = np.stack([1 - labels, labels], axis=1)
    clean_freq, toxic_freq = (
        bags.spread(target / max(target.sum(), 1), vocab_size) for target in targets.T
    )
    purity = np.clip(1 - clean_freq / np.maximum(toxic_freq, 1e-12), 0, 1)
    doc_freq = np.maximum(np.bincount(bags.subword, minlength=vocab_size), 1)
    mean_freq = np.maximum(
        np.bincount(bags.subword, bags.share, vocab_size) / doc_freq, 1e-9
    )
    scale = (purity**2 / mean_freq)[:, None]

    rng = np.random.default_rng(0)
    log_prior = np.log(targets.sum(axis=0) + 1)
    params = [
        np.zeros((vocab_size, dimensions)),
        rng.normal(0, dimensions**-0.5, (dimensions, 2)),
        log_prior,
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    embeddings, weights, bias = params
    for epoch in range(1, epochs + 1):
        # Averaging is linear, so the output layer can be applied to the few embeddings instead of the many texts.
        error = _softmax(bags.averages(scale * embeddings @ weights) + bias) - targets
        subword_grad = scale * np.stack(
            [bags.spread(class_error, vocab_size) for class_error in error.T], axis=1
        )
        grads = (
            subword_grad @ weights.T + decay * embeddings,
            embeddings.T @ subword_grad + decay * weights,
            error.sum(axis=0),
        )
        step_size = (
            0.1
            * (1 - epoch / (epochs + 1))
            * np.sqrt(1 - 0.99**epoch)
            / (1 - 0.9**epoch)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return [embeddings * scale, weights, bias]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dimensions: int = 8,
    epochs: int = 120,
    decay: float = 0.3,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents with a non-null ``toxic`` value in ``labels``.

    The texts stay on the executors. Only their sparse feature vectors are collected, with one entry per
    in-vocabulary n-gram. With no training examples, every score is 0.5.
    """
    examples = stored(sample_labelled_documents(docs, labels, "toxic", max_examples))
    [(n_toxic, n_examples)] = examples.selectExpr(
        "ifnull(sum(label), 0)", "count(*)"
    ).collect()
    vocabulary = _choose_vocabulary(examples, n_toxic, n_examples)
    bags, targets = _collect_subword_matrix(examples, vocabulary)
    return ToxicityModel(
        vocabulary, *_train(bags, targets, vocabulary.size, dimensions, epochs, decay)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add a column with the document-level toxicity probability.

    Null and empty texts score the same as fully OOV texts. Rows are scored independently, without a shuffle.
    """
    shared_model = share(docs.sparkSession, model)
    return docs.withColumn(
        name,
        apply_text_udf(
            lambda texts: pa.array(shared_model.value.scores(texts)), "double"
        ),
    )
