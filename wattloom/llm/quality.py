"""A k-nearest-neighbours classifier for document quality.

Texts are embedded with latent semantic analysis (Deerwester et al., 1990): weighted term counts are projected onto
the leading singular vectors of the training examples. Low-quality text differs from prose more in form than in
topic, so the features include word shapes and repetitions as well as hashed words.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from wattloom.llm.batches import apply_text_udf, share
from wattloom.llm.tables import sample_labelled_documents, temp_column_name
from wattloom.llm.words import Words, hash_ngrams

# Maps each feature group to its number of terms and its weight in the document vector.
_FEATURE_GROUPS = {
    "words": (512, 0.35),
    "shapes": (256, 1.0),
    "lengths": (16, 0.7),
    "repeats": (3, 1.0),
    "size": (8, 0.5),
}
_NUM_TERMS = sum(count for count, _ in _FEATURE_GROUPS.values())
_BYTE_CLASS_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_BLOCK_CELLS = 2**21


def _classify_repetitions(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Label each word: 1 if it repeats the previous word, else 2 if it starts a trigram repeated in its text, else 0."""
    salted_hashes = hashes + text.view(np.uint64)
    trigrams = hash_ngrams(salted_hashes, 3)
    order = np.argsort(trigrams)
    repeat_types = np.zeros(len(hashes), np.intp)
    duplicate_idx = np.flatnonzero(np.diff(trigrams[order]) == 0)
    repeat_types[order[duplicate_idx]] = repeat_types[order[duplicate_idx + 1]] = 2
    repeat_types[1:][np.diff(salted_hashes) == 0] = 1
    return repeat_types


def term_vectors(texts: list[bytes]) -> np.ndarray:
    """Return weighted square roots of term frequencies within each feature group, giving each group a fixed norm."""
    words = Words.of(texts)
    byte_classes = np.frombuffer(_BYTE_CLASS_TABLE, np.uint8)
    hashes = words.hashes()
    text_idx = words.texts()
    lengths = words.ends - words.starts
    # A word's shape combines the classes of its first character and its last two.
    first, penultimate, last = (
        byte_classes[words.data[idx]]
        for idx in (words.starts, words.ends - 2, words.ends - 1)
    )
    occurrences = {
        "words": (text_idx, (hashes % _FEATURE_GROUPS["words"][0]).astype(np.intp)),
        "shapes": (
            text_idx,
            first * 31 + np.where(lengths > 1, penultimate, last) * 7 + last,
        ),
        "lengths": (text_idx, lengths - 1),
        "repeats": (text_idx, _classify_repetitions(hashes, text_idx)),
        "size": (np.arange(len(texts)), np.frexp(np.diff(words.bounds))[1]),
    }
    features = []
    for group, (size, weight) in _FEATURE_GROUPS.items():
        rows, terms = occurrences[group]
        counts = np.bincount(
            rows * size + np.minimum(terms, size - 1), minlength=len(texts) * size
        ).reshape(-1, size)
        features.append(
            weight * np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        )
    return np.hstack(features).astype(np.float16)


def _embed(terms: np.ndarray, mean: np.ndarray, components: np.ndarray) -> np.ndarray:
    latent = (terms - mean) @ components
    return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    """The distinct, L2-normalised latent vectors of the labelled documents."""
    labels: np.ndarray

    def scores(self, texts: list[bytes], neighbours: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = _embed(term_vectors(texts), self.centre, self.axes)
        batch_size = max(1, _BLOCK_CELLS // len(self.labels))
        return np.concatenate(
            [
                self._vote(vectors[i : i + batch_size], neighbours)
                for i in range(0, len(texts), batch_size)
            ]
        )

    def _vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Average the nearest examples' labels, weighted by cosine similarity. Ties at the cutoff are included."""
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - neighbours, 0)
        row_idx, neighbour_idx = np.nonzero(
            similarities
            >= np.partition(similarities, kth, axis=1)[:, kth, None] - 1e-12
        )
        weights = np.maximum(similarities[row_idx, neighbour_idx], 1e-6)
        return np.round(
            np.bincount(row_idx, weights * self.labels[neighbour_idx])
            / np.bincount(row_idx, weights),
            9,
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, dimensions: int = 32
) -> QualityModel:
    """Fit the classifier on at most ``max_examples`` documents that have a ``quality`` value in ``labels``.

    The limit bounds both the data collected to the driver (1.6 kB per example) and the broadcast size. Duplicates
    are merged into one example with their mean label, so a large group cannot dominate its neighbourhood.
    With no training examples, every score is 0.5.
    """
    packed_terms = apply_text_udf(
        lambda texts: pa.array(
            map(np.ndarray.tobytes, term_vectors(texts)), pa.binary()
        ),
        "binary",
    )
    sample = sample_labelled_documents(docs, labels, "quality", max_examples).select(
        packed_terms.alias("terms"), "label"
    )
    table = (
        sample.groupBy("terms")
        .agg(avg("label").alias("label"))
        .toArrow()
        .sort_by("terms")
    )
    terms = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float16).reshape(
        -1, _NUM_TERMS
    )

    mean = terms.sum(axis=0, dtype=np.float64) / max(len(terms), 1)
    blocks = np.array_split(terms, 1 + terms.size // _BLOCK_CELLS)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum((block - mean).T @ (block - mean) for block in blocks)
    )
    components = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    examples = np.concatenate([_embed(block, mean, components) for block in blocks])
    return QualityModel(mean, components, examples, table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, name: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1, based on the ``neighbours`` training examples nearest to the whole text.

    The neighbour count is capped at half the square root of the number of examples. Null texts are scored as empty
    strings, using their nearest examples. Each row is compared exactly with every example, independently of other
    rows and without a shuffle.
    """
    broadcast_model = share(docs.sparkSession, model)
    k = max(1, min(neighbours, int(len(model.labels) ** 0.5 / 2)))
    return docs.withColumn(
        name,
        apply_text_udf(
            lambda texts: pa.array(broadcast_model.value.scores(texts, k)), "double"
        ),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with only the input columns."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, name=score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )
