"""Represent documents as sets of word shingles.

Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
size yields a single shingle of all its words; a null or blank text yields the empty set. Shingles
and shingle sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.batches import to_list_array, apply_text_udf, to_struct_array
from wattloom.llm.tables import expand_struct
from wattloom.llm.words import Words, hash_each, hash_ngrams

SHINGLE_WORDS = 5


def hash_shingles(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = Words.of([text.lower() for text in texts])
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_size)
    hash_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            hash_sets.append(hash_ngrams(word_hashes[start:end], shingle_size))
        else:
            shingles = np.sort(ngram_hashes[start : end - shingle_size + 1])
            hash_sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
    return hash_sets


def shingle_sets(
    docs: DataFrame, shingle_size: int, **transforms: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace ``text`` with ``set_id``, ``n_shingles`` and one hash array column per transform of the shingle set."""

    def compute_features(texts: list[bytes]) -> pa.Array:
        hash_sets = hash_shingles(texts, shingle_size)
        arrays = {
            name: [transform(shingles) for shingles in hash_sets]
            for name, transform in transforms.items()
        }
        return to_struct_array(
            set_id=hash_each(hash_sets).view(np.int64),
            n_shingles=np.array([len(shingles) for shingles in hash_sets], np.int64),
            **{
                name: to_list_array(
                    np.concatenate(rows).view(np.int64), list(map(len, rows))
                )
                for name, rows in arrays.items()
            },
        )

    fields = ", ".join(
        [
            "set_id: long",
            "n_shingles: long",
            *(f"{name}: array<long>" for name in transforms),
        ]
    )
    return expand_struct(
        docs, apply_text_udf(compute_features, f"struct<{fields}>")
    ).drop("text")
