"""MinHash signatures (Broder, 1997) and near-duplicate detection with locality-sensitive hashing (LSH)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_set,
    explode,
    length,
    lit,
    sequence,
    substr,
)

from wattloom.llm import linking
from wattloom.llm.batches import as_bytes, slice_texts_by_size
from wattloom.llm.linking import (
    SETS_PER_BLOCK,
    SIMILARITY_THRESHOLD,
    JaccardThreshold,
    intersection_sizes,
)
from wattloom.llm.shingles import SHINGLE_WORDS, hash_shingles, shingle_sets
from wattloom.llm.tables import stored, tidy
from wattloom.llm.words import hash_each

PERMUTATIONS = 128
_VALUE = np.dtype(">u4")
# Number of shingles permuted per batch, chosen so the matrix fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class _Permutations:
    """Universal hash functions ``a * x + b`` modulo 2 ** 32. With ``a`` odd, each permutes the 32-bit values."""

    factors: np.ndarray
    offsets: np.ndarray
    band_weights: np.ndarray

    @classmethod
    def draw(cls, count: int, seed: int) -> _Permutations:
        """Derive the parameters by hashing the seed, so signatures stay comparable across NumPy versions."""
        factors, offsets, weights = (
            hash_each([b"%d/%d" % (seed, i) for i in range(3 * count)])
            .reshape(count, 3)
            .T
        )
        return cls(
            factors.astype(np.uint32) | 1, offsets.astype(np.uint32), weights | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * self.factors
            permuted += self.offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, shingles: np.ndarray, bands: int) -> np.ndarray:
        """Return one 64-bit hash per band. Each position has its own weight, so different bands get different keys."""
        terms = self.signature(shingles) * self.band_weights
        return terms[: len(terms) // bands * bands].reshape(bands, -1).sum(axis=1)


def minhash_signature(
    text: str,
    permutations: int = PERMUTATIONS,
    width: int = SHINGLE_WORDS,
    seed: int = 0,
) -> Column:
    """Compute the MinHash signature over all of a text's shingles, as binary with four bytes per permutation.

    Identical texts have identical signatures. Null and blank texts get a signature with all bits set.
    """
    hash_family = _Permutations.draw(permutations, seed)

    @arrow_udf("binary")
    def minhash(texts: pa.Array) -> pa.Array:
        sets = (
            shingles
            for batch in slice_texts_by_size(texts)
            for shingles in hash_shingles(texts[batch].to_pylist(), width)
        )
        return pa.array(
            [
                hash_family.signature(shingles).astype(_VALUE).tobytes()
                for shingles in sets
            ],
            pa.binary(),
        )

    return minhash(as_bytes(text))


def likeness(left_col: str, right_col: str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching positions in two signature columns."""
    item_size = lit(_VALUE.itemsize)
    starts = sequence(lit(1), length(left_col), item_size)
    matches = F.filter(
        starts,
        lambda start: substr(left_col, start, item_size)
        == substr(right_col, start, item_size),
    )
    return array_size(matches) / array_size(starts)


def _share_a_band(left: pa.Table, right: pa.Table) -> np.ndarray:
    return intersection_sizes(left["bands"], right["bands"]) > 0


@tidy
def near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    permutations: int = PERMUTATIONS,
    bands: int = 25,
    width: int = SHINGLE_WORDS,
    seed: int = 0,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents that share an LSH band and meet the Jaccard ``similarity`` threshold.

    Every candidate pair is verified, so there are no false positives. With the defaults (25 bands of five values),
    the false negative rate at the threshold is 1 in 20,000. Output columns and edge cases match
    ``jaccard_components``: blank texts match nothing, repeated rows count as duplicates, other columns are ignored.
    """
    if not 0 < bands <= permutations:
        raise ValueError(
            "there must be at least one band, and at most one per permutation"
        )
    hash_family = _Permutations.draw(permutations, seed)
    banded = shingle_sets(
        docs.select("doc_id", "text"),
        width,
        bands=lambda shingles: hash_family.band_keys(shingles, bands),
    )
    members = stored(banded)
    sets = linking.distinct_sets(members)

    band_keys = members.select("set_id", explode("bands").alias("band"))
    buckets = band_keys.groupBy("band").agg(
        F.min("set_id").alias("home"), F.max("set_id").alias("last")
    )
    candidates = stored(
        band_keys.join(stored(buckets.filter("home <> last").drop("last")), "band")
        .groupBy("set_id")
        .agg(collect_set("band").alias("bands"), F.min("home").alias("home"))
        .join(sets.drop("n_shingles"), "set_id")
    )
    nodes = linking.fetch_shingles(docs, candidates, width).join(
        candidates.drop("doc_id"), "set_id"
    )
    nodes = linking.assign_blocks(
        nodes.withColumnRenamed("set_id", "node"),
        linking.find_skewed_buckets(nodes, block_sets),
    )

    node_bands = nodes.select("node", "block", explode("bands").alias("band"))
    band_index = stored(
        node_bands.select("band", col("block").alias("visits")).distinct()
    )
    probe_blocks = (
        node_bands.join(band_index, "band").select("node", "visits").distinct()
    )
    edges = linking.verified_links(
        nodes.join(probe_blocks, "node"), _share_a_band, JaccardThreshold.of(similarity)
    )
    return linking.label_members(
        members, sets, edges.withColumnRenamed("node", "set_id")
    )
