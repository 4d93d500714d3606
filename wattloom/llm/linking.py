"""Verify near-duplicate candidates and build their connected components without materialising a row per pair.

A cluster of m near duplicates has m * m candidate pairs. Sets that are likely to be similar are therefore grouped
into blocks of bounded size, and each set is replicated once to every block that contains candidates for it. One
task compares one pair of blocks using matrix products. It returns a row per linked set, with its link count
and a single link that is enough to connect its component.

Counting links requires comparing every pair of a cluster's blocks. Finding components does not:
``link_adjacent_blocks`` connects a cluster in linear time, after which its blocks only need to be compared with
blocks outside it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    pmod,
    struct,
    xxhash64,
)

from wattloom.llm.shingles import shingle_sets
from wattloom.llm.tables import filter_by_doc_id, stored
from wattloom.operators.components import connected_components

SIMILARITY_THRESHOLD = 0.8
SETS_PER_BLOCK = 1024
# When sizing blocks, a set's weight increases by one for every this many shingles.
_SHINGLES_PER_PLACE = 512
_MATRIX_CELLS = 2**22

CandidateFilter = Callable[[pa.Table, pa.Table], np.ndarray]


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as a fraction so comparisons are exact. Works on columns and arrays."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap, size, other_size):
        return overlap * (self.above + self.below) >= (size + other_size) * self.above

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with another to be linked."""
        return ceil(size * self.above / self.below)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of the other set for which this overlap still meets the threshold."""
        return floor(overlap * (self.above + self.below) / self.above) - size


def distinct_sets(members: DataFrame) -> DataFrame:
    """Deduplicate documents into non-empty shingle sets, each with its smallest ``doc_id`` and number of ``copies``."""
    sets = members.filter("n_shingles > 0").groupBy("set_id", "n_shingles")
    return stored(sets.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")))


def fetch_shingles(docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Return ``set_id``, ``n_shingles`` and ``shingles`` for the documents representing ``sets``, one row per set."""
    representatives = filter_by_doc_id(
        docs.select("doc_id", "text"), sets, "left_semi"
    ).select("text")
    return shingle_sets(
        representatives, width, shingles=lambda shingles: shingles
    ).dropDuplicates(["set_id"])


def find_skewed_buckets(nodes: DataFrame, block_sets: int) -> DataFrame:
    """Return each ``home`` bucket whose weighted set count exceeds ``block_sets``, with the number of ``parts`` it needs."""
    weighted_count = F.sum(1 + floor(F.size("shingles") / _SHINGLES_PER_PLACE))
    return stored(
        nodes.groupBy("home")
        .agg(ceil(weighted_count / block_sets).alias("parts"))
        .filter("parts > 1")
    )


def _block(offset: int = 0) -> Column:
    """Return a node's block id, or the id ``offset`` positions away in the ring of its bucket's blocks."""
    return xxhash64("home", pmod(pmod("node", "parts") + offset, "parts"))


def assign_blocks(nodes: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Replace each node's ``home`` bucket with a ``block``, splitting skewed buckets into several blocks."""
    return stored(
        nodes.join(skewed_buckets, "home", "left")
        .withColumn("block", _block())
        .drop("home", "parts")
    )


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two columns of sets."""
    sides = []
    for sets in (left.combine_chunks(), right.combine_chunks()):
        values = sets.flatten().to_numpy()
        order = np.argsort(values)
        sides.append(
            (len(sets), values[order], pc.list_parent_indices(sets).to_numpy()[order])
        )
    common_values = np.intersect1d(
        *(pc.unique(values).to_numpy() for _, values, _ in sides), assume_unique=True
    )

    def build_incidence_matrix(
        columns: np.ndarray, n_rows: int, values: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        value_slice = slice(
            np.searchsorted(values, columns[0]),
            np.searchsorted(values, columns[-1], "right"),
        )
        column_idx = np.searchsorted(columns, values[value_slice])
        is_match = columns[column_idx] == values[value_slice]
        matrix = np.zeros((n_rows, len(columns)), np.float32)
        matrix[rows[value_slice][is_match], column_idx[is_match]] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MATRIX_CELLS // max(1, *counts.shape))
    for start in range(0, len(common_values), chunk_size):
        left_matrix, right_matrix = (
            build_incidence_matrix(common_values[start : start + chunk_size], *side)
            for side in sides
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _find_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to ``size`` - 1."""
    root = np.arange(size)
    while (is_unmerged := root[left] != root[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _verify_candidates(
    tile: pa.Table, candidates: CandidateFilter, threshold: JaccardThreshold
) -> pa.Table:
    node, size, copies, block, low, high = (
        tile[name].to_numpy()
        for name in ("node", "n_shingles", "copies", "block", "low", "high")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    is_candidate = candidates(tile.take(left), tile.take(right))
    if low[0] == high[0]:
        is_candidate = np.triu(is_candidate, 1)
    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    left = left[rows]
    right = right[columns]
    is_candidate = is_candidate[rows][:, columns]
    overlap = intersection_sizes(
        tile["shingles"].take(left), tile["shingles"].take(right)
    )
    rows, columns = np.nonzero(
        is_candidate & threshold.is_met(overlap, size[left, None], size[right])
    )
    left, right = left[rows], right[columns]
    n_links = np.bincount(left, copies[right], len(node)) + np.bincount(
        right, copies[left], len(node)
    )
    links = pa.table(
        {
            "node": node,
            "reached": node[_find_roots(len(node), left, right)],
            "n_links": n_links.astype(int),
        }
    )
    return links.filter(n_links > 0)


def verified_links(
    visitors: DataFrame,
    candidates: CandidateFilter,
    threshold: JaccardThreshold,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return each linked ``node`` with its component's ``root`` and ``n_links``, the number of documents linked to it.

    ``visitors`` contains a node's ``n_shingles``, ``shingles``, ``copies`` and ``block``, replicated once per
    target block (``visits``). ``candidates`` returns a mask of the row pairs to verify between two blocks.
    ``known`` is an earlier result whose links are merged with the new ones.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, candidates, threshold)

    tiles = visitors.withColumns(
        {"low": least("block", "visits"), "high": greatest("block", "visits")}
    )
    links = stored(
        tiles.groupBy("low", "high").applyInArrow(
            verify_tile, "node long, reached long, n_links long"
        )
    )
    if known is not None:
        links = links.union(known.select("node", "root", "n_links"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links, "node", "reached")
    return link_counts.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def link_adjacent_blocks(
    nodes: DataFrame,
    skewed_buckets: DataFrame,
    candidates: CandidateFilter,
    threshold: JaccardThreshold,
) -> DataFrame | None:
    """Return the ``verified_links`` found by comparing each block of a skewed bucket with only its two neighbours.

    With three blocks or fewer this covers every pair and saves nothing. Returns None if no bucket has more.
    """
    large_buckets = skewed_buckets.filter("parts > 3")
    if large_buckets.isEmpty():
        return None
    skewed_nodes = nodes.join(large_buckets, "home").withColumn("block", _block())
    replicated_nodes = skewed_nodes.withColumn(
        "visits", explode(array_distinct(array(_block(-1), _block(1))))
    )
    return stored(verified_links(replicated_nodes, candidates, threshold))


def label_members(
    members: DataFrame, sets: DataFrame, linked_sets: DataFrame
) -> DataFrame:
    """Add ``component_id``, ``n_links`` and ``is_first`` to documents, from their sets' ``root`` and ``n_links``."""
    components = stored(
        sets.join(linked_sets, "set_id", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr(
            "set_id",
            "doc_id",
            "ifnull(root, set_id) AS root",
            "ifnull(n_links, 0) + copies - 1 AS n_links",
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "set_id")
    representatives = stored(
        components.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    labels = components.drop("doc_id").join(representatives, "root")
    return members.join(labels, "set_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(first.doc_id, doc_id) AS component_id",
        "ifnull(n_links, 0) AS n_links",
        "set_id",
        "first IS NULL OR first.doc_id <=> doc_id AND first.set_id = set_id AS is_first",
    )
