"""Approximate nearest neighbour search by Euclidean distance, over a table of ``vec_id`` and ``embedding``.

Vectors are hash-partitioned into shards of bounded size, each with its own HNSW graph. Queries are partitioned
into blocks. Each task searches one shard for one query block, and the per-shard results are merged.

Null, empty and all-zero vectors are dropped, as are vectors with null or non-finite elements and rows with a null
id. Duplicate ids keep the lexicographically smallest vector. Only vectors of the same dimension are compared.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wattloom.llm.hnsw import HnswGraph
from wattloom.llm.tables import stored

INDEX_SCHEMA = (
    "shard long, dimensions int, vectors array<double>, layer_sizes array<int>, neighbours array<int>, "
    "ids array<long>, id_offsets array<long>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 512

SearchFunction = Callable[[HnswGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    deduplicated = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimensions", size("embedding"))


def _partition_vectors(
    df: DataFrame, partition_col: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors, hashed into partitions of about ``partition_size`` rows, and the partition count."""
    num_partitions = max(1, -(-df.count() // partition_size))
    return (
        _filter_valid_vectors(df).withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions))
        ),
        num_partitions,
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def build_index(
    embeddings: DataFrame, shard_size: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build and materialise an HNSW index with one ``INDEX_SCHEMA`` row per shard. It can be saved for later searches.

    Identical vectors share a node. The ids of node ``i`` are ``ids[id_offsets[i]:id_offsets[i + 1]]``.
    """
    if degree < 2:
        raise ValueError("the degree must be at least 2")

    def build_shard(table: pa.Table) -> pa.Table:
        vectors, node_ids = np.unique(
            _to_embedding_matrix(table), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(vectors))
        node_ids = permutation.argsort()[node_ids.ravel()]
        ids = table["vec_id"].to_numpy()
        graph = HnswGraph.build(vectors[permutation], degree, beam)
        arrays = {
            "vectors": graph.vectors.ravel(),
            "layer_sizes": np.array([len(layer) for layer in graph.layers], np.int32),
            "neighbours": np.concatenate(graph.layers).ravel(),
            "ids": ids[np.lexsort([ids, node_ids])],
            "id_offsets": np.cumulative_sum(
                np.bincount(node_ids), include_initial=True
            ),
        }
        keys = {name: table[name][:1] for name in ("shard", "dimensions")}
        return pa.table(keys | {name: [values] for name, values in arrays.items()})

    vectors, num_shards = _partition_vectors(embeddings, "shard", shard_size)
    graphs = (
        vectors.repartition(2 * num_shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(build_shard, INDEX_SCHEMA)
    )
    return stored(graphs, maxRecordsPerFile=4)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, search: SearchFunction
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    vectors, sizes, neighbours, ids, offsets = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "layer_sizes", "neighbours", "ids", "id_offsets")
    )
    graph = HnswGraph(
        vectors.reshape(sizes[0], -1),
        np.split(neighbours.reshape(sizes.sum(), -1), sizes.cumsum()[:-1]),
    )
    results = []
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        queries = block.slice(start, _QUERY_BATCH_SIZE)
        candidates, sq_distances = search(graph, _to_embedding_matrix(queries))
        # Keep k + 1 nodes, and up to k + 1 ids per node, so k results remain after dropping the self-match.
        query_idx, rank_idx = np.nonzero(
            sq_distances <= sq_distances[:, min(k, candidates.shape[1] - 1), None]
        )
        node_ids = candidates[query_idx, rank_idx]
        hit_idx, duplicate_idx = np.nonzero(
            np.arange(k + 1) < (offsets[node_ids + 1] - offsets[node_ids])[:, None]
        )
        columns = (
            queries["vec_id"].take(query_idx[hit_idx]),
            ids[offsets[node_ids[hit_idx]] + duplicate_idx],
            np.sqrt(sq_distances[query_idx, rank_idx][hit_idx]),
        )
        results.append(pa.table(list(columns), schema=_RESULT_SCHEMA))
    return pa.concat_tables(results)


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int,
    search: SearchFunction,
) -> DataFrame:
    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, search)

    def replicate(df: DataFrame, partition_col: str, count: int) -> DataFrame:
        return df.withColumn(
            partition_col, explode(sequence(lit(0).cast("long"), lit(count - 1)))
        )

    [(num_shards,)] = index.selectExpr("ifnull(max(shard), 0) + 1").collect()
    queries, num_blocks = _partition_vectors(queries, "block", block_size)
    keys = ("shard", "block", "dimensions")
    cogrouped = (
        replicate(index, "block", num_blocks)
        .groupBy(*keys)
        .cogroup(replicate(queries, "shard", num_shards).groupBy(*keys))
    )
    candidates = cogrouped.applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    ).filter("query_id <> vec_id")
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 128,
    block_size: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the exact distance in double precision. Ties go to the smaller id, and the query's own id is
    excluded. A wider ``beam`` improves recall but is slower; shards no larger than it are searched exhaustively.
    """
    return _search_top_k(
        index, queries, k, block_size, partial(HnswGraph.search, beam=max(beam, k + 1))
    )


def search_brute_force(
    index: DataFrame, queries: DataFrame, k: int = 10, block_size: int = 8192
) -> DataFrame:
    """Compute all distances to return the exact nearest neighbours that ``search_index`` approximates."""

    def scan(graph: HnswGraph, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sq_distances = np.stack(
            [((graph.vectors - vector) ** 2).sum(axis=1) for vector in vectors]
        )
        order = sq_distances.argsort(axis=1)
        return order, np.take_along_axis(sq_distances, order, axis=1)

    return _search_top_k(index, queries, k, block_size, scan)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = exact.join(
        retrieved.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("ifnull(avg(ifnull(hit, 0)), 1)").first()[0]
