"""Per-shard hierarchical navigable small world (HNSW) graph (Malkov and Yashunin, 2018), stored in flat arrays.

Nodes are numbered in random order and each layer holds a prefix of them, so a layer is a matrix with one
row of neighbours per node. Unused slots are padded with the node's own ID.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NODE_BATCH_SIZE = 256


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices or batches of matrices."""
    distances = left @ (-2 * right.swapaxes(-1, -2))
    distances += (left * left).sum(axis=-1)[..., :, None]
    distances += (right * right).sum(axis=-1)[..., None, :]
    return distances


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select ``degree`` neighbours per node from candidates sorted nearest first and padded with the node's ID.

    A candidate is preferred if it is closer to the node than to every earlier preferred candidate. This keeps
    edges in all directions, including between clusters. The nearest remaining candidates fill any unused slots.
    """
    offsets = points[candidates] - points[nodes, None]
    occludes = (
        _squared_distances(offsets, offsets)
        < (offsets * offsets).sum(axis=-1)[:, None, :]
    )
    is_padding = candidates == nodes[:, None]
    is_preferred = ~is_padding
    for rank in range(candidates.shape[1] - 1):
        is_preferred[:, rank + 1 :] &= ~(
            occludes[:, rank, rank + 1 :] & is_preferred[:, rank, None]
        )
    selected = np.argsort(
        np.where(is_padding, 2, ~is_preferred), axis=1, kind="stable"
    )[:, :degree]
    return np.take_along_axis(candidates, selected, axis=1)


def _build_layer(
    points: np.ndarray, degree: int, max_degree: int, beam: int
) -> np.ndarray:
    """Insert nodes in order, adding bidirectional edges to earlier nodes, then prune to ``max_degree``.

    Within a shard, matrix multiplication finds a new node's candidates faster than graph traversal.
    """
    nodes = np.arange(len(points))
    batches = np.array_split(nodes, -(-len(nodes) // _NODE_BATCH_SIZE))
    edges = []
    for batch in batches:
        distances = _squared_distances(points[batch], points[: batch[-1] + 1])
        distances[:, batch[0] :][batch[:, None] <= batch] = np.inf
        nearest = np.argpartition(distances, min(beam, batch[-1]), axis=1)[:, :beam]
        nearest = np.take_along_axis(
            nearest,
            np.take_along_axis(distances, nearest, axis=1).argsort(axis=1),
            axis=1,
        )
        selected = _select_diverse_neighbours(
            points, batch, np.minimum(nearest, batch[:, None]), degree
        )
        sources = np.broadcast_to(batch[:, None], selected.shape)
        edges.append(
            [
                values[selected != sources]
                for values in (
                    sources,
                    selected,
                    np.take_along_axis(distances, selected, 1),
                )
            ]
        )

    later_nodes, earlier_nodes, edge_distances = map(
        np.concatenate, zip(*edges, strict=True)
    )
    source = np.concatenate([later_nodes, earlier_nodes])
    target = np.concatenate([earlier_nodes, later_nodes])
    order = np.lexsort([np.tile(edge_distances, 2), source])
    source, target = source[order], target[order]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    candidates = np.repeat(nodes[:, None], 2 * max_degree, axis=1)
    within_limit = rank < 2 * max_degree
    candidates[source[within_limit], rank[within_limit]] = target[within_limit]
    pruned = np.concatenate(
        [
            _select_diverse_neighbours(points, batch, candidates[batch], max_degree)
            for batch in batches
        ]
    )
    # An extra edge to the next node keeps every node reachable regardless of pruning.
    return np.column_stack([pruned, np.roll(nodes, -1)]).astype(np.int32)


@dataclass(frozen=True)
class HnswGraph:
    vectors: np.ndarray
    layers: list[np.ndarray]
    """Neighbour matrices, ordered from the bottom layer (all nodes) to the top."""

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from distinct, shuffled ``vectors``, connecting each to ``degree`` of ``beam`` candidates."""
        points = vectors / np.abs(vectors).max()
        points -= np.median(points, axis=0)
        layers, layer_size = [], len(points)
        while layer_size:
            layers.append(_build_layer(points[:layer_size], degree, 2 * degree, beam))
            layer_size //= degree
        return cls(vectors, layers)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours and their squared distances, nearest first."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers):
            beam_width = beam if layer is self.layers[0] else 1
            nearest, distances = self._search_layer(
                layer, queries, nearest[:, 0], min(beam_width, len(layer))
            )
        return nearest, distances

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        offsets = self.vectors[nodes] - queries
        return np.einsum("ij,ij->i", offsets, offsets)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding each query's nearest unexpanded node per iteration."""
        shape = (len(queries), beam)
        nearest = np.zeros(shape, np.int32)
        distances = np.full(shape, np.nan)
        is_open = np.zeros(shape, bool)
        nearest[:, 0], distances[:, 0], is_open[:, 0] = (
            entry_points,
            self._distances(queries, entry_points),
            True,
        )
        visited = np.zeros((len(queries), len(layer)), bool)
        visited[np.arange(len(queries)), entry_points] = True

        while len(active := np.flatnonzero(is_open.any(axis=1))):
            slot = is_open[active].argmax(axis=1)
            is_open[active, slot] = False
            neighbours = layer[nearest[active, slot]]
            is_new = ~visited[active[:, None], neighbours]
            is_new[:, -1] &= (neighbours[:, :-1] != neighbours[:, -1:]).all(axis=1)
            visited[active[:, None], neighbours] = True
            new_distances = np.full(neighbours.shape, np.nan)
            new_distances[is_new] = self._distances(
                queries[active[np.nonzero(is_new)[0]]], neighbours[is_new]
            )

            # Empty slots hold NaN, which sorts last.
            top_indices = np.hstack([distances[active], new_distances]).argsort(
                axis=1, kind="stable"
            )[:, :beam]
            for state, updates in (
                (nearest, neighbours),
                (distances, new_distances),
                (is_open, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], updates]), top_indices, axis=1
                )
        return nearest, distances
