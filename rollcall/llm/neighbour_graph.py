"""A pruned directed graph over the vectors of one shard, searched by inner product."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class NeighbourGraph:
    """Distinct vectors, the edges out of each, and the sorted IDs that share each vector."""

    vectors: np.ndarray  # (nodes, dimensions), double precision
    edges: np.ndarray  # (nodes, edges), -1 where there is none
    ids: np.ndarray  # IDs in the order of their nodes, then by size
    first_id: np.ndarray  # position of each node's first ID, and the end
    start: int


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: int, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` best nodes that a greedy walk finds for each query, best first, with their inner products.

    All queries walk in step: each expands its best node that isn't expanded yet,
    until every node of its beam is. Missing places are -1 with a product of -inf.
    """
    count, rows = len(queries), np.arange(len(queries))
    nodes = np.full((count, beam), -1)
    products = np.full((count, beam), -np.inf, dtype=vectors.dtype)
    expanded = np.zeros((count, beam), dtype=bool)
    seen = np.zeros((count, len(vectors)), dtype=bool)
    nodes[:, 0], products[:, 0], seen[:, start] = start, queries @ vectors[start], True
    while True:
        waiting = np.where(expanded, -np.inf, products)
        pick = waiting.argmax(axis=1)
        active = rows[waiting[rows, pick] > -np.inf]
        if not len(active):
            return nodes, products
        expanded[active, pick[active]] = True
        near = edges[nodes[active, pick[active]]]
        new = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], np.where(near >= 0, near, start)] = True
        found = np.where(new, np.einsum("qd,qkd->qk", queries[active], vectors[near]), -np.inf)
        all_products = np.concatenate([products[active], found], axis=1)
        best = np.argsort(-all_products, axis=1, kind="stable")[:, :beam]
        products[active] = np.take_along_axis(all_products, best, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], near], axis=1), best, axis=1)
        flags = np.concatenate([expanded[active], np.zeros_like(new)], axis=1)
        expanded[active] = np.take_along_axis(flags, best, axis=1)


def robust_prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to `degree` diverse neighbours for each node in `of`, out of its row of candidates (-1: none).

    The nearest candidate is kept, and those that lie closer to it than to the
    node, by the factor `slack`, are dropped; then the next nearest, and so on.
    """
    candidates = np.sort(candidates, axis=1)
    repeated = np.concatenate([np.zeros((len(of), 1), bool), candidates[:, 1:] == candidates[:, :-1]], axis=1)
    near = points[candidates]
    squares = np.einsum("nkd,nkd->nk", near, near)
    own = points[of]
    distance = squares - 2 * np.einsum("nd,nkd->nk", own, near) + np.einsum("nd,nd->n", own, own)[:, None]
    between = squares[:, :, None] + squares[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    left = np.where(repeated | (candidates < 0) | (candidates == of[:, None]), np.inf, distance)
    kept, rows = np.full((len(of), degree), -1), np.arange(len(of))
    for place in range(degree):
        pick = left.argmin(axis=1)
        valid = left[rows, pick] < np.inf
        if not valid.any():
            break
        kept[valid, place] = candidates[rows, pick][valid]
        # Squared distances, so the factor is squared too.
        left = np.where(slack**2 * between[rows, pick] <= distance, np.inf, left)
        left[rows, pick] = np.inf
    return kept


def build_graph(
    ids: np.ndarray, vectors: np.ndarray, degree: int = 24, beam: int = 48, slack: float = 1.2, step: int = 512
) -> NeighbourGraph:
    """Build the graph of a shard.

    Equal vectors share one node. Inner products are turned into distances by
    one more dimension that brings all vectors to the same length. Each node
    also has an edge to the next one of a random ring, so all can be reached.
    """
    distinct, node_of = np.unique(vectors, axis=0, return_inverse=True)
    node_of = node_of.reshape(-1)
    order = np.lexsort((ids, node_of))
    first_id = np.searchsorted(node_of[order], np.arange(len(distinct) + 1))
    lengths = np.einsum("nd,nd->n", distinct, distinct)
    points = np.column_stack([distinct, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32)
    draw = np.random.default_rng(0)
    count = len(points)
    start = int(np.argmax(points @ points.mean(axis=0)))
    ring = np.empty(count, dtype=np.int64)
    turn = draw.permutation(count)
    ring[turn] = np.roll(turn, -1)
    edges = np.column_stack([draw.integers(0, count, (count, degree)), ring])
    order_in = draw.permutation(count)
    for at in range(0, count, step):
        batch = order_in[at : at + step]
        proposed, _ = beam_search(points, edges, points[batch], start, beam)
        edges[batch, :degree] = robust_prune(points, batch, np.column_stack([proposed, edges[batch]]), degree, slack)
        # Edges back: each neighbour chooses anew among its own edges and the nodes that chose it.
        targets, sources = edges[batch, :degree].ravel(), np.repeat(batch, degree)
        by_target = np.argsort(targets, kind="stable")
        by_target = by_target[targets[by_target] >= 0]
        changed, begin, size = np.unique(targets[by_target], return_index=True, return_counts=True)
        for low in range(0, len(changed), step):
            part = slice(low, low + step)
            back = np.full((len(changed[part]), min(int(size[part].max()), 2 * degree)), -1)
            for row, (first, many) in enumerate(zip(begin[part], np.minimum(size[part], back.shape[1]))):
                back[row, :many] = sources[by_target[first : first + many]]
            choice = np.column_stack([edges[changed[part]], back])
            edges[changed[part], :degree] = robust_prune(points, changed[part], choice, degree, slack)
    return NeighbourGraph(distinct, edges, ids[order], first_id, start)


def nearest(graph: NeighbourGraph, queries: np.ndarray, count: int, beam: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the IDs with the largest inner products that the beam search finds, ties by ID, and the products."""
    nodes, _ = beam_search(graph.vectors, graph.edges, queries, graph.start, max(beam, count))
    results = []
    for query, found in zip(queries, nodes):
        found = found[found >= 0]
        # Summed row by row, so that equal vectors have equal products in every shard.
        products = (graph.vectors[found] * query).sum(axis=1)
        begin, end = graph.first_id[found], np.minimum(graph.first_id[found + 1], graph.first_id[found] + count)
        ids = np.concatenate([graph.ids[a:b] for a, b in zip(begin, end)])
        products = np.repeat(products, end - begin)
        best = np.lexsort((ids, -products))[:count]
        results.append((ids[best], products[best]))
    return results
