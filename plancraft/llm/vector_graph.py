"""A flat neighbour graph over one shard of unit vectors, and range search on it (numpy only).

``build`` links every vector to a few near ones that lie in different
directions. ``search`` walks the graph greedily from the medoid towards each
vector and then spreads over everything within reach of it.
"""

from __future__ import annotations

import numpy as np

#: Near vectors considered for the links of one vector, and links kept after pruning.
CANDIDATES, DEGREE = 48, 20
#: Above 1 the pruning keeps some longer links, which makes the greedy walk short.
STRETCH = 1.2
#: Links of one vector that the greedy walk looks at; the spread uses all.
WALK_LINKS = 2 * DEGREE
BLOCK = 256


def _pruned(x: np.ndarray, candidates: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Keeps the nearest candidate, drops those much nearer to it than to the vector itself, and so on (-1: none)."""
    between = 2 - 2 * np.matmul(x[candidates], x[candidates].transpose(0, 2, 1))
    own = 2 - 2 * cosines
    left = candidates >= 0
    kept = np.full((len(candidates), DEGREE), -1)
    rows = np.arange(len(candidates))
    for k in range(DEGREE):
        first = np.argmax(left, axis=1)
        some = left[rows, first]
        kept[some, k] = candidates[rows, first][some]
        left &= STRETCH * between[rows, first] > own
        left[rows, first] = False
    return kept


def build(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (from, to) between the rows of ``x``, both ways and sorted; the middle of a dense group has many."""
    size = min(CANDIDATES, len(x) - 1)
    if size < 1:
        return np.zeros(0, int), np.zeros(0, int)
    starts, ends = [], []
    for begin in range(0, len(x), BLOCK):
        cosines = x[begin : begin + BLOCK] @ x.T
        rows = np.arange(len(cosines))
        cosines[rows, begin + rows] = -2
        near = np.argpartition(-cosines, size - 1, axis=1)[:, :size]
        values = np.take_along_axis(cosines, near, 1)
        order = np.argsort(-values, axis=1)
        kept = _pruned(x, np.take_along_axis(near, order, 1), np.take_along_axis(values, order, 1))
        row, k = np.nonzero(kept >= 0)
        starts.append(begin + row)
        ends.append(kept[row, k])
    a, b = np.concatenate(starts), np.concatenate(ends)
    both = np.unique(np.concatenate([a * len(x) + b, b * len(x) + a]))
    return both // len(x), both % len(x)


def _narrow(n: int, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Up to ``WALK_LINKS`` links as one row per vector, filled up with ``n``."""
    place = np.arange(len(starts)) - firsts[starts]
    few = place < WALK_LINKS
    matrix = np.full((n + 1, place[few].max(initial=0) + 1), n)
    matrix[starts[few], place[few]] = ends[few]
    return matrix


def _walk(x, graph, start, queries, seen, beam):
    """Greedy walk of all queries at once; yields what it compares: query positions, nodes and cosines."""
    n, target = len(graph) - 1, x[queries]
    pool = np.full((len(queries), beam), n)
    cosines = np.full(pool.shape, -2.0)
    done = np.ones(pool.shape, bool)
    pool[:, 0], cosines[:, 0], done[:, 0] = start, target @ x[start], False
    seen[:, start] = True
    yield np.arange(len(queries)), pool[:, 0], cosines[:, 0].copy()
    while (going := np.flatnonzero(~done.all(axis=1))).size:
        # Each pool is sorted, so its first open node is the nearest one.
        at = np.argmin(done[going], axis=1)
        nodes = graph[pool[going, at]]
        done[going, at] = True
        fresh = ~seen[going[:, None], nodes]
        seen[going[:, None], nodes] = True
        seen[:, n] = True
        values = np.where(fresh, np.matmul(x[nodes], target[going, :, None])[:, :, 0], -2.0)
        q, k = np.nonzero(fresh)
        yield going[q], nodes[q, k], values[q, k]
        merged = np.concatenate([cosines[going], values], axis=1)
        order = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
        pool[going] = np.take_along_axis(np.concatenate([pool[going], nodes], axis=1), order, 1)
        done[going] = np.take_along_axis(np.concatenate([done[going], ~fresh], axis=1), order, 1)
        cosines[going] = np.take_along_axis(merged, order, 1)


def search(x: np.ndarray, links: tuple[np.ndarray, np.ndarray], reach: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs i < j found within the sum of their reaches (angles), and their cosines; ``links`` as from ``build``."""
    n, (starts, ends) = len(x), links
    firsts = np.searchsorted(starts, np.arange(n + 1))
    graph = _narrow(n, starts, ends, firsts)
    padded = np.vstack([x, np.zeros(x.shape[1])])
    reach = np.append(reach, 0)
    start = int(np.argmax(x @ x.mean(axis=0)))
    found: list[tuple] = []

    def near(queries, at, nodes, cosines):
        limit = np.cos(np.minimum(reach[queries[at]] + reach[nodes], np.pi)) - 1e-12
        hit = cosines >= limit
        found.append((queries[at][hit], nodes[hit], cosines[hit]))
        return at[hit], nodes[hit]

    for begin in range(0, n, BLOCK):
        queries = np.arange(begin, min(n, begin + BLOCK))
        seen = np.zeros((len(queries), n + 1), bool)
        seen[:, n] = True
        hits = [near(queries, *step) for step in _walk(padded, graph, start, queries, seen, beam)]
        # A vector is itself in the graph: its own links count too where the walk ended elsewhere.
        hits.append((np.arange(len(queries)), queries))
        at, nodes = (np.concatenate(c) for c in zip(*hits))
        while at.size:
            # A slice at a time, so that a dense group doesn't fill the memory.
            some, at = np.split(at, [BLOCK * 16])
            centre, nodes = np.split(nodes, [BLOCK * 16])
            counts = firsts[centre + 1] - firsts[centre]
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            around = np.unique(np.repeat(some, counts) * n + ends[np.repeat(firsts[centre], counts) + steps])
            q, node = around // n, around % n
            fresh = ~seen[q, node]
            q, node = q[fresh], node[fresh]
            seen[q, node] = True
            more, new = near(queries, q, node, np.einsum("ij,ij->i", padded[queries[q]], padded[node]))
            at, nodes = np.concatenate([at, more]), np.concatenate([nodes, new])
    i, j, cosines = (np.concatenate(c) for c in zip(*found))
    keys, first = np.unique(np.minimum(i, j) * n + np.maximum(i, j), return_index=True)
    i, j = keys // n, keys % n
    return i[i < j], j[i < j], cosines[first][i < j]


def components(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows is connected with by the links (i, j)."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
