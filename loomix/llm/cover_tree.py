"""A cover tree over vectors that answers inner-product searches within score windows.

Each vector gets one more component, which brings all of a tree to the same norm.  They then lie on a
sphere, where a larger inner product with a query is a smaller angle to it.  A node covers its points
by a centre and a radius, and its children cover them by half that radius.  So a node's centre and radius
bound the scores of all its points.

A node is a leaf if it has few points, or if so many children would be needed that its points don't
cluster at that radius.  Leaves are compared with the query point by point, in whole numbers.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np

_LEAF = 64
_EXACT = 2.0 ** 53  # up to here, sums of whole numbers are exact in double precision
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
_CELLS = 1 << 21  # scores held at a time


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers; beyond 64 bits they stay at the limit."""
    width = min(a.shape[1], b.shape[1])  # the shorter ones are read as if zeros followed
    a, b = a[:, :width], b[:, :width]
    plain = a.astype(np.float64), b.astype(np.float64)
    norms = [np.sqrt((x ** 2).sum(axis=1)) for x in plain]
    out = plain[0] @ plain[1].T
    if norms[0].max(initial=0) * norms[1].max(initial=0) <= _EXACT:
        return out.astype(np.int64)
    large = np.outer(*norms) > _EXACT
    scores = np.where(large, 0, out).astype(np.int64)
    for i in np.flatnonzero(large.any(axis=1)):
        at = np.flatnonzero(large[i])
        exact = b[at].astype(object) @ a[i].astype(object)
        scores[i, at] = [min(max(x, LOWEST + 1), HIGHEST) for x in exact]
    return scores


def _cover(points: np.ndarray, first: int, radius: float, most: int) -> tuple[np.ndarray, list[int]] | None:
    """Centres more than ``radius`` apart, so that each point has one within it, and which is nearest to each point.

    After ``first``, the point furthest from all centres is the next one.  None if ``most`` don't suffice.
    """
    gap, near, centres = np.full(len(points), np.inf), np.zeros(len(points), np.int64), [first]
    while len(centres) <= most:
        new = ((points - points[centres[-1]]) ** 2).sum(axis=1)
        closer = new < gap
        near[closer], gap[closer] = len(centres) - 1, new[closer]
        furthest = int(gap.argmax())
        if gap[furthest] <= radius * radius:
            return near, centres
        centres.append(furthest)
    return None


@dataclass
class CoverTree:
    """Points in the order of the tree's leaves, and its nodes with the range of points that each covers."""

    NODE: ClassVar[np.dtype] = np.dtype([("first", np.int64), ("last", np.int64), ("centre", np.int64), ("radius", np.float64),
                                         ("child", np.int64), ("children", np.int64)])
    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    nodes: np.ndarray
    norm: float

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, parts: np.ndarray) -> CoverTree:
        plain = parts.astype(np.float64)
        squares = (plain ** 2).sum(axis=1)
        norm = float(np.sqrt(squares.max(initial=0)))
        points = np.column_stack([plain, np.sqrt(np.maximum(norm * norm - squares, 0))])
        order, nodes = np.arange(len(ids)), []

        def add(first: int, last: int, centre: int) -> None:
            apart = ((points[order[first:last]] - points[centre]) ** 2).sum(axis=1).max()
            nodes.append([first, last, centre, np.sqrt(apart), 0, 0])

        if len(ids):
            add(0, len(ids), 0)
        at = 0
        while at < len(nodes):
            first, last, centre, radius, *_ = nodes[at]
            members = order[first:last].copy()
            cover = _cover(points[members], int(np.flatnonzero(members == centre)[0]), radius / 2, len(members) // 8) if len(members) > _LEAF and radius > 0 else None
            if cover:
                near, centres = cover
                order[first:last] = members[np.argsort(near, kind="stable")]
                nodes[at][4:] = len(nodes), len(centres)
                ends = first + np.cumsum(np.bincount(near))
                for a, b, c in zip([first, *ends[:-1]], ends, members[centres], strict=True):
                    add(int(a), int(b), int(c))
            at += 1
        table = np.array([tuple(x) for x in nodes], cls.NODE)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        table["centre"] = place[table["centre"]]
        return cls(ids[order], labels[order], parts[order], table, norm)

    def bounds(self, nodes: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that a point of each node can have with each query."""
        centres = self.parts[self.nodes["centre"][nodes]].astype(np.float64)
        width = min(centres.shape[1], queries.shape[1])
        queries = queries.astype(np.float64)
        most = np.sqrt((queries ** 2).sum(axis=1))[:, None] * self.norm
        angle = np.arccos(np.clip(queries[:, :width] @ centres[:, :width].T / np.maximum(most, 1e-300), -1, 1))
        spread = 2 * np.arcsin(np.clip(self.nodes["radius"][nodes] / max(2 * self.norm, 1e-300), 0, 1))
        slack = 1 + 1e-6 * most
        return most * np.cos(np.minimum(angle + spread, np.pi)) - slack, most * np.cos(np.maximum(angle - spread, 0)) + slack


@dataclass
class Windows:
    """For each query the ``k`` best points, by score and then id, in each of its windows of scores.

    ``least`` and ``most`` hold the windows, one column for each; ``alike`` tells whether points need the label of the query
    or another one.  A point with the query's own id is never found.  ``floor`` is the score from which
    a point can still be among the best.
    """

    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    least: np.ndarray
    most: np.ndarray
    alike: bool
    k: int
    floor: np.ndarray | None = None
    scores: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)
    compared: int = field(init=False, default=0)

    def __post_init__(self) -> None:
        self.scores = np.full((*self.least.shape, self.k), LOWEST)
        self.found = np.full(self.scores.shape, HIGHEST)
        self.floor = self.least.copy() if self.floor is None else np.maximum(self.floor, self.least)

    def search(self, tree: CoverTree) -> None:
        """Best-first descent: nodes with the greatest possible scores come first, for all queries that they can still serve."""
        if not len(tree.ids) or not len(self.ids):
            return
        everyone = np.arange(len(self.ids))
        lower, upper = tree.bounds(np.zeros(1, np.int64), self.parts)
        ahead = [(0.0, 0, everyone, lower[:, 0], upper[:, 0])]
        while ahead:
            _, node, some, lower, upper = heapq.heappop(ahead)
            wanted = ((upper[:, None] >= self.floor[some]) & (lower[:, None] <= self.most[some])).any(axis=1)
            some = some[wanted]
            if not len(some):
                continue
            first, last, _, _, child, children = tree.nodes[node]
            if not children:
                step = max(1, _CELLS // int(last - first))
                for at in range(0, len(some), step):
                    self._compare(tree, slice(first, last), some[at:at + step])
                continue
            nodes = np.arange(child, child + children)
            lower, upper = tree.bounds(nodes, self.parts[some])
            for i, x in enumerate(nodes.tolist()):
                heapq.heappush(ahead, (-float(upper[:, i].max()), x, some, lower[:, i], upper[:, i]))

    def _compare(self, tree: CoverTree, leaf: slice, some: np.ndarray) -> None:
        ids, scores = tree.ids[leaf], inner_products(self.parts[some], tree.parts[leaf])
        self.compared += scores.size
        right = ((tree.labels[leaf] == self.labels[some][:, None]) == self.alike) & (ids != self.ids[some][:, None])
        for window in range(self.least.shape[1]):
            fits = right & (scores >= self.floor[some, window][:, None]) & (scores <= self.most[some, window][:, None])
            if len(ids) > self.k and fits.sum() > 4 * self.k * len(some):
                fits &= scores >= np.partition(np.where(fits, scores, LOWEST), -self.k, axis=1)[:, -self.k][:, None]
            row, column = np.nonzero(fits)
            self.add(some[row], window, scores[row, column], ids[column])

    def add(self, query: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Put points on the lists of their queries and keep the best."""
        changed, new = np.unique(query, return_inverse=True)
        row = np.concatenate([np.repeat(np.arange(len(changed)), self.k), new])
        scores = np.concatenate([self.scores[changed, window].ravel(), scores])
        ids = np.concatenate([self.found[changed, window].ravel(), ids])
        order = np.lexsort((ids, ~scores, row))  # ~x falls as x rises
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        order, row, place = order[place < self.k], row[place < self.k], place[place < self.k]
        self.scores[changed[row], window, place], self.found[changed[row], window, place] = scores[order], ids[order]
        self.floor[changed, window] = np.maximum(self.floor[changed, window], self.scores[changed, window, -1])
