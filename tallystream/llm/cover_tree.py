"""Exact search for the largest inner products with two cover trees.

Each node of a cover tree has a centre and a radius around all points below it; the centres of its
children are far apart and together cover its points within a smaller radius. Queries and vectors each
get a tree. What two nodes' points can score at most follows from centres and radii: if that is less
than the worst k-th score of the queries below one, the pair is done. Points that no few balls cover much
closer stay together in one leaf, and leaves are compared by matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame

from tallystream.llm.vector_blocks import finite, search_blocks
from tallystream.llm.text_batches import quoted

LEAF = 1024
#: A child's radius is at most the parent's over this.
SHRINK = 1.2
#: A node that would need more children than this is a leaf: its bounds would save less than they cost.
CHILDREN = 64
#: Rows and columns of a matrix of scores; bounds memory, not results.
AT_ONCE = 1024
#: Blocks may be so many times the usual size.
ROOM = 4


@dataclass
class Node:
    """A ball around ``centre`` with the points at ``places``."""

    places: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def build(points: np.ndarray, places: np.ndarray | None = None, centre: int = 0) -> Node:
    """The cover tree of some of the points; the centre is one of them and centre of its own child, too."""
    places = np.arange(len(points)) if places is None else places
    distances = np.linalg.norm(points[places] - points[centre], axis=1)
    node = Node(places, points[centre], float(distances.max()))
    if len(places) <= LEAF or node.radius == 0:
        return node
    centres, nearest = [centre], np.zeros(len(places), np.int64)
    while distances.max() > node.radius / SHRINK:
        if len(centres) == CHILDREN:
            return node
        centres.append(int(places[distances.argmax()]))
        new = np.linalg.norm(points[places] - points[centres[-1]], axis=1)
        closer = new < distances
        distances, nearest = np.where(closer, new, distances), np.where(closer, len(centres) - 1, nearest)
    node.children = [build(points, places[nearest == i], c) for i, c in enumerate(centres)]
    return node


class _Search:
    """The best places and scores of each query so far, improved by meeting nodes of both trees."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, keys: np.ndarray, k: int) -> None:
        self.queries, self.own, self.vectors, self.keys, self.k = queries, own, vectors, keys, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.places = np.full((len(queries), k), -1)

    @staticmethod
    def bound(a: Node, b: Node) -> float:
        """No inner product of points below the nodes is larger."""
        reach = np.linalg.norm(a.centre) + a.radius
        most = a.centre @ b.centre + a.radius * np.linalg.norm(b.centre) + b.radius * reach
        return float(most + 1e-9 * (1 + abs(most)))  # for rounding

    def meet(self, asked: Node, stored: Node, bound: float) -> None:
        if bound < self.scores[asked.places, -1].min():
            return
        if not asked.children and not stored.children:
            self.compare(asked.places, stored.places)
            return
        split_stored = stored.children and (not asked.children or stored.radius >= asked.radius)
        pairs = [(asked, c) for c in stored.children] if split_stored else [(c, stored) for c in asked.children]
        bounds = [self.bound(*pair) for pair in pairs]
        for i in np.argsort(bounds)[::-1]:
            self.meet(*pairs[i], bounds[i])

    def compare(self, asked: np.ndarray, stored: np.ndarray) -> None:
        """Score all pairs of two leaves, a bounded part at a time."""
        for i in range(0, len(asked), AT_ONCE):
            for j in range(0, len(stored), AT_ONCE):
                self.improve(asked[i : i + AT_ONCE], stored[j : j + AT_ONCE])

    def improve(self, asked: np.ndarray, stored: np.ndarray) -> None:
        """Take in what scores at least a query's k-th best; of equal scores the smaller place, and so the smaller key, is better."""
        scores = self.queries[asked] @ self.vectors[stored].T
        least = self.scores[asked, -1]
        if len(stored) > self.k and np.isneginf(least).any():
            # The query's own key may hold one of the places, and then takes one from the others.
            least = np.maximum(least, np.partition(np.where(self.same(asked, stored), -np.inf, scores), -self.k, axis=1)[:, -self.k])
        rows, columns = np.nonzero(scores >= least[:, None])
        other = self.own[asked[rows]] != self.keys[stored[columns]]
        rows, columns = rows[other], columns[other]
        better = np.unique(rows)
        if not len(better):
            return
        old = asked[better]
        query = np.concatenate((np.repeat(better, self.k), rows))
        score = np.concatenate((self.scores[old].ravel(), scores[rows, columns]))
        place = np.concatenate((self.places[old].ravel(), stored[columns]))
        order = np.lexsort((place, -score, query))
        starts = np.searchsorted(query[order], better)
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[old], self.places[old] = score[best], place[best]

    def same(self, asked: np.ndarray, stored: np.ndarray) -> np.ndarray:
        return self.own[asked][:, None] == self.keys[stored][None, :]


def narrow(queries: np.ndarray, vectors: np.ndarray) -> np.dtype:
    """Single precision where it is exact: for whole numbers whose products' sums stay below 2 ** 24."""
    longest = [np.sqrt((m**2).sum(1).max()) for m in (queries, vectors)]
    whole = longest[0] * longest[1] < 1 << 24 and all((m == np.rint(m)).all() and np.abs(m).max() < 1 << 24 for m in (queries, vectors))
    return np.dtype(np.float32 if whole else np.float64)


def largest_products(
    vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row that ``queries`` marks, the ``k`` other rows of largest inner product, exactly.

    Columns: ``query_id``, ``rank`` from 1, the key column and ``score``. Ties go to the smaller key; there
    are fewer rows for a query if there are fewer candidates. Query rows that share a key each
    get their own rows. Vectors that are null, empty or hold null or non-finite components take no part.
    Scores of whole numbers are exact below 2 ** 53.
    """
    def search(wanted, asking, matrix, keys):
        kind = narrow(wanted, matrix)
        found = _Search(wanted.astype(kind), asking, matrix.astype(kind), keys, k)
        asked, stored = build(wanted), build(matrix)
        found.meet(asked, stored, np.inf)
        return found.places, found.scores

    return search_blocks(vectors.where(finite(quoted(vector))), queries, search, k, True, key, vector, ROOM)
