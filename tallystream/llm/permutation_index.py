"""Approximate nearest neighbours from the order in which vectors see a few pivots.

Vectors close to each other have the same pivots nearby, in about the same order. Each vector is posted
in the inverted files of its nearest pivots with the pivot's place. A query adds up, over the files of its
own nearest pivots, how well the places agree, which ranks vectors by the footrule distance of the two
orders. The best of them are compared by their true distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.text_batches import quoted
from tallystream.llm.vector_blocks import finite, search_blocks

PIVOTS = 256
#: A vector's nearest pivots that it is posted under.
POSTED = 96
#: Part of every block that is compared by true distance.
COMPARED = 0.1
#: Or so many times ``k`` vectors, in small blocks.
LEAST_COMPARED = 20


def nearest_pivots(points: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """The numbers of each point's nearest pivots, nearest first."""
    distances = (pivots**2).sum(1)[None, :] - 2 * points @ pivots.T
    return np.argsort(distances, axis=1, kind="stable")[:, :posted]


class PivotFiles:
    """Inverted files: for each pivot, the points that have it among their nearest, and its place there."""

    def __init__(self, points: np.ndarray, pivots: np.ndarray, posted: int) -> None:
        self.pivots, self.posted, self.size = pivots, min(posted, len(pivots)), len(points)
        # Copies of a vector get the same order of pivots, however the products of their rows are rounded.
        _, first, copy = np.unique(points, axis=0, return_index=True, return_inverse=True)
        near = nearest_pivots(points[first], pivots, self.posted)[copy.ravel()]
        order = np.argsort(near.ravel(), kind="stable")
        self.points, self.places = np.divmod(order, self.posted)
        self.bounds = np.searchsorted(near.ravel()[order], np.arange(len(pivots) + 1))

    def agreement(self, near: np.ndarray) -> np.ndarray:
        """Per point, by how much shared pivots shorten the footrule distance to a query's order."""
        files = [slice(self.bounds[p], self.bounds[p + 1]) for p in near]
        gained = [self.posted - np.maximum(self.places[f], place) for place, f in enumerate(files)]
        return np.bincount(np.concatenate([self.points[f] for f in files]), np.concatenate(gained), self.size)


def most_agreeing(agreement: np.ndarray, count: int) -> np.ndarray:
    """The places, in order, of the ``count`` largest agreements; of equal ones the first places."""
    least = np.partition(agreement, len(agreement) - count)[len(agreement) - count]
    chosen = agreement > least
    chosen[np.flatnonzero(agreement == least)[: count - np.count_nonzero(chosen)]] = True
    return np.flatnonzero(chosen)


def nearest_vectors(
    vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    pivots: int = PIVOTS, posted: int = POSTED, compared: float = COMPARED,
) -> DataFrame:
    """For each row that ``queries`` marks, about the ``k`` nearest other rows by Euclidean distance.

    Columns: ``query_id``, ``rank`` from 1, the key column and ``score``, the true distance in double
    precision. Ties go to the smaller key. Query rows that share a key each get their own rows. Vectors
    that are null, empty, zero or hold null or non-finite components take no part. All vectors are indexed;
    ``pivots`` of them, chosen by their key's hash, are the pivots. Of every block the part ``compared``,
    and ``20 * k`` vectors at least, are compared.
    """
    usable = vectors.where(finite(quoted(vector), zero=False))
    chosen = usable.orderBy(F.xxhash64(quoted(key), F.lit("pivot"))).select(quoted(vector)).limit(pivots).collect()
    by_length: dict[int, list] = {}
    for (found,) in chosen:
        by_length.setdefault(len(found), []).append(found)

    def search(wanted, asking, matrix, keys):
        own = np.array(by_length.get(matrix.shape[1]) or matrix[:pivots], np.float64)
        files = PivotFiles(matrix, own, posted)
        count = min(len(matrix), max(LEAST_COMPARED * k, int(compared * len(matrix))))
        places, scores = np.full((len(wanted), k), -1), np.full((len(wanted), k), np.inf)
        for i, near in enumerate(nearest_pivots(wanted, own, files.posted)):
            agreement = files.agreement(near)
            agreement[keys == asking[i]] = -1  # rows of the query's own key take no other's place
            best = most_agreeing(agreement, count)
            best = best[keys[best] != asking[i]]
            distances = np.sqrt(((matrix[best] - wanted[i]) ** 2).sum(1))
            order = np.argsort(distances, kind="stable")[:k]
            places[i, : len(order)], scores[i, : len(order)] = best[order], distances[order]
        return places, scores

    return search_blocks(usable, queries, search, k, False, key, vector)
