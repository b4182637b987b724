"""Search queries among vectors, one block of queries against one block of vectors at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.text_batches import quoted

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
#: A search that has room for larger blocks gets them once there are so many blocks to spread over the cluster.
SPREAD = 48

#: Gets queries and their keys, vectors and their keys, and returns for every query the places of its
#: best vectors in the block and their scores, best first; a place of -1 stands for none.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def finite(vector: Column, zero: bool = True) -> Column:
    """Whether a vector has components, all of them finite numbers, and, unless ``zero``, one that is not 0."""
    good = vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return good if zero else good & F.exists(vector, lambda x: x != 0)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys and vectors in order of the keys, so that the first of equally good vectors has the smallest.

    Rows of one key are in order of their vectors, the same in whatever order they arrive.
    """
    keys = table.column("key").combine_chunks().to_numpy(zero_copy_only=False)
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(keys), -1)
    order = np.argsort(keys, kind="stable")
    if (keys[order][1:] == keys[order][:-1]).any():
        order = np.lexsort((*vectors.T, keys))
    return keys[order], vectors[order].astype(np.float64)


def _parts(count: int, usual: int, room: int) -> int:
    """How many blocks ``count`` rows need: usual ones up to ``SPREAD`` of them, then larger ones as far as there is room."""
    return max(1, -(-count // (usual * room)), min(-(-count // usual), SPREAD if room > 1 else count))


def search_blocks(
    vectors: DataFrame, queries: Column, search: Search, k: int, largest: bool, key: str = "vec_id",
    vector: str = "embedding", room: int = 1,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, the found row's key and ``score``, at most ``k`` rows for each query.

    Each row that asks is a query: if several have one key, each gets its own ``k`` rows and ranks under it.

    Every query meets every block, so the result does not depend on how rows fall into blocks. A query
    finds neither its own row nor others of its key, and only vectors of its own length. Rows with a null
    key take no part.

    Vectors and queries travel once for every block of the others. ``room`` says how many times the usual
    blocks fit the search's memory, so that large tables are cut into fewer.
    """
    rows = vectors.where(quoted(key).isNotNull()).select(
        quoted(key).cast("long").alias("key"), quoted(vector).alias("vector"), F.size(quoted(vector)).alias("length"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    total, asking = rows.select(F.count("*"), F.count_if("asks")).first()
    blocks, groups = _parts(total, VECTORS_PER_BLOCK, room), _parts(asking, QUERIES_PER_BLOCK, room)

    def dealt(part: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return part.select("key", "vector", "length", F.pmod(F.xxhash64("key"), F.lit(own_count)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)).cast("array<long>")).alias(other))

    stored = dealt(rows, "block", blocks, "group", groups)
    asked = dealt(rows.where("asks"), "group", groups, "block", blocks)

    def meet(asked: pa.Table, stored: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        found = {"query_id": none, "copy": none, "length": none, "key": none, "score": np.zeros(0)}
        if asked.num_rows and stored.num_rows:
            (asking, wanted), (keys, matrix) = _matrix(asked), _matrix(stored)
            places, scores = search(wanted, asking, matrix, keys)
            real = places >= 0
            # All queries of one key are here, in the same order for every block.
            copies = np.arange(len(asking)) - np.searchsorted(asking, asking)
            found = {"query_id": np.repeat(asking, real.sum(1)), "copy": np.repeat(copies, real.sum(1)),
                     "length": np.full(real.sum(), matrix.shape[1]), "key": keys[places[real]], "score": scores[real]}
        return pa.table({name: pa.array(values) for name, values in found.items()})

    grouping = ("length", "block", "group")
    found = asked.groupBy(*grouping).cogroup(stored.groupBy(*grouping)).applyInArrow(
        meet, "query_id long, copy long, length long, key long, score double")
    best = F.desc("score") if largest else F.asc("score")
    rank = F.row_number().over(Window.partitionBy("query_id", "copy", "length").orderBy(best, "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("key").alias(key), "score")
