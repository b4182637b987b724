"""Shards from a consistent-hash ring on which no shard may hold more than its share.

Every shard owns many arcs of a ring. A row belongs to the arc that its key's hash falls in; rows beyond
what a shard may hold go on clockwise to the next shard with room. Shard sizes then differ by one row at
most, yet when shards are added or rows come and go, most rows stay where they were.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.text_batches import quoted
from tallystream.session import materialize

#: Places on the ring; every shard has POINTS of them, each the end of an arc.
PLACES = 1 << 14
POINTS = 64
#: The rows of an arc are ranked in so many parts, so that one key with very many rows is not one task's work.
PARTS = 4


def ring_points(shards: int, points: int = POINTS) -> dict[int, int]:
    """The owner of each place at which an arc ends. More shards only add places, or take over a few."""
    found: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            found.setdefault(zlib.crc32(f"shard {shard} point {point}".encode()) % PLACES, shard)
    return dict(sorted(found.items()))


def flows(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go, as (arc, first rank, end rank, shard, first slot).

    A shard first takes rows of its own arcs. What is left over is carried clockwise, around the ring
    as often as needed, until a shard has room. The shards that want most rows hold the odd ones.
    """
    wanted = [0] * shards
    for count, owner in zip(counts, owners):
        wanted[owner] += count
    share, odd = divmod(sum(counts), shards)
    room = [share] * shards
    for s in sorted(range(shards), key=lambda s: (-wanted[s], s))[:odd]:
        room[s] += 1
    filled, moves, rest = [0] * shards, [], [0] * len(counts)

    def put(arc: int, first: int, count: int, shard: int) -> None:
        moves.append((arc, first, first + count, shard, filled[shard]))
        filled[shard] += count

    for arc, (count, owner) in enumerate(zip(counts, owners)):
        kept = min(count, room[owner] - filled[owner])
        if kept:
            put(arc, 0, kept, owner)
        rest[arc] = kept
    carried: list[tuple[int, int, int]] = []
    for step in range(2 * len(counts)):
        arc = step % len(counts)
        free = room[owners[arc]] - filled[owners[arc]]
        while free and carried:
            source, first, count = carried.pop(0)
            taken = min(free, count)
            put(source, first, taken, owners[arc])
            free -= taken
            if taken < count:
                carried.insert(0, (source, first + taken, count - taken))
        if step < len(counts) and counts[arc] > rest[arc]:
            carried.append((arc, rest[arc], counts[arc] - rest[arc]))
    return moves


def assign_shards(
    rows: DataFrame, key: str = "doc_id", shards: int = 24, points: int = POINTS,
    shard: str = "shard", slot: str = "slot",
) -> DataFrame:
    """``rows`` with a shard from 0 on, and a slot that numbers the rows of a shard without gaps.

    Row counts of shards differ by one at most. A null key is a key like any other; rows with equal keys
    start from the same arc and get slots of their own. An empty table stays empty. Only the counts of
    the arcs, whose number does not depend on the rows, pass the driver. Columns that already have the
    outputs' names are replaced. Give it only the columns that are needed: every one is shuffled.
    """
    rows = rows.select(*(quoted(c) for c in rows.columns if c.lower() not in (shard.lower(), slot.lower())))
    ring = ring_points(shards, points)
    ends, owners = list(ring), list(ring.values())
    arcs, arc = [], 0
    for place in range(PLACES):
        arc += arc < len(ends) and place > ends[arc]
        arcs.append(arc % len(ends))  # past the last end, the ring goes on to the first
    place = F.pmod(F.xxhash64(quoted(key)), F.lit(PLACES))
    placed = materialize(rows.select(
        F.element_at(F.expr(f"array({','.join(map(str, arcs))})"), place.cast("int") + 1).alias("_arc"),
        F.pmod(F.xxhash64(*map(quoted, rows.columns)), F.lit(PARTS)).cast("int").alias("_part"),
        F.struct(*map(quoted, rows.columns)).alias("_row")))
    found = {(r[0], r[1]): r[2] for r in placed.groupBy("_arc", "_part").count().collect()}
    parts = [(a, p) for a in range(len(ends)) for p in range(PARTS)]
    moves = flows([found.get(p, 0) for p in parts], [owners[a] for a, _ in parts], shards)
    listed = [(*parts[part], *move) for part, *move in moves] or [(-1, 0, 0, 0, 0, 0)]
    table = rows.sparkSession.sql(
        f"SELECT * FROM VALUES {','.join(map(str, listed))} AS t(_arc, _part, _first, _end, _shard, _slot)")
    order = Window.partitionBy("_arc", "_part").orderBy(F.xxhash64("_row"))
    ranked = placed.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    here = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return ranked.join(table, ["_arc", "_part"]).where(here).select(
        "_row.*", F.col("_shard").alias(shard), (F.col("_slot") + F.col("_rank") - F.col("_first")).alias(slot))
