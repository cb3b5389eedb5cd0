"""Sharding by consistent hashing with bounded loads.

Every shard owns the stretches of a hash ring that end at its points, and a
row belongs to the owner of its place on the ring. No shard may hold more
than its even share: rows over it go on clockwise to the next shard with
room. Counts end up at most one apart, and a new shard moves few rows.

Only the numbers of rows by place reach the driver, as many as the ring has
places. There they become a table that says which rows of a place, by rank,
go to which shard.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 40
RING = 1 << 14
POINTS = 64
_PARTS = "array<struct<_place: int, _from: bigint, _upto: bigint, shard: int, _slot: bigint>>"


def owners(shards: int, points: int = POINTS) -> list[int]:
    """The shard that owns each place: that of the next point clockwise."""
    at = sorted((xxhash.xxh64_intdigest(f"{s}-{p}") % RING, s) for s in range(shards) for p in range(points))
    places = [place for place, _ in at]
    return [at[bisect_left(places, place) % len(at)][1] for place in range(RING)]


def assign(loads: dict[int, int], shards: int, points: int = POINTS) -> list[tuple[int, int, int, int, int]]:
    """(place, first rank, end rank, shard, first slot) for all rows, given their number by place."""
    share, rest = divmod(sum(loads.values()), shards)
    room = [share + (s < rest) for s in range(shards)]
    filled, parts, waiting = [0] * shards, [], deque()
    owner = owners(shards, points)

    def put(place: int, first: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - filled[shard])
        if taken:
            parts.append((place, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return taken

    left = {}
    for place in sorted(loads):
        taken = put(place, 0, loads[place], owner[place])
        if taken < loads[place]:
            left[place] = (taken, loads[place] - taken)
    for place in [*range(RING), *range(RING)]:  # a second turn lets the last rows reach the first shards
        if place in left:
            waiting.append((place, *left.pop(place)))
        while waiting and filled[owner[place]] < room[owner[place]]:
            origin, first, count = waiting.popleft()
            taken = put(origin, first, count, owner[place])
            if taken < count:
                waiting.appendleft((origin, first + taken, count - taken))
    return parts


def _table(spark: SparkSession, parts: list[tuple]) -> DataFrame:
    names = ("_place", "_from", "_upto", "shard", "_slot")
    text = json.dumps([dict(zip(names, part)) for part in parts])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), _PARTS)))


def with_shards(rows: DataFrame, keys: list[Column], shards: int = SHARDS, points: int = POINTS) -> DataFrame:
    """rows with shard (from 0) and slot (from 0 without gaps in each shard).

    A row's place follows from keys alone, which should tell rows apart.
    Null keys are keys like others. Columns of rows named shard or slot are
    replaced.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in rows.drop("shard", "slot").columns], F.lit(0).alias("_")).alias("row")
    rows = rows.select(others, F.struct(*keys).alias("keys"), F.xxhash64(*keys).alias("hash"))
    rows = rows.withColumn("place", F.pmod("hash", F.lit(RING)).cast("int"))
    loads = {r[0]: r[1] for r in rows.groupBy("place").count().collect()}
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy("hash", "keys")) - 1)
    parts = F.broadcast(_table(rows.sparkSession, assign(loads, shards, points)))  # at most RING + shards rows or so
    here = (ranked["place"] == parts["_place"]) & ranked["rank"].between(parts["_from"], parts["_upto"] - 1)
    slot = (F.col("_slot") + F.col("rank") - F.col("_from")).alias("slot")
    placed = ranked.join(parts, here).select("row", "shard", slot)
    return placed.select(*[F.col(f"row.`{c}`") for c in placed.schema["row"].dataType.names[:-1]], "shard", "slot")
