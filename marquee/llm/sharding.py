"""Even shards by a consistent-hash ring with bounded loads.

Each shard owns many virtual nodes on a ring, and a row belongs to the first
virtual node clockwise of its key's hash. No shard takes more rows than its
share; rows that find a full shard continue clockwise to the next one with
room. When the number of shards changes, only the rows near the new nodes and
those that overflowed move (Mirrokni, Thorup and Zadimoghaddam, "Consistent
Hashing with Bounded Loads", 2016).

The walk along the ring needs only the number of rows at each virtual node, so
it runs on a table whose size is fixed by the ring. Rows find their shard by
their rank at their virtual node. With ``slack`` 0 shard sizes differ by one row
at most.

Defined results: rows with equal or null keys share a virtual node, overflow
like any others and are told apart by their text; an empty table gives an empty
result; a null text has 0 bytes.
"""

from __future__ import annotations

import bisect
import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import named, rank_within, row_struct, unpacked
from marquee.sources.tables import Tables

RING_BITS = 14
ROWS_PER_BUCKET = 100_000


def ring(shards: int, nodes_per_shard: int = 32) -> list[tuple[int, int]]:
    """Virtual nodes as sorted ``(ring position, shard)``; a shard's nodes don't depend on the others."""
    places: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes_per_shard):
            turn = 0
            while True:
                digest = hashlib.sha256(f"{shard}/{node}/{turn}".encode()).digest()
                place = int.from_bytes(digest[:8], "big") >> (64 - RING_BITS)
                if place not in places:
                    break
                turn += 1
            places[place] = shard
    return sorted(places.items())


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """Most rows each shard may take; without slack they sum to ``rows``."""
    if slack > 0:
        return [math.ceil(rows * (1 + slack) / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def walk(counts: dict[int, int], nodes: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Where the rows of each virtual node go: ``(node, first rank, end rank, shard)``.

    Every node first fills its own shard; what is left continues clockwise.
    """
    room, pieces, left = list(room), [], {}
    for i, (_, shard) in enumerate(nodes):
        n = counts.get(i, 0)
        take = min(n, room[shard])
        room[shard] -= take
        if take:
            pieces.append((i, 0, take, shard))
        if n > take:
            left[i] = (take, n)
    for i, (at, n) in left.items():
        step = 1
        while at < n:
            shard = nodes[(i + step) % len(nodes)][1]
            take = min(n - at, room[shard])
            if take:
                pieces.append((i, at, at + take, shard))
                room[shard] -= take
                at += take
            step += 1
    return pieces


def shard_rows(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text", slack: float = 0.0,
               nodes_per_shard: int = 32, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's number in its shard, from 0 without gaps)."""
    spark, added = docs.sparkSession, ["shard", "slot"]
    nodes = ring(shards, nodes_per_shard)
    places = [p for p, _ in nodes]
    # The virtual node clockwise of every ring position, as one constant array.
    owner = ",".join(str(bisect.bisect_left(places, p) % len(nodes)) for p in range(1 << RING_BITS))
    total = docs.count()
    place = F.shiftrightunsigned(F.xxhash64(named(key)), 64 - RING_BITS).cast("int")
    mark = F.xxhash64(named(key), named(text))
    placed = docs.select(
        row_struct(docs, added).alias("row"), mark.alias("mark"),
        F.get(F.split(F.lit(owner), ",").cast("array<int>"), place).alias("node"),
        F.pmod(mark, F.lit(max(1, math.ceil(total / rows_per_bucket)))).alias("bucket"))
    counts = {r["node"]: r["count"] for r in placed.groupBy("node").count().collect()}  # one row for each virtual node
    pieces, filled, rows = walk(counts, nodes, capacities(total, shards, slack)), [0] * shards, []
    for node, first, end, shard in pieces:
        rows.append((node, first, end, shard, filled[shard] - first))
        filled[shard] += end - first
    table = spark.createDataFrame(rows, "at int, first long, end long, shard int, shift long")
    ranked = rank_within(placed, "node", "bucket", [F.col("mark")])
    # At most a few pieces for each virtual node: the ring bounds what is broadcast.
    found = ranked.join(F.broadcast(table), (F.col("node") == F.col("at")) & (F.col("rank") >= F.col("first"))
                        & (F.col("rank") < F.col("end")))
    return unpacked(found.withColumn("slot", F.col("rank") + F.col("shift")), docs, added)


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of eight whose row counts differ by one at most, and its slot there."""
    docs = Tables(spark, folder).documents
    sized = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_rows(sized, text="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
