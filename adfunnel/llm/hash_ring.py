"""Sharding on a consistent-hash ring with bounded loads.

Each shard owns several virtual nodes on a ring of slots. A document's id picks
its slot, and the document goes to the next virtual node clockwise whose shard
has room. Shard capacities add up to the number of documents times ``1 + slack``:
without slack every shard is filled and counts differ by one at most; with slack
fewer documents move on, so that a change of shards moves fewer of them.

Only the number of documents in each slot reaches the driver, a table whose size
the ring fixes. Slots are placed by these counts, and a document's shard and
position follow from its rank within its slot.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import read_documents

RING_SLOTS = 1 << 14
VIRTUAL_NODES = 64


def virtual_nodes(shards: int, per_shard: int = VIRTUAL_NODES, ring: int = RING_SLOTS) -> list[tuple[int, int]]:
    """(slot, shard) of every virtual node, clockwise; a shard's nodes stay where they are when shards are added."""
    place = lambda s, k: int.from_bytes(hashlib.sha256(f"{s}:{k}".encode()).digest()[:8], "big") % ring
    return sorted((place(s, k), s) for s in range(shards) for k in range(per_shard))


def place_slots(counts: dict[int, int], shards: int, slack: float = 0.0, ring: int = RING_SLOTS) -> list[tuple[int, int, int, int]]:
    """Which shard takes which ranks of each slot: (slot, first rank, shard, position of that rank in the shard).

    Slots are served in a fixed scattered order, so that no stretch of the ring is always served last.
    """
    nodes, total = virtual_nodes(shards, ring=ring), sum(counts.values())
    roomy = int(total * (1 + slack))
    room = [roomy // shards + (s < roomy % shards) for s in range(shards)]
    taken = [0] * shards
    onward = list(range(len(nodes)))  # next node with room, shortened as shards fill up

    def with_room(node: int) -> int:
        passed = []
        while room[nodes[node][1]] == taken[nodes[node][1]]:
            passed.append(node)
            step = onward[node]
            node = step if step != node else (node + 1) % len(nodes)
        for p in passed:
            onward[p] = node
        return node

    first_node, at = [0] * ring, 0
    for slot in range(ring):
        while at < len(nodes) and nodes[at][0] < slot:
            at += 1
        first_node[slot] = at % len(nodes)
    placed = []
    for slot in ((i * 40503) % ring for i in range(ring)):
        rank, left = 0, counts.get(slot, 0)
        while left:
            shard = nodes[with_room(first_node[slot])][1]
            n = min(left, room[shard] - taken[shard])
            placed.append((slot, rank, shard, taken[shard]))
            taken[shard] += n
            rank, left = rank + n, left - n
    return placed


def shard_rows(rows: DataFrame, id_col: str, shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless position in its shard.

    Rows with equal or null ids share a ring slot and are told apart by their
    other columns; an empty table gives an empty result. ``rows`` is read twice
    and shuffled once, so pass only the columns that are needed.
    """
    ring = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(RING_SLOTS)).cast("int")
    work = rows.select(F.struct("*").alias("row"), ring.alias("ring"), F.col(id_col).alias("id"))
    counts = {r["ring"]: r["count"] for r in work.groupBy("ring").count().collect()}
    placed = json.dumps(place_slots(counts, shards, slack))
    segments = rows.sparkSession.range(1).select(
        F.explode(F.from_json(F.lit(placed), "array<array<bigint>>")).alias("s")
    ).select(F.col("s")[0].cast("int").alias("ring"), F.col("s")[1].alias("first"), F.col("s")[2].cast("int").alias("shard"), F.col("s")[3].alias("base"))
    upto = Window.partitionBy("ring").orderBy("first")
    segments = segments.withColumn("next", F.lead("first").over(upto))
    ranked = work.withColumn("rank", F.row_number().over(Window.partitionBy("ring").orderBy("id", "row")) - 1)
    here = (F.col("rank") >= F.col("first")) & (F.col("next").isNull() | (F.col("rank") < F.col("next")))
    return ranked.join(segments, "ring").where(here).select("row.*", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"))


def run_hash_ring(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in ``shards`` shards whose counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shard_rows(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
