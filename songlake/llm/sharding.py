"""Shards of near-equal size by best-fit-decreasing bin packing.

Rows with equal texts form a group that stays in one shard.  Groups that are
large next to a shard are packed one by one; the many small ones are first
bundled by a hash of their text into parcels, so the number of items to pack
depends on the number of shards and not on the corpus.  The packing puts the
items, largest first, each into the fullest shard that still has room, found
in a balanced tree over the free room.  Trying smaller and smaller shard
capacities gives shards of near-equal size.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.llm.scratch import Scratch
from songlake.session import read_table


class FreeRoom:
    """Open bins ordered by free room: a treap, balanced by random ranks."""

    def __init__(self):
        self._root = None
        self._rank = random.Random(0).random

    def _split(self, node, key):
        """Nodes below ``key`` and the others."""
        if node is None:
            return None, None
        rank, own, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (rank, own, left, low), high
        low, high = self._split(left, key)
        return low, (rank, own, high, right)

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return (*low[:3], self._merge(low[3], high))
        return (*high[:2], self._merge(low, high[2]), high[3])

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self._root, (room, number))
        self._root = self._merge(self._merge(low, (self._rank(), (room, number), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of ``size`` or more."""
        low, high = self._split(self._root, (size, -1))
        least = high
        while least is not None and least[2] is not None:
            least = least[2]
        if least is not None:
            room, number = least[1]
            _, high = self._split(high, (room, number + 1))
        self._root = self._merge(low, high)
        return least and least[1]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """A bin number for each item; larger items than ``capacity`` sit alone."""
    rooms, bins, opened = FreeRoom(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = rooms.take_tightest(sizes[i])
        if found is None:
            found = (max(capacity, sizes[i]), opened)
            opened += 1
        room, bins[i] = found
        rooms.add(room - sizes[i], bins[i])
    return bins


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Pack into at most ``shards`` bins of the least capacity found."""
    if not sizes:
        return []
    low = max(max(sizes), -(-sum(sizes) // shards))
    high = low + max(sizes)
    best = best_fit_decreasing(sizes, high)
    while max(best) >= shards:
        high *= 2
        best = best_fit_decreasing(sizes, high)
    while high - low > max(1, low // 2_000):
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        if max(bins) < shards:
            best, high = bins, middle
        else:
            low = middle + 1
    return best


def shard_documents(docs: DataFrame, shards: int, parcels: int = 100, block_rows: int = 100_000) -> DataFrame:
    """Give every row a shard and a place in it.

    A row's size is its text's UTF-8 bytes plus 16 (a null text has none and
    counts as an equal of the empty one).  Returns doc_id, size, text_crc32,
    shard and slot, which runs from 0 without gaps.  At most
    ``2 * shards * parcels`` items are packed.  A group larger than a fair
    share makes its shard larger, since groups are never cut.  An empty table
    gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = scratch.store(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("group"),
        ),
        "rows",
    )
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    parcel = F.pmod(F.xxhash64("group"), F.lit(shards * parcels))
    large = F.col("size") * shards * parcels >= total
    items = groups.groupBy(F.when(large, F.col("group")).alias("group"), F.when(~large, parcel).alias("parcel")).agg(F.sum("size").alias("size"))
    packed = items.orderBy("group", "parcel").collect()  # at most 2 * shards * parcels rows
    placed = [(r.group, r.parcel, n) for r, n in zip(packed, pack_evenly([r.size for r in packed], shards))]
    spark = docs.sparkSession
    alone = spark.createDataFrame([(g, n) for g, _, n in placed if g is not None], "group binary, alone int")
    bundled = spark.createDataFrame([(p, n) for g, p, n in placed if g is None], "parcel long, bundled int")
    # Both tables are bounded by the number of shards, so broadcasting is safe.
    found = rows.join(F.broadcast(alone), "group", "left").withColumn("parcel", parcel).join(F.broadcast(bundled), "parcel", "left")
    blocks = max(1, count // block_rows)
    found = found.select("doc_id", "size", "text_crc32", F.coalesce("alone", "bundled").alias("shard"), F.pmod(F.xxhash64("doc_id", "group"), F.lit(blocks)).alias("block"))
    # Number the rows in blocks: no task holds a whole shard.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (
        found.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
    )


def run_even_shards(spark, root: str, shards: int = 40) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes, equal texts together."""
    placed = shard_documents(read_table(spark, root, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
