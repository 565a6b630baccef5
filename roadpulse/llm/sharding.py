"""Cutting a corpus into shards of nearly equal bytes without splitting groups of equal texts.

Best-fit-decreasing bin packing: groups sorted by size enter the fullest shard
that still has room, found in a balanced tree of remaining capacities. Only
groups that are large next to a shard are placed one by one, and arithmetic
bounds their number. The many small ones are hashed into a fixed number of
blocks, and each block is placed like a group, so the driver handles a bounded
list whatever the table's size.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.sources.tables import read_table

BLOCKS = 2048
SLOT_ROWS = 20_000


class CapacityTree:
    """A treap of (remaining capacity, bin): a binary search tree balanced by random priorities."""

    def __init__(self) -> None:
        self.root: list | None = None
        self.random = random.Random(0)

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """Nodes below key, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], rest = self._split(node[2], key)
            return node, rest
        below, node[1] = self._split(node[1], key)
        return below, node

    def _merge(self, a: list | None, b: list | None) -> list | None:
        if a is None or b is None:
            return a or b
        if a[3] > b[3]:
            a[2] = self._merge(a[2], b)
            return a
        b[1] = self._merge(a, b[1])
        return b

    def add(self, capacity: int, bin_: int) -> None:
        below, rest = self._split(self.root, (capacity, bin_))
        self.root = self._merge(self._merge(below, [(capacity, bin_), None, None, self.random.random()]), rest)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least capacity of at least ``size``."""
        below, rest = self._split(self.root, (size, -1))
        if rest is None:
            self.root = below
            return None
        node = rest
        while node[1] is not None:
            node = node[1]
        found = node[0]
        _, rest = self._split(rest, (found[0], found[1] + 1))
        self.root = self._merge(below, rest)
        return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item; a new bin opens only when no open one has room. No item may exceed the capacity."""
    tree, bins, out = CapacityTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i])
        if found is None:
            found, bins = (capacity, bins), bins + 1
        out[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return out


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Bins of the smallest capacity found at which best-fit-decreasing needs no more than ``shards``."""
    low = max([-(-sum(sizes) // shards), *sizes, 1])
    high, best = low, best_fit_decreasing(sizes, low)
    while max(best, default=0) >= shards:
        low, high = high + 1, math.ceil(high * 1.02) + 1
        best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(tried, default=0) < shards:
            best, high = tried, middle
        else:
            low = middle + 1
    return best


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus one), ``shard`` and ``slot`` to every document.

    Documents with equal texts share a shard; null texts are one group. Slots
    number a shard's documents from 0 without gaps, in an order fixed by doc_id
    and text. A group larger than an equal share gets a shard that exceeds the
    others by what is over. Columns of the input named like an added one are
    replaced.
    """
    spark = docs.sparkSession
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).withColumn(
        "_group", F.coalesce(F.md5("text"), F.lit(""))
    )
    groups = sized.groupBy("_group").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    block = F.pmod(F.xxhash64("_group"), F.lit(BLOCKS)).cast("int")
    blocks = groups.groupBy(block.alias("block")).agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect()
    total, rows = sum(row["size"] for row in blocks), sum(row["n"] for row in blocks)
    # Fewer than BLOCKS groups can be larger than this.
    large = groups.where(F.col("size") > total // BLOCKS).select("_group", "size", block.alias("block")).collect()
    rest = {row["block"]: row["size"] for row in blocks}
    for row in large:
        rest[row["block"]] -= row["size"]
    names = [row["_group"] for row in large]
    sizes = [row["size"] for row in large] + list(rest.values())
    bins = pack_into(sizes, shards)
    placed_groups = spark.createDataFrame(list(zip(names, bins[: len(names)], strict=True)), "_group string, _group_shard int")
    by_block = [0] * BLOCKS
    for name, bin_ in zip(rest, bins[len(names) :], strict=True):
        by_block[name] = bin_
    block_shard = F.get(F.split(F.lit(",".join(map(str, by_block))), ",").cast("array<int>"), block)
    placed = sized.join(F.broadcast(placed_groups), "_group", "left").withColumn(
        "shard", F.coalesce("_group_shard", block_shard)
    )
    # Slots are numbered inside buckets of bounded size; the counts of earlier buckets give each one's first slot.
    placed = placed.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "_group"), F.lit(rows // SLOT_ROWS + 1)))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        placed.groupBy("shard", "_bucket")
        .count()
        .select("shard", "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot"))
    )
    inside = Window.partitionBy("shard", "_bucket").orderBy("doc_id", "_group")
    return (
        placed.withColumn("slot", F.row_number().over(inside) - 1)
        .join(firsts, ["shard", "_bucket"])
        .withColumn("slot", F.col("slot") + F.col("first_slot"))
        .select(*(c for c in docs.columns if c not in ("size", "shard", "slot")), "size", "shard", "slot")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    placed = assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"), 8)
    return placed.select(
        "doc_id",
        "size",
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
