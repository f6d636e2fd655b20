"""Documents packed into shards of near equal bytes, copies of a text staying together.

Best fit decreasing: groups of equal texts, largest first, each enter the open shard that
they fill most tightly, found in a balanced search tree. What is packed is the number of
groups of each size, in whole runs; which group of a size goes where follows from its
rank. So the packer sees one row for each distinct size, however many documents there are.
"""

from __future__ import annotations

import random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.llm.frames import Workspace, attach_groups

# Rows that are numbered together are split into this many parts.
NUMBERING_PARTS = 256


class CapacityTree:
    """Open bins ordered by (room left, bin) in a randomly balanced search tree."""

    def __init__(self):
        self._root = None  # node: [key, priority, left, right]
        self._random = random.Random(7)

    @staticmethod
    def _split(node, key):
        """(nodes below key, nodes from key on)."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = CapacityTree._split(node[3], key)
            return node, high
        low, node[2] = CapacityTree._split(node[2], key)
        return low, node

    @staticmethod
    def _join(low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = CapacityTree._join(low[3], high)
            return low
        high[2] = CapacityTree._join(low, high[2])
        return high

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self._root, (room, number))
        node = [(room, number), self._random.random(), None, None]
        self._root = self._join(self._join(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that is at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self._root = self._join(low, rest)
        return node[0]


class Deal(NamedTuple):
    """Of the groups with ``size``, those from rank ``first`` up to ``end`` go to ``shard``."""

    size: int
    first: int
    end: int
    shard: int


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int, most: int) -> list[Deal] | None:
    """Deals of (size, number of groups), largest size first, over bins of ``capacity``; None if they take over ``most`` bins.

    A group enters the bin that it fills most tightly. That bin stays the tightest for the
    next group of the same size, so equal groups are dealt in one step for each bin.
    """
    tree, opened, deals = CapacityTree(), 0, []
    for size, count in sizes:
        first = 0
        while first < count:
            found = tree.take_tightest(size)
            if found is None:
                if opened == most or size > capacity:
                    return None
                found, opened = (capacity, opened), opened + 1
            end = min(count, first + found[0] // size)
            deals.append(Deal(size, first, end, found[1]))
            tree.add(found[0] - (end - first) * size, found[1])
            first = end
    return deals


def pack_evenly(sizes: list[tuple[int, int]], shards: int) -> list[Deal]:
    """Deals of (size, number of groups) over ``shards`` bins, at the smallest capacity for which best fit needs no more.

    Groups above an even share of what is left get the first bins, one each.
    """
    sizes, left, alone = sorted(sizes, reverse=True), sum(s * n for s, n in sizes), []
    while sizes and sizes[0][0] * (shards - len(alone)) > left:
        size, count = sizes[0]
        alone.append(Deal(size, sum(d.size == size for d in alone), sum(d.size == size for d in alone) + 1, len(alone)))
        left -= size
        sizes = ([(size, count - 1)] if count > 1 else []) + sizes[1:]
    if not sizes:
        return alone
    most, skipped = shards - len(alone), {d.size: d.end for d in alone}
    low = max(-(-left // most), sizes[0][0])
    step, deals = 1, best_fit_decreasing(sizes, low, most)
    high = low
    while deals is None:
        low, high, step = high + 1, high + step, 2 * step
        deals = best_fit_decreasing(sizes, high, most)
    while low < high:
        middle = (low + high) // 2
        fit = best_fit_decreasing(sizes, middle, most)
        low, high, deals = (low, middle, fit) if fit else (middle + 1, high, deals)
    return alone + [Deal(d.size, d.first + skipped.get(d.size, 0), d.end + skipped.get(d.size, 0), d.shard + len(alone)) for d in deals]


def _ranked(rows: DataFrame, within: str, order: list[str], out: str) -> DataFrame:
    """``rows`` numbered from 0 without gaps within each value of a column, a large one in many tasks."""
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)).cast("int"))
    earlier = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parted.groupBy(within, "_part").count().select(within, "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(within, "_part").orderBy(*order))
    return (parted.withColumn("_number", number).join(before, [within, "_part"])
            .withColumn(out, F.col("_before") + F.col("_number") - 1).drop("_part", "_before", "_number"))


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every row.

    ``size`` is the text's UTF-8 bytes plus 1. Shards have near equal sums of sizes
    (law ``bytes``); a group of equal texts that is larger than an even part has a shard
    to itself, and the others share the rest evenly. ``slot`` numbers the rows of a shard
    from 0 without gaps. A null text has no bytes and counts as equal to the empty one.
    Repeated rows each get a slot; an empty table gives an empty result.
    """
    work, text = Workspace(docs.sparkSession, "shards"), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    same_text = ["text_key", "text_crc32", "size"]
    rows = work.keep(docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                 F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")), "rows")
    groups = work.keep(rows.groupBy(*same_text).agg(F.count("*").alias("copies")).withColumn("bytes", F.col("copies") * F.col("size")), "groups")
    # One row for each distinct size.
    deals = pack_evenly([tuple(r) for r in groups.groupBy("bytes").count().collect()], shards)
    table = docs.sparkSession.createDataFrame(deals, "dealt_size long, first long, end long, shard int")
    placed = _ranked(groups, "bytes", same_text, "rank").join(
        table, (F.col("bytes") == F.col("dealt_size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    placed = work.keep(placed.select(*same_text, "copies", "shard"), "placed")
    return (_ranked(work.keep(attach_groups(rows, placed, same_text, "copies"), "dealt"), "shard", ["doc_id", *same_text], "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
