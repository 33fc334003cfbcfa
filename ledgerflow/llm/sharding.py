"""Deals documents to shards of nearly equal size, equal texts together.

Documents with equal texts form an atomic group.  Groups are ordered by the
hash of their text and summed up in hash ranges, ``CELLS`` or a number for each
shard, so the driver sees that many sizes for a corpus of any volume.  A binary
search finds the smallest capacity at which a greedy pass fits all cells into
the shards, and the order is cut accordingly.

A null text counts as an empty one.  Repeated rows get slots of their own.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: Hash ranges of texts, at least in all and for each shard; a shard's size is exact to about one range.
CELLS, CELLS_PER_SHARD = 1 << 16, 64

#: Parts of a shard that are numbered on their own.
NUMBERED_PARTS = 1024

#: Bytes that a document takes besides its text.
OVERHEAD = 16


def shards_needed(ends: list[int], first: int, capacity: int) -> int:
    """How many shards of ``capacity`` a greedy pass fills from cell ``first`` on; ``ends`` are running sums."""
    needed = 0
    while first < len(ends):
        first = bisect_right(ends, (ends[first - 1] if first else 0) + capacity, lo=first)
        needed += 1
    return needed


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``sizes``, in order and uncut, fit into ``shards``."""
    ends = list(accumulate(sizes))
    low = max(max(sizes, default=0), -(-sum(sizes) // shards))
    high = low + max(sizes, default=0)
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, 0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """The first cell of each shard but the first.  No shard exceeds the
    smallest capacity; within it, each takes an even share of what is left."""
    ends, capacity, cuts, first = [*accumulate(sizes), 0], smallest_capacity(sizes, shards), [], 0
    cells, whole = len(sizes), sum(sizes)
    needed = [0] * (cells + 1)  # shards that a greedy pass fills from a cell on
    for cell in range(cells - 1, -1, -1):
        needed[cell] = 1 + needed[bisect_right(ends, ends[cell - 1] + capacity, lo=cell, hi=cells)]
    for left in range(shards - 1, 0, -1):
        done = ends[first - 1]  # the last entry is 0: nothing is done before the first cell
        fullest = bisect_right(ends, done + capacity, lo=first, hi=cells)
        even = min(fullest, bisect_left(ends, done + (whole - done) / (left + 1), lo=first, hi=cells) + 1)
        first = even if needed[even] <= left else fullest
        cuts.append(first)
    return cuts


def shard_cells(spark: SparkSession, cuts: list[int], cells: int) -> DataFrame:
    """``_cell`` and ``shard`` for every cell.  The cuts go into the plan as one text, however many there are."""
    firsts = F.split(F.lit(",".join(map(str, [0, *cuts, cells]))), ",").cast("array<int>")
    ranges = F.transform(F.sequence(F.lit(1), F.lit(len(cuts) + 1)), lambda n: F.struct(
        (n - 1).alias("shard"), F.element_at("_firsts", n).alias("_first"), F.element_at("_firsts", n + 1).alias("_next")))
    dealt = spark.range(1).select(firsts.alias("_firsts")).select(F.inline(ranges)).where("_next > _first")
    return dealt.select("shard", F.explode(F.sequence(F.col("_first"), F.col("_next") - 1)).alias("_cell"))


def assign_shards(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the text, with ``size`` in bytes, ``text_crc32``,
    ``shard`` from 0 and ``slot``, the document's place in its shard.  Input
    columns of these names are replaced."""
    cells = max(CELLS, CELLS_PER_SHARD * shards)
    others = [name for name in documents.columns if name not in (text, "size", "text_crc32", "shard", "slot")]
    whole = F.coalesce(F.col(text), F.lit(""))
    sized = stored(documents.select(
        *others, (F.octet_length(whole) + OVERHEAD).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"), F.pmod(F.xxhash64(whole), F.lit(cells)).cast("int").alias("_cell")), "shard_sizes")
    sizes = [0] * cells
    for cell, size in sized.groupBy("_cell").agg(F.sum("size")).collect():
        sizes[cell] = size
    places = F.broadcast(shard_cells(documents.sparkSession, cut(sizes, shards), cells))
    dealt = sized.join(places, "_cell").withColumn("_part", F.pmod(F.xxhash64(key, "text_crc32"), F.lit(NUMBERED_PARTS))).drop("_cell")
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
               .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    slot = (F.col("_offset") + F.col("_place") - 1).cast("long").alias("slot")
    return dealt.withColumn("_place", place).join(offsets, ["shard", "_part"]).select(*others, "size", "text_crc32", "shard", slot)
