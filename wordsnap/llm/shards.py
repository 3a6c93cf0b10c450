"""Sharding by contiguous partition: the smallest possible capacity, with equal texts kept together.

Texts are ordered by their MD5 digest; all copies of a text are one group that is never cut. The
order makes a shard a range of digests, so a document finds its shard without a join.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsnap.llm.spans import SetAside
from wordsnap.llm.steps import staged

SHARDS = 16
#: Hexadecimal digits of the digest by which groups are first summed up, and digits added where a
#: cut may fall. They bound what planning reads back: 65,536 sums, then 256 for each open range.
FIRST_DIGITS, MORE_DIGITS = 4, 2
#: Parts of a shard in which slots are counted side by side.
SLOT_PARTS = 4096


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def text_size(text: Column) -> Column:
    """UTF-8 bytes and one more for the end of the row; a null has no bytes."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


class Ranges:
    """Consecutive ranges of groups with their sizes; ``open`` ones hold several groups."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.rows = sorted(rows)
        self.ends = list(accumulate(size for _, size, _ in self.rows))
        self.total = self.ends[-1] if self.ends else 0

    def is_open(self, i: int) -> bool:
        return self.rows[i][2] > 1

    def advance(self, at: int, capacity: int, cut_open: bool) -> int:
        """How far a shard that starts at ``at`` reaches; open ranges can be cut anywhere, or nowhere."""
        i = bisect_right(self.ends, at + capacity)
        if i == len(self.ends):
            return self.total
        return at + capacity if cut_open and self.is_open(i) else max(at, self.ends[i - 1] if i else 0)

    def fits(self, capacity: int, shards: int, cut_open: bool) -> bool:
        at = 0
        for _ in range(shards):
            at = self.advance(at, capacity, cut_open)
        return at >= self.total

    def capacity(self, shards: int, cut_open: bool) -> int:
        """Binary search for the smallest capacity with which ``shards`` shards hold everything."""
        return bisect_left(range(self.total + 1), True, lo=-(-self.total // shards),
                           key=lambda size: self.fits(size, shards, cut_open))

    def undecided(self, low: int, high: int, shards: int) -> list[str]:
        """The open ranges in which a cut may fall with a capacity from ``low`` to ``high``."""
        first = last = 0
        found = set()
        for _ in range(shards):
            before, first = first, self.advance(first, low, False)
            last = self.advance(last, high, True)
            reach = range(bisect_right(self.ends, first), min(len(self.ends), bisect_left(self.ends, last) + 1))
            if first == before and first < self.total:  # a range larger than a shard: see inside it first
                reach = reach[:1]
            found |= {self.rows[i][0] for i in reach if self.is_open(i)}
            if first == before:
                break
        return sorted(found)

    def cuts(self, capacity: int, shards: int) -> list[str]:
        """The keys at which the second and later shards begin: as even as ``capacity`` allows."""
        borders = [0, *self.ends]
        earliest = [self.total]
        for _ in range(shards - 1):
            earliest.append(borders[bisect_left(borders, earliest[-1] - capacity)])
        at, begins = 0, []
        for left in range(shards, 1, -1):
            even = at + (self.total - at) / left
            i = bisect_left(borders, even)
            if i and even - borders[i - 1] < borders[min(i, len(borders) - 1)] - even:
                i -= 1
            i = max(min(i, bisect_right(borders, at + capacity) - 1), bisect_left(borders, earliest[left - 1]))
            at = borders[i]
            begins.append(self.rows[i][0] if i < len(self.rows) else "g")  # behind every digest
        return begins


def plan_shards(groups: DataFrame, shards: int) -> tuple[list[str], list[str]]:
    """The groups that fill a shard alone, and the keys at which the other shards begin.

    ``groups`` has a ``key`` and a ``size`` for each group. Groups above an even share come first in
    the order, each in a shard of its own; the others are cut so that the largest shard is as small
    as it can be. Only sums over ranges of keys are read back, fine ones where a cut may fall.
    """
    largest = [tuple(r) for r in groups.orderBy(F.desc("size"), "key").limit(shards).select("key", "size").collect()]
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone = []
    for key, size in largest:
        if len(alone) == shards - 1 or size * (shards - len(alone)) <= total:
            break
        alone.append(key)
        total -= size
    rest = groups.where(~F.col("key").isin(alone)) if alone else groups
    shards -= len(alone)

    def sums(df: DataFrame, digits: int) -> list[tuple]:
        found = df.groupBy(F.substring("key", 1, digits).alias("key")).agg(F.sum("size"), F.count("*"))
        return [tuple(r) for r in found.collect()]

    ranges = Ranges(sums(rest, FIRST_DIGITS))
    while True:
        low, high = ranges.capacity(shards, True), ranges.capacity(shards, False)
        again = ranges.undecided(low, high, shards) if low < high else []
        if not again:
            return alone, ranges.cuts(high, shards)
        rows = [r for r in ranges.rows if r[0] not in set(again)]
        for digits in {len(key) for key in again}:
            within = rest.where(F.substring("key", 1, digits).isin([k for k in again if len(k) == digits]))
            rows += sums(within, digits + MORE_DIGITS)
        ranges = Ranges(rows)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``docs`` has ``doc_id`` and ``text``; all its columns stay, but for those that share a name, in
    any case, with the added ones. Sizes of shards (UTF-8 bytes of the text, plus 1) are near equal, and equal texts
    share a shard; a null counts as an empty text. A text that makes up more than an even share of
    all bytes has a shard to itself and its copies. Slots number the rows of a shard from 0, without
    a gap. ``grown_shard`` is null: with one more shard, every cut may move.
    """
    key, size = text_key(F.col("text")), text_size(F.col("text"))
    groups = staged(docs.select(key.alias("key"), size.alias("size")).groupBy("key").agg(F.sum("size").alias("size")), "shards")
    alone, begins = plan_shards(groups, shards)
    shard = F.lit(len(alone))
    for begin in begins:
        shard = shard + (key >= begin).cast("int")
    for i, one in enumerate(alone):
        shard = F.when(key == one, i).otherwise(shard)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).cast("int")
    given = SetAside(docs)
    added = {"size": size, "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")), "law": F.lit("bytes"), "shard": shard}
    placed = docs.select(*given.columns, F.col("doc_id").alias("doc_id"), part.alias("_part"), *(value.alias(name) for name, value in added.items()))
    counts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "_part", F.coalesce(before, F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32"))
    numbered = placed.join(starts, ["shard", "_part"]).withColumn("slot", F.col("_start") + rank - 1)
    return numbered.select(*given.restored(*added, "slot", "grown_shard"), *added, "slot", F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark, sf_dir: str) -> DataFrame:
    """The shard and slot of each of the ``documents``, over 16 shards."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
