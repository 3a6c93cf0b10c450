"""Sharding against a search over every capacity."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

from wordsnap.llm.shards import Ranges, shard_documents


def smallest_capacity(sizes: list[int], shards: int) -> int:
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity
    return 0


def group_sizes(rows: list[tuple]) -> dict:
    sizes: Counter = Counter()
    for _, text in rows:
        sizes[hashlib.md5((text or "").encode()).hexdigest()] += len((text or "").encode()) + 1
    return sizes


def test_largest_shard_is_as_small_as_can_be(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randrange(90)) for i in range(400)] + [(i, None) for i in range(400, 410)] + [(9, "é"), (9, "é")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, Shard int")
    got = shard_documents(docs, 5).collect()
    sums, shard_of = Counter(), {}
    for r in got:
        sums[r.shard] += r.size
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
        assert r.text_crc32 == zlib.crc32((r.text or "").encode()) and r.grown_shard is None
    sizes = group_sizes(rows)
    assert max(sums.values()) == smallest_capacity([sizes[k] for k in sorted(sizes)], 5)
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))


def test_a_text_above_an_even_share_gets_a_shard(spark):
    rows = [(i, "copy " * 9) for i in range(100)] + [(i, f"text {i}") for i in range(100, 300)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    sums: Counter = Counter()
    for r in got:
        sums[r.shard] += r.size
    assert {r.shard for r in got if r.doc_id < 100} == {0} and sums[0] == 4600
    assert max(sums[i] for i in (1, 2, 3)) - min(sums[i] for i in (1, 2, 3)) <= 20


def test_columns_of_any_name(spark):
    names = ["_start", "_part", "_n", "_given_1", "a.b", "Slot", "size", "LAW", "grown_Shard"]
    docs = spark.createDataFrame([(i, f"text {i}", *(f"{name} {i}" for name in names)) for i in range(9)], ["doc_id", "text", *names])
    got = shard_documents(docs, 3)
    assert got.columns == ["doc_id", "text", *names[:5], "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert {tuple(r)[:7] for r in got.collect()} == {tuple(r)[:7] for r in docs.collect()}


def test_open_ranges_bound_the_capacity():
    ranges = Ranges([("00", 10, 1), ("01", 30, 5), ("02", 8, 1)])
    assert ranges.capacity(2, True) == 24 and ranges.capacity(2, False) == 38
    assert ranges.undecided(24, 38, 2) == ["01"]


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
