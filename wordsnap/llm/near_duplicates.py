"""Near-duplicate documents by b-bit MinHash.

Every document's set of word shingles gives one minimum for each of 96 hash functions. Whole minima
make the keys of 24 bands of 4; of each minimum only the two low bits are kept, packed into 24 bytes.
Documents that share a band are compared by counting equal bit pairs, corrected for those that agree
by chance. Groups that still hang together are checked on their full shingle sets.

A pair at a similarity of 0.85 shares no band with a probability of 2e-8, and a pair at the
threshold is passed over by the bit counts with one of about 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsnap.llm.steps import components, map_groups, staged, without
from wordsnap.llm.word_hashes import mix, shingle_sets
from wordsnap.sources.tables import broadcast_if_small

BANDS, ROWS, BITS = 24, 4, 2
HASHES = BANDS * ROWS
#: Standard deviations that an estimate may fall short of the threshold and still be checked.
SLACK = 5.5
#: Members of a band, and documents and shingles of a candidate group, that one task compares at once.
BAND_BLOCK, GROUP_BLOCK, SHINGLE_BLOCK = 4096, 512, 1 << 21
#: Rows of three numbers that are sent to every executor at most; beyond them, texts are shuffled.
BROADCAST_ROWS = 1_000_000

_RANDOM = np.random.default_rng(96)
_LOW = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_HIGH = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)

SIGNATURE_SCHEMA = ("doc_id long, n_shingles long, set_low long, set_high long, "
                    "bands array<long>, bits binary")


def minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each set; one row for each set."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(low * _LOW[k] + high * _HIGH[k], starts)
    return out


def pack_bits(signature: np.ndarray) -> np.ndarray:
    """The ``BITS`` low bits of each minimum, packed into bytes."""
    bits = (signature[:, :, None] >> np.arange(BITS, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.reshape(len(signature), -1).astype(np.uint8), axis=1)


def estimate(packed: np.ndarray, one: np.ndarray) -> np.ndarray:
    """The similarity of one signature to each of many: the share of equal minima, less chance hits."""
    differ = np.bitwise_xor(packed, one)
    either = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(either).sum(axis=1) / HASHES
    chance = 0.5 ** BITS
    return (equal - chance) / (1 - chance)


def lowest_estimate(threshold: float) -> float:
    """The least estimate that a pair at ``threshold`` can have, but for a chance of about 1e-7."""
    chance = 0.5 ** BITS
    equal = chance + (1 - chance) * threshold
    return threshold - SLACK * (equal * (1 - equal) / HASHES) ** 0.5 / (1 - chance)


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id``, set size, a 128-bit digest of the set, band keys and packed bits of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                yield signatures(batch.slice(low, 512))

    return docs.select("doc_id", "text").mapInArrow(run, SIGNATURE_SCHEMA)


def signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles, at = shingle_sets(batch.column("text"))
    sizes = np.diff(at)
    full = np.flatnonzero(sizes)
    digests = np.zeros((len(sizes), 2), np.uint64)
    bands = np.zeros((len(sizes), BANDS), np.uint64)
    packed = np.zeros((len(sizes), HASHES * BITS // 8), np.uint8)
    if len(full):
        starts = at[full]
        digests[full, 0] = np.add.reduceat(mix(shingles), starts)
        digests[full, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), starts)
        least = minima(shingles, starts)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
        for row in range(ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least[:, row::ROWS])
        bands[full] = key
        packed[full] = pack_bits(least)
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
        pa.array(digests[:, 0].view(np.int64)), pa.array(digests[:, 1].view(np.int64)),
        pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS,
                                 pa.array(bands.reshape(-1).view(np.int64))),
        pa.array([row.tobytes() for row in packed], pa.binary()),
    ], ["doc_id", "n_shingles", "set_low", "set_high", "bands", "bits"])


def in_blocks(members: DataFrame, key: str, n_blocks: str, item: str) -> DataFrame:
    """Copy each member of a group to the pairs of blocks that meet it, as ``task``.

    A group of one block has a single task. With more, each two blocks meet in one task, so every
    pair of members meets and no task holds more than two blocks.
    """
    own = F.pmod(F.xxhash64(item), F.col(n_blocks))
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col(n_blocks) - 1), F.col("own"))
    met = F.when(F.col(n_blocks) > 2, others).otherwise(F.array(F.lit(0).cast("long")))
    own_pair = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))
    return (members.withColumn("own", own).withColumn("other", F.explode(met))
            .withColumn("task", F.when(F.col(n_blocks) > 2, own_pair).otherwise(F.xxhash64(key))))


def join_linked(ids: np.ndarray, links: Iterator[tuple[int, np.ndarray]]) -> pa.Table | None:
    """Edges from each member to the smallest one that it hangs together with."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    label = rank.copy()
    for i, linked in links:
        if linked.any():
            met = np.unique(np.append(label[linked], label[i]))
            if len(met) > 1:
                label[np.isin(label, met[1:])] = met[0]
    roots = ids[order[label]]
    moved = roots != ids
    return pa.table({"a": ids[moved], "b": roots[moved]}) if moved.any() else None


def candidate_edges(representatives: DataFrame, threshold: float) -> DataFrame:
    """Edges that join documents sharing a band and estimated to be near the threshold or above it."""
    least = lowest_estimate(threshold)

    def compare(band: pa.Table) -> pa.Table | None:
        ids = band.column("doc_id").to_numpy()
        packed = np.frombuffer(b"".join(band.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
        return join_linked(ids, ((i, np.append(np.zeros(i + 1, bool), estimate(packed[i + 1:], packed[i]) >= least))
                                 for i in range(len(ids) - 1)))

    members = representatives.select("doc_id", F.explode("bands").alias("band"))
    shared = (members.groupBy("band").count().where("count > 1")
              .select("band", F.ceil(F.col("count") / BAND_BLOCK).cast("long").alias("n_blocks")))
    tasks = in_blocks(members.join(shared, "band"), "band", "n_blocks", "doc_id").select("doc_id", "task")
    tasks = tasks.join(representatives.select("doc_id", "bits"), "doc_id")
    return map_groups(tasks, "task", compare, "a long, b long").distinct()


def exact_links(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Edges that join the members of candidate groups whose full sets are similar enough.

    ``groups`` has ``node``, ``component`` and ``n_shingles``. ``docs`` holds one row for each node.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                shingles, at = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("component"), part.column("n_blocks"),
                     pa.array([shingles[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
                    ["doc_id", "component", "n_blocks", "shingles"])

    def compare(group: pa.Table) -> pa.Table | None:
        ids = group.column("doc_id").to_numpy()
        whole = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in whole])
        numbers = np.unique(np.concatenate(whole), return_inverse=True)[1]
        starts = np.append(0, np.cumsum(sizes))
        return join_linked(ids, links(numbers, starts, sizes))

    def links(numbers: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        own = np.zeros(numbers.max() + 1, bool)
        for i in range(len(sizes) - 1):
            mine = numbers[starts[i]:starts[i + 1]]
            own[mine] = True
            both = np.add.reduceat(own[numbers[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1], dtype=np.int64)
            own[mine] = False
            either = sizes[i] + sizes[i + 1:] - both
            yield i, np.append(np.zeros(i + 1, bool), 100 * both >= percent * either)

    blocks = groups.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / GROUP_BLOCK), F.ceil(F.sum("n_shingles") / SHINGLE_BLOCK))
        .cast("long").alias("n_blocks"))
    nodes = groups.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "n_blocks")
    members = docs.select("doc_id", "text").join(broadcast_if_small(nodes, BROADCAST_ROWS), "doc_id")
    whole = members.mapInArrow(sets, "doc_id long, component long, n_blocks long, shingles binary")
    tasks = in_blocks(whole, "component", "n_blocks", "doc_id").select("doc_id", "task", "shingles")
    return map_groups(tasks, "task", compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar word shingles.

    ``docs`` has ``doc_id`` (unique) and ``text``. Two documents are linked if the Jaccard
    similarity of their sets of distinct 5-word shingles is at least ``percent`` hundredths. A text
    of fewer words has its whole sequence as one shingle; a null or blank one has no shingle and is
    linked with nothing. Other columns are not read. Rows without a ``doc_id`` are left out.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group) and
    ``kept`` (true for that document). Of rows that repeat a ``doc_id``, each is returned.
    """
    docs = docs.where("doc_id is not null")
    signed = staged(sign(docs), "near-duplicates")
    digest = ["set_low", "set_high"]
    copies = staged(signed.where("n_shingles > 0").groupBy(*digest)
                    .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "bits")).alias("first"))
                    .select(*digest, "first.*"), "near-duplicates")
    nodes = components(candidate_edges(copies, percent / 100), "near-duplicates")
    groups = staged(nodes.join(copies.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "near-duplicates")
    linked = components(exact_links(docs, groups, percent), "near-duplicates")
    found = copies.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *digest, F.coalesce("component", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(found, digest, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def deduplicate(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The documents of which no group mate has a smaller ``doc_id``, with all their columns.

    Of rows that repeat both ``doc_id`` and ``text``, one stays. Rows without a ``doc_id`` all stay.
    """
    kept = without(docs, near_duplicate_groups(docs, percent).where("not kept"), "near-duplicates")
    repeated = staged(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "near-duplicates")
    if repeated.isEmpty():
        return kept
    once = kept.join(broadcast_if_small(repeated, BROADCAST_ROWS), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, repeated, "near-duplicates").unionByName(once)


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``, at a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
