"""Steps that several corpus operators share: staging, grouping in tasks, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsnap.session import new_work_dir
from wordsnap.sources.tables import broadcast_if_small

#: Document ids sent to every executor at most; with more of them, documents are shuffled.
BROADCAST_IDS = 1_000_000


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage: a lost executor costs a reread of files, not a recomputation, and a
    table that is used several times is computed once.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame, job: str) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``ids``, with all their columns."""
    ids = staged(ids.select("doc_id").distinct(), job)
    return docs.join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def map_groups(df: DataFrame, key: str, transform: Callable[[pa.Table], pa.Table | None],
               schema: str) -> DataFrame:
    """Apply ``transform`` to the rows of each value of ``key``, many small groups to a task.

    Rows are dealt and sorted by the key, so that a task reads its groups one after the other and
    holds one of them at a time. Callers bound the size of a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group: list[pa.Table] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(keys)]
            if open_group and open_group[-1].column(key)[-1].as_py() != keys[0]:
                yield from results(open_group)
                open_group = []
            for low, high in zip(bounds[:-2], bounds[1:-1]):
                yield from results([*open_group, table.slice(low, high - low)])
                open_group = []
            open_group.append(table.slice(bounds[-2]))
        if open_group:
            yield from results(open_group)

    def results(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        made = transform(pa.concat_tables(parts) if len(parts) > 1 else parts[0])
        if made is not None and made.num_rows:
            yield from made.combine_chunks().to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def components(edges: DataFrame, job: str) -> DataFrame:
    """The connected components of an undirected graph: ``node``, and its ``component``'s smallest node.

    ``edges`` has the columns ``a`` and ``b`` (long, not null). Nodes without an edge are left out.
    Each round joins every node's neighbours to the smallest of them, first the larger neighbours
    and then the smaller ones, until each component is a star around its smallest node. The number
    of edges never grows, and long chains shorten by a constant factor a round.
    """
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), job)
    state = _digest(edges)
    while True:
        turned = edges.select(F.inline(both))
        least = turned.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (turned.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b").distinct())
        large = staged(large, job)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                          F.struct("a", F.col("least").alias("b")))))
                 .where("a != b").distinct())
        edges = staged(small, job)
        before, state = state, _digest(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _digest(edges: DataFrame) -> tuple:
    """The number of edges and a sum over their hashes: equal only for equal edges, in practice."""
    hashed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())
