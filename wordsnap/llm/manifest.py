"""A Merkle tree over documents, and the versions of it that changed documents would give.

Leaves are digests of whole rows. Nodes have up to ``WIDTH`` children. The tree is built in aligned blocks of
``WIDTH ** BLOCK_LEVELS`` nodes: a task computes one block's levels and hands on its top, and the tops make
the next, much smaller row of nodes. On the way back each block learns the path from its top to the
root. A changed leaf makes a new version of the tree that shares all nodes but the leaf's ancestors: these
are copied within the block and then along that path, so no version moves between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordsnap.llm.steps import map_groups, staged
from wordsnap.sources.tables import broadcast_if_small

#: Children of a node.
WIDTH = 8
#: Levels that one task computes.
BLOCK_LEVELS = 4
BLOCK = WIDTH**BLOCK_LEVELS
#: Counts of sorted partitions, and of trees, sent to every executor at most.
MAX_BROADCAST_ROWS = 1_000_000

#: The columns of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before: string, after: string>>"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row in lower-case hex: each value as its length in bytes, a colon and itself; null is ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _height(n: int) -> int:
    """Levels above ``n`` nodes until one is left, at most those of a block."""
    height = 0
    while n > 1 and height < BLOCK_LEVELS:
        n, height = -(-n // WIDTH), height + 1
    return height


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """The nodes of a block, level by level, the given ones first."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + WIDTH])) for i in range(0, len(below), WIDTH)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """What stands before and after a node and its ancestors among their parents' children."""
    for level in levels[:-1]:
        first = at - at % WIDTH
        yield "".join(level[first:at]), "".join(level[at + 1:first + WIDTH])
        at //= WIDTH


def ranked(df: DataFrame, tree: str, order: Sequence[str], job: str) -> DataFrame:
    """``df`` with the place ``pos`` of each row in its tree by ``order``, from 0, and the tree's ``size``.

    Rows are sorted over all tasks and staged. Places follow from how many rows each task has of each tree,
    so that a tree may hold any share of them.
    """
    ordered = df.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ordered = staged(ordered.withColumns({"__task": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}), job)
    counts = ordered.groupBy("__task", tree).agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    of_tree = Window.partitionBy(tree)
    earlier = of_tree.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__task", tree, (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__offset"),
                           F.sum("__n").over(of_tree).alias("size"))
    placed = ordered.join(broadcast_if_small(starts, MAX_BROADCAST_ROWS), ["__task", tree])
    return placed.withColumn("pos", F.col("__row") + F.col("__offset")).drop("__task", "__row", "__offset")


def _block(pos: str = "pos") -> Column:
    return F.concat_ws(" ", F.floor(F.col(pos) / BLOCK), "tree").alias("block")


def _tops(nodes: DataFrame, job: str) -> DataFrame:
    """The next row of nodes of every tree: one for each block of ``nodes`` (tree, pos, size, digest)."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        first = block.slice(0, 1).to_pylist()[0]
        digest = _levels(block.column("digest").to_pylist(), _height(first["size"]))[-1][0]
        return pa.table({"tree": [first["tree"]], "pos": [first["pos"] // BLOCK], "size": [-(-first["size"] // BLOCK)], "digest": [digest]})

    keyed = nodes.select(_block(), "tree", "pos", "size", "digest")
    return staged(map_groups(keyed, "block", top, "tree string, pos long, size long, digest string"), job)


def _paths(nodes: DataFrame, heads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of every node and its path to the root: its siblings, then its block's ``path`` in ``heads``."""
    rows = nodes.select(_block(), "pos", "size", "digest", *[F.col(c).alias(f"_{c}") for c in keep])
    both = rows.unionByName(heads.select(F.concat_ws(" ", "pos", "tree").alias("block"), "path"), allowMissingColumns=True)

    def spread(block: pa.Table) -> pa.Table:
        # The head has no position, and sorts last.
        block = block.sort_by("pos")
        upper = block.column("path")[-1].as_py()
        members = block.slice(0, len(block) - 1)
        levels = _levels(members.column("digest").to_pylist(), _height(members.column("size")[0].as_py()))
        paths = [[{"before": b, "after": a} for b, a in _siblings(levels, i)] + upper for i in range(len(members))]
        found = {c: members.column(f"_{c}") for c in keep} | {"path": pa.array(paths, block.schema.field("path").type)}
        return pa.table(found)

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.select(*keep).schema)
    return map_groups(both, "block", spread, f"{kept}, path {_PATH}")


def build_trees(leaves: DataFrame, keep: Sequence[str], job: str) -> tuple[DataFrame, DataFrame]:
    """Build all trees at once: the ``keep`` columns of each leaf with its ``path``, and each tree's root.

    ``leaves`` has tree, pos, size and digest (see ``ranked``). A path lists, from the leaf up, the digests that stand
    before and after a node among its parent's children. The lone leaf of a tree is its root.
    """
    rows, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        rows.append(_tops(rows[-1], job))
        largest = -(-largest // BLOCK)
    roots = rows.pop()
    if not rows:
        return leaves.select(*keep, F.expr(f"CAST(array() AS {_PATH})").alias("path")), roots.select("tree", "digest")
    heads = roots.select("tree", "pos", F.expr(f"CAST(array() AS {_PATH})").alias("path"))
    while len(rows) > 1:
        heads = staged(_paths(rows.pop(), heads, ["tree", "pos"]), job)
    return _paths(leaves, heads, keep), roots.select("tree", "digest")


def new_version(leaf: Column, path: Column) -> Column:
    """The nodes that a version with another ``leaf`` copies above it, the root last; it shares all others."""
    def copy(made: Column, step: Column) -> Column:
        below = F.coalesce(F.try_element_at(made, F.lit(-1)), leaf)
        return F.array_append(made, F.sha2(F.concat(step["before"], below, step["after"]), 256))

    return F.aggregate(path, F.array().cast("array<string>"), copy)


def manifest(docs: DataFrame, changed_text: Column, is_changed: Column) -> DataFrame:
    """The tree over all documents, each one's proof in it, and the version that changing its text would give.

    ``docs`` has the columns ``FIELDS``. Every value of ``lang``, null included, has a tree over its documents by
    ascending doc_id; the roots of these trees, by ``lang``, are the leaves of the tree above them. Rows with
    ``is_changed`` get a version with ``changed_text`` instead of their text.

    Returns doc_id, leaf, subroot, root, path (the siblings of the leaf and its ancestors), version (the nodes
    copied for a changed document, the new root last; null for the others) and folded_root, the root that
    follows from the leaf, changed or not, and its path. Rows that repeat a doc_id stand side by side, ordered by
    their leaf; a null doc_id comes first. An empty table gives no rows.
    """
    columns = {c: F.col(c) for c in FIELDS}
    # The key sorts null before all values, and those by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("-"))
    leaves = docs.select("doc_id", tree.alias("tree"), row_digest([*columns.values()]).alias("digest"),
                         F.when(is_changed, row_digest([*(columns | {"text": changed_text}).values()])).alias("changed"))
    paths, subroots = build_trees(ranked(leaves, "tree", ["doc_id", "digest"], "manifest_leaves"),
                                  ["tree", "doc_id", "digest", "changed"], "manifest_nodes")
    forest = ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"], "manifest_roots")
    upper, root = build_trees(forest, ["name", "digest"], "manifest_upper_nodes")
    upper = upper.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("upper"))
    top = root.first()
    upper = staged(upper.withColumn("root", F.lit(top and top.digest)), "manifest_subroots")
    whole = paths.join(broadcast_if_small(upper, MAX_BROADCAST_ROWS), "tree").withColumn("path", F.concat("path", "upper"))
    version = new_version(F.coalesce("changed", "digest"), F.col("path"))
    folded = whole.withColumn("copies", version)
    return folded.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path",
                         F.when(F.col("changed").isNotNull(), F.col("copies")).alias("version"),
                         F.coalesce(F.try_element_at("copies", F.lit(-1)), "changed", "digest").alias("folded_root"))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of the table ``documents``; a third of the rows, by a hash of doc_id, are tried in lower case.

    Returns doc_id, leaf, subroot, root, proof_sha256 (of the whole path), folded_root and verified, which is false
    for documents whose change shows.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*FIELDS)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    made = manifest(docs, lowered, F.crc32(F.col("doc_id").cast("string")) % 3 == 0)
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return made.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
