"""Stored tables updated in place: additive word counts and latest-wins snapshots.

Spark cannot overwrite a table in the same job that reads it, so each merge first writes its
result to a staging folder under the session work folder (which also cuts the lineage), then
swaps the affected partitions in with a dynamic partition overwrite. Readers of other
partitions are never disturbed.

Additive merges must not be applied twice, so the word-count table keeps the ids of the
increments it has absorbed beside the counts: both change in one commit. The table has two slots
in turn, and a merge replaces the older one: stopped half-way, it leaves the last version whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from wordsnap.session import new_work_dir
from wordsnap.sources.tables import broadcast_if_small, write_and_read

#: Partitions of an upserted table whose versions are sent to every executor at most.
MAX_BROADCAST_PARTS = 100_000

_VERSIONED = "part string, version bigint, slot int"
_COUNT_SCHEMA = "word string, cnt bigint, increment_id string, version bigint, slot int"


def _overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or None if nothing was stored there yet."""
    # An explicit schema keeps partition values such as '0301' as strings; inference would
    # turn them into numbers.
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _store_counts(counts: DataFrame, increments: DataFrame, path: str, version: int) -> None:
    """Write counts (word, cnt) and the ids of the increments in them as one version of the table."""
    rows = counts.select("word", F.col("cnt").cast("bigint").alias("cnt")).unionByName(
        increments.select("increment_id"), allowMissingColumns=True)
    rows = rows.withColumns({"version": F.lit(version).cast("bigint"), "slot": F.lit(version % 2)})
    staged = write_and_read(rows, new_work_dir(counts.sparkSession, "count_table_stage"))
    _overwrite_partitions(staged, path, ["slot"])


def _latest_counts(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The rows of the newest version of a count table, and its number."""
    table = spark.read.schema(_COUNT_SCHEMA).parquet(path)
    version = table.agg(F.max("version")).first()[0]
    return table.where((F.col("slot") == version % 2) & (F.col("version") == version)), version


def create_count_table(counts: DataFrame, path: str, increment_id: str) -> None:
    """Store word counts (word, cnt) as a table that records only ``increment_id`` as applied.

    A table that is already there stays readable until these counts take its place.
    """
    spark = counts.sparkSession
    stored = read_or_none(spark, path, StructType.fromDDL(_COUNT_SCHEMA))
    last = None if stored is None else stored.agg(F.max("version")).first()[0]
    first = spark.createDataFrame([(increment_id,)], "increment_id string")
    _store_counts(counts, first, path, 0 if last is None else last + 1)


def read_count_table(spark: SparkSession, path: str) -> DataFrame:
    """The counts of a stored word-count table: word, cnt."""
    return _latest_counts(spark, path)[0].where(F.col("increment_id").isNull()).select("word", "cnt")


def merge_counts(path: str, increment: DataFrame, increment_id: str) -> bool:
    """Add an increment's counts (word, cnt) to the stored table; False if already applied.

    Existing words get the increment added, new words are inserted. The increment id is recorded
    in the same commit, so repeating or restarting the merge of one increment is a no-op.
    """
    spark = increment.sparkSession
    table, version = _latest_counts(spark, path)
    if table.where(F.col("increment_id") == increment_id).limit(1).count():
        return False
    old = table.where(F.col("increment_id").isNull()).select("word", "cnt")
    merged = old.unionByName(increment.select("word", F.col("cnt").cast("bigint").alias("cnt"))) \
        .groupBy("word").agg(F.sum("cnt").alias("cnt"))
    applied = table.where(F.col("increment_id").isNotNull()).select("increment_id").unionByName(
        spark.createDataFrame([(increment_id,)], "increment_id string"))
    _store_counts(merged, applied, path, version + 1)
    return True


def latest_per_key(records: DataFrame, key: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """One row per key: the record with the greatest ``order`` tuple (partial aggregation)."""
    best = F.max(F.struct(*[F.col(c) for c in [*order, *values]])).alias("_best")
    return records.groupBy(*key).agg(best).select(*key, *[F.col("_best")[c].alias(c) for c in [*order, *values]])


def read_upserted(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The rows of a table kept by ``upsert_latest``, or None if nothing was stored there yet.

    ``schema`` is that of the stored rows. The result adds ``part`` and the ``version`` of each partition.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = read_or_none(spark, path, StructType([*schema.fields, *StructType.fromDDL(_VERSIONED).fields]))
    if table is None:
        return None
    newest = table.groupBy("part").agg(F.max("version").alias("version"))
    return table.join(broadcast_if_small(newest, MAX_BROADCAST_PARTS), ["part", "version"]).select(*schema.names, "part", "version")


def upsert_latest(path: str, batch: DataFrame, key: Sequence[str], order: Sequence[str],
                  values: Sequence[str], partition: Column) -> None:
    """Merge a batch into a table keyed by ``key`` where the greatest ``order`` wins.

    ``partition`` gives a row's partition, a string, from its key. It is stored as ``part`` beside
    the key, which stays as it is, nulls and empty strings included. It must have a bounded number of
    values: only those in the batch are read, merged and replaced. Keys whose winner is unchanged
    keep their row, so re-merging a batch leaves the table as it was.

    Each partition has two slots in turn. A merge replaces the older one, so that one stopped at any
    point leaves every partition whole, before or after it; running it again completes it. Read the
    table with ``read_upserted``.
    """
    spark = batch.sparkSession
    columns = [*key, *values, *order]
    winners = latest_per_key(batch, key, order, values).select(*columns, partition.alias("part"))
    merged = write_and_read(winners.withColumn("version", F.lit(0).cast("bigint")), new_work_dir(spark, "upsert_batch"))
    existing = read_upserted(spark, path, winners.drop("part").schema)
    if existing is not None:
        parts = [r[0] for r in merged.select("part").distinct().collect()]
        existing = existing.where(F.col("part").isin(parts))
        versions = existing.groupBy("part").agg((F.first("version") + 1).alias("version"))
        both = existing.drop("version").unionByName(merged.drop("version"))
        merged = latest_per_key(both, ["part", *key], order, values).join(
            broadcast_if_small(versions, MAX_BROADCAST_PARTS), "part", "left").fillna(0, ["version"])
        merged = write_and_read(merged, new_work_dir(spark, "upsert_stage"))
    _overwrite_partitions(merged.withColumn("slot", (F.col("version") % 2).cast("int")), path, ["part", "slot"])
