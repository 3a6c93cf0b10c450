"""Streaming versions of the word-count and snapshot jobs, on Structured Streaming.

Each job is the batch job's logic applied to a streaming DataFrame, plus a sink that publishes
every micro-batch into a table partitioned by ``batch_id``. A micro-batch that is replayed after
a failure overwrites its own partition (dynamic partition overwrite), so each input row reaches
the table exactly once. Progress, running counts and join state live in the checkpoint folder;
starting the job again with the same checkpoint resumes where it stopped.

Sources are any streaming DataFrame with the batch table's columns, e.g. a file stream over a
folder where new Parquet files land: ``spark.readStream.schema(s).parquet(folder)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordsnap.operators.counting import explode_tokens, word_count
from wordsnap.operators.joins import compare_snapshots
from wordsnap.operators.merge import read_or_none
from wordsnap.session import new_work_dir, settings
from wordsnap.sources.records import METRIC_FIELDS, decode_objects
from wordsnap.sources.tables import write_and_read

TEXT_LINES_SCHEMA = ("line_id bigint, file_name string, line_no bigint, line string, "
                     "written_at timestamp_ntz, ingested_at timestamp_ntz")
#: Keys of the counts that ``start_windowed_word_count`` publishes.
WINDOW_KEYS = ("window_start", "window_end", "word")
METRIC_LINES_SCHEMA = ("rec_id bigint, source_file string, dt string, line_no bigint, json string, "
                       "loaded_at timestamp_ntz")


def file_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def publish_by_batch(table: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch to ``table`` under ``batch_id=N``.

    Replaying a batch id replaces what that batch wrote before, never appends to it.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", *partition_by).parquet(table))
    return publish


#: How a new stream keeps its counts and join state: on the executors' disks, so that it may outgrow their memory.
#: Each micro-batch saves only what it changed, and a join has one store a partition instead of four.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
#: Partitions of a new stream's state on a small cluster; larger ones have two for each core.
MIN_STATE_PARTITIONS = 24


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for a new stream's state. The first run on a checkpoint fixes its partitions and kind of store.

    Every micro-batch saves each partition of the state, however few rows came, so there are no more partitions than
    keep the cluster busy.
    """
    most = max(MIN_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), most)
    return {**STATE_CONF, "spark.sql.shuffle.partitions": str(partitions)}


def _start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    spark = stream.sparkSession
    with settings(spark, _state_settings(spark)):  # the stream keeps what is set when it starts
        return writer.start()


def start_word_count(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running token counts of a stream of lines; each batch publishes the words it changed."""
    return _start(word_count(lines), publish_by_batch(table), checkpoint, "update", available_now)


def _updates(spark: SparkSession, table: str) -> DataFrame:
    """The published updates that count: the last compacted state, if there is one, and what came after it."""
    updates = spark.read.parquet(table)
    compacted = read_or_none(spark, _compacted(table), updates.schema)
    if compacted is None:
        return updates
    last = compacted.agg(F.max("batch_id")).first()[0]
    return compacted.where(F.col("batch_id") == last).unionByName(updates.where(F.col("batch_id") > last))


def _compacted(table: str) -> str:
    return table.rstrip("/") + "_compacted"


def published_counts(spark: SparkSession, table: str, keys: Sequence[str] = ("word",)) -> DataFrame:
    """Current counts from a table of published updates: the latest count of each key."""
    return _updates(spark, table).groupBy(*keys).agg(F.max_by("cnt", "batch_id").alias("cnt"))


def compact_counts(spark: SparkSession, table: str, keys: Sequence[str] = ("word",)) -> None:
    """Store the current counts next to a table of updates, so that reading it scans only the updates since.

    Run it now and then, also while the stream is running. One that is stopped leaves the last stored
    counts in force.
    """
    last = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    counts = _updates(spark, table).where(F.col("batch_id") <= last).groupBy(*keys).agg(F.max_by("cnt", "batch_id").alias("cnt"))
    publish_by_batch(_compacted(table))(write_and_read(counts, new_work_dir(spark, "compact_counts")), last)


def start_windowed_word_count(lines: DataFrame, table: str, checkpoint: str, window: str = "1 hour",
                              allowed_lateness: str | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Token counts per event-time window of ``written_at``; late lines update their window.

    Without ``allowed_lateness`` every window's state is kept, so a line arriving any time later
    still counts. With it, a watermark lets old windows' state be dropped once they are final.
    """
    if allowed_lateness:
        lines = lines.withWatermark("written_at", allowed_lateness)
    tokens = explode_tokens(lines, keep=["written_at"])
    counts = tokens.groupBy(F.window("written_at", window).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("cnt"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt")
    return _start(out, publish_by_batch(table), checkpoint, "update", available_now)


def published_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current per-window counts: window_start, window_end, word, cnt."""
    return published_counts(spark, table, WINDOW_KEYS)


def decode_metric_stream(records: DataFrame) -> DataFrame:
    """Strictly decode streamed metric lines: rec_id, file_dt, json (rejected only), reason, fields."""
    decoded = decode_objects(records.withColumnRenamed("dt", "file_dt"), "json", METRIC_FIELDS,
                             keep=("rec_id", "file_dt", "json"))
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    return decoded.withColumn("json", F.when(F.col("reason").isNotNull(), F.col("json"))) \
        .withColumn("outcome", outcome)


def start_metric_ingest(records: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Decode arriving metric lines into ``{table}/outcome=accepted``; rejected rows, with their
    reason, go to ``{table}/outcome=rejected``. Each input row lands exactly once."""
    return _start(decode_metric_stream(records), publish_by_batch(table, ["outcome"]), checkpoint, "append",
                  available_now)


def ingested_records(spark: SparkSession, table: str) -> DataFrame:
    """Decoded rows of an ingest table: rec_id, file_dt and the five fields."""
    accepted = spark.read.parquet(table).where(F.col("outcome") == "accepted")
    return accepted.select("rec_id", "file_dt", *METRIC_FIELDS)


def start_snapshot_compare(records: DataFrame, table: str, checkpoint: str, current_day: str,
                           base_day: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current-versus-base comparison up to date as metric lines stream in.

    A stream-stream inner join on app_id: both sides' records are kept in the join state, so a
    record arriving late on either side still meets every earlier record of the other side.
    """
    decoded = decode_objects(records.withColumnRenamed("dt", "file_dt"), "json", METRIC_FIELDS,
                             keep=("file_dt",)).where(F.col("reason").isNull())
    current = decoded.where(F.col("file_dt") == current_day).select(*METRIC_FIELDS)
    base = decoded.where(F.col("file_dt") == base_day).select(*METRIC_FIELDS)
    return _start(compare_snapshots(current, base), publish_by_batch(table), checkpoint, "append",
                  available_now)


def published_comparison(spark: SparkSession, table: str, prefix: str = "base_") -> DataFrame:
    """Every row that the snapshot comparison has published; none if no pair has met yet."""
    fields = [*METRIC_FIELDS, *[prefix + c for c in METRIC_FIELDS]]
    return spark.read.schema(", ".join(f"{c} string" for c in fields)).parquet(table).select(*fields)
