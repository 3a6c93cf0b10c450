"""Jobs that leave files behind: word-count outputs, stored count tables, the snapshot table
and the JSON array files the comparison job reads.

Outputs go to paths given by the caller; the registered versions of these jobs write under a
fresh folder of the session work folder and return DataFrames that read the results back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordsnap.functions.patterns import glob_filter, glob_regex_column
from wordsnap.operators.counting import format_counts, word_count as count_words
from wordsnap.operators.merge import create_count_table, merge_counts, read_count_table, read_or_none, read_upserted, upsert_latest
from wordsnap.plans.metric_jobs import BASE_DAY, CURRENT_DAY, decoded_metrics, metric_lines
from wordsnap.plans.snapshot_jobs import compare_elements
from wordsnap.session import new_work_dir
from wordsnap.sources.array_files import read_array_elements
from wordsnap.sources.records import METRIC_FIELDS, stage_outcomes
from wordsnap.sources.folders import folders_in, move_folder
from wordsnap.sources.tables import broadcast_if_small, read_table, write_and_read
from wordsnap.sources.text import read_text_lines, write_text_lines

DEFAULT_INPUT = "corpus/en/collected_works.txt"
DEFAULT_OPERATOR = "Operator"
MAX_BROADCAST_REQUESTS = 100_000
#: Files in which a request's lines are written at most.
FILES_PER_REQUEST = 32
#: File names sent to every executor at most, to pick the lines of requested files.
MAX_BROADCAST_FILES = 1_000_000

#: What stands before the day in the folder name of a stored snapshot file.
DAY_LABEL = "day-"

SNAPSHOT_SCHEMA = ("dt string, app_id string, order_num string, dau string, deal_user_cnt string, "
                   "rec_id bigint, loaded_at timestamp_ntz")


class NoMatchingInput(FileNotFoundError):
    """An input pattern matched no file."""


def run_word_count_job(spark: SparkSession, folder: str, output_path: str | None,
                       input_pattern: str | None = None, operator: str | None = None) -> DataFrame:
    """Count the tokens of the files matching ``input_pattern`` and write 'word: count' lines.

    Fails before reading when ``output_path`` is missing, and when the pattern matches no file.
    The output folder is replaced whole. Returns the written lines read back (column ``line``).
    """
    if not output_path:
        raise ValueError("an output path is required")
    pattern = input_pattern or DEFAULT_INPUT
    lines = read_table(spark, folder, "text_lines", ["file_name", "line"]).where(
        glob_filter(F.col("file_name"), pattern))
    if not lines.limit(1).count():
        raise NoMatchingInput(f"no file matches {pattern!r}")
    return write_counts(lines, output_path, operator)


def count_text_files(spark: SparkSession, input_path: str, output_path: str | None,
                     operator: str | None = None) -> DataFrame:
    """Count the tokens of the text files at ``input_path`` and write 'word: count' lines.

    ``input_path`` is a file, folder or pattern of any file system that Spark reads. Lines end at LF,
    CRLF or CR, ``.gz`` files are unpacked and a byte-order mark at a file's start is dropped. Fails
    before reading when ``output_path`` is missing, and when no file matches. The output folder is
    replaced whole. Returns the written lines read back (column ``line``).
    """
    if not output_path:
        raise ValueError("an output path is required")
    try:
        lines = read_text_lines(spark, input_path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise NoMatchingInput(f"no file matches {input_path!r}") from error
        raise
    return write_counts(lines, output_path, operator)


def write_counts(lines: DataFrame, output_path: str, operator: str | None = None) -> DataFrame:
    """Write the 'word: count' lines of ``lines``, the job labelled by ``operator``, and read them back."""
    spark = lines.sparkSession
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(operator or DEFAULT_OPERATOR)
    try:
        write_text_lines(format_counts(count_words(lines.select("line"))), output_path)
    finally:
        sc.setJobDescription(previous)
    return read_text_lines(spark, output_path)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The file-to-file word count over the default input, written under the work folder."""
    out = new_work_dir(spark, "word_count_job") + "/counts"
    return run_word_count_job(spark, folder, out)


def match_requests(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Pairs (request_id, file_name) where the request's pattern matches the whole file name.

    Patterns are joined to files on their literal prefix (the text before the first wildcard):
    each file is keyed once per distinct prefix length, so the match is an equi-join on
    (length, prefix) followed by the regex, never a comparison of every file with every pattern.
    """
    reqs = requests.select(
        "request_id", "pattern",
        F.regexp_extract("pattern", r"^[^*?]*", 0).alias("prefix"),
        glob_regex_column(F.col("pattern")).alias("regex"))
    reqs = reqs.withColumn("plen", F.length("prefix"))
    lengths = sorted(r[0] for r in reqs.select("plen").distinct().collect())
    if not lengths:
        return files.sparkSession.createDataFrame([], "request_id bigint, file_name string")
    keyed = files.select("file_name", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("plen")) \
        .withColumn("prefix", F.left(F.col("file_name"), F.col("plen")))
    keyed = keyed.where(F.length("prefix") == F.col("plen"))
    matched = keyed.join(broadcast_if_small(reqs, MAX_BROADCAST_REQUESTS), ["plen", "prefix"])
    return matched.where(F.rlike(F.col("file_name"), F.col("regex"))).select("request_id", "file_name")


def run_word_count_requests(spark: SparkSession, folder: str, output_root: str) -> DataFrame:
    """Run every request of ``count_requests`` at once; returns request_id, operator, word, cnt.

    Invalid requests (no output path, or a pattern matching no file) are written with their
    reason to ``{output_root}/_rejected`` before any counting. Each file is tokenized once, its
    per-file counts are summed into every request whose pattern matches it. The 'word: count' lines
    of all valid requests are written at once; then each request's folder moves to its place,
    ``{output_root}/{output_path}/request_id=N``. What an earlier run left in an output path moves aside,
    to ``{output_root}/_replaced``.
    """
    requests = read_table(spark, folder, "count_requests",
                          ["request_id", "input_glob", "output_path", "operator"]).select(
        "request_id", F.coalesce("input_glob", F.lit(DEFAULT_INPUT)).alias("pattern"), "output_path",
        F.coalesce("operator", F.lit(DEFAULT_OPERATOR)).alias("operator"))
    lines = read_table(spark, folder, "text_lines", ["file_name", "line"])
    files = lines.select("file_name").distinct()
    matches = write_and_read(match_requests(files, requests), f"{output_root}/_matches")
    matched_ids = matches.select("request_id").distinct().withColumn("has_match", F.lit(True))
    checked = requests.join(matched_ids, "request_id", "left").select(
        "request_id", "pattern", "output_path", "operator",
        F.when(F.col("output_path").isNull(), F.lit("missing_output_path"))
        .when(F.col("has_match").isNull(), F.lit("no_matching_file")).alias("reason"))
    checked = write_and_read(checked, f"{output_root}/_requests")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{output_root}/_rejected")
    valid = checked.where(F.col("reason").isNull()).select("request_id", "output_path", "operator")
    wanted = matches.join(valid.select("request_id"), "request_id", "left_semi")
    wanted_files = broadcast_if_small(wanted.select("file_name").distinct(), MAX_BROADCAST_FILES)
    per_file = count_words(lines.join(wanted_files, "file_name", "left_semi"), by=["file_name"])
    counts = per_file.join(wanted, "file_name").groupBy("request_id", "word").agg(F.sum("cnt").alias("cnt"))
    result = write_and_read(counts.join(valid, "request_id"), f"{output_root}/_counts")
    staging = new_work_dir(spark, "request_outputs")
    lines = result.select("request_id", F.format_string("%s: %d", "word", "cnt").alias("value"))
    lines.repartition("request_id", F.pmod(F.hash("value"), F.lit(FILES_PER_REQUEST))).write.partitionBy("request_id").text(staging)
    outputs = {f"request_id={r.request_id}": r.output_path for r in valid.select("request_id", "output_path").collect()}
    replaced = f"{output_root}/_replaced/{uuid.uuid4().hex}"
    for path in set(outputs.values()):
        for name in folders_in(spark, f"{output_root}/{path}", "request_id="):
            move_folder(spark, f"{output_root}/{path}/{name}", f"{replaced}/{path}/{name}")
    for name in folders_in(spark, staging, "request_id="):
        move_folder(spark, f"{staging}/{name}", f"{output_root}/{outputs[name]}/{name}")
    return result.select("request_id", "operator", "word", "cnt")


def word_count_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested word count, outputs written under a fresh work folder."""
    return run_word_count_requests(spark, folder, new_work_dir(spark, "word_count_requests"))


MERGE_CUTOFF = dt.datetime(2026, 3, 16)


def merge_word_counts(spark: SparkSession, folder: str, cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Stored counts of the lines ingested before ``cutoff``, then the later lines merged in.

    Returns the table's counts (word, cnt).
    """
    path = new_work_dir(spark, "merge_word_counts") + "/table"
    lines = read_table(spark, folder, "text_lines", ["line", "ingested_at"])
    before = lines.where(F.col("ingested_at") < F.lit(cutoff))
    after = lines.where(F.col("ingested_at") >= F.lit(cutoff))
    create_count_table(count_words(before), path, f"ingested_at<{cutoff.isoformat()}")
    merge_counts(path, count_words(after), f"ingested_at>={cutoff.isoformat()}")
    return read_count_table(spark, path)


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshot table: one row per record day and app."""
    stored = read_upserted(spark, path, SNAPSHOT_SCHEMA)
    return spark.createDataFrame([], SNAPSHOT_SCHEMA) if stored is None else stored.drop("part", "version")


def day_partition(day: Column) -> Column:
    """The partition of a record day: one for each MMDD, and one for all that is not such a day."""
    return F.when(day.rlike(r"\A[0-9]{4}\z"), F.concat(F.lit("day-"), day)).otherwise(F.lit("other"))


def merge_metric_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Upsert a batch of metric lines into the snapshot table; latest ``loaded_at`` wins.

    Ties on loaded_at go to the greatest rec_id. Non-conforming rows are quarantined with rec_id
    and reason next to the table, under ``_rejected``, each once however often it is delivered.
    """
    decoded = decoded_metrics(batch, keep=("rec_id", "file_dt", "loaded_at", "json"))
    decoded = decoded.withColumn("json", F.when(F.col("reason").isNotNull(), F.col("json")))
    accepted, rejected = stage_outcomes(decoded, new_work_dir(spark, "upsert_decode"))
    quarantine = table_path.rstrip("/") + "_rejected"
    rejected = rejected.select("rec_id", "file_dt", "json", "reason").distinct()
    stored = read_or_none(spark, quarantine, rejected.schema)
    (rejected if stored is None else rejected.subtract(stored)).write.mode("append").parquet(quarantine)
    upsert_latest(table_path, accepted, key=["dt", "app_id"], order=["loaded_at", "rec_id"],
                  values=["order_num", "dau", "deal_user_cnt"], partition=day_partition(F.col("dt")))


def upsert_daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered metric lines merged into a fresh snapshot table: latest load per day and app."""
    path = new_work_dir(spark, "upsert_daily_snapshots") + "/table"
    batch = metric_lines(spark, folder, columns=("rec_id", "dt", "json", "loaded_at"))
    merge_metric_batch(spark, path, batch)
    return read_snapshot_table(spark, path).select(
        "dt", "app_id", "order_num", "dau", "deal_user_cnt", "rec_id", "loaded_at")


def write_snapshot_arrays_from(snapshots: DataFrame, out: str) -> None:
    """Write one JSON array file per day (``{out}/day=day-MMDD/``), replacing the folder whole.

    Each element is an object with exactly the five fields as strings. A day's rows go to one
    task, which streams them as lines of one array: '[' before the first, ',' before the rest.
    """
    obj = F.to_json(F.struct(*[F.col(c) for c in METRIC_FIELDS]), {"ignoreNullFields": "false"})
    by_day = Window.partitionBy("dt").orderBy("app_id")
    numbered = snapshots.repartition("dt").select(
        "dt", obj.alias("obj"), F.row_number().over(by_day).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy("dt")).alias("n"))
    text = F.concat(F.when(F.col("rn") == 1, F.lit("[")).otherwise(F.lit(",")), F.col("obj"),
                    F.when(F.col("rn") == F.col("n"), F.lit("]")).otherwise(F.lit("")))
    # The label keeps an empty day apart from a null one, which a folder name alone cannot.
    files = numbered.select(F.concat(F.lit(DAY_LABEL), "dt").alias("day"), "rn", text.alias("value"))
    # The write itself orders rows by day only, and would mix up a day's lines once that sort spills.
    files = files.sortWithinPartitions("day", "rn").select("day", "value")
    files.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").text(out)


def stored_elements(spark: SparkSession, out: str, days: Sequence[str] | None = None) -> DataFrame:
    """Elements of the files that ``write_snapshot_arrays_from`` left in ``out``, of some days or all.

    Returns those of ``read_array_elements``, and ``dt``.
    """
    wanted = None if days is None else F.col("day").isin([DAY_LABEL + day for day in days])
    elements = read_array_elements(spark, out, labels=["day"], where=wanted)
    return elements.withColumn("dt", F.substring("day", len(DAY_LABEL) + 1, 2**31 - 1))


def write_snapshot_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """The merged snapshot table written back as one JSON array file per day; dt, n_records."""
    out = new_work_dir(spark, "write_snapshot_arrays") + "/snapshots"
    write_snapshot_arrays_from(upsert_daily_snapshots(spark, folder), out)
    return stored_elements(spark, out).groupBy("dt").agg(F.count("element").alias("n_records"))


def compare_stored_days(spark: SparkSession, out: str, current_day: str = CURRENT_DAY, base_day: str = BASE_DAY,
                        formula: str | None = None, predicate: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Compare two days of the files in ``out``, as ``write_snapshot_arrays_from`` leaves them.

    Only the two days' files are read. ``formula``, ``predicate`` and ``quarantine`` are those of
    ``compare_elements``; a day without a file gives no rows.
    """
    return compare_elements(stored_elements(spark, out, [current_day, base_day]), current_day, base_day, METRIC_FIELDS,
                            formula=formula, predicate=predicate, quarantine=quarantine)


def compare_stored_snapshots(spark: SparkSession, folder: str, formula: str | None = "z = order_num + base_order_num",
                             predicate: str | None = "dau >= base_dau") -> DataFrame:
    """From deliveries to a comparison: merge the records, store each day as a file, compare two files."""
    out = new_work_dir(spark, "compare_stored_snapshots") + "/snapshots"
    write_snapshot_arrays_from(upsert_daily_snapshots(spark, folder), out)
    return compare_stored_days(spark, out, formula=formula, predicate=predicate)
