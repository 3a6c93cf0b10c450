"""Jobs over ``metric_lines``: daily metric records delivered as JSON Lines.

A record conforms when its text is one JSON object holding ``app_id``, ``order_num``, ``dau``,
``deal_user_cnt`` and ``dt`` as JSON strings. Values are kept exactly as written ('001' and '1'
are different apps). The comparison jobs pair every conforming record of the current day with
every conforming record of the base day that has the same ``app_id``.

Each side of a comparison filters on the file's day before decoding; the filter reaches the
parquet scan, so only the two days' rows are ever parsed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wordsnap.functions.patterns import digits_to_long
from wordsnap.operators.joins import (
    compare_snapshots,
    flat_join,
    keys_on_one_side,
    most_rows,
    nested_join,
    split_join,
)
from wordsnap.operators.rows import (
    RowProcessor,
    add_fields,
    derive_and_filter,
    field_at,
    last_per_group,
    process_rows,
    report,
    sample_field,
    union_all,
)
from wordsnap.session import new_work_dir
from wordsnap.sources.records import METRIC_FIELDS, decode_objects, stage_outcomes
from wordsnap.sources.tables import broadcast_if_small, read_table, write_and_read

CURRENT_DAY = "0315"
BASE_DAY = "0308"

# Seed of the repeatable field sample: the index hashes the text '42|' + app_id.
SAMPLE_SEED = 42

MAX_BROADCAST_RUNS = 100_000


def metric_lines(spark: SparkSession, folder: str, days: Sequence[str] | None = None,
                 columns: Sequence[str] = ("rec_id", "source_file", "dt", "json")) -> DataFrame:
    """Rows of ``metric_lines`` (only ``columns``), restricted to the file days ``days``.

    The day filter reaches the scan.
    """
    df = read_table(spark, folder, "metric_lines", columns)
    return df.where(F.col("dt").isin(list(days))) if days is not None else df


def decoded_metrics(lines: DataFrame, keep: Sequence[str] = ("rec_id", "file_dt")) -> DataFrame:
    """Strictly decode metric lines; the file's ``dt`` column is kept as ``file_dt``."""
    renamed = lines.withColumnRenamed("dt", "file_dt")
    return decode_objects(renamed, "json", METRIC_FIELDS, keep=keep)


def conforming_records(spark: SparkSession, folder: str, day: str) -> DataFrame:
    """The five fields of every conforming record in the files of ``day``, repeats included."""
    decoded = decoded_metrics(metric_lines(spark, folder, [day], ("dt", "json")), keep=())
    return decoded.where(F.col("reason").isNull()).select(*METRIC_FIELDS)


def sides(spark: SparkSession, folder: str, current_day: str = CURRENT_DAY,
          base_day: str = BASE_DAY) -> tuple[DataFrame, DataFrame]:
    """Conforming records of the current day and of the base day, decoded once for all that reads them."""
    work = new_work_dir(spark, "sides")
    return (write_and_read(conforming_records(spark, folder, current_day), f"{work}/current"),
            write_and_read(conforming_records(spark, folder, base_day), f"{work}/base"))


def decode_metric_records(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every conforming row decoded (rec_id, file_dt, five fields); the rest quarantined.

    Rejected rows replace the Parquet table at ``quarantine``, with rec_id, source file, raw json and
    reason; every input row is either returned or rejected.
    """
    lines = metric_lines(spark, folder)
    decoded = decoded_metrics(lines, keep=("rec_id", "file_dt", "source_file", "json"))
    decoded = decoded.withColumn("json", F.when(F.col("reason").isNotNull(), F.col("json")))
    accepted, _ = stage_outcomes(decoded, new_work_dir(spark, "decode_metric_records"), quarantine=quarantine)
    return accepted.select("rec_id", "file_dt", *METRIC_FIELDS)


def decode_errors_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per file day and reason: dt, reason, n_rows, n_files."""
    decoded = decoded_metrics(metric_lines(spark, folder, columns=("source_file", "dt", "json")),
                              keep=("file_dt", "source_file"))
    rejected = decoded.where(F.col("reason").isNotNull())
    per_file = rejected.groupBy("file_dt", "reason", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(F.col("file_dt").alias("dt"), "reason").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))


def duplicate_snapshot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(file day, app) keys delivered more than once, with distinct ids and value combinations."""
    decoded = decoded_metrics(metric_lines(spark, folder, columns=("rec_id", "dt", "json")))
    ok = decoded.where(F.col("reason").isNull())
    values = F.struct("order_num", "dau", "deal_user_cnt", "dt")
    grouped = ok.groupBy("file_dt", "app_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rec_id").alias("n_distinct"),
        F.count_distinct(values).alias("n_values"))
    return grouped.where(F.col("n_rows") > 1)


def compare_snapshot_lines(spark: SparkSession, folder: str, current_day: str = CURRENT_DAY,
                           base_day: str = BASE_DAY, quarantine: str | None = None) -> DataFrame:
    """Current day against base day, joined on app_id into wide rows with ``base_`` twins.

    Both days are decoded in one pass; rejected lines and their reasons replace the table at ``quarantine``.
    """
    lines = metric_lines(spark, folder, [current_day, base_day])
    decoded = decoded_metrics(lines, keep=("rec_id", "file_dt", "source_file", "json"))
    decoded = decoded.withColumn("json", F.when(F.col("reason").isNotNull(), F.col("json")))
    accepted, _ = stage_outcomes(decoded, new_work_dir(spark, "compare_snapshot_lines"), quarantine=quarantine)
    current = accepted.where(F.col("file_dt") == current_day).select(*METRIC_FIELDS)
    base = accepted.where(F.col("file_dt") == base_day).select(*METRIC_FIELDS)
    return compare_snapshots(current, base)


def compared_rows(spark: SparkSession, folder: str, current_day: str = CURRENT_DAY,
                  base_day: str = BASE_DAY) -> DataFrame:
    """The wide comparison rows, without the quarantine side table."""
    current, base = sides(spark, folder, current_day, base_day)
    return compare_snapshots(current, base)


def runs_table(spark: SparkSession, folder: str) -> DataFrame:
    """Requested comparisons: run_id, curr_dt, base_dt."""
    return read_table(spark, folder, "comparison_runs", ["run_id", "curr_dt", "base_dt"])


def run_sides(records: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``run_id`` and the five fields of each run's current records, and of its base records."""
    run_days = broadcast_if_small(runs.select("run_id", "curr_dt", "base_dt"), MAX_BROADCAST_RUNS)
    keyed = records.where(F.col("app_id").isNotNull())
    current, base = (keyed.join(run_days, keyed["file_dt"] == run_days[day]).select("run_id", *METRIC_FIELDS)
                     for day in ("curr_dt", "base_dt"))
    return current, base


def compare_runs(records: DataFrame, runs: DataFrame, prefix: str = "base_") -> DataFrame:
    """Every requested comparison in one join, each wide row tagged with its ``run_id``.

    ``records`` holds conforming records with the file day in ``file_dt`` (ideally already
    materialised, since both sides read it); ``runs`` holds run_id, curr_dt, base_dt. Each side
    joins the records to the runs by day (runs are broadcast after a size check), and the two
    sides meet in one shuffled join on (run_id, app_id). How often an app comes
    up is counted by day, as a day serves many runs.
    """
    cur, bas = run_sides(records, runs)
    bas = bas.select(F.col("run_id").alias("_run"), *[F.col(c).alias(prefix + c) for c in METRIC_FIELDS])
    joined = split_join(cur, bas, [("run_id", "_run"), ("app_id", prefix + "app_id")],
                        most_pairs=most_rows(records, ["file_dt", "app_id"]) ** 2)
    return joined.select("run_id", *METRIC_FIELDS, *[prefix + c for c in METRIC_FIELDS])


def run_records(spark: SparkSession, folder: str, runs: DataFrame) -> DataFrame:
    """Conforming records of every day that a run needs, decoded once and staged: both sides read them."""
    days = runs.select(F.explode(F.array("curr_dt", "base_dt")).alias("day")).distinct()
    lines = metric_lines(spark, folder, columns=("dt", "json"))
    lines = lines.join(broadcast_if_small(days, MAX_BROADCAST_RUNS), lines["dt"] == days["day"], "left_semi")
    decoded = decoded_metrics(lines, keep=("file_dt",)).where(F.col("reason").isNull()).drop("reason")
    return write_and_read(decoded, new_work_dir(spark, "run_records"))


def compare_many_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every comparison requested in ``comparison_runs``, in one job, rows tagged by run_id."""
    runs = runs_table(spark, folder)
    return compare_runs(run_records(spark, folder, runs), runs)


class ChangedMetrics:
    """A row processor that reports each of ``metrics`` whose current and base text differ."""

    def __init__(self, metrics: Sequence[str], prefix: str = "base_") -> None:
        self.metrics = [(name, prefix + name) for name in metrics]

    def process(self, row: Row) -> Iterator[tuple[str, str, str]]:
        for name, twin in self.metrics:
            if row[name] != row[twin]:
                yield name, row[name], row[twin]

    def teardown(self) -> None:
        pass


def process_compared_rows(spark: SparkSession, folder: str, processor: Callable[..., RowProcessor] = ChangedMetrics,
                          schema: str = "field string, value string, base_value string",
                          settings: Mapping[str, object] | None = None) -> DataFrame:
    """Every compared row of every requested run through a row processor: run_id, app_id and what it emits.

    See ``process_rows`` for ``processor``, its ``schema`` and ``settings``. By default one row comes out
    for each of an app's metrics that changed between the two days.
    """
    if settings is None and processor is ChangedMetrics:
        settings = {"metrics": ("order_num", "dau", "deal_user_cnt")}
    return process_rows(compare_many_runs(spark, folder), processor, schema, settings, keep=("run_id", "app_id"))


WIDE_COLUMNS = (*METRIC_FIELDS, *["base_" + c for c in METRIC_FIELDS])


def sample_field_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """One repeatable pseudo-random field of each compared row: app_id, index, value, report."""
    sampled = sample_field(compared_rows(spark, folder), "app_id", SAMPLE_SEED, WIDE_COLUMNS)
    return sampled.select("app_id", "field_index", "field_value",
                          report(F.col("field_index"), ": ", F.col("field_value")).alias("report"))


def last_sample_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the sampled field of its last compared row, reported as 'run# index: value'.

    The last row has the greatest app_id, ties broken by the greatest sampled value. An app's rows
    all sample the same field, so each side is reduced to the greatest value of every field per run
    and app before the two meet: no pairs are built.
    """
    runs = runs_table(spark, folder)
    current, base = run_sides(run_records(spark, folder, runs), runs)
    rest = [c for c in METRIC_FIELDS if c != "app_id"]
    current = current.groupBy("run_id", "app_id").agg(*[F.max(c).alias(c) for c in rest])
    base = base.groupBy("run_id", "app_id").agg(*[F.max(c).alias("base_" + c) for c in rest])
    greatest = current.join(base, ["run_id", "app_id"]).withColumn("base_app_id", F.col("app_id"))
    sampled = sample_field(greatest, "app_id", SAMPLE_SEED, WIDE_COLUMNS)
    last = last_per_group(sampled, ["run_id"], ["app_id", "field_value"], ["field_index"])
    return last.select("run_id", "field_index", "field_value",
                       report(F.col("run_id"), "# ", F.col("field_index"), ": ", F.col("field_value"))
                       .alias("report"))


def top_movers_per_run(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per requested comparison, the ``k`` apps whose daily active users changed most.

    Returns run_id, rank, app_id, dau, base_dau, change. An app's record of a day (the record's own
    ``dt``) is the one loaded last, then that with the greatest rec_id; apps without a number on either
    day are left out. Ties in the size of the change go by app_id.
    """
    lines = metric_lines(spark, folder, columns=("rec_id", "dt", "json", "loaded_at"))
    records = decoded_metrics(lines, keep=("rec_id", "loaded_at")).where(F.col("reason").isNull())
    latest = last_per_group(records, ["dt", "app_id"], ["loaded_at", "rec_id"], ["dau"])
    users = latest.select("dt", "app_id", digits_to_long("dau").alias("dau")).where(F.col("dau").isNotNull())
    users = write_and_read(users, new_work_dir(spark, "top_movers_per_run"))
    runs = broadcast_if_small(runs_table(spark, folder), MAX_BROADCAST_RUNS)
    current = users.join(runs, users["dt"] == runs["curr_dt"]).select("run_id", "base_dt", "app_id", "dau")
    base = users.select(F.col("dt").alias("base_dt"), "app_id", F.col("dau").alias("base_dau"))
    moved = current.join(base, ["base_dt", "app_id"]).withColumn("change", F.col("dau") - F.col("base_dau"))
    order = Window.partitionBy("run_id").orderBy(F.abs("change").desc(), "app_id")
    ranked = moved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("run_id", "rank", "app_id", "dau", "base_dau", "change")


NUMERIC_COLUMNS = ("order_num", "dau", "deal_user_cnt", "base_order_num", "base_dau", "base_deal_user_cnt")


def compare_with_formula_filter(spark: SparkSession, folder: str,
                                formula: str = "z = order_num + base_order_num",
                                predicate: str = "dau >= base_dau") -> DataFrame:
    """The comparison with a derived column from ``formula``, filtered by ``predicate``.

    Metrics are read as numbers (ASCII digits fitting 64 bits, else null) inside both expressions.
    """
    return derive_and_filter(compared_rows(spark, folder), formula, predicate, numeric=NUMERIC_COLUMNS)


def metric_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per compared row: current minus base of each metric, and dau / base_dau."""
    rows = compared_rows(spark, folder)

    def delta(name: str):
        return F.try_subtract(digits_to_long(F.col(name)), digits_to_long(F.col("base_" + name)))

    base_dau = digits_to_long(F.col("base_dau"))
    ratio = F.when(base_dau != 0, digits_to_long(F.col("dau")).cast("double") / base_dau.cast("double"))
    return rows.select("app_id", "dt", "base_dt", delta("order_num").alias("d_order_num"),
                       delta("dau").alias("d_dau"), delta("deal_user_cnt").alias("d_deal_user_cnt"),
                       ratio.alias("dau_ratio"))


def unmatched_snapshot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Apps present on only one side of the comparison: app_id, side, n_records."""
    current, base = sides(spark, folder)
    return keys_on_one_side(current, base)


def flat_join_on_columns(spark: SparkSession, folder: str, on: Sequence[str] = ("app_id",)) -> DataFrame:
    """Join on the columns ``on``: each once, then current fields, then prefixed base fields."""
    current, base = sides(spark, folder)
    return flat_join(current, base, on)


def nested_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join on app_id keeping each side whole: lhs and rhs structs of the five fields."""
    current, base = sides(spark, folder)
    return nested_join(current.where(F.col("app_id").isNotNull()), base)


def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every conforming record of both days, duplicates kept, bound by column name."""
    current, base = sides(spark, folder)
    return union_all([current, base])


def field_at_position(spark: SparkSession, folder: str, index: int = 1) -> DataFrame:
    """The field at schema position ``index`` of each record of both days, as ``value``."""
    current, base = sides(spark, folder)
    return field_at(union_all([current, base]), index)


def add_declared_fields(spark: SparkSession, folder: str, names: Sequence[str] = ("where",)) -> DataFrame:
    """Current-day records extended with declared string fields, as null columns."""
    current, _ = sides(spark, folder)
    return add_fields(current, names)
