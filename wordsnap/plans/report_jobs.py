"""Reports over the requested comparisons and over every day: totals, restated figures, unusual days.

A day's record of an app is the one loaded last among those whose own ``dt`` is that day, then the one with the
greatest ``rec_id``. Records are reduced to it before anything is joined, so an app that is delivered very often
weighs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordsnap.functions.patterns import digits_to_long
from wordsnap.operators.rows import last_per_group
from wordsnap.plans.metric_jobs import MAX_BROADCAST_RUNS, decoded_metrics, metric_lines, runs_table
from wordsnap.session import new_work_dir
from wordsnap.sources.tables import broadcast_if_small, read_table, write_and_read

METRICS = ("order_num", "dau", "deal_user_cnt")

#: The year that record days (MMDD) belong to.
YEAR = 2026
#: Days before a day that it is compared with.
TRAILING_DAYS = 7


def loaded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every conforming metric line: its five fields, rec_id and loaded_at."""
    lines = metric_lines(spark, folder, columns=("rec_id", "dt", "json", "loaded_at"))
    return decoded_metrics(lines, keep=("rec_id", "loaded_at")).where(F.col("reason").isNull()).drop("reason")


def latest_users(spark: SparkSession, folder: str) -> DataFrame:
    """The daily active users of each day and app as a number, or null if the record holds none: dt, app_id, dau."""
    latest = last_per_group(loaded_records(spark, folder), ["dt", "app_id"], ["loaded_at", "rec_id"], ["dau"])
    return latest.select("dt", "app_id", digits_to_long("dau").alias("dau"))


def summarize_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One line for every requested comparison, also for those without data.

    Returns run_id, n_both (apps on both days), n_new (only on the current day), n_gone (only on the base day), and dau
    and base_dau, the daily active users of each day summed over the apps that have a number on both.
    """
    users = write_and_read(latest_users(spark, folder), new_work_dir(spark, "summarize_runs"))
    runs = runs_table(spark, folder)
    wanted = broadcast_if_small(runs, MAX_BROADCAST_RUNS)

    def side(day: str, name: str) -> DataFrame:
        return users.join(wanted, users["dt"] == wanted[day]).select("run_id", "app_id", F.struct("dau").alias(name))

    sides = side("curr_dt", "current").unionByName(side("base_dt", "base"), allowMissingColumns=True)
    apps = sides.groupBy("run_id", "app_id").agg(F.max("current").alias("current"), F.max("base").alias("base"))
    on_current, on_base = F.col("current").isNotNull(), F.col("base").isNotNull()
    both_count = F.col("current.dau").isNotNull() & F.col("base.dau").isNotNull()

    def total(side: str) -> Column:
        return F.sum(F.when(both_count, F.col(f"{side}.dau").cast("decimal(20,0)")))

    sums = apps.groupBy("run_id").agg(
        F.count_if(on_current & on_base).alias("n_both"), F.count_if(~on_base).alias("n_new"), F.count_if(~on_current).alias("n_gone"),
        total("current").alias("dau"), total("base").alias("base_dau"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_both", "n_new", "n_gone")]
    totals = [F.coalesce(c, F.lit(0)).cast("decimal(38,0)").alias(c) for c in ("dau", "base_dau")]
    return runs.select("run_id").join(sums, "run_id", "left").select("run_id", *counts, *totals)


def restated_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of requested comparisons that read otherwise today than when they were requested.

    Returns run_id, app_id, field, first_value and first_base_value (as of the request), value and base_value (as of
    now). An app that could not be compared at first has all its fields listed, with null first values.
    """
    runs = read_table(spark, folder, "comparison_runs", ["run_id", "curr_dt", "base_dt", "requested_at"])
    days = F.array(F.struct(F.lit(True).alias("is_current"), F.col("curr_dt").alias("day")),
                   F.struct(F.lit(False).alias("is_current"), F.col("base_dt").alias("day")))
    days = broadcast_if_small(runs.select("run_id", "requested_at", F.inline(days)), 2 * MAX_BROADCAST_RUNS)
    records = loaded_records(spark, folder)
    read = records.join(days, records["dt"] == days["day"])
    record = F.struct("loaded_at", "rec_id", *METRICS)
    known = F.col("loaded_at") <= F.col("requested_at")

    def latest(is_current: Column, name: str) -> list[Column]:
        return [F.max(F.when(is_current, record)).alias(name), F.max(F.when(is_current & known, record)).alias(f"first_{name}")]

    # The latest records then and now come from one aggregation, whatever the number of corrections.
    apps = read.groupBy("run_id", "app_id").agg(*latest(F.col("is_current"), "current"), *latest(~F.col("is_current"), "base"))
    apps = apps.where(F.col("current").isNotNull() & F.col("base").isNotNull())
    at_first = F.col("first_current").isNotNull() & F.col("first_base").isNotNull()
    fields = F.array(*[F.struct(
        F.lit(m).alias("field"), F.when(at_first, F.col("first_current")[m]).alias("first_value"),
        F.when(at_first, F.col("first_base")[m]).alias("first_base_value"), F.col("current")[m].alias("value"),
        F.col("base")[m].alias("base_value")) for m in METRICS])
    restated = F.filter(fields, lambda f: ~f["first_value"].eqNullSafe(f["value"]) | ~f["first_base_value"].eqNullSafe(f["base_value"]))
    return apps.select("run_id", "app_id", F.inline(restated))


def compare_with_trailing_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each app's daily active users next to their mean over the seven calendar days before.

    Returns app_id, dt, dau, n_days (earlier days with a number), base_dau (their mean) and ratio (null if the mean is 0).
    Days without a number, or that are no date of ``YEAR``, are left out, and so is a day with none before it.
    """
    is_day = F.col("dt").rlike(r"\A[0-9]{4}\z")
    date = F.when(is_day, F.try_to_date(F.concat(F.lit(f"{YEAR}"), F.col("dt")), "yyyyMMdd"))
    users = latest_users(spark, folder).withColumn("day", F.unix_date(date)).where(F.col("day").isNotNull() & F.col("dau").isNotNull())
    before = Window.partitionBy("app_id").orderBy("day").rangeBetween(-TRAILING_DAYS, -1)
    based = users.withColumns({"n_days": F.count("dau").over(before).cast("int"),
                               "total": F.sum(F.col("dau").cast("decimal(20,0)")).over(before).cast("double")}).where("n_days > 0")
    based = based.withColumn("base_dau", F.col("total") / F.col("n_days"))
    return based.select("app_id", "dt", "dau", "n_days", "base_dau", F.try_divide("dau", "base_dau").alias("ratio"))
