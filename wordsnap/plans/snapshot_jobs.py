"""Jobs over snapshot files (``snapshot_arrays``: one JSON array per file) and over records
given as column/value pairs (``pair_records``).

The comparison job reads a day's snapshot the way the files are meant to be read: the schema is
the key set of the day's first record (element 0 of its lowest-numbered file that starts with
an object), and every element must hold each schema key as a JSON string.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsnap.functions.json import MALFORMED, MISSING, NOT_STRING, NULL
from wordsnap.functions.patterns import quoted
from wordsnap.operators.joins import check_prefix_collisions, split_join
from wordsnap.operators.joins import compare_snapshots as join_snapshots
from wordsnap.operators.rows import derive_and_filter
from wordsnap.plans.metric_jobs import BASE_DAY, CURRENT_DAY, MAX_BROADCAST_RUNS, NUMERIC_COLUMNS, runs_table
from wordsnap.session import new_work_dir
from wordsnap.sources.records import (
    METRIC_FIELDS,
    day_schemas,
    decode_elements,
    fenced,
    first_records,
    pairs_to_rows as decode_pairs,
    parse_array,
    parsed_elements,
    stage_outcomes,
)
from wordsnap.sources.tables import broadcast_if_small, read_table, write_and_read

#: Days whose schemas are sent to every executor at most; with more of them, both sides are shuffled.
MAX_BROADCAST_DAYS = 10_000

NOT_OBJECT = "not_object"


class MissingFirstRecord(ValueError):
    """The current day has no snapshot file starting with an object, so no schema."""


def snapshot_files(spark: SparkSession, folder: str, days: list[str] | None = None) -> DataFrame:
    """Rows of ``snapshot_arrays`` (doc_id, path, dt, body), optionally for some days only."""
    df = read_table(spark, folder, "snapshot_arrays", ["doc_id", "path", "dt", "body"])
    return df.where(F.col("dt").isin(days)) if days is not None else df


def split_json_arrays(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """One row per element of each file's JSON array: doc_id, pos, element (JSON text).

    Files whose body is not exactly one JSON array replace the table at ``quarantine``, with doc_id, path and reason.
    """
    parsed = fenced(snapshot_files(spark, folder), ["doc_id", "path"], _elements=parse_array("body"))
    rows = parsed.select(
        "doc_id", "path",
        F.when(F.col("_elements").isNull(), F.lit(MALFORMED)).alias("reason"),
        F.posexplode_outer("_elements").alias("pos", "_element"))
    rows = rows.where(F.col("reason").isNotNull() | F.col("pos").isNotNull()).select(
        "doc_id", "path", "reason", F.col("pos").cast("int").alias("pos"),
        F.to_json("_element").alias("element"))
    accepted, _ = stage_outcomes(rows, new_work_dir(spark, "split_json_arrays"), quarantine=quarantine)
    return accepted.select("doc_id", "pos", "element")


def first_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the key names of the day's first record: dt, name."""
    firsts = first_records(snapshot_files(spark, folder))
    return firsts.select("dt", F.explode("names").alias("name"))


def staged_elements(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Every element of the snapshot files with its typed fields, parsed once and written."""
    return write_and_read(parsed_elements(snapshot_files(spark, folder)), new_work_dir(spark, job))


def schema_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, keys that differ from the first-record schema, and how many objects they touch.

    kind ``extra``: a key outside the schema, n_records = objects holding it. kind ``missing``: a
    schema key, n_records = objects lacking it. Counted over every object element of the day.
    """
    elements = staged_elements(spark, folder, "schema_drift_keys")
    schemas = broadcast_if_small(day_schemas(elements), MAX_BROADCAST_DAYS)
    keys = F.map_keys("fields")

    def named(names: Column, kind: str) -> Column:
        return F.transform(names, lambda name: F.struct(name.alias("name"), F.lit(kind).alias("kind")))

    drift = F.concat(named(F.array_except(keys, "names"), "extra"), named(F.array_except("names", keys), "missing"))
    objects = elements.where(F.col("fields").isNotNull()).join(schemas, "dt")
    return objects.select("dt", F.inline(drift)).groupBy("dt", "name", "kind").agg(F.count("*").alias("n_records"))


def quarantine_summary_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """What strict decoding rejects of the snapshot files: dt, reason, n_rejected, n_files.

    A file that is not one valid JSON array is one ``malformed`` item. Elements are judged by the
    keys of their day's first record: ``not_object``, ``missing``, ``null`` or ``not_string``, the first
    that applies. On days without a first record objects pass.
    """
    elements = staged_elements(spark, folder, "quarantine_summary_arrays")
    schemas = broadcast_if_small(day_schemas(elements), MAX_BROADCAST_DAYS)

    def any_kind(test: Callable[[Column], Column]) -> Column:
        return F.exists("names", lambda name: test(F.element_at("fields", name)["kind"]))

    reason = (F.when(F.col("malformed"), MALFORMED).when(F.col("fields").isNull(), NOT_OBJECT)
              .when(any_kind(lambda kind: kind.isNull()), MISSING)
              .when(any_kind(lambda kind: kind == "VOID"), NULL)
              .when(any_kind(lambda kind: kind != "STRING"), NOT_STRING))
    rejected = elements.join(schemas, "dt", "left").select("dt", "doc_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    per_file = rejected.groupBy("dt", "reason", "doc_id").agg(F.count("*").alias("n"))
    return per_file.groupBy("dt", "reason").agg(F.sum("n").alias("n_rejected"), F.count("*").alias("n_files"))


def compare_array_runs(elements: DataFrame, runs: DataFrame, unusable: str, key: str = "app_id") -> DataFrame:
    """Every comparison of ``runs`` over ``parsed_elements``, each by its own current day's schema.

    Returns ``run_id``, the key, and ``fields``: name, value and base value of each schema key, sorted by
    name. Records that lack a schema key, or hold no string there, are left out. Runs whose current day
    has no first record (``no_first_record``), or one without the key (``no_key``), are written to the
    Parquet table at ``unusable`` with that reason, and give no rows.
    """
    schemas = day_schemas(elements).withColumnRenamed("dt", "curr_dt")
    reason = F.when(F.col("names").isNull(), "no_first_record").when(~F.array_contains("names", key), "no_key")
    planned = runs.join(schemas, "curr_dt", "left").select("run_id", "curr_dt", "base_dt", "names", reason.alias("reason"))
    planned = write_and_read(planned, new_work_dir(runs.sparkSession, "planned_runs"))
    planned.where(F.col("reason").isNotNull()).drop("names").write.mode("overwrite").parquet(unusable)
    usable = broadcast_if_small(planned.where(F.col("reason").isNull()), MAX_BROADCAST_RUNS)
    objects = elements.where(F.col("fields").isNotNull()).select("dt", "fields")
    values = F.transform("names", lambda name: F.element_at("fields", name)["value"])

    def side(day: str) -> DataFrame:
        rows = objects.join(usable, objects["dt"] == usable[day])
        rows = rows.select("run_id", F.element_at("fields", F.lit(key))["value"].alias(key), "names", values.alias("values"))
        return rows.where(~F.exists("values", lambda value: value.isNull()))

    base = side("base_dt").select(F.col("run_id").alias("_run"), F.col(key).alias("_key"), F.col("values").alias("_values"))
    joined = split_join(side("curr_dt"), base, [("run_id", "_run"), (key, "_key")])
    fields = F.transform("names", lambda name, i: F.struct(
        name.alias("name"), F.get("values", i).alias("value"), F.get("_values", i).alias("base_value")))
    return joined.select("run_id", key, fields.alias("fields"))


def compare_snapshot_arrays_many_runs(spark: SparkSession, folder: str, unusable: str | None = None) -> DataFrame:
    """Every comparison requested in ``comparison_runs`` over the snapshot files, in one job.

    Returns run_id, app_id and fields; see ``compare_array_runs``. ``unusable`` is where runs without a
    usable schema are reported.
    """
    elements = staged_elements(spark, folder, "compare_snapshot_arrays_many_runs")
    return compare_array_runs(elements, runs_table(spark, folder), unusable or new_work_dir(spark, "unusable_runs"))


def ordered_schema(names: list[str]) -> list[str]:
    """Schema keys in output order: the usual metric fields first, in their order, then the rest."""
    known = [n for n in METRIC_FIELDS if n in names]
    return known + [n for n in names if n not in METRIC_FIELDS]


def compare_array_files(files: DataFrame, current_day: str, base_day: str, names: Sequence[str] | None = None,
                        **options) -> DataFrame:
    """Compare two days of JSON array files held as rows: ``doc_id``, ``path``, ``dt``, ``body``.

    The fields are ``names`` or, by default, the keys of the current day's first record; raises
    ``MissingFirstRecord`` when there is none. ``options`` are those of ``compare_elements``.
    """
    if names is None:
        first = first_records(files.where(F.col("dt") == current_day)).select("names").collect()
        if not first:
            raise MissingFirstRecord(f"no first record for day {current_day}")
        names = ordered_schema(list(first[0]["names"]))
    parsed = fenced(files, ["path", "dt"], _elements=parse_array("body"))
    elements = parsed.select("path", "dt", F.col("_elements").isNull().alias("malformed"),
                             F.posexplode_outer("_elements").alias("pos", "element"))
    return compare_elements(elements.where(F.col("malformed") | F.col("pos").isNotNull()), current_day, base_day, names, **options)


def compare_elements(elements: DataFrame, current_day: str, base_day: str, names: Sequence[str], key: str = "app_id",
                     prefix: str = "base_", formula: str | None = None, predicate: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Compare two days of array elements (``path``, ``dt``, ``pos``, ``element``, ``malformed``), joined on ``key``.

    Raises ``ValueError`` when a column and a prefixed twin collide (ignoring case). ``formula`` then adds
    a column and ``predicate`` filters, both with metrics as numbers. Malformed files and non-conforming
    elements replace the table at ``quarantine``, with path, position and reason.
    """
    if key not in names:
        raise ValueError(f"key {key!r} is not in the schema {names}")
    check_prefix_collisions(names, prefix)
    # Bookkeeping columns carry a double-underscore prefix so they never meet a schema key.
    keep = ["__path", "__file_dt", "__pos"]
    elements = elements.select(F.col("path").alias("__path"), F.col("dt").alias("__file_dt"), F.col("pos").alias("__pos"), "element")
    decoded = decode_elements(elements, names, keep=keep, reason="__reason")
    fields = [F.col(quoted(n)) for n in names]
    accepted, _ = stage_outcomes(decoded, new_work_dir(elements.sparkSession, "compare_snapshots"), reason="__reason", quarantine=quarantine)
    current, base = (accepted.where(F.col("__file_dt") == day).select(*fields) for day in (current_day, base_day))
    compared = join_snapshots(current, base, key, prefix)
    if not formula and not predicate:
        return compared
    return derive_and_filter(compared, formula, predicate, numeric=[c for c in NUMERIC_COLUMNS if c in compared.columns])


def compare_snapshots(spark: SparkSession, folder: str, current_day: str = CURRENT_DAY,
                      base_day: str = BASE_DAY, **options) -> DataFrame:
    """Compare the current day's snapshot files with the base day's, joined on app_id.

    The schema comes from the current day's first record. ``options`` are those of ``compare_array_files``.
    """
    files = snapshot_files(spark, folder, [current_day, base_day])
    return compare_array_files(files, current_day, base_day, **options)


def pairs_to_rows(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Records given as column/value pairs as wide rows: record_id and the five fields.

    Records with a null list or a repeated field name replace the table at ``quarantine``, with record_id and reason.
    """
    records = read_table(spark, folder, "pair_records", ["record_id", "pairs"])
    decoded = decode_pairs(records)
    accepted, _ = stage_outcomes(decoded, new_work_dir(spark, "pairs_to_rows"), quarantine=quarantine)
    return accepted.select("record_id", *METRIC_FIELDS)


def decoded_pair_records(spark: SparkSession, folder: str, day: str) -> DataFrame:
    """Accepted column/value records of a day's files as rows of the five fields (no side tables)."""
    records = read_table(spark, folder, "pair_records", ["record_id", "dt", "pairs"]).where(F.col("dt") == day)
    return decode_pairs(records.drop("dt")).where(F.col("reason").isNull()).select(*METRIC_FIELDS)


def compare_pair_records(spark: SparkSession, folder: str, current_day: str = CURRENT_DAY,
                         base_day: str = BASE_DAY) -> DataFrame:
    """Compare snapshots delivered as column/value pairs: decode, then join on app_id.

    A record belongs to the day of the table's ``dt`` column; its own ``dt`` field may differ.
    """
    return join_snapshots(decoded_pair_records(spark, folder, current_day), decoded_pair_records(spark, folder, base_day))


def rejected_pair_records(spark: SparkSession, folder: str) -> DataFrame:
    """Column/value records that cannot be decoded, by day and reason: dt, reason, n_records."""
    def is_repeated(name: str) -> Column:
        return F.size(F.filter("pairs", lambda pair: pair["column"] == name)) > 1

    repeated = F.greatest(*map(is_repeated, METRIC_FIELDS))
    reason = F.when(F.col("pairs").isNull(), "null_list").when(repeated, "repeated_column")
    records = read_table(spark, folder, "pair_records", ["dt", "pairs"]).select("dt", reason.alias("reason"))
    return records.where(F.col("reason").isNotNull()).groupBy("dt", "reason").agg(F.count("*").alias("n_records"))
