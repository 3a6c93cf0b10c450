"""JSON records in: strict decoding into string columns, JSON array files, column/value pairs.

Decoding is strict by default: a record must be exactly one JSON object holding every declared
field as a JSON string (exact key case, extra keys ignored). Rejected records keep their reason
(``malformed``, ``missing``, ``null``, ``not_string``) so a job can quarantine them instead of
failing or dropping them silently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsnap.functions.json import (
    FIELD_MAP,
    MALFORMED,
    MISSING,
    NULL,
    as_map,
    field_string,
    parse_array,
    parse_wrapped,
    reject_reason,
    unwrap,
    variant_kind,
)
from wordsnap.sources.tables import write_and_read

# The five string fields of a metric record, in their schema order.
METRIC_FIELDS = ("app_id", "order_num", "dau", "deal_user_cnt", "dt")


def inline_records(spark: SparkSession, texts: Sequence[str], column: str = "json") -> DataFrame:
    """A one-column DataFrame of JSON texts held in memory (small, driver-side inputs only)."""
    return spark.createDataFrame([(t,) for t in texts], f"{column} string")


def fenced(df: DataFrame, keep: Sequence[str], **exprs: Column) -> DataFrame:
    """Select ``keep`` plus ``exprs``, evaluated once per row behind a generator.

    The optimizer pushes filters below projections by inlining the projected expressions into
    the filter, which would re-run a JSON parse once per reference. A one-element ``inline``
    is a generator, which filters on its output never pass, so each expression runs once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def decode_objects(df: DataFrame, text: str, names: Sequence[str], keep: Sequence[str] = (),
                   reason: str = "reason", strict: bool = True) -> DataFrame:
    """Decode the JSON text column ``text`` into one string column per name.

    Output: ``keep`` columns, ``reason`` (null for a conforming record), then the fields. In strict
    mode the fields of a rejected record are null; in permissive mode every field that is present
    as a JSON string is kept whatever the reason.
    """
    clash = set(keep) & set(names)
    if clash:
        raise ValueError(f"kept columns clash with decoded fields: {sorted(clash)}")
    wrapped = fenced(df, keep, _wrapped=parse_wrapped(text))
    return _read_fields(fenced(wrapped, keep, _map=unwrap(F.col("_wrapped"), FIELD_MAP)), names, keep, reason, strict)


def _read_fields(mapped: DataFrame, names: Sequence[str], keep: Sequence[str], reason: str, strict: bool = True) -> DataFrame:
    """The named fields of ``_map``, and why a record fails; only failing records are looked at twice."""
    values = [f"_value{i}" for i in range(len(names))]
    read = fenced(mapped, [*keep, "_map"], **{v: field_string(F.col("_map"), n) for v, n in zip(values, names)})
    passes = reduce(and_, [F.col(v).isNotNull() for v in values])
    why = F.when(~passes, reject_reason(F.col("_map").isNull(), F.col("_map"), names))
    return read.select(*keep, why.alias(reason),
                       *[(F.when(passes, F.col(v)) if strict else F.col(v)).alias(n) for v, n in zip(values, names)])


def stage_outcomes(df: DataFrame, path: str, reason: str = "reason",
                   quarantine: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write decoded rows once, split by outcome, and return (accepted, rejected) readers.

    One pass over the input serves both the accepted rows and the rejected ones; readers of either
    side prune the other partition. With ``quarantine``, the rejected rows and their reasons also
    replace the Parquet table at that path.
    """
    outcome = F.when(F.col(reason).isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    staged = write_and_read(df.withColumn("outcome", outcome), path, ["outcome"])
    accepted = staged.where(F.col("outcome") == "accepted").drop("outcome", reason)
    rejected = staged.where(F.col("outcome") == "rejected").drop("outcome")
    if quarantine:
        rejected.write.mode("overwrite").parquet(quarantine)
    return accepted, rejected


def array_elements(arrays: DataFrame, body: str = "body", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per element of each body that is exactly one JSON array: keep, pos, element.

    ``element`` is a variant; bodies that are not one valid JSON array, and empty arrays, give
    no rows (see ``invalid_arrays``).
    """
    return arrays.select(*keep, F.posexplode(parse_array(body)).alias("pos", "element"))


def parsed_elements(arrays: DataFrame, keep: Sequence[str] = ("dt", "doc_id"), body: str = "body") -> DataFrame:
    """One row per element of each JSON array: ``keep``, ``malformed``, ``pos`` and ``fields``.

    ``fields`` maps the keys of an object to ``kind`` (the JSON type) and ``value`` (of strings only);
    it is null for elements that are no object. A body that is not one valid JSON array gives one row,
    with ``malformed`` true and no ``pos``; an empty array gives none.
    """
    parsed = fenced(arrays, keep, _elements=parse_array(body))
    items = parsed.select(*keep, F.col("_elements").isNull().alias("malformed"),
                          F.posexplode_outer("_elements").alias("pos", "_element"))
    items = items.where(F.col("malformed") | F.col("pos").isNotNull())
    held = F.when(variant_kind(F.col("_element")) == "OBJECT", F.col("_element"))

    def typed(_, value):
        kind = F.schema_of_variant(value)
        return F.struct(kind.alias("kind"), F.when(kind == "STRING", F.try_variant_get(value, "$", "string")).alias("value"))

    return items.select(*keep, "malformed", "pos", F.transform_values(as_map(held), typed).alias("fields"))


def day_schemas(elements: DataFrame) -> DataFrame:
    """Per ``dt``, the sorted keys (``names``) of the day's first record, from ``parsed_elements``.

    That is element 0 of the smallest ``doc_id`` whose array starts with an object. Days without one
    have no row.
    """
    heads = elements.where((F.col("pos") == 0) & F.col("fields").isNotNull())
    return heads.groupBy("dt").agg(F.min_by(F.array_sort(F.map_keys("fields")), "doc_id").alias("names"))


def invalid_arrays(arrays: DataFrame, body: str = "body", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The rows whose body is not exactly one JSON array, with reason ``malformed``."""
    parsed = fenced(arrays, keep, _elements=parse_array(body))
    return parsed.where(F.col("_elements").isNull()).select(*keep, F.lit(MALFORMED).alias("reason"))


def first_records(arrays: DataFrame, group: str = "dt", order: str = "doc_id",
                  body: str = "body") -> DataFrame:
    """Per group, the key list of element 0 of the lowest-``order`` body starting with an object.

    Output: ``group``, ``order`` of the chosen body, ``names`` (keys as written, in text order).
    Groups with no such body have no row. Keys first seen in later elements do not count.
    """
    heads = fenced(arrays, [group, order], _head=F.get(parse_array(body), 0)).where(variant_kind(F.col("_head")) == "OBJECT")
    chosen = heads.groupBy(group).agg(F.min_by(F.struct(order, "_head"), F.col(order)).alias("_first"))
    return chosen.select(group, F.col(f"_first.{order}").alias(order),
                         F.json_object_keys(F.to_json(F.col("_first._head"))).alias("names"))


def decode_elements(elements: DataFrame, names: Sequence[str], keep: Sequence[str],
                    element: str = "element", reason: str = "reason") -> DataFrame:
    """Strictly decode object elements (variants) into string columns, like ``decode_objects``."""
    return _read_fields(fenced(elements, keep, _map=as_map(F.col(element))), names, keep, reason)


def pairs_to_rows(records: DataFrame, pairs: str = "pairs", names: Sequence[str] = METRIC_FIELDS,
                  keep: Sequence[str] = ("record_id",), reason: str = "reason", complete: bool = False) -> DataFrame:
    """Turn a list of {column, value} pairs into one wide row of the named fields.

    Names match exactly. A null list, or a name given by more than one pair, rejects the record
    (``null_pairs`` / ``repeated_column``); a missing name or a null value gives a null field, or rejects
    the record (``missing`` / ``null``) if it must be ``complete``. Other names are ignored. Output:
    ``keep``, ``reason`` (null when accepted), then the fields.
    """
    def named(name: str):
        # A one-argument lambda: with two, Spark passes the element's index as the second.
        return lambda p: p.getField("column") == F.lit(name)

    matches = {n: F.filter(F.col(pairs), named(n)) for n in names}
    found = [F.size(m) for m in matches.values()]
    why = (F.when(F.col(pairs).isNull(), F.lit("null_pairs"))
           .when(reduce(or_, [n > 1 for n in found]), F.lit("repeated_column")))
    if complete:
        why = why.when(reduce(or_, [n == 0 for n in found]), F.lit(MISSING)).when(
            reduce(or_, [F.get(m, 0).getField("value").isNull() for m in matches.values()]), F.lit(NULL))
    values = [F.when(why.isNull(), F.get(m, 0).getField("value")).alias(n) for n, m in matches.items()]
    return records.select(*keep, why.alias(reason), *values)
