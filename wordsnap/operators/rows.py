"""Row-shaping steps over compared snapshots: unions, projections, formulas, filters, samples."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from wordsnap.functions.patterns import digits_to_long, quoted, sample_index


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate collections by column name, keeping duplicates."""
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def field_at(df: DataFrame, index: int, alias: str = "value") -> DataFrame:
    """Project the field at ``index`` (from 0) of the row's schema order."""
    return df.select(df[index].alias(alias))


def conform_rows(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Present a DataFrame as rows of ``schema``, whatever order its columns and nested fields have.

    Columns, and the fields of structs, arrays and maps inside them, bind by name; extra ones are
    dropped and a missing one is null. Types may widen, as int to bigint does. Text is never read as a
    number: such a column, or a missing one that the schema declares NOT NULL, raises at once.
    """
    return df.to(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))


def add_fields(df: DataFrame, names: Sequence[str], data_type: str = "string") -> DataFrame:
    """Append declared fields as typed null columns; a name already present (any case) raises."""
    present = {c.lower() for c in df.columns}
    for name in names:
        if name.lower() in present:
            raise ValueError(f"declared field {name!r} already exists")
        present.add(name.lower())
    return df.withColumns({n: F.lit(None).cast(data_type) for n in names})


def split_formula(formula: str) -> tuple[str, str]:
    """``'z = x + y'`` into the new column's name and its Spark SQL expression.

    A name with blanks, dots or an equals sign stands in backquotes, as it would in SQL.
    """
    parts = re.fullmatch(r"\s*(?:`((?:[^`]|``)+)`|([^=`]*[^=`\s]))\s*=\s*(\S.*)", formula, re.DOTALL)
    if not parts:
        raise ValueError(f"formula must look like 'name = expression': {formula!r}")
    quoted, plain, expression = parts.groups()
    return plain if quoted is None else quoted.replace("``", "`"), expression.strip()


def strip_where(predicate: str) -> str:
    """A predicate without a leading ``where`` keyword."""
    return re.sub(r"\A\s*where\b", "", predicate, flags=re.IGNORECASE).strip()


def derive_and_filter(df: DataFrame, formula: str | None, predicate: str | None,
                      numeric: Sequence[str] = ()) -> DataFrame:
    """Add a column from ``formula`` then keep rows where ``predicate`` holds.

    Both are Spark SQL expressions over the wide row. The fields are strings, so inside both the
    columns in ``numeric`` stand for their numbers (digits only, else null). Spark binds the names, so
    literals, quoted names, functions and lambdas mean what they mean in SQL. The rows that come
    out hold every field as it was. A comparison with a null is not true, and drops the row.

    Numbers calculate with more digits than 64 bits hold. A whole result of the formula is a long, or
    null if it does not fit one; a fraction is a double; any other type stays as the expression has it.
    """
    stored = "__stored_row"
    readings = {c: digits_to_long(F.col(quoted(c))).cast("decimal(20,0)") if c in numeric else F.col(quoted(c))
                for c in df.columns}
    out = df.select(F.struct(*[quoted(c) for c in df.columns]).alias(stored), *[c.alias(n) for n, c in readings.items()])
    result = {c: F.col(stored)[c] for c in df.columns}
    if formula:
        name, expression = split_formula(formula)
        out = out.withColumn(name, F.expr(expression))
        made = out.schema[name].dataType
        if isinstance(made, DecimalType):
            out = out.withColumn(name, F.col(quoted(name)).cast("double") if made.scale else F.col(quoted(name)).try_cast("bigint"))
        # A formula may replace a column, whose name Spark reads in any case.
        result[next((c for c in df.columns if c.lower() == name.lower()), name)] = F.col(quoted(name))
    if predicate:
        out = out.where(F.coalesce(F.expr(strip_where(predicate)), F.lit(False)))
    return out.select(*[c.alias(n) for n, c in result.items()])


def sample_field(df: DataFrame, key: str, seed: int = 42, cols: Sequence[str] | None = None) -> DataFrame:
    """Pick one repeatable pseudo-random field of each row, chosen by a seeded hash of ``key``.

    Adds ``field_index`` (0-based position in ``cols``, default all columns) and ``field_value``.
    """
    cols = list(cols or df.columns)
    index = sample_index(F.col(key), seed, len(cols))
    values = F.array(*[F.col(c).cast("string") for c in cols])
    return df.withColumn("field_index", index).withColumn(
        "field_value", F.get(values, F.col("field_index")))


def last_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                   value: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple in each group, reduced with a partial aggregate.

    ``max(struct(order..., value...))`` combines map-side, so a hot group costs one row per task
    in the shuffle rather than all of its rows.
    """
    best = F.max(F.struct(*[F.col(c) for c in [*order, *value]])).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col("_best")[c].alias(c) for c in [*order, *value]])


def map_elements(df: DataFrame, column: str, fn: Callable[[object], object], return_type: DataType | str,
                 alias: str | None = None) -> DataFrame:
    """Apply a one-to-one Python function to a column; its result replaces the column, or becomes ``alias``.

    ``fn`` gets each value, nulls too, and returns one of ``return_type``. A function of several
    columns takes a struct of them. Prefer a built-in column expression; this is for logic that has none.
    """
    return df.withColumn(alias or column, F.udf(fn, return_type, useArrow=True)(F.col(quoted(column))))


class RowProcessor(Protocol):
    """What ``process_rows`` runs: a class whose objects take rows and emit rows."""

    def process(self, row: Row) -> Iterable[tuple]:
        """The rows to emit for ``row``: none, one or many, each a tuple in the order of the schema."""

    def teardown(self) -> None:
        """Called once for each object, after its last row or after an error."""


def process_rows(df: DataFrame, processor: Callable[..., RowProcessor], schema: StructType | str,
                 settings: Mapping[str, object] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Run every row through a user's processor; each emitted row follows the ``keep`` columns of its input.

    Every task makes one object, ``processor(**settings)``, gives it the task's rows one by one, and
    calls its ``teardown`` at the end, also if a row or the task has failed. Nothing is held but the
    batch at hand, and rows that emit nothing disappear.
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    clash = {c.lower() for c in keep} & {c.lower() for c in schema.names}
    if clash:
        raise ValueError(f"kept columns clash with the processor's: {sorted(clash)}")

    class Step:
        def __init__(self) -> None:
            self.processor = processor(**(settings or {}))

        def eval(self, row: Row) -> Iterable[tuple]:
            yield from self.processor.process(row)

        def cleanup(self) -> None:
            self.processor.teardown()

    packed = df.select(*[quoted(c) for c in keep], F.struct(*[quoted(c) for c in df.columns]).alias("__row"))
    emitted = F.udtf(Step, returnType=schema, useArrow=True)(F.col("__row").outer())
    return packed.lateralJoin(emitted).select(*[quoted(c) for c in [*keep, *schema.names]])


def report(*parts: Column | str) -> Column:
    """Concatenate text parts (strings are literals) into one report column."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])

