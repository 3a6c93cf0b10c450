"""Snapshot comparison: put each key's current and base records side by side.

The comparison is an inner equi-join on the key. Keys compare as exact strings, null keys never
match, and duplicate keys give every pairing (m current x n base rows) as intended. Adaptive
execution splits partitions by the bytes they read, which says nothing about the pairs they make, so
keys are split by their number of pairs here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsnap.functions.patterns import quoted


def check_prefix_collisions(names: Sequence[str], prefix: str) -> None:
    """Raise when a column and a prefixed twin (or two columns) share a name, ignoring case."""
    seen: dict[str, str] = {}
    for name in [*names, *[prefix + n for n in names]]:
        folded = name.lower()
        if folded in seen:
            raise ValueError(f"column name collision: {seen[folded]!r} and {name!r}; use another prefix")
        seen[folded] = name


def prefix_columns(df: DataFrame, prefix: str = "base_", exclude: Sequence[str] = ()) -> DataFrame:
    """Rename every column (except ``exclude``) to ``prefix + name``."""
    return df.select(*[F.col(quoted(c)).alias(c if c in exclude else prefix + c) for c in df.columns])


# Pairs of one key that a single task joins; keys with more are split.
PAIRS_PER_TASK = 1_000_000


def most_rows(df: DataFrame, keys: Sequence[str]) -> int:
    """How many rows the most frequent combination of ``keys`` has."""
    return df.groupBy(*[quoted(k) for k in keys]).count().agg(F.max("count")).first()[0] or 0


def split_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], pairs_per_task: int = PAIRS_PER_TASK,
               most_pairs: int | None = None) -> DataFrame:
    """Inner equi-join on ``keys`` (left name, right name) that splits keys by their number of pairs.

    If no key has more than ``pairs_per_task`` pairs, this is a plain join. That is known from
    ``most_pairs``, which no key of the caller's exceeds, or from the most frequent key of each side.
    Otherwise the keys of both sides are counted, and such a key is dealt over as many tasks as it needs:
    its left rows one by one, while its right rows are copied to each. Every pairing is still made exactly
    once. The counts are joined in, never collected, so there may be any number of such keys. Both sides
    are read more than once, so stage them if they are costly to make.

    Column names of the two sides must differ, except for keys of the same name, which appear once.
    """
    names = [f"__key{i}" for i in range(len(keys))]
    lefts, rights = [k[0] for k in keys], [k[1] for k in keys]
    twice = [r for le, r in keys if le == r]

    def keyed(side: DataFrame, columns: list[str]) -> DataFrame:
        return side.withColumns({k: F.col(quoted(c)) for c, k in zip(columns, names)})

    if most_pairs is None:
        most_pairs = most_rows(left, lefts) * most_rows(right, rights)
    if most_pairs <= pairs_per_task:
        return keyed(left, lefts).join(keyed(right, rights).drop(*twice), names).drop(*names)

    def counted(side: DataFrame, columns: list[str], name: str) -> DataFrame:
        return keyed(side, columns).groupBy(*names).agg(F.count("*").alias(name))

    tasks = F.ceil(F.col("__l") * F.col("__r") / F.lit(pairs_per_task)).cast("int")
    splits = (counted(left, lefts, "__l").join(counted(right, rights, "__r"), names)
              .select(*names, F.least(tasks, F.col("__l").cast("int")).alias("__tasks")).where("__tasks > 1"))
    n = F.coalesce("__tasks", F.lit(1))
    dealt = keyed(left, lefts).join(splits, names, "left").withColumn("__part", F.pmod(F.monotonically_increasing_id(), n).cast("int"))
    copied = keyed(right, rights).join(splits, names, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.drop("__tasks").join(copied.drop("__tasks", *twice), [*names, "__part"]).drop(*names, "__part")


def dealt_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, parts: int) -> DataFrame:
    """Inner equi-join that deals every key over ``parts`` tasks, without counting anything first.

    This is the form for streams, whose keys cannot be counted ahead. A left row goes to the part
    that its own hash names, so a replayed batch deals it alike; right rows are copied to every part.
    """
    dealt = left.withColumn("__part", F.pmod(F.xxhash64(*[F.col(quoted(c)) for c in left.columns]), F.lit(parts)))
    copied = right.withColumn("__part_of", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    same = (F.col(quoted(left_key)) == F.col(quoted(right_key))) & (F.col("__part") == F.col("__part_of"))
    return dealt.join(copied, same).drop("__part", "__part_of")


#: Tasks over which a stream's keys are dealt. The state holds so many copies of each base record.
STREAM_PARTS = 4


def compare_snapshots(current: DataFrame, base: DataFrame, key: str = "app_id",
                      prefix: str = "base_", pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Inner-join two snapshots on ``key`` into wide rows: current columns, then ``prefix`` twins.

    Both sides are read by column name; the base side may list its columns in another order
    and may carry columns the current side lacks (they are ignored). Keys with many pairs are split
    over several tasks (see ``split_join``, and ``dealt_join`` for streams).
    """
    names = current.columns
    check_prefix_collisions(names, prefix)
    twins = prefix_columns(base.select(*[quoted(n) for n in names]), prefix)
    keyed = current.where(F.col(quoted(key)).isNotNull())
    if current.isStreaming or base.isStreaming:
        joined = dealt_join(keyed, twins, key, prefix + key, STREAM_PARTS)
    else:
        joined = split_join(keyed, twins, [(key, prefix + key)], pairs_per_task)
    return joined.select(*[quoted(n) for n in names], *[quoted(prefix + n) for n in names])


def nested_join(current: DataFrame, base: DataFrame, key: str = "app_id",
                left: str = "lhs", right: str = "rhs") -> DataFrame:
    """Inner-join on ``key``, keeping each side whole as a struct column (``lhs``, ``rhs``)."""
    lhs = current.select(F.struct(*[quoted(c) for c in current.columns]).alias(left))
    rhs = base.select(F.struct(*[quoted(c) for c in base.columns]).alias(right))
    keyed = split_join(lhs.withColumn("__left", F.col(left)[key]), rhs.withColumn("__right", F.col(right)[key]),
                       [("__left", "__right")])
    return keyed.select(left, right)


def flatten_joined(nested: DataFrame, left: str = "lhs", right: str = "rhs",
                   prefix: str = "base_") -> DataFrame:
    """Turn ``(lhs, rhs)`` struct pairs into wide rows: lhs fields, then rhs fields prefixed."""
    left_fields = nested.schema[left].dataType.names
    right_fields = nested.schema[right].dataType.names
    check_prefix_collisions(left_fields, prefix)
    return nested.select(*[F.col(left)[f].alias(f) for f in left_fields],
                         *[F.col(right)[f].alias(prefix + f) for f in right_fields])


def flat_join(current: DataFrame, base: DataFrame, on: Sequence[str], prefix: str = "base_") -> DataFrame:
    """Inner-join on the columns ``on``: each join column once, other base columns prefixed."""
    on = list(on)
    rest = [c for c in current.columns if c not in on]
    base_rest = [c for c in base.columns if c not in on]
    check_prefix_collisions([*on, *rest], prefix)
    twins = base.select(*[quoted(c) for c in on],
                        *[F.col(quoted(c)).alias(prefix + c) for c in base_rest])
    cur = current
    for c in on:
        cur = cur.where(F.col(quoted(c)).isNotNull())
    joined = split_join(cur, twins, [(c, c) for c in on])
    return joined.select(*[quoted(c) for c in on], *[quoted(c) for c in rest],
                         *[quoted(prefix + c) for c in base_rest])


def keys_on_one_side(current: DataFrame, base: DataFrame, key: str = "app_id") -> DataFrame:
    """Keys present on only one side, with the number of records they have there.

    Output: key, side (``current_only`` / ``base_only``), n_records. Each side is reduced to
    one row per key before the full outer join, so no key's records are ever paired.
    """
    cur = current.groupBy(key).agg(F.count(F.lit(1)).alias("_n_cur"))
    bas = base.groupBy(key).agg(F.count(F.lit(1)).alias("_n_base"))
    both = cur.join(bas, key, "full_outer")
    return both.where(F.col("_n_cur").isNull() | F.col("_n_base").isNull()).select(
        key,
        F.when(F.col("_n_base").isNull(), F.lit("current_only")).otherwise(F.lit("base_only")).alias("side"),
        F.coalesce("_n_cur", "_n_base").alias("n_records"))
