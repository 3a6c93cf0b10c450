"""Mixing sources to target weights by subset sums over document lengths.

Every source gets a word budget. Whole passes over the source use up most of it; what remains is
fitted by choosing how many documents of each exact length to take once more, with a bounded
knapsack over the lengths. Which documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsnap.llm.spans import WORD, SetAside
from wordsnap.llm.steps import staged

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Words left over by proportional counts that the knapsack fits exactly.
KNAPSACK_WORDS = 65_536
#: Parts in which the documents of one source and length are counted side by side.
PARTS = 256


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``.

    The lengths are distinct and positive, and all documents together hold at least ``budget``.
    Each length first gives its proportional share, rounded down, so the choice resembles the
    source. A bounded knapsack then fits what is left, as closely as the lengths allow from below.
    """
    total = int((lengths * counts).sum())
    if not total:
        return np.zeros(len(lengths), np.int64)
    share = min(budget, total) / total
    taken = np.minimum(np.floor(counts * share).astype(np.int64), counts)
    left = min(budget, total) - int((taken * lengths).sum())
    for i in np.argsort(taken - counts * share, kind="stable"):
        if left <= KNAPSACK_WORDS:
            break
        if taken[i] < counts[i] and lengths[i] <= left:
            taken[i] += 1
            left -= int(lengths[i])
    if left < 0:  # the shares were rounded in floating point
        return taken
    return taken + knapsack(lengths, counts - taken, left)


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Counts of each length whose sum is the largest one that does not exceed ``budget``."""
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    first = np.zeros(budget + 1, np.int64)
    items: list[tuple[int, int]] = []
    for i in np.flatnonzero((counts > 0) & (lengths <= budget)):
        copies, step = min(int(counts[i]), budget // int(lengths[i])), 1
        while copies and not reached[budget]:
            step = min(step, copies)
            weight = step * int(lengths[i])
            new = np.flatnonzero(reached[:budget + 1 - weight] & ~reached[weight:]) + weight
            first[new] = len(items)
            reached[new] = True
            items.append((int(i), step))
            copies -= step
            step *= 2
    chosen = np.zeros(len(lengths), np.int64)
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, step = items[first[at]]
        chosen[i] += step
        at -= step * int(lengths[i])
    return chosen


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """The word budget ``target`` of each source; ``sizes`` has ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn, and all budgets together
    come to the size of all sources. A budget stops at ``most`` times its source's size; what it
    leaves goes to the others by weight. With the sources in the order in which they reach their
    limits, that is the first at which the level of all later ones stays below its own limit.
    There is one row for each source here, and one task orders them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(order) - 1) % len(weights)
    limit = (most * F.col("source_size")).cast("double")
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
              .withColumn("limit", limit).withColumn("until", F.col("limit") / F.col("weight")))
    rising = Window.orderBy("until", F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    free = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("at", F.struct(F.row_number().over(rising), (free / rest).alias("level")))
    first = F.min(F.when(F.col("at.level") <= F.col("until"), F.col("at"))).over(everyone)
    level = level.withColumn("level", first["level"])
    return level.select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))


def planned_mix(docs: DataFrame, given: SetAside, weights: tuple[float, ...], most: int, seed: int) -> DataFrame:
    """The columns set aside as ``given``, with ``size``, ``source_size``, ``target`` and ``times``."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select(*given.columns, F.col("doc_id").alias("doc_id"), F.col("source").alias("source"), size.alias("size"), order.alias("_order"),
                        F.pmod(order, F.lit(PARTS)).cast("int").alias("_part"), _source_key().alias("_key"))
    counts = staged(sized.groupBy("source", "size", "_part").agg(F.count("*").alias("_n")), "mixture")
    lengths = counts.groupBy("source", "size").agg(F.sum("_n").alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    budgets = staged(source_targets(sizes, weights, most).withColumn("_passes", passes).withColumn(
        "_budget", F.round(F.col("target") - F.col("_passes") * F.col("source_size")).cast("long")), "mixture")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        chosen = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), int(group["_budget"].iloc[0]))
        return group.assign(_chosen=chosen)[["source", "size", "_chosen"]]

    chosen = (lengths.where("size > 0").join(budgets, lengths["source"].eqNullSafe(budgets["source"]))
              .select(lengths["source"], "size", "n", "_budget")
              .groupBy("source").applyInPandas(choose, "source string, size long, _chosen long"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("source", "size").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    picks = _same_source(counts.withColumn("_before", before), chosen, "size").withColumn(
        "_quota", F.coalesce(F.col("_chosen"), F.lit(0)) - F.col("_before"))
    picks = _same_source(picks.select("source", "size", "_part", "_quota"), budgets).withColumn("_key", _source_key()).drop("source")
    # The join deals the texts out by the columns that the ranks need too, so they move once.
    planned = sized.join(staged(picks, "mixture"), ["_key", "size", "_part"])
    rank = F.row_number().over(Window.partitionBy("_key", "size", "_part").orderBy("_order", "doc_id"))
    return planned.withColumn("times", F.col("_passes") + (rank <= F.col("_quota")).cast("long"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``times`` and ``taken``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns stay, but for those that share a
    name, in any case, with the added ones. ``size`` counts the words of the text, none for a null. ``times``
    is how often the mix takes the document, and ``taken`` the words that this makes. Documents
    without words are taken as often as the whole source. Equal rows and seeds give equal results.
    """
    given = SetAside(docs)
    plan = planned_mix(docs, given, weights, most, seed)
    added = ["size", "source_size", "target", "times"]
    return plan.select(*given.restored(*added, "taken"), *added, (F.col("size") * F.col("times")).alias("taken"))


def _source_key() -> Column:
    """The source as a string that is never null."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _same_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on ``source``, where null equals null, and on ``keys``."""
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in ("source", *keys)})
    same = F.col("source").eqNullSafe(F.col("_right_source"))
    for key in keys:
        same = same & (F.col(key) == F.col(f"_right_{key}"))
    return left.join(right, same, "left").drop(*(f"_right_{c}" for c in ("source", *keys)))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """The mix itself: each of ``docs`` as many times as it is taken, with all its own columns and values."""
    given = SetAside(docs)
    plan = planned_mix(docs, given, weights, most, seed).where("times > 0")
    return plan.withColumn("_copy", F.explode(F.expr("sequence(1, times)"))).select(*given.restored())


def mixed_sources(spark, sf_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` a mix of all sources takes."""
    plan = mix_plan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "times")
