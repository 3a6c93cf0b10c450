"""Quality rules whose thresholds follow the data: one for each language, source and measure.

The measures of all documents go into mergeable quantile sketches: counts of values by logarithmic
bins, each 2% wide. Sketches of sources add up to that of their language, which stands in for
sources with few documents. Counting is exact, so equal input gives equal thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsnap.llm.spans import words
from wordsnap.llm.steps import staged

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
#: Relative width of a sketch's bins, and the value under which all values share one bin.
BIN_WIDTH, LEAST_VALUE = 1.02, 1e-3
#: Documents that a source's own thresholds need.
LEAST_DOCUMENTS = 200
#: Each measure, and the distance above its median at least left free in a uniform source: what a
#: clean text may have without being like its neighbours.
MEASURES = {"symbols_per_word": 0.25, "chars_per_word": 2.0, "dup_line_share": 0.5}
#: A document fails above the upper quartile by more than so many interquartile ranges.
FENCE = 4.0


def window_hashes(own: Column) -> Column:
    """A 64-bit hash of each window of five words in an array of words; none if it has one window."""
    last = F.size(own) - WINDOW_WORDS
    hashes = F.transform(F.sequence(F.lit(0), last),
                         lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(WINDOW_WORDS))))
    return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(hashes)


def text_measures(docs: DataFrame) -> DataFrame:
    """The counts of each of ``docs``: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_lines`` and ``n_repeat_words``, beside ``doc_id``, ``lang`` and ``source``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "lang", "source", words(F.col("text")).alias("words"), lines.alias("lines"),
                        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    hashed = split.select(
        "doc_id", "lang", "source", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        window_hashes(F.col("words")).alias("windows"))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    pairs = F.when(some, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ranked = hashed.select("*", pairs.alias("ranked")).drop("windows")
    twice = F.filter("ranked", lambda x, i: (F.get("ranked", i - 1)["h"] == x["h"]) | (F.get("ranked", i + 1)["h"] == x["h"]))
    starts = ranked.select("*", F.sort_array(F.transform(twice, lambda x: x["i"])).alias("starts")).drop("ranked")
    covered = F.aggregate("starts", F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n")), lambda state, i: F.struct(
        i.alias("last"), (state["n"] + F.least(i - state["last"], F.lit(WINDOW_WORDS))).alias("n")), lambda state: state["n"])
    return starts.select("*", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).drop("starts")


def quantile_sketches(measured: DataFrame) -> DataFrame:
    """Counts by ``lang``, ``source``, ``measure`` and bin, for the values in the map ``measures``."""
    value = F.greatest(F.col("value"), F.lit(LEAST_VALUE))
    return (measured.select("lang", "source", F.explode("measures").alias("measure", "value"))
            .groupBy("lang", "source", "measure", F.floor(F.log(value / LEAST_VALUE) / F.log(F.lit(BIN_WIDTH))).alias("bin"))
            .agg(F.count("*").alias("n")))


def quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """``n``, ``q1``, ``q2`` and ``q3`` of each group of ``keys``, whose sketches are merged by adding."""
    merged = sketches.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))
    below = F.sum("n").over(Window.partitionBy(*keys).orderBy("bin"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    value = F.when(F.col("bin") > 0, LEAST_VALUE * F.pow(F.lit(BIN_WIDTH), F.col("bin") + 0.5)).otherwise(0.0)
    ranked = merged.select(*keys, "n", value.alias("value"), (below / total).alias("rank"))
    quantile = lambda q: F.min(F.when(F.col("rank") >= q, F.col("value")))
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), quantile(0.25).alias("q1"), quantile(0.5).alias("q2"),
                                     quantile(0.75).alias("q3"))


def thresholds(sketches: DataFrame) -> DataFrame:
    """For each language and source, a map ``most`` of the largest value that each measure may have."""
    least = F.create_map(*(F.lit(x) for pair in MEASURES.items() for x in pair))
    limit = F.greatest(F.col("q3") + FENCE * (F.col("q3") - F.col("q1")), F.col("q2") + least[F.col("measure")])
    own = quartiles(sketches, "lang", "source", "measure").withColumn("own", F.when(F.col("n") >= LEAST_DOCUMENTS, limit))
    whole = quartiles(sketches, "lang", "measure").select("lang", F.col("measure").alias("m"), limit.alias("whole"))
    both = own.join(whole, own["lang"].eqNullSafe(whole["lang"]) & (own["measure"] == whole["m"])).select(
        own["lang"], "source", "measure", F.coalesce("own", "whole").alias("most"))
    return both.groupBy("lang", "source").agg(F.map_from_entries(F.collect_list(F.struct("measure", "most"))).alias("most"))


def judge(docs: DataFrame) -> DataFrame:
    """The counts of each document, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``, all of which may be null; a null
    language or source is one of its own. ``base_failed`` marks texts of under ten words, or with
    over a fifth of their words in repeated windows of five. Of the others, those are kept whose
    symbols per word, characters per word and share of repeated lines stay within the thresholds of
    their language and source.
    """
    counted = staged(text_measures(docs), "quality")
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = counted.withColumns({"base_failed": failed, "measures": F.create_map(
        F.lit("symbols_per_word"), per_word("n_symbols"), F.lit("chars_per_word"), per_word("word_chars"),
        F.lit("dup_line_share"), F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)))})
    limits = staged(thresholds(quantile_sketches(measured.where("not base_failed"))), "quality").withColumnsRenamed(
        {"lang": "_lang", "source": "_source"})
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for name in MEASURES:
        within = within & (F.col("measures")[name] <= F.col("most")[name])
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))).drop("_lang", "_source")


def quality_of_documents(spark, sf_dir: str) -> DataFrame:
    """Counts and verdict for each of the ``documents``."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "source")
