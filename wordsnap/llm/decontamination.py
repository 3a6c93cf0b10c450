"""Benchmark decontamination by spaced seeds.

A seed is a fixed mask over consecutive words: it hashes some positions and ignores the others, so a
passage still hits after words at ignored positions were replaced. The masks are chosen so that one of
them fits between any two replaced words of a passage. Hits on the same alignment of a document and a
benchmark item are then checked word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsnap.llm.spans import ascii_lower
from wordsnap.llm.steps import staged, without
from wordsnap.sources.tables import broadcast_if_small

#: Word offsets that each seed compares: in passages of 13 words or more, and in items of 9 to 12 words.
#: Whatever two words are replaced, one mask still fits somewhere.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
SHORT_MASKS = ((0, 1, 2, 4, 5), (0, 2, 3, 4, 5), (0, 1, 4, 6, 7), (0, 1, 2, 3, 6))
#: An overlap holds a window of so many words (or a whole shorter item), of which so many are equal.
WINDOW, EQUAL = 13, 11
#: Items of fewer words must stand in a document exactly.
LEAST_CHANGED = 9
#: Benchmark hashes (rows of four numbers) or document ids sent to every executor at most; with more
#: of them, both sides of the join are shuffled.
BROADCAST_ROWS = 1_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def content_words(text: Column) -> Column:
    """Runs of letters and digits, with A-Z in lower case; punctuation separates words."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def masks_for(lengths: set[int]) -> list[tuple[int, ...]]:
    """The masks that find items of these numbers of words; shorter items have one over all their words."""
    exact = [tuple(range(n)) for n in sorted(lengths) if 0 < n < LEAST_CHANGED]
    short = SHORT_MASKS if any(LEAST_CHANGED <= n < WINDOW for n in lengths) else ()
    return [*exact, *short, *(MASKS if any(n >= WINDOW for n in lengths) else ())]


def seed_hashes(words: Column, masks: list[tuple[int, ...]], fits: Callable[[tuple[int, ...]], Column] | None = None) -> Column:
    """For each mask and word position an array of hashes; positions where a mask does not fit have none.

    With ``fits``, texts for which it is false of a mask have no hashes of that mask.
    """
    def hashes(mask: tuple[int, ...]) -> Column:
        last = F.size(words) - 1 - mask[-1]
        made = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                           lambda i: F.xxhash64(F.lit(" ".join(map(str, mask))), *(F.get(words, i + k) for k in mask)))
        return F.when((last >= 0) & (fits(mask) if fits else F.lit(True)), made).otherwise(F.array().cast("array<bigint>"))

    return F.array(*map(hashes, masks)) if masks else F.array().cast("array<array<bigint>>")


def serves(mask: tuple[int, ...]) -> Column:
    """Whether an item with these ``words`` is searched by ``mask``."""
    n = F.size("words")
    if mask in MASKS:
        return n >= WINDOW
    return n.between(LEAST_CHANGED, WINDOW - 1) if mask in SHORT_MASKS else n == len(mask)


def seeds(texts: DataFrame, key: str, masks: list[tuple[int, ...]], fits: Callable | None = None) -> DataFrame:
    """``key``, ``at`` (a word position) and ``seed`` (a hash) for each place and mask."""
    words = texts.select(key, content_words(F.col("text")).alias("words"))
    lists = words.select(key, F.explode(seed_hashes(F.col("words"), masks, fits)).alias("hashes"))
    return lists.select(key, F.posexplode("hashes").alias("at", "seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items of which a document holds a passage.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are not read. An overlap is a window of 13 consecutive words of which at least 11 stand in the
    document at the same distances; of items with 9 to 12 words, all but two must. Shorter items must
    stand there as a whole, word for word. Null and empty texts overlap with nothing.

    Returns a row for each overlapping pair: ``doc_id``, ``item_id``, ``doc_word`` (where the item's
    first word would stand, from 0; negative if the passage begins later in the item), ``n_equal``
    (equal words of the whole item at that alignment) and ``item_words``.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    n_words = F.least(F.size(content_words(F.col("text"))), F.lit(WINDOW)).alias("n")
    masks = masks_for({row.n for row in items.select(n_words).distinct().collect()})
    item_seeds = seeds(items, "item_id", masks, serves).select("item_id", F.col("at").alias("item_at"), "seed").distinct()
    hits = (seeds(docs.where("doc_id is not null"), "doc_id", masks).join(broadcast_if_small(item_seeds, BROADCAST_ROWS), "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("doc_word")))
    hits = staged(hits.distinct(), "decontamination")
    item_words = items.select("item_id", content_words(F.col("text")).alias("theirs"))
    by_doc = (hits.join(item_words, "item_id").groupBy("doc_id")
              .agg(F.collect_list(F.struct("item_id", "doc_word", "theirs")).alias("hits")))
    hit_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(hits.select("doc_id").distinct(), BROADCAST_ROWS), "doc_id", "left_semi")
    worded = hit_docs.select("doc_id", content_words(F.col("text")).alias("words")).join(by_doc, "doc_id")
    checked = worded.select("doc_id", F.explode(F.transform("hits", lambda hit: F.struct(
        hit["item_id"].alias("item_id"), hit["doc_word"].alias("doc_word"), F.size(hit["theirs"]).alias("item_words"),
        F.transform(hit["theirs"], lambda word, i: F.coalesce(F.get("words", hit["doc_word"] + i) == word, F.lit(False)))
        .alias("equal")))).alias("hit")).select("doc_id", "hit.*")
    width = F.least(F.lit(WINDOW), F.col("item_words"))
    changed = F.when(F.col("item_words") < LEAST_CHANGED, 0).otherwise(WINDOW - EQUAL)
    in_window = lambda i: F.size(F.filter(F.slice("equal", i + 1, width), lambda same: same))
    overlaps = checked.where(F.exists(F.sequence(F.lit(0), F.col("item_words") - width),
                                      lambda i: in_window(i) >= width - changed))
    n_equal = F.size(F.filter("equal", lambda same: same))
    best = overlaps.groupBy("doc_id", "item_id", "item_words").agg(
        F.max(F.struct(n_equal.alias("n_equal"), F.col("doc_word"))).alias("best"))
    return best.select("doc_id", "item_id", "best.doc_word", "best.n_equal", "item_words")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    return without(docs, benchmark_overlaps(docs, benchmark), "decontamination")


def benchmark_passages_in_documents(spark, sf_dir: str) -> DataFrame:
    """Each of the ``documents`` with each ``benchmark`` item of which it holds a passage."""
    return benchmark_overlaps(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
