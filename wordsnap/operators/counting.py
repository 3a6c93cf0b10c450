"""Counting steps: tokens per line, counts per element, per group, ranked and estimated.

Every count is a ``groupBy`` whose partial aggregation runs before the shuffle, so a frequent
word (or the empty token) reaches the exchange as one row per map task, never one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsnap.functions.text import split_tokens

Tokenizer = Callable[[Column], Column]


def explode_tokens(lines: DataFrame, line: str = "line", keep: Sequence[str] = (),
                   tokenizer: Tokenizer = split_tokens, word: str = "word") -> DataFrame:
    """One row per token of each line, in a ``word`` column; an empty token list emits nothing."""
    return lines.select(*keep, F.explode(tokenizer(F.col(line))).alias(word))


def count_per_element(df: DataFrame, cols: Sequence[str], name: str = "cnt") -> DataFrame:
    """Exact number of rows of each distinct combination of ``cols``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def word_count(lines: DataFrame, line: str = "line", tokenizer: Tokenizer = split_tokens,
               by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each token over all lines (per ``by`` group when given): word, cnt.

    Reusable as ``lines.transform(word_count)``.
    """
    tokens = explode_tokens(lines, line, keep=by, tokenizer=tokenizer)
    return count_per_element(tokens, [*by, "word"])


def format_counts(counts: DataFrame, word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Render each count as the text line ``word: count``."""
    return counts.select(F.format_string("%s: %d", F.col(word), F.col(cnt)).alias("line"))


def top_k(counts: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 without gaps.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    k rows per partition, so no task ever holds more than k rows per input partition.
    """
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, log_buckets: int = 14,
                    name: str = "est_distinct") -> DataFrame:
    """HyperLogLog estimate of distinct ``col`` values per group, with ``2**log_buckets`` buckets.

    The relative standard deviation is 0.8% at 14. The sketch lists the values of a small group
    instead of hashing them to buckets, so that small counts are exact but for rare collisions.
    """
    sketch = F.hll_sketch_agg(col, log_buckets)
    return df.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def frequent_items(tokens: DataFrame, col: str, min_share: float, tracked: int = 1_000_000,
                   name: str = "est_cnt") -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their estimated counts, in one pass.

    A frequent-items sketch tracks up to ``tracked`` values and is merged across tasks. Counts are
    exact while there are no more distinct values than that, and else too high by a few millionths of
    all rows at most.
    """
    wanted = int(1 / min_share) + 1
    found = tokens.agg(F.expr(f"approx_top_k(`{col}`, {wanted}, {tracked})").alias("top"), F.count(col).alias("_total"))
    return (found.select("_total", F.inline("top")).where(F.col("count") >= F.lit(min_share) * F.col("_total"))
            .select(F.col("item").alias(col), F.col("count").cast("double").alias(name)))
