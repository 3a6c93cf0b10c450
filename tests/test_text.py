"""Tokenizers, line splitting and word counts on rows built here."""

from __future__ import annotations

from collections import Counter

import brute
from pyspark.sql import functions as F

from wordsnap.functions.text import fold_ascii_case, split_lines, split_tokens, unicode_words, word_tokens
from wordsnap.operators.counting import approx_distinct, count_per_element, format_counts, top_k, word_count
from wordsnap.plans import text_jobs

# Lines and the tokens Java's line.split("\\W+") gives for them.
SPLIT_CASES = [
    ("to be or not to be", ["to", "be", "or", "not", "to", "be"]),
    ("Hello, hello!", ["Hello", "hello"]),
    ("  indented line", ["", "indented", "line"]),
    ("", [""]),
    ("!!!", []),
    (" ", []),
    ("don't stop_me 42", ["don", "t", "stop_me", "42"]),
    ("café über", ["caf", "ber"]),
    ("über", ["", "ber"]),
    ("数据解析", []),
    ("a-b--c.", ["a", "b", "c"]),
    ("﻿bom start", ["", "bom", "start"]),
    ("trailing cr\r", ["trailing", "cr"]),
    ("no break", ["no", "break"]),
    ("tab\tsep  double", ["tab", "sep", "double"]),
    (None, []),
]


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_split_tokens_matches_java_split(spark):
    df = lines_df(spark, [c[0] for c in SPLIT_CASES])
    got = [r.t for r in df.select(split_tokens("line").alias("t")).collect()]
    assert got == [c[1] for c in SPLIT_CASES]


def test_split_tokens_matches_brute_force_on_random_text(spark):
    import random

    rng = random.Random(7)
    alphabet = "ab_Z9 ,.-'\téü数﻿ !\r"
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = lines_df(spark, lines)
    got = [r.t for r in df.select(split_tokens("line").alias("t")).collect()]
    assert got == [brute.split_tokens(x) for x in lines]


def test_word_count_of_the_sample_lines(spark):
    df = lines_df(spark, [c[0] for c in SPLIT_CASES[:11]])
    got = {r.word: r.cnt for r in word_count(df).collect()}
    assert len(got) == 18
    assert got[""] == 3 and got["to"] == 2 and got["be"] == 2 and got["ber"] == 2
    assert sum(got.values()) == sum(len(c[1]) for c in SPLIT_CASES[:11])
    lines = {r.line for r in format_counts(word_count(df)).collect()}
    assert ": 3" in lines and "to: 2" in lines


def test_word_count_does_not_depend_on_partitioning(spark):
    lines = [c[0] for c in SPLIT_CASES] * 5
    df = lines_df(spark, lines)
    one = sorted(word_count(df.coalesce(1)).collect())
    many = sorted(word_count(df.repartition(7)).collect())
    assert one == many
    assert dict((r.word, r.cnt) for r in one) == brute.word_count(lines)


def test_word_tokens_unicode_words_and_case_folding(spark):
    df = lines_df(spark, ["café über", "don't", "数据 解析", "Hello HELLO hello", None, "a_b́c"])
    rows = df.select(word_tokens("line").alias("w"), unicode_words("line").alias("u")).collect()
    assert rows[0].w == ["caf", "ber"] and rows[0].u == ["café", "über"]
    assert rows[1].u == ["don", "t"]
    assert rows[2].u == ["数据", "解析"] and rows[2].w == []
    assert rows[4].w == [] and rows[4].u == []
    assert rows[5].u == ["a_b́c"]
    folded = df.select(F.explode(word_tokens("line")).alias("w")).select(fold_ascii_case("w").alias("w"))
    assert Counter(r.w for r in folded.collect())["hello"] == 3


def test_split_lines(spark):
    docs = ["a\nb", "a\r\nb\rc", "a\n", "a\n\n", "\n", "x\r\n\r\ny", "", None]
    df = spark.createDataFrame([(d,) for d in docs], "text string")
    got = [r.l for r in df.select(split_lines("text").alias("l")).collect()]
    assert got == [["a", "b"], ["a", "b", "c"], ["a"], ["a", ""], [""], ["x", "", "y"], [], []]


def test_count_per_element_and_top_k(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), ("c",), ("b",), ("a",), (None,)], "k string")
    counts = count_per_element(df, ["k"])
    assert dict(counts.collect()) == {"a": 3, "b": 2, "c": 1, None: 1}
    ranked = top_k(counts.where(F.col("k").isNotNull()), 2, [F.col("cnt").desc(), F.col("k")])
    assert [(r["rank"], r.k, r.cnt) for r in ranked.collect()] == [(1, "a", 3), (2, "b", 2)]


def test_approx_distinct_is_close(spark):
    rows = [(f"f{i % 3}", f"w{j}") for i in range(3) for j in range(2000 * (i + 1))]
    df = spark.createDataFrame(rows, "f string, w string")
    est = {r.f: r.est_distinct for r in approx_distinct(df, ["f"], "w").collect()}
    for f, exact in {"f0": 2000, "f1": 4000, "f2": 6000}.items():
        assert abs(est[f] - exact) / exact < 0.05


def test_a_longer_text_is_indexed_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(text_jobs, "CHARS_PER_TASK", 50)
    rows = [(i, "f", i, f"a w{i} b a") for i in range(200)]
    text_jobs.store_word_index(spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string"), scratch + "/index")
    index = spark.read.parquet(scratch + "/index")
    assert len(index.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    want = {(w, i, *at) for i in range(200) for w, at in (("a", (1, 4)), (f"w{i}", (2,)), ("b", (3,)))}
    assert {(r.word, r.line_id, *r.positions) for r in index.collect()} == want and index.count() == 600
