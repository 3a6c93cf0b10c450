"""Quality counts against a plain version, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from wordsnap.llm.quality import judge, quality_of_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def measured(rows) -> dict:
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}


def test_counts_of_the_small_tables(spark, sf_small):
    texts = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    got = quality_of_documents(spark, sf_small).collect()
    assert measured(got) == {d: counts(t) for d, t in texts}


def test_odd_texts_and_thresholds_by_group(spark):
    rng = random.Random(6)
    prose = lambda mark="": " ".join("".join(rng.choices("abcdefgé", k=rng.randrange(3, 8))) + mark for _ in range(60))
    rows = [(i, prose(), "en", "web") for i in range(300)] + [(i, prose("#"), "en", "code") for i in range(300, 600)]
    rows += [(600, prose("#*"), "en", "web"), (601, prose("#"), None, None)]
    odd = [None, "", "\n\n", "a b c d e " * 2000, "x" * 60_000, "a b c d e", "a b c\x0bd", "one\none\n one\n"]
    rows += [(700 + i, t, None, "web") for i, t in enumerate(odd)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, n_words int")
    got = judge(docs).collect()
    assert measured(got) == {r[0]: counts(r[1]) for r in rows}
    kept = {r.doc_id for r in got if r.kept}
    assert kept == set(range(600)) | {601}  # marks are usual in "code" and a whole group's habit, but not on the web


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
