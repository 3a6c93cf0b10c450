"""Benchmark passages planted in made-up documents, whole, changed and cut."""

from __future__ import annotations

import random
from itertools import combinations

from wordsnap.llm import decontamination
from wordsnap.llm.decontamination import benchmark_overlaps, decontaminate


def made_up(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghé", k=rng.randrange(2, 6))) for _ in range(n)]


def tables(spark):
    rng = random.Random(12)
    items = [made_up(rng, n) for n in (40, 14, 9, 5, 300)]
    rows, expected = [], {}
    for i, item in enumerate(items):
        changed = [w if k % 9 != 4 else "changed" for k, w in enumerate(item)]
        shouted = [w.upper().replace("É", "é") + "," for w in item]
        for passage, hit in ((item, True), (changed, True), (shouted, True), (item[:6], False), (item[10:30], len(item) >= 30)):
            before = rng.randrange(30)
            rows.append((len(rows), " ".join(made_up(rng, before) + passage + made_up(rng, 25))))
            if hit and (len(item) >= 9 or passage != changed) or passage == item:
                expected[len(rows) - 1, i] = before
    rows += [(900, None), (901, ""), (902, " ".join(made_up(rng, 20_000)))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string")
    return docs, bench, expected


def test_passages_are_found_where_they_stand(spark):
    docs, bench, expected = tables(spark)
    got = {(r.doc_id, r.item_id): r.doc_word for r in benchmark_overlaps(docs, bench).collect()}
    cut = {pair for pair in expected if pair[0] % 5 == 4}  # these begin at the item's eleventh word
    assert got == {pair: at - 10 * (pair in cut) for pair, at in expected.items()}


def test_any_two_changed_words_are_tolerated(spark):
    rng = random.Random(5)
    items = {n: made_up(rng, n) for n in (9, 10, 11, 12, 13)} | {40: made_up(rng, 40)}
    docs = []
    for n, item in items.items():
        passage = item if n < 40 else item[20:33]
        for pair in combinations(range(len(passage)), 2):
            docs.append((len(docs), n, " ".join(["before", *("changed" if k in pair else w for k, w in enumerate(passage)), "after"])))
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, n long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, n) for i, n, _ in docs]


def test_short_items_are_found_whole(spark):
    bench = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "one two three four five six seven eight"), (3, "Why?")], "item_id long, text string")
    texts = ["So: who wrote Faust", "who wrote it", "one two three four five six seven eight nine", "one two three four five six seven nine", "but why not"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.doc_word) for r in benchmark_overlaps(docs, bench).collect()} == {(0, 1, 1), (2, 2, 0), (4, 3, 1)}


def test_clean_documents_stay(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    docs, bench, expected = tables(spark)
    kept = decontaminate(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in expected}


def test_empty_tables(spark):
    docs, bench, _ = tables(spark)
    assert benchmark_overlaps(docs, bench.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), bench).count() == 0
