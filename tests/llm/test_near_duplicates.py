"""Near-duplicate groups against a brute-force version over every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from wordsnap.llm import near_duplicates
from wordsnap.llm.near_duplicates import deduplicate, near_duplicate_groups
from wordsnap.llm.word_hashes import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple]) -> dict:
    sets = {d: shingles(t) for d, t in rows}
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in ids}


def made_up_documents() -> list[tuple]:
    """Random words: copies, copies with a growing number of changed words, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    rows, n = [], 0
    for _ in range(6):
        base = [word() for _ in range(rng.choice([4, 30, 120]))]
        for change in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.05, 0.1):
            text = [word() if rng.random() < change else w for w in base]
            rows.append((n := n + 1, rng.choice([" ", "\n", " \t "]).join(text)))
    odd = [None, "", " \n", "One two", "one  TWO", "É a", "é a", "x" * 50_000, "w " * 3000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


def result(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, bands string, node int")
    assert result(near_duplicate_groups(docs)) == brute_force(rows)
    kept = deduplicate(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, v in brute_force(rows).items() if v[2]}


def test_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BAND_BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 2)
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", 0)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicate_groups(docs)) == brute_force(rows)


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None), (3, None), (4, "x"), (4, "y"), (None, "x"), (None, "x")]
    kept = near_duplicates.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [rows[0], rows[3], *rows[5:]]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0


def test_documents_of_the_small_tables(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    assert result(near_duplicates.near_duplicate_documents(spark, sf_small)) == brute_force(rows)


def test_estimates_are_corrected_for_chance():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 4000, dtype=np.uint64)
    fresh = rng.integers(0, 2**63, 4000, dtype=np.uint64)
    for shared in (0.0, 0.5, 0.9):
        n = int(4000 * shared)
        other = np.sort(np.append(base[:n], fresh[n:]))
        both = np.concatenate([np.sort(base), other])
        packed = near_duplicates.pack_bits(near_duplicates.minima(both, np.array([0, 4000]))).view(np.uint64)
        truth = n / (8000 - n)
        assert abs(near_duplicates.estimate(packed[:1], packed[1])[0] - truth) < 0.2


def test_shingles_of_sliced_arrays():
    texts = pa.array(["zero", "a b c d e f", None, "a b c d e", "A B"])
    sets, at = shingle_sets(texts.slice(1))
    assert list(np.diff(at)) == [2, 0, 1, 1]
    assert sets[at[2]] in sets[at[0]:at[1]]
