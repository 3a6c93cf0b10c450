"""Ranked word search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from wordsnap.llm import ranked_search
from wordsnap.llm.ranked_search import PostingList, best_documents, documents_for_benchmark, pack, search, unpack


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowered)


def ranked(docs, queries, k):
    held = {i: Counter(words(t)) for i, t in docs if i is not None}
    sizes = {i: sum(c.values()) for i, c in held.items()}
    n_docs, n_words = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    df = Counter(w for c in held.values() for w in c)
    out = []
    for item, text in queries:
        wanted = [(w, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))) for w in set(words(text)) if df[w]]
        scored = []
        for i, counts in held.items():
            m = 100 - 50 + (50 * sizes[i] * n_docs) // n_words if n_words else 0
            score = sum(w * ((10**9 * counts[t]) // (1000 * counts[t] + 20 * m)) for t, w in wanted if t in counts)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables_equal_scoring_everything(spark, data_root, name):
    docs, items = (pq.read_table(f"{data_root}/{name}/{t}.parquet", columns=c).to_pylist()
                   for t, c in (("documents", ["doc_id", "text"]), ("benchmark", ["item_id", "text"])))
    expected = ranked([tuple(r.values()) for r in docs], [tuple(r.values()) for r in items], 50)
    assert sorted(map(tuple, documents_for_benchmark(spark, f"{data_root}/{name}").collect())) == expected


def test_odd_texts_and_ties(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 12)
    monkeypatch.setattr(ranked_search, "SHARD_QUERIES", 2)
    docs = [(i, "Same WORDS here") for i in range(40)] + [(50, None), (51, ""), (52, "... \n"), (53, "Ünï-code Ж9 here"), (None, "same"),
                                                         (54, "rare " * 5000 + "words"), (-3, "rare"), (2**40, "rare rare")]
    queries = [(1, "words rare"), (2, "here Ж9 ж9 unknown"), (3, None), (4, "unknown"), (5, "same same"), (None, "rare")]
    tables = [spark.createDataFrame(rows, f"{key} long, text string, score string") for key, rows in
              (("doc_id", [(*r, "mine") for r in docs]), ("item_id", [(*r, "mine") for r in queries]))]
    got = search(*tables, 10)
    assert sorted(map(tuple, got.collect())) == ranked(docs, [q for q in queries if q[0]], 10)
    assert search(tables[0].limit(0), tables[1], 10).collect() == search(tables[0], tables[1].limit(0), 10).collect() == []


def test_skipped_documents_never_matter():
    """Small blocks and many parts, so that lists become inessential and blocks are passed over."""
    rng = random.Random(9)
    for size in (1, 3, 16):
        lists, exact = [], Counter()
        weights = np.array([rng.randrange(1, 40) for _ in range(8)])
        for weight in weights.tolist():
            held = sorted(rng.sample(range(-50, 950), rng.choice([3, 40, 600, 900])))
            scores = [rng.choice([1, 5, 5, 200]) for _ in held]
            for doc, score in zip(held, scores):
                exact[doc] += weight * score
            cut = [(np.array(held[i:i + size]), np.array(scores[i:i + size])) for i in range(0, len(held), size)]
            lists.append(PostingList(*(np.array(c) for c in zip(*[(d[0], d[-1], s.max()) for d, s in cut])),
                                     [pack(d - d[0]) for d, _ in cut], [pack(s) for _, s in cut]))
        limits = weights * [p.most.max() for p in lists]
        docs, sums = best_documents(lists, weights, limits, np.arange(-50, 1001, 50), 7)
        assert list(zip((-sums).tolist(), docs.tolist())) == sorted((-s, d) for d, s in exact.items())[:7]
        assert size > 3 or sum(len(p.unpacked) for p in lists) < sum(len(p.docs) for p in lists)
    assert unpack(pack(np.array([0, 70_000]))).tolist() == [0, 70_000]
