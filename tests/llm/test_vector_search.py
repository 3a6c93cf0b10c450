"""Exact vector search against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wordsnap.llm import vector_search
from wordsnap.llm.vector_search import largest_products, nearest_embeddings


def best(rows, is_query, k, scale=256):
    """All pairs, sorted."""
    sound = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
             if v and i is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, q in {i: v for i, v in sound if is_query(i)}.items():
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in sound if i != query and len(v) == len(q))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables_equal_all_pairs(spark, data_root, name):
    table = pq.read_table(f"{data_root}/{name}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    rows = [(r["vec_id"], r["embedding"]) for r in table]
    assert sorted(map(tuple, nearest_embeddings(spark, f"{data_root}/{name}").collect())) == best(rows, lambda i: i % 50 == 0, 5)


def test_odd_vectors_ties_and_small_cells(spark, monkeypatch):
    for name, value in {"CELL_ROWS": 40, "CHUNK_ROWS": 7, "CHUNK_QUERIES": 5, "BLOCK_DIMENSIONS": 3}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) * 4 / (d + 1) for d in range(10)]) for i in range(150)]
    rows += [(i, [0.5] * 10) for i in range(150, 200)]
    rows += [(200, None), (201, [None] * 10), (202, [float("nan")] * 10), (203, [float("inf")] * 10), (204, []), (205, [1.0, 2.0]),
             (206, [2.0, -1.0]), (None, [1.0] * 10), (207, [0.0] * 10), (208, [3e9] * 10), (209, [-1e7] * 10)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = largest_products(df, F.col("vec_id") % 3 == 0, 4)
    expected = best(rows, lambda i: i % 3 == 0, 4)
    assert sorted(map(tuple, got.collect())) == [(*r[:3], min(r[3], 2**63 - 1024)) if r[3] >= 2**63 else r for r in expected]
    assert largest_products(df.limit(0), F.col("vec_id") % 3 == 0, 4).collect() == []
    assert largest_products(df.where("vec_id = 3"), F.lit(True), 4).collect() == []


def test_pruned_pairs_never_matter(monkeypatch):
    """One cell with many ties, small chunks and few dimensions at a time, so that every branch is taken."""
    rng = np.random.default_rng(4)
    for share in (0.0, 0.5, 1.0):
        for name, value in {"CHUNK_ROWS": 9, "CHUNK_QUERIES": 4, "BLOCK_DIMENSIONS": 2, "COMPACT_SHARE": share}.items():
            monkeypatch.setattr(vector_search, name, value)
        rows = rng.integers(-3, 4, (120, 7)).astype(float) * [9, 1, 1, 5, 1, 2, 1]
        ids = rng.permutation(120)
        query, row, score = vector_search.search_cell(ids[:11], rows[:11], ids, rows, 3)
        found = sorted(zip(query.tolist(), (-score).tolist(), row.tolist()))
        expected = [(int(i), float(-(q @ r)), int(j)) for i, q in zip(ids[:11], rows) for j, r in zip(ids, rows) if i != j]
        by_query = [sorted(e for e in expected if e[0] == i)[:3] for i in sorted(ids[:11])]
        assert found == [e for best_of_query in by_query for e in best_of_query]
