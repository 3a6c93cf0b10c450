"""The whole pipeline over the small tables: what goes, what stays, and where it lands."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from wordsnap.llm.decontamination import benchmark_overlaps
from wordsnap.llm.near_duplicates import near_duplicate_groups


def test_near_copies_at_a_similarity_of_082_go(spark, sf_small):
    words = [f"word{i}" for i in range(104)]  # 100 shingles; two changed words far apart take 10 of them away
    changed = [w if i not in (30, 60) else "other" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_duplicate_groups(docs).where("not kept").count() == 0
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, sf_small).collect()] == [1]


def test_stages_and_result(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns = docs.columns
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > counts[3]
    result = corpus_pipeline.run(spark, sf_small).cache()
    assert set(columns) < set(result.columns)
    assert Counter(r.doc_id for r in result.collect()) == Counter(r.doc_id for r in docs.collect())
    once = result.select("doc_id", "text").distinct()
    assert near_duplicate_groups(once, percent=80).where("not kept").count() == 0
    assert benchmark_overlaps(once, spark.read.parquet(f"{sf_small}/benchmark.parquet")).count() == 0
