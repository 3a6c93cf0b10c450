"""Budgets and subset sums of source mixtures."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from wordsnap.llm.mixture import fit_budget, knapsack, mix_documents, mix_plan


def targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share the total by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        free = [s for s in order if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_knapsack_equals_all_subsets():
    rng = random.Random(4)
    for _ in range(60):
        lengths = np.array(sorted(rng.sample(range(1, 40), 4)))
        counts = np.array([rng.randrange(4) for _ in lengths])
        budget = rng.randrange(120)
        sums = {int(np.dot(c, lengths)) for c in itertools.product(*(range(n + 1) for n in counts))}
        chosen = knapsack(lengths, counts, budget)
        assert (chosen <= counts).all() and (chosen * lengths).sum() == max(s for s in sums if s <= budget)


def test_large_budgets_are_met_exactly():
    rng = np.random.default_rng(1)
    lengths = np.arange(1, 3000)
    counts = rng.integers(0, 400, len(lengths))
    budget = int((lengths * counts).sum() * 0.37)
    chosen = fit_budget(lengths, counts, budget)
    assert (chosen <= counts).all() and (chosen * lengths).sum() == budget


def made_up_documents() -> list[tuple]:
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(40), rng.choice(["a", "a", "a", "b", "é", None, "tiny"] if i % 50 else ["c"])) for i in range(600)]
    return rows + [(600, None, "a"), (601, "", "none"), (602, "a  b\tc", "b")]


def test_plan_meets_targets(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")
    got = mix_plan(docs).collect()
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = targets(sizes)
    assert len(got) == len(rows)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.taken for r in own) - expected[source]) <= 1
    assert all(r.taken == r.size * r.times <= 3 * r.size for r in got)
    again = mix_plan(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}


def test_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, source string")
    mix = mix_documents(docs)
    assert mix.columns == docs.columns
    assert mix.count() == sum(r.times for r in mix_plan(docs).collect())


def test_columns_of_any_name_stay(spark):
    names = ["Size", "source_size", "TARGET", "times", "taken", "_order", "_part", "_key", "_n", "_copy", "_quota", "_passes", "_given_0", "a.b"]
    docs = spark.createDataFrame([(i, "a b", "s", *(f"{name} {i}" for name in names)) for i in range(4)],
                                 ["doc_id", "text", "source", *names])
    assert set(mix_documents(docs).collect()) == set(docs.collect()) and mix_documents(docs).columns == docs.columns
    plan = mix_plan(docs)
    assert {(r.size, r.source_size, r._order[:6], r["a.b"][:3]) for r in plan.collect()} == {(2, 8, "_order", "a.b")}
    assert plan.columns == ["doc_id", "text", "source", *names[5:], "size", "source_size", "target", "times", "taken"]


def test_empty_table(spark):
    assert mix_plan(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
