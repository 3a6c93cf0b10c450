"""Snapshot comparison operators on rows built here."""

from __future__ import annotations

import brute
import pytest
from pyspark.sql import functions as F

from wordsnap.operators.joins import (
    check_prefix_collisions,
    compare_snapshots,
    flat_join,
    flatten_joined,
    keys_on_one_side,
    nested_join,
    prefix_columns,
)
from wordsnap.operators.rows import (
    add_fields,
    derive_and_filter,
    field_at,
    last_per_group,
    sample_field,
    split_formula,
    strip_where,
    union_all,
)
from wordsnap.plans.metric_jobs import compare_snapshot_lines

FIELDS = "app_id string, order_num string, dau string, deal_user_cnt string, dt string"


def snap(spark, rows):
    return spark.createDataFrame(rows, FIELDS)


def test_sample_comparison(spark):
    current = snap(spark, [("0417", "12", "950", "7", "0311")])
    # The base side lists dau before order_num: fields must bind by name, not position.
    base = spark.createDataFrame([("0417", "880", "15", "9", "0304")],
                                 "app_id string, dau string, order_num string, deal_user_cnt string, dt string")
    out = compare_snapshots(current, base)
    assert out.columns == ["app_id", "order_num", "dau", "deal_user_cnt", "dt", "base_app_id",
                           "base_order_num", "base_dau", "base_deal_user_cnt", "base_dt"]
    assert [tuple(r) for r in out.collect()] == [("0417", "12", "950", "7", "0311",
                                                 "0417", "15", "880", "9", "0304")]


def test_join_multiplicity_and_exact_keys(spark):
    current = snap(spark, [("001", "1", "1", "1", "c"), ("001", "2", "2", "2", "c"), ("1", "3", "3", "3", "c"),
                           ("009", "4", "4", "4", "c"), (None, "5", "5", "5", "c")])
    base = snap(spark, [("001", "a", "a", "a", "b")] * 3 + [("002", "b", "b", "b", "b"), (None, "n", "n", "n", "b")])
    rows = compare_snapshots(current, base).collect()
    assert len(rows) == 6 and all(r.app_id == "001" for r in rows)
    expected = brute.compare([r.asDict() for r in current.collect()], [r.asDict() for r in base.collect()])
    assert sorted(map(tuple, rows)) == sorted(expected)
    assert compare_snapshots(current, base.limit(0)).count() == 0


def test_name_collisions_raise(spark):
    with pytest.raises(ValueError):
        check_prefix_collisions(["x", "base_x"], "base_")
    with pytest.raises(ValueError):
        check_prefix_collisions(["dau", "DAU"], "base_")
    check_prefix_collisions(["database_id", "app_id"], "base_")
    df = spark.createDataFrame([("1", "2")], "app_id string, database_id string")
    assert compare_snapshots(df, df).columns == ["app_id", "database_id", "base_app_id", "base_database_id"]
    clash = spark.createDataFrame([("1", "2")], "app_id string, base_app_id string")
    with pytest.raises(ValueError):
        compare_snapshots(clash, clash)


def test_nested_flat_and_unmatched(spark):
    current = snap(spark, [("001", "1", "9", "1", "c"), ("002", "2", "2", "2", "c"), ("002", "2", "2", "2", "c")])
    base = snap(spark, [("001", "5", "9", "5", "b"), ("003", "3", "3", "3", "b")])
    nested = nested_join(current, base)
    assert nested.columns == ["lhs", "rhs"] and nested.count() == 1
    wide = flatten_joined(nested)
    assert [tuple(r) for r in wide.collect()] == [tuple(r) for r in compare_snapshots(current, base).collect()]
    flat = flat_join(current, base, ["app_id"])
    assert flat.columns == ["app_id", "order_num", "dau", "deal_user_cnt", "dt", "base_order_num", "base_dau",
                            "base_deal_user_cnt", "base_dt"]
    on_two = flat_join(current, base, ["app_id", "dau"])
    assert on_two.count() == 1 and "base_dau" not in on_two.columns
    one_side = {(r.app_id, r.side): r.n_records for r in keys_on_one_side(current, base).collect()}
    assert one_side == {("002", "current_only"): 2, ("003", "base_only"): 1}


def test_union_field_at_and_add_fields(spark):
    a = snap(spark, [("001", "1", "2", "3", "x")])
    b = spark.createDataFrame([("x", "3", "2", "1", "001")],
                              "dt string, deal_user_cnt string, dau string, order_num string, app_id string")
    u = union_all([a, b, a])
    assert u.count() == 3 and {r.order_num for r in u.collect()} == {"1"}
    assert [r.value for r in field_at(a, 1).collect()] == ["1"]
    assert add_fields(a, ["where"]).schema["where"].dataType.simpleString() == "string"
    with pytest.raises(ValueError):
        add_fields(a, ["DAU"])


def test_formula_and_predicate(spark):
    assert split_formula("z=x+y") == ("z", "x+y")
    assert strip_where("where a = b") == "a = b" and strip_where("whereabouts > 1") == "whereabouts > 1"
    wide = spark.createDataFrame([("5", "7", "10", "3"), ("x", "7", "", "3"), ("1", "2", "3", "4"),
                                  ("99999999999999999999", "1", "9", "9")],
                                 "order_num string, base_order_num string, dau string, base_dau string")
    out = derive_and_filter(wide, "z = order_num + base_order_num", "dau >= base_dau",
                            numeric=["order_num", "base_order_num", "dau", "base_dau"])
    assert sorted((r.order_num, r.z) for r in out.collect()) == [("5", 12), ("99999999999999999999", None)]


def test_formulas_bind_names_as_sql_does(spark):
    df = spark.createDataFrame([("dau", "5", "7", "u v"), ("0308", "9", "x", "w")], "dt string, dau string, base_dau string, `a b` string")

    def run(formula, predicate=None):
        return [tuple(r)[4:] or tuple(r) for r in derive_and_filter(df, formula, predicate, numeric=["dau", "base_dau"]).orderBy("dt").collect()]

    assert run(None, "dt = 'dau'") == [("dau", "5", "7", "u v")]
    assert run("z = concat('dau ', dt, ' base_dau')") == [("dau 0308 base_dau",), ("dau dau base_dau",)]
    assert run("`the sum=` = `DAU` + coalesce(base_dau, 1)") == [(10,), (12,)]
    assert run("z = upper(`a b`)", "WHERE z LIKE 'U%'") == [("U V",)]
    assert run("z = dau / 2") == [(4.5,), (2.5,)]
    assert run("z = dau >= base_dau") == [(None,), (False,)]
    assert run("z = size(filter(array(dau, base_dau), dau -> dau > 5))", "z = 1") == [(1,), (1,)]
    replaced = derive_and_filter(df, "DAU = dau + 1", "dau > 9", numeric=["dau"])
    assert replaced.columns == df.columns and [r.dau for r in replaced.collect()] == [10]
    for wrong in ("z", "= 1", "z =", "``=1"):
        with pytest.raises(ValueError):
            split_formula(wrong)


def test_sample_field_and_last_per_group(spark):
    rows = [("r1", f"{i:03d}", f"v{i}") for i in range(20)] + [("r2", "007", "a"), ("r2", "007", "b")]
    df = spark.createDataFrame(rows, "run string, app_id string, v string")
    sampled = sample_field(df, "app_id", 42, ["app_id", "v", "run"])
    for r in sampled.collect():
        i = brute.sample_index(r.app_id, 42, 3)
        assert r.field_index == i and r.field_value == [r.app_id, r.v, r.run][i]
    last = {r.run: (r.app_id, r.v) for r in last_per_group(df, ["run"], ["app_id", "v"], []).collect()}
    assert last == {"r1": ("019", "v19"), "r2": ("007", "b")}


def test_prefix_columns_quotes_odd_names(spark):
    df = spark.createDataFrame([("1", "2")], "`a.b` string, `c d` string")
    assert prefix_columns(df).columns == ["base_a.b", "base_c d"]
    assert prefix_columns(df.select(F.col("`a.b`")), exclude=["a.b"]).columns == ["a.b"]


def test_salted_join_gives_the_same_pairs(spark):
    hot = [("001", str(i), "x", "y", "c") for i in range(40)] + [("001", "dup", "x", "y", "c")] * 3
    cold = [(f"{i:03d}", "1", "1", "1", "c") for i in range(2, 30)]
    current = snap(spark, hot + cold)
    base = snap(spark, [("001", f"b{i}", "1", "1", "b") for i in range(25)] + cold[:10] + [(None, "n", "n", "n", "b")])
    plain = compare_snapshots(current, base)
    salted = compare_snapshots(current, base, pairs_per_task=40)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted.count() == 43 * 25 + 10


def test_formula_gives_null_beyond_64_bits(spark):
    big = "9223372036854775807"
    df = spark.createDataFrame([("a", big, "1"), ("b", "2", "3"), ("c", "x", "3")], "k string, p string, q string")
    total = derive_and_filter(df, "z = p + q", None, numeric=["p", "q"])
    assert total.schema["z"].dataType.simpleString() == "bigint"
    assert {r.k: r.z for r in total.collect()} == {"a": None, "b": 5, "c": None}
    assert [r.k for r in derive_and_filter(df, None, "p + q > 5", numeric=["p", "q"]).collect()] == ["a"]


def test_comparing_days_without_rows_gives_none(spark, scratch):
    empty = spark.createDataFrame([], "rec_id long, source_file string, dt string, json string")
    empty.write.parquet(scratch + "/metric_lines.parquet")
    assert compare_snapshot_lines(spark, scratch).collect() == []
