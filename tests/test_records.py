"""Strict JSON decoding, JSON arrays and column/value pairs on rows built here.

The records below are made up for the tests; some are deliberately broken JSON.
"""

from __future__ import annotations

import brute
from pyspark.sql import functions as F

from wordsnap.functions.json import parse_array, parse_object
from wordsnap.sources.records import (
    array_elements,
    decode_objects,
    first_records,
    inline_records,
    invalid_arrays,
    pairs_to_rows,
    stage_outcomes,
)

# Record, the strict outcome (reason or decoded values) for fields a and b.
JSON_CASES = [
    ('{"a":"001","b":"x"}', ("001", "x")),
    ('{"a":"1","b":"x","z":"e"}', ("1", "x")),
    ('{"a":"1"}', "missing"),
    ('{"a":"1","b":null}', "null"),
    ('{"a":1,"b":"x"}', "not_string"),
    ('{"a":"1","b":{"n":1}}', "not_string"),
    ('{"a":"1","b":true}', "not_string"),
    ('{"a":', "malformed"),
    ("", "malformed"),
    ("[1, 2]", "malformed"),
    ("5", "malformed"),
    ("null", "malformed"),
    ('{"a":"1","a":"2","b":"x"}', "malformed"),
    ('{"a":"1","b":"x"} trailing', "malformed"),
    ('{"a":"1","b":"x"}, {"a":"2"}', "malformed"),
    ("{'a':'1','b':'x'}", "malformed"),
    ('{"A":"1","b":"x"}', "missing"),
    ('  {"b":" 01 ","a":"\\u00dcn"}  ', ("Ün", " 01 ")),
    ('{"a":"","b":"2.50"}', ("", "2.50")),
]


def test_strict_decoding_reasons(spark):
    df = inline_records(spark, [c[0] for c in JSON_CASES]).withColumn("i", F.monotonically_increasing_id())
    rows = decode_objects(df, "json", ["a", "b"], keep=["i"]).orderBy("i").collect()
    for (text, expected), row in zip(JSON_CASES, rows):
        if isinstance(expected, tuple):
            assert row.reason is None and (row.a, row.b) == expected, text
        else:
            assert row.reason == expected and row.a is None and row.b is None, text


def test_strict_decoding_agrees_with_python_json(spark):
    texts = [c[0] for c in JSON_CASES] + ['{"a":"x","b":"y","a ":"z"}', '{"b":"1","a":[]}', "[]", "{}"]
    df = inline_records(spark, texts).withColumn("i", F.monotonically_increasing_id())
    rows = decode_objects(df, "json", ["a", "b"], keep=["i"]).orderBy("i").collect()
    for text, row in zip(texts, rows):
        reason, rec = brute.classify(text, ("a", "b"))
        assert row.reason == reason, text
        if rec:
            assert (row.a, row.b) == (rec["a"], rec["b"])


def test_permissive_decoding_keeps_string_fields(spark):
    df = inline_records(spark, ['{"a":"1"}', '{"a":1,"b":"x"}'])
    rows = decode_objects(df, "json", ["a", "b"], strict=False).collect()
    assert [(r.reason, r.a, r.b) for r in rows] == [("missing", "1", None), ("not_string", None, "x")]


def test_stage_outcomes_splits_every_row(spark, scratch):
    df = inline_records(spark, [c[0] for c in JSON_CASES])
    decoded = decode_objects(df, "json", ["a", "b"], keep=["json"])
    accepted, rejected = stage_outcomes(decoded, scratch + "/staged")
    assert accepted.count() + rejected.count() == len(JSON_CASES)
    assert accepted.count() == sum(isinstance(c[1], tuple) for c in JSON_CASES)
    assert set(r.reason for r in rejected.collect()) == {"missing", "null", "not_string", "malformed"}


def test_parse_object_and_array(spark):
    df = inline_records(spark, ['[{"a":"1"}, null, 3, "s"]', "[]", "[1,", "{}", '[1] x'], "body")
    rows = df.select(parse_object("body").isNotNull().alias("o"), F.size(parse_array("body")).alias("n")).collect()
    assert [(r.o, r.n) for r in rows] == [(False, 4), (False, 0), (False, None), (True, None), (False, None)]


def test_arrays_in_other_notations_are_refused(spark):
    texts = ["[{'a':'1'}]", '[{"a": NaN}]', "[Infinity]", "[-Infinity]", "[+1]", "[01]", "[1] //", '[{a:"1"}]', '["a\tb"]', "[1,]"]
    df = inline_records(spark, texts, "body")
    assert [r.body for r in df.where(parse_array("body").isNotNull()).collect()] == []


def test_array_elements_and_first_records(spark):
    rows = [(1, "d1", '[{"b":"1","a":"2"}, {"a":"3","c":"4"}]'),
            (2, "d1", '[{"z":"9"}]'),
            (3, "d2", "[null, {\"q\":\"1\"}]"),
            (4, "d2", "[1,"),
            (5, "d3", "[]"),
            (0, "d2", "not json")]
    df = spark.createDataFrame(rows, "doc_id long, dt string, body string")
    elements = array_elements(df).select("doc_id", "pos", F.to_json("element").alias("e")).collect()
    assert sorted((r.doc_id, r.pos) for r in elements) == [(1, 0), (1, 1), (2, 0), (3, 0), (3, 1)]
    assert sorted(r.doc_id for r in invalid_arrays(df).collect()) == [0, 4]
    firsts = {r.dt: sorted(r.names) for r in first_records(df).collect()}
    assert firsts == {"d1": ["a", "b"]}


def test_pairs_to_rows(spark):
    # Column/value records made up for the test, with the usual defects.
    schema = "record_id long, pairs array<struct<column:string,value:string>>"
    rows = [(1, [("app_id", "001"), ("dau", "5")]),
            (2, [("dau", "1"), ("dau", "1")]),
            (3, None),
            (4, []),
            (5, [("Dau", "7"), ("dau ", "8"), ("channel", "x"), ("app_id", None)])]
    df = spark.createDataFrame(rows, schema)
    got = {r.record_id: r for r in pairs_to_rows(df).collect()}
    assert got[1].reason is None and got[1].app_id == "001" and got[1].dau == "5" and got[1].dt is None
    assert got[2].reason == "repeated_column"
    assert got[3].reason == "null_pairs"
    assert got[4].reason is None and got[4].app_id is None
    assert got[5].reason is None and got[5].dau is None and got[5].app_id is None


def test_arrays_above_the_variant_size_limit(spark):
    """A variant holds at most 128 MiB; a file may be larger as long as its elements are not."""
    element = F.to_json(F.struct(F.repeat(F.lit("x"), 1_000_000).alias("note")))
    # Repeated text takes only its own size, a joined array up to three times that.
    body = F.concat(F.lit("["), F.repeat(F.concat(element, F.lit(",")), 139), element, F.lit("]"))
    files = spark.range(1).select(body.alias("body"))
    assert files.select(F.length("body")).first()[0] > 2**27
    assert files.select(F.size(parse_array("body"))).first()[0] == 140
    assert files.select(parse_array(F.concat("body", F.lit("]"))).isNull()).first()[0]
