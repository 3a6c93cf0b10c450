"""JSON array files read element by element, against Python's own JSON reader.

The texts are made up for the tests; many are deliberately broken.
"""

from __future__ import annotations

import gzip
import json
import random

import brute
import pytest

from wordsnap.sources.array_files import read_array_elements

TEXTS = [
    '[{"a":"1","b":"x,y"},{"a":"2"}]', "[]", " [ \n ] \n", '["a\\"],[", "b\\\\", ",", null, 1.50, [1,[2,{"c":[]}]], {}]', "[1]",
    '[{"a":"1"\n,"b":2}\r\n,\t{"c":"ü Ж,中"}]\n', "[1,2],", "[1,2,]", "[,1]", "[1,2", "1,2]", "[1,2],[3]", "[1] 2",
    "[1,2]]", '["a,b]', "[{'a':1}]", "[NaN, 1]", "[1, Infinity]", '[{"a":1,"a":2},3]', '{"a":[1,2]}', "null", "  ", "[[1,2],[3,4]]",
    '["\\u0022,", "\\\\\\",]"]', "[1,,2]", '["x"', ",", "[\\,1]", "[1]\\,", '[{"a":[1,2}],3]', "﻿[1,2]", "﻿[1,2],",
]


def expected(text):
    """The elements of a text that is one JSON array, else None."""
    try:
        value = brute.loads_strict(text.removeprefix("﻿"))
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def read(spark, folder):
    """Per file name, its elements in order, or None if it is malformed."""
    found = {}
    rows = read_array_elements(spark, str(folder)).selectExpr("path", "pos", "to_json(element) element", "element is null absent", "malformed")
    for row in rows.collect():
        name = row.path.rpartition("/")[2]
        if row.malformed:
            assert row.absent and row.pos is None and name not in found
            found[name] = None
        else:
            found.setdefault(name, {})[row.pos] = json.loads(row.element)
    for name, elements in found.items():
        if elements is not None:
            assert sorted(elements) == list(range(len(elements)))
            found[name] = [elements[i] for i in range(len(elements))]
    return found


@pytest.mark.parametrize("block_bytes", [None, 9])
def test_any_text_is_read_or_refused_as_a_whole(spark, tmp_path, block_bytes):
    """Also when the files are cut into blocks of a few bytes, in the middle of strings and escapes."""
    for i, text in enumerate(TEXTS):
        (tmp_path / f"{i}.json").write_text(text, newline="")
    if block_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        found = read(spark, tmp_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for i, text in enumerate(TEXTS):
        assert found.get(f"{i}.json", []) == expected(text), text


def test_a_large_file_is_read_in_many_blocks(spark, tmp_path):
    rng = random.Random(5)
    records = [{"app_id": f"{i:05d}", "note": "".join(rng.choice('ab,"\\[]{} é') for _ in range(rng.randrange(60))),
                "list": [i, [i]]} for i in range(20_000)]
    body = json.dumps(records, indent=1)
    (tmp_path / "plain.json").write_text(body)
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(body.encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        found = read(spark, tmp_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {"plain.json": records, "packed.json.gz": records}
