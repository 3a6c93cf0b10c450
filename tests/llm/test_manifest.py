"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from wordsnap.llm.manifest import FIELDS, document_manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    values = [None if row[c] is None else str(row[c]) for c in FIELDS]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def build(nodes):
    """The root over ``nodes``, and each one's siblings, level by level."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at // 8 * 8
            proofs[i].append((nodes[first:at], nodes[at + 1:first + 8]))
            place[i] = at // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    by_lang = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], leaf(r))):
        by_lang.setdefault(row["lang"], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: build([leaf(r) for r in by_lang[lang]]) for lang in langs}
    root, upper = build([trees[lang][0] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        for row, proof in zip(by_lang[lang], trees[lang][1]):
            changed = dict(row)
            if row["text"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                changed["text"] = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])
            folded, siblings = leaf(changed), ""
            for before, after in proof + above:
                folded = digest("".join(before) + folded + "".join(after))
                siblings += "".join(before + after)
            out.append((row["doc_id"], leaf(row), trees[lang][0], root, digest(siblings), folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables_equal_a_plain_tree(spark, data_root, name):
    rows = pq.read_table(f"{data_root}/{name}/documents.parquet", columns=list(FIELDS)).to_pylist()
    assert sorted(map(tuple, document_manifest(spark, f"{data_root}/{name}").collect())) == expected(rows)


@pytest.mark.parametrize("sizes", [{"en": 5000, "de": 4097, None: 1, "": 8, "Ü": 9}, {"en": 1}, {"en": 2, None: 1}, {}])
def test_trees_of_several_blocks_and_of_one_leaf(spark, tmp_path, sizes):
    rows = [(i, f"Text {i}" if i % 7 else None, lang, None, i, "mine") for lang, n in sizes.items() for i in range(len(str(lang)), 10 * n, 10)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, pos string")
    df.repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == (expected([dict(zip(df.columns, r)) for r in rows]) if rows else [])
