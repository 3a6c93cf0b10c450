"""License phrases against a plain word search, and the order of rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from wordsnap.llm.licenses import NAMES, PHRASES, SENTENCES, detect_licenses, licenses_of_documents, not_within_earlier, signature_rules

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def phrases(text: str | None) -> tuple:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_of_the_small_tables(spark, sf_small):
    texts = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    got = licenses_of_documents(spark, sf_small).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == {d: phrases(t) for d, t in texts}
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in got)


def test_rules_and_odd_texts(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": {"apache"},
        "GNU Lesser General Public License v2.1 or later": {"lgpl"},
        "under the GNU General Public License": {"gpl"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy": {"mit"},
        "Creative Commons Attribution-ShareAlike 4.0": {"cc-by-sa"},
        "MIT\n * License; mit-license": {"mit"},
        "It has no such statement.": set(),
        "permit license, emit licenses": set(),
        "": set(), None: set(), "license " * 20_000: set(),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in detect_licenses(docs).collect()}
    for i, (text, labels) in enumerate(cases.items()):
        assert {x.label for x in got[i].detections} == labels, text
        assert (got[i].n_words, len(got[i].phrase_at)) == phrases(text)[:2]


def test_short_names_in_running_text(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "Photos are released under CC BY 4.0": {"cc-by"},
        "shared as CC-BY-SA-3.0, see there": {"cc-by-sa"},
        "CC BY-NC-ND": {"cc-by-nc-nd"}, "data: CC0 1.0": {"cc0"},
        "This program is GPLv3+.": {"gpl"}, "under GPL-2.0-only": {"gpl"}, "GNU GPL": {"gpl"},
        "linked with LGPL 2.1 code": {"lgpl"}, "AGPLv3": {"agpl"}, "Files under MPL 2.0": {"mpl"}, "MPLv2": {"mpl"},
        "It is Apache 2.0": {"apache"}, "distributed under the Apache-2.0 license": {"apache"},
        "Released under MIT or Apache 2.0": {"mit", "apache"}, "available under the terms of the MPL": {"mpl"},
        "released under a CC BY license": {"cc-by"},
        "Apache 2.4 serves the page": set(), "The Apache people": set(), "in cc by mail": set(), "mit dem MPL": set(),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: {x.label for x in r.detections} for r in detect_licenses(docs).collect()}
    assert {text: got[i] for i, text in enumerate(cases)} == cases


def alternatives(pattern: str) -> set[str]:
    """Every text that a pattern of groups, character sets and optional parts stands for."""
    for part, options in ((r"\[([a-z]+)\]", list), (r"\(\?:([^()]*)\)", lambda inner: inner.split("|"))):
        if found := re.search(part + r"(\??)", pattern):
            given = options(found[1]) + [""] * bool(found[2])
            return set().union(*(alternatives(pattern[:found.start()] + x + pattern[found.end():]) for x in given))
    if found := re.search(r"(.)\?", pattern):
        return set().union(*(alternatives(pattern[:found.start()] + x + pattern[found.end():]) for x in (found[1], "")))
    return {pattern}


def test_each_alternative_is_found_by_itself(spark):
    texts = [(label, text) for label, _, name in NAMES + SENTENCES for text in sorted(alternatives(name.removesuffix(" V")))]
    assert ("bsd-2-clause", "freebsd license") in texts
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: {x.label for x in r.detections} for r in detect_licenses(docs).collect()}
    assert [pair for i, pair in enumerate(texts) if pair[0] not in got[i]] == []


def test_places_within_those_of_earlier_rules(spark):
    rng = random.Random(6)
    texts = [[(rng.randrange(9), a := rng.randrange(60), a + rng.randrange(1, 12)) for _ in range(rng.randrange(40))] for _ in range(60)]
    kind = "array<struct<rank:int,label:string,weight:double,start:int,end:int,found:string>>"
    docs = spark.createDataFrame([(i, [(rank, "x", 1.0, a, b, "") for rank, a, b in own]) for i, own in enumerate(texts)], f"i int, places {kind}")
    for i, got in docs.select("i", not_within_earlier(F.col("places"))).collect():
        left = [x for x in texts[i] if not any(o[0] < x[0] and o[1] <= x[1] and o[2] >= x[2] for o in texts[i])]
        assert sorted((x.rank, x.start, x.end) for x in got) == sorted(left)


def test_text_with_thousands_of_statements(spark):
    text = "Under the GNU Lesser General Public License v3, or the MIT license. " * 8000
    (got,) = detect_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(got.detections) == 16_000 and {x.label for x in got.detections} == {"lgpl", "mit"}


def test_every_rule_has_its_keyword_in_its_pattern():
    rules = signature_rules()
    assert len(rules) > 200
    assert all(word in text for _, word, text, _ in rules)


def test_empty_table(spark):
    assert detect_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
