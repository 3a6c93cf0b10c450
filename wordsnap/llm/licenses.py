"""License detection by ordered signature rules.

A rule is a regular expression over the words of a text, with a keyword that must begin one of them
before the expression is tried. Rules are ordered: where the place of one lies within the place of another, the
one that comes first wins, so "lesser general public license" is not also a plain GPL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsnap.llm.spans import ascii_lower, computed_once, count_before, match_spans

#: Words are runs of digits, letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that are counted wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Texts without any of these parts, in any case, and without a short name hold no license statement that a rule knows.
GATE = ("licen", "rights", "domain", "redistribut", "permission", "altered", "bsd", "wtfpl", "creative")

#: Licenses: label, keyword, and how running text names them. A version number may follow if "V"
#: stands at the end; it is then part of the place found. Specific names come before general ones.
NAMES = [
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e V"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e V"),
    ("lgpl", "library", "(?:gnu )?library general public licen[cs]e V"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e V"),
    ("gpl", "general", "(?:gnu )?general public licen[cs]e V"),
    ("eupl", "european", "european union public licen[cs]e V"),
    ("mpl", "mozilla", "mozilla public licen[cs]e V"),
    ("epl", "eclipse", "eclipse public licen[cs]e V"),
    ("cpl", "common", "common public licen[cs]e V"),
    ("cddl", "common", "common development and distribution licen[cs]e V"),
    ("cpal", "common", "common public attribution licen[cs]e V"),
    ("apsl", "apple", "apple public source licen[cs]e V"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("osl", "open", "open software licen[cs]e V"),
    ("afl", "academic", "academic free licen[cs]e V"),
    ("artistic", "artistic", "artistic licen[cs]e V"),
    ("apache", "apache", "apache (?:software )?licen[cs]e V"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|four clause bsd|original bsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|three clause bsd|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|two clause bsd|2 clause bsd|simplified bsd)(?: licen[cs]e)?"),
    ("bsd-2-clause", "freebsd", "freebsd licen[cs]e"),
    ("bsd", "bsd", "bsd (?:style )?licen[cs]e"),
    ("0bsd", "zero", "zero clause bsd(?: licen[cs]e)?"),
    ("mit", "mit", "mit (?:style )?licen[cs]e"),
    ("mit", "expat", "expat licen[cs]e"),
    ("x11", "x11", "x11 licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("zlib", "zlib", "zlib (?:libpng )?licen[cs]e"),
    ("boost", "boost", "boost software licen[cs]e V"),
    ("python", "python", "python software foundation licen[cs]e V"),
    ("php", "php", "php licen[cs]e V"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("wtfpl", "wtfpl", "wtfpl V"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("ofl", "open", "(?:sil )?open font licen[cs]e V"),
    ("odbl", "open", "open (?:data commons open )?database licen[cs]e V"),
    ("odc-by", "open", "open data commons attribution licen[cs]e V"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s V"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike V"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial V"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s V"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike V"),
    ("cc-by", "creative", "creative commons attribution V"),
    ("cc0", "creative", "creative commons (?:cc0|zero) V"),
    ("cc", "creative", "creative commons licen[cs]e"),
]
#: Short names in running text: label, keyword and pattern, whether they stand for a license without
#: a version too, and which version. "GPLv3" is one word, "GPL 3.0" and "GPL-3.0" are three.
SHORT_NAMES = [
    ("agpl", "agpl", "(?:gnu )?agpl", True, "[0-9]"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", True, "[0-9]"),
    ("gpl", "gpl", "(?:gnu )?gpl", True, "[0-9]"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl", True, "[0-9]"),
    ("eupl", "eupl", "eupl", True, "[0-9]"),
    ("cddl", "cddl", "cddl", True, "[0-9]"),
    ("mpl", "mpl", "mpl", False, "[0-9]"),
    ("epl", "epl", "epl", False, "[12]"),
    ("apache", "apache", "apache", False, "(?:2(?! [1-9])|1 [01])"),
    ("cc-by-nc-nd", "cc", "cc by nc nd", True, "[0-9]"),
    ("cc-by-nc-sa", "cc", "cc by nc sa", True, "[0-9]"),
    ("cc-by-nc", "cc", "cc by nc", True, "[0-9]"),
    ("cc-by-nd", "cc", "cc by nd", True, "[0-9]"),
    ("cc-by-sa", "cc", "cc by sa", True, "[0-9]"),
    ("cc-by", "cc", "cc by", False, "[0-9]"),
    ("cc0", "cc0", "cc0", True, "[0-9]"),
]
#: Short names that are also common words or other names, and count only where a statement puts them.
STATED_NAMES = [("mit", "mit"), ("isc", "isc"), ("zlib", "zlib"), ("bsd", "bsd"), ("0bsd", "0bsd")]
UNDER = "under (?:the |an? )?(?:terms of )?(?:the |an? )?"
#: How statements put a name: pattern around it, and how sure they make its license.
STATEMENTS = [
    ("(?:licen[cs]ed|released|distributed|available|published) " + UNDER + "{}", 1.0),
    ("subject to (?:the )?(?:terms of )?(?:the )?{}", 0.9),
    ("see the {}", 0.7),
    ("{}", 0.6),
]
#: Version numbers, whose dot has become a blank.
VERSION = "(?: (?:version |v ?)?[0-9](?: [0-9])?(?: or (?:any )?later(?: version)?| only)?)?"
SHORT_VERSION = VERSION.replace("(?: (?:version |v ?)?[0-9]", "(?: ?(?:version |v ?)?{}")
#: Short identifiers in "SPDX-License-Identifier" lines, and sentences of the license texts themselves.
IDENTIFIERS = ["agpl", "lgpl", "gpl", "mpl", "epl", "eupl", "cddl", "apache", "mit", "isc", "zlib", "unlicense", "0bsd",
               "bsd 4 clause", "bsd 3 clause", "bsd 2 clause", "cc0", "cc by nc nd", "cc by nc sa", "cc by nc", "cc by nd",
               "cc by sa", "cc by", "ofl", "artistic", "wtfpl", "x11", "postgresql", "python", "php", "odbl", "osl", "afl"]
SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("boost", "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("proprietary", "reserved", "all rights reserved"),
]


def short_name_rules(statement: str, weight: float) -> list[tuple[str, str, str, float]]:
    """The rules of short names in one kind of statement; a bare name may need its version."""
    stated = weight == 1.0
    rules = []
    for label, word, name, alone, number in SHORT_NAMES:
        version = SHORT_VERSION.replace("{}", number)
        rules.append((label, word, statement.format(name + (version if alone or weight >= 0.9 else version[:-1])), weight))
    return rules + [(label, word, statement.format(word), weight) for label, word in STATED_NAMES if stated]


def short_name_gate() -> str:
    """An expression that finds any short name in a lower-cased text."""
    names = "|".join(sorted({word for _, word, *_ in SHORT_NAMES}))
    stated = UNDER.replace(" ", SEPARATORS) + f"(?:{'|'.join(word for _, word in STATED_NAMES)})"
    return f"(?<![a-z0-9])(?:(?:{names})(?![a-uw-z])|{stated}(?![a-z0-9]))"


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: label, keyword, expression over words joined by blanks, and weight."""
    rules = [(label, word, text, 1.0) for label, word, text in SENTENCES]
    rules += [(name.replace(" ", "-"), "spdx", f"spdx license identifier {name}(?: [0-9](?: [0-9])?)?", 1.0) for name in IDENTIFIERS]
    for statement, weight in STATEMENTS:
        for label, word, name in NAMES:
            rules.append((label, word, statement.format(name.replace(" V", VERSION)), weight))
        rules += short_name_rules(statement, weight)
    return [(label, word, f"(?<= ){text}(?= )", weight) for label, word, text, weight in rules]


def rule_table() -> Column:
    return F.array(*(F.struct(F.lit(i).alias("rank"), F.lit(label).alias("label"), F.lit(f" {word}").alias("keyword"),
                              F.lit(text).alias("pattern"), F.lit(weight).alias("weight"))
                     for i, (label, word, text, weight) in enumerate(signature_rules())))


def not_within_earlier(places: Column) -> Column:
    """The ``places`` that lie within no place of an earlier rule, by where they start.

    Sorted by start and then from the longest on, a place comes behind all that it lies within, and none of
    these starts further before it than the longest place is long. Only that stretch is searched.
    """
    by_start = F.array_sort(F.transform(places, lambda x: F.struct(
        x["start"].alias("start"), (-x["end"]).alias("longest"), x["rank"].alias("rank"), x["label"].alias("label"),
        x["weight"].alias("weight"), x["end"].alias("end"), x["found"].alias("found"))))
    reach = F.array_max(F.transform(places, lambda x: x["end"] - x["start"]))

    def outer(state: Column) -> Column:
        spans = state["spans"]

        def stands(one: Column, i: Column) -> Column:
            first = count_before(spans, lambda other: other["start"] < one["start"] - state["reach"])
            return ~F.exists(F.slice(spans, first + 1, i - first), lambda other: (other["rank"] < one["rank"]) & (other["end"] >= one["end"]))

        return F.filter(spans, stands)

    kept = computed_once(F.struct(by_start.alias("spans"), reach.alias("reach")), outer)
    return F.transform(kept, lambda x: F.struct(*(x[name].alias(name) for name in ("rank", "label", "weight", "start", "end", "found"))))


def detect_licenses(docs: DataFrame) -> DataFrame:
    """The license statements of each of ``docs``, which has ``doc_id`` and ``text``.

    Adds ``n_words``; ``phrase_at``, the words (from 0) at which one of the plain license phrases
    begins; ``phrase_labels``; and ``detections``: ``label``, ``start`` and ``end`` (characters of
    the lower-cased words joined by blanks), ``found`` and ``weight`` of each rule's places that lie
    within no place of an earlier rule. A null text counts as empty; without a statement the arrays
    are empty.
    """
    text = F.coalesce("text", F.lit(""))
    lowered = F.lower(text)
    maybe = reduce(lambda a, b: a | b, [F.contains(lowered, F.lit(part)) for part in GATE]) | lowered.rlike(short_name_gate())
    gated = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                        F.when(maybe, F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")).alias("words"))
    joined = gated.select("*", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("joined"))

    def begins(word: Column, i: Column) -> Column:
        """Where the phrase begins whose last word is ``word``, or null."""
        case = None
        for phrase in PHRASES:
            *before, last = phrase.split()
            here = reduce(lambda a, b: a & b, [word == last, *(F.get("words", i - len(before) + k) == w for k, w in enumerate(before))])
            case = F.when(here, i - len(before)) if case is None else case.when(here, i - len(before))
        return case

    places = F.filter(F.transform("words", begins), lambda i: i.isNotNull())
    labels = F.filter(F.array(*(F.when(F.contains("joined", F.lit(f" {phrase} ")), label) for phrase, label in PHRASES.items())),
                      lambda label: label.isNotNull())
    tried = F.filter(F.when(F.col("joined").isNotNull(), rule_table()), lambda rule: F.contains(F.col("joined"), rule["keyword"]))
    found = F.flatten(F.transform(tried, lambda rule: F.transform(
        match_spans(F.col("joined"), rule["pattern"]), lambda span: F.struct(
            rule["rank"].alias("rank"), rule["label"].alias("label"), rule["weight"].alias("weight"),
            span["start"].alias("start"), span["end"].alias("end"), span["found"].alias("found")))))
    matched = joined.select("doc_id", "n_words", places.alias("phrase_at"), labels.alias("phrase_labels"), found.alias("all"))
    none = lambda column, kind: F.coalesce(column, F.array().cast(kind)).alias(column)
    return (matched.withColumn("detections", not_within_earlier(F.col("all"))).select(
        "doc_id", "n_words", none("phrase_at", "array<int>"), none("phrase_labels", "array<string>"),
        none("detections", "array<struct<rank:int,label:string,weight:double,start:int,end:int,found:string>>")))


def licenses_of_documents(spark, sf_dir: str) -> DataFrame:
    """License phrases and labels of each of the ``documents``; ``score`` is the surest statement's weight."""
    found = detect_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    sorted_text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    every = F.concat("phrase_labels", F.transform("detections", lambda x: x["label"]))
    weights = F.transform("detections", lambda x: x["weight"])
    return found.select(
        "doc_id", "n_words", F.size("phrase_at").cast("long").alias("n_base"),
        F.array_min("phrase_at").cast("long").alias("first_word"), F.array_max("phrase_at").cast("long").alias("last_word"),
        sorted_text(F.col("phrase_labels")).alias("base_labels"), sorted_text(every).alias("labels"),
        F.coalesce(F.array_max(weights), F.when(F.size("phrase_at") > 0, 0.6), F.lit(0.0)).alias("score"))
