"""Language identification as a mixture: a text may hold several languages, each by its share.

Profiles are relative frequencies of three-byte sequences, counted over all labelled texts.
Expectation-maximisation then finds the shares of languages with which a text's own sequences are
most likely, and a penalty for each further language keeps the set small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsnap.llm.steps import without
from wordsnap.llm.word_hashes import in_chunks, utf8_buffers

#: Hash buckets of byte sequences. Profiles take 4 bytes for each bucket and language.
BUCKETS = 1 << 15
#: Frequencies (sequences times languages) that are held at once; a single text may take more.
CELLS = 1 << 22
#: The smallest share of a text that counts as a language of it.
LEAST_PART = 0.02
ROUNDS = 12
#: What a further language must gain, as a share of the text's sequences, beside the usual
#: half logarithm of their number: stray names and quotes do not make a text bilingual.
PENALTY = 0.01
UNKNOWN = "und"
#: How much less likely than text of its languages (in logarithms, for each sequence) a text may be and
#: still count as written in them, and how much more a text of one sequence may fall short by chance.
TOLERANCE, CHANCE = 2.75, 5.0

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct sequences as ``text * BUCKETS + bucket``, and how often they occur.

    A-Z count as lower case; digits, blanks and ASCII punctuation are all alike.
    """
    data, offsets = utf8_buffers(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    folded = _FOLD[data]
    codes = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    whole = (text[:-2] == text[2:]) & (codes != 0x202020)
    bucket = (codes[whole] * np.uint32(0x9E3779B1)) >> np.uint32(17)
    keys = np.sort(text[:-2][whole] * BUCKETS + bucket)
    if not len(keys):
        return keys, keys
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.diff(np.append(first, len(keys)))


def language_profiles(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled``, those with most text first, and the frequency of each bucket in each of them.

    ``labelled`` has ``text`` and ``lang``; rows without either are left out. Every task adds up its
    own rows, so what is sent on is bounded by languages, buckets and tasks, not by texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in in_chunks(batch):
                keys, counts = sequences(part.column("text"))
                langs = part.column("lang").to_pylist()
                owner = np.array([sorted(set(langs)).index(x) for x in langs])
                for i, lang in enumerate(sorted(set(langs))):
                    own = owner[keys // BUCKETS] == i
                    sums.setdefault(lang, np.zeros(BUCKETS)).__iadd__(
                        np.bincount(keys[own] % BUCKETS, counts[own], BUCKETS))
        for lang, total in sums.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found),
                                              pa.array(total[found].astype(np.int64))], ["lang", "bucket", "n"])

    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = usable.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = counts.groupby("lang")["n"].sum().sort_values(ascending=False, kind="stable").index.tolist()
    table = np.full((BUCKETS, len(langs)), 0.5)
    np.add.at(table, (counts["bucket"].to_numpy(), pd.Categorical(counts["lang"], langs).codes), counts["n"].to_numpy())
    return langs, (table / table.sum(axis=0)).astype(np.float32)


def infer_mixtures(texts: pa.Array, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of each language in each text, from the language set of the best penalised likelihood.

    Also whether those languages explain the text about as well as they explain their own.
    """
    n_texts, n_langs = len(texts), profiles.shape[1]
    shares, explained = np.zeros((n_texts, n_langs)), np.ones(n_texts, bool)
    keys, counts = sequences(texts)
    if not len(keys):
        return shares, explained
    typical = (profiles * np.log(profiles)).sum(axis=0)
    owner, first = np.unique(keys // BUCKETS, return_index=True)
    ends = np.append(first[1:], len(keys))
    low = 0
    while low < len(owner):
        high = max(low + 1, int(np.searchsorted(ends, first[low] + CELLS // n_langs, side="right")))
        own = slice(first[low], ends[high - 1])
        shares[owner[low:high]], explained[owner[low:high]] = _mixtures_of(
            profiles[keys[own] % BUCKETS], counts[own], first[low:high] - first[low], typical)
        low = high
    return shares, explained


def _mixtures_of(given: np.ndarray, counts: np.ndarray, first: np.ndarray, typical: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares and fit of texts whose sequences begin at ``first``; ``given`` has their frequencies in each language."""
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(counts))))
    weight = counts[:, None].astype(np.float32)
    alone = np.add.reduceat(np.log(given) * weight, first, axis=0)
    total = np.add.reduceat(weight, first)

    def likelihood(part: np.ndarray) -> np.ndarray:
        part = (part / part.sum(axis=1, keepdims=True)).astype(np.float32)
        return np.add.reduceat(np.log((given * part[text]).sum(axis=1, keepdims=True)) * weight, first, axis=0)[:, 0]

    def fit(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = part / part.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            joint = given * part[text].astype(np.float32)
            part = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True) * weight, first, axis=0) / total
        return part, likelihood(part)

    mixed, together = fit(np.ones(alone.shape))
    if alone.shape[1] > 1 / LEAST_PART:  # among so many, a true part may start out below the least one
        mixed, together = fit(mixed)
    several = mixed >= LEAST_PART
    further = 0.5 * np.log(total[:, 0]) + PENALTY * total[:, 0]
    cost = (several.sum(axis=1) - 1) * further
    order = (-mixed).argsort(axis=1, kind="stable").argsort(axis=1)
    for n in range(int(several.sum(axis=1).max()) - 1, 1, -1):  # the smallest parts go one at a time
        fewer = several & (order < n)
        reached = likelihood(np.where(fewer, mixed, 0))
        better = (several.sum(axis=1) > n) & (reached - (n - 1) * further > together - cost)
        several[better], together[better], cost[better] = fewer[better], reached[better], (n - 1) * further[better]
    best = alone.argmax(axis=1)[:, None]
    best_alone = np.take_along_axis(alone, best, axis=1)[:, 0]
    single = together - cost <= best_alone
    # One language is enough: its share stays that of the whole mixture, as a measure of certainty.
    only = np.where(np.arange(alone.shape[1]) == best, mixed, 0)
    shares = np.where(single[:, None], only, np.where(several, mixed, 0))
    reached = np.where(single, best_alone, together) / total[:, 0]
    expected = shares @ typical / shares.sum(axis=1).clip(1e-9)
    return shares, reached >= expected - TOLERANCE - CHANCE / np.sqrt(total[:, 0])


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``languages``, ``lang_pred``, ``score`` and ``known`` of each of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; nothing else of it is read. Profiles are learned from
    ``text`` and ``lang`` of ``labelled``. ``languages`` maps each language of the text to its share,
    ``lang_pred`` is the one with the largest and ``score`` that share. A text that is null or has no
    letter is ``und``, with a score of 0; so is every text without labels. A text of one or two bytes
    gets the language with most text, with a score of 0. ``known`` is false for texts that are null,
    have no letter, or are far less likely in their languages than the texts these were learned from.
    """
    langs, profiles = language_profiles(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_chunks(batch):
                shares, explained = (infer_mixtures(part.column("text"), profiles) if langs
                                     else (np.zeros((part.num_rows, 1)), np.ones(part.num_rows, bool)))
                best = shares.argmax(axis=1)
                score = shares[np.arange(len(best)), best].clip(0, 1)
                found = [[(langs[i], float(row[i])) for i in np.flatnonzero(row)] for row in shares]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(found, pa.map_(pa.string(), pa.float64())),
                    pa.array([langs[i] if langs and t.is_valid else UNKNOWN for i, t in zip(best, part.column("text"))], pa.string()),
                    pa.array(score), pa.array([bool(e) and t.is_valid for e, t in zip(explained, part.column("text"))])],
                    ["doc_id", "languages", "lang_pred", "score", "known"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), lettered).mapInArrow(
        run, "doc_id long, languages map<string,double>, lang_pred string, score double, known boolean")


def is_held_out() -> Column:
    """A third of all documents, by a checksum of their ids, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def languages_of_documents(spark, sf_dir: str) -> DataFrame:
    """The language of each of the ``documents``, learned from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs, docs.where(~is_held_out())).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents in the languages of those that have a ``lang``, with all their columns.

    If none has one, all documents with a letter stay.
    """
    return without(docs, identify_languages(docs, docs).where("not known"), "languages")
