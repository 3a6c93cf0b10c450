"""Languages of held-out documents and of made-up mixtures."""

from __future__ import annotations

import pytest

from wordsnap.llm.languages import identify_languages, languages_of_documents, with_known_language

ENGLISH = "the house that they had seen was on the other side of the river and there was nothing to be done about it "
GERMAN = "das haus stand auf der anderen seite des flusses und niemand wusste was man noch machen sollte oder konnte "
TRAINING = [(ENGLISH * 3, "en"), (GERMAN * 3, "de"), (None, "en"), ("whatever", None)]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = dict(spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null and text is not null").select("doc_id", "lang").collect())
    got = languages_of_documents(spark, folder).where("held_out").collect()
    right = sum(r.lang_pred == truth[r.doc_id] for r in got if r.doc_id in truth)
    assert right >= 0.97 * sum(r.doc_id in truth for r in got)


def test_mixtures_and_odd_texts(spark):
    texts = [ENGLISH, GERMAN, ENGLISH * 5 + GERMAN * 3, None, "", "12 34 !", "é", (ENGLISH + "\n") * 1500]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, spark.createDataFrame(TRAINING, "text string, lang string")).collect()}
    assert [got[i].lang_pred for i in range(8)] == ["en", "de", "en", "und", "und", "und", "de", "en"]
    assert set(got[0].languages) == {"en"} and set(got[2].languages) == {"en", "de"}
    assert got[2].languages["en"] == pytest.approx(0.62, abs=0.06)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_a_part_in_an_unlikely_language_is_found_among_many(spark):
    russian = "дом стоял на другом берегу реки и никто не знал что ещё можно было сделать "
    # Made-up languages that share most of their words with English, so that each is likelier than Russian.
    words = ENGLISH.split()
    near = [(" ".join(w if i % 9 != k else w[::-1] + "x" for i, w in enumerate(words)) * 50, f"x{k}") for k in range(9)]
    labelled = spark.createDataFrame([(ENGLISH * 50, "en"), (russian * 50, "ru"), *near], "text string, lang string")
    found = identify_languages(spark.createDataFrame([(1, ENGLISH * 8 + russian)], "doc_id long, text string"), labelled).first()
    assert found.lang_pred == "en" and found.languages.get("ru", 0) == pytest.approx(0.14, abs=0.05)


def test_stray_parts_hide_no_second_language(spark):
    # Made-up dialects of English, which take small parts of any English text.
    words = ENGLISH.split()
    near = [(" ".join(w if i % 9 != k else w[::-1] + "x" for i, w in enumerate(words)) * 50, f"x{k}") for k in range(9)]
    labelled = spark.createDataFrame([(ENGLISH * 50, "en"), (GERMAN * 50, "de"), *near], "text string, lang string")
    found = identify_languages(spark.createDataFrame([(1, ENGLISH * 8 + GERMAN)], "doc_id long, text string"), labelled).first()
    assert set(found.languages) == {"en", "de"} and found.languages["de"] == pytest.approx(0.11, abs=0.03)


def test_known_languages_stay(spark):
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate([ENGLISH, None, "...", ENGLISH])], "doc_id long, text string, lang string, score int")
    kept = with_known_language(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_texts_in_no_known_language_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    foreign = ["Дом стоял на другом берегу реки, и никто не знал, что делать дальше.",
               "Det var en gang en mand, som gik langs floden og så et hus med røde vinduer. Han bankede på døren, men ingen lukkede op, "
               "og derfor gik han videre gennem skoven, indtil han kom til byen, hvor hans søster boede."]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)], docs.schema)
    kept = {r.doc_id for r in with_known_language(docs.union(added)).select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.where(r"text rlike '\\p{L}'").select("doc_id").collect()}


def test_lettered_documents_stay_without_labels(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in with_known_language(docs).collect()] == [1]


def test_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, ENGLISH)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string, lang string")
    assert identify_languages(docs, none).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), none).count() == 0
