"""Both models are right on documents they have not seen."""

from __future__ import annotations

import random

import numpy as np

from stagehand.llm import language_id, quality_model

#: Invented syllables of two invented languages that share some letters.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "ein", "lö", "tu"]}


def text(lang, draw, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 5))) for _ in range(words))


def test_languages_of_unseen_documents(spark, odd_docs, no_docs):
    draw = random.Random(5)
    rows = [(i, text(lang, draw), lang) for i in range(200) for lang in SYLLABLES] + [(999, None, "aa"), (998, "ka lo", None)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fit_rows=300)
    new = spark.createDataFrame([(i, text(lang, draw, 3), lang) for i in range(100) for lang in SYLLABLES], "doc_id long, text string, lang string")
    found = language_id.predict(new, model, ["lang"]).collect()
    assert np.mean([r.lang == r.row.lang for r in found]) > 0.97
    odd = language_id.predict(odd_docs, model, odd_docs.columns).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert all((r.lang == "und") == (not any(c.isalpha() for c in r.row.text or "")) for r in odd)
    empty = language_id.fit(no_docs)
    assert {r.lang for r in language_id.predict(odd_docs, empty, ["doc_id"]).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    draw = random.Random(7)
    langs = ["aa"] * 4000 + ["bb"] * 5
    docs = spark.createDataFrame([(i, text(lang, draw), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    model = language_id.fit(docs, fit_rows=50)
    assert model.names == ["aa", "bb"]
    assert np.mean([model.predict(text(lang, draw))[0] == lang for lang in SYLLABLES for _ in range(50)]) > 0.97


def test_quality_of_unseen_documents(spark, odd_docs, no_docs):
    draw = random.Random(6)
    spoil = [lambda t: t, lambda t: t, lambda t: t.upper() + "!!", lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", "$$ ")]
    make = lambda i: (i, spoil[i % 5](text("aa", draw)), int(i % 5 < 2))
    old, new = (spark.createDataFrame([make(i) for i in range(a, b)], "doc_id long, text string, label int") for a, b in ((0, 400), (400, 600)))
    labels = old.select("doc_id", "label").union(spark.createDataFrame([(None, 1), (5000, 0), (1, None)], "doc_id long, label int"))
    model = quality_model.fit(old.drop("label"), labels)
    found = quality_model.score(new, model, ["label"]).collect()
    assert np.mean([(r.score >= 0.5) == r.row.label for r in found]) > 0.97
    odd = quality_model.score(odd_docs, model, odd_docs.columns).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    unlearned = quality_model.fit(no_docs, labels.limit(0))
    assert {r.score for r in quality_model.score(odd_docs, unlearned, ["doc_id"]).collect()} == {0.5}


def test_equal_texts_score_alike_wherever_they_stand():
    texts = [b"One two.", b"", b"ONE $$ two two", b"a"]
    whole = quality_model.features(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    for row, t in zip(whole, texts, strict=True):
        assert np.allclose(row, quality_model.features(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0])
