"""The field against an enumeration of all labellings, and its accuracy on texts it has not seen."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tests.llm.brute_force import ODD_TEXTS, odd_documents
from tillroll.llm import language_crf as crf


def test_probabilities_equal_enumeration():
    rng = np.random.default_rng(2)
    sizes = [1, 5, 2, 1, 7, 3]
    scores, transitions = rng.normal(0, 2, (sum(sizes), 3)), rng.normal(0, 1, (3, 3))
    fresh = np.isin(np.arange(sum(sizes)), np.cumsum([0, *sizes]))
    before, after, _ = crf.forward_backward(scores, transitions, fresh)
    found = before * after / (before * after).sum(axis=1, keepdims=True)
    at = 0
    for size in sizes:
        expected = np.zeros((size, 3))
        for labels in product(range(3), repeat=size):
            total = sum(scores[at + i, l] for i, l in enumerate(labels)) + sum(transitions[a, b] for a, b in zip(labels, labels[1:]))
            for i, label in enumerate(labels):
                expected[i, label] += np.exp(total)
        assert np.allclose(found[at : at + size], expected / expected.sum(axis=1, keepdims=True), atol=1e-5)
        at += size


def test_held_out_texts_and_switches(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("held_out", F.col("doc_id") % 3 == 0)
    model = crf.fit(docs.where("NOT held_out"))
    found = crf.predict(docs, model, ("doc_id", "lang", "held_out")).where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    assert found.where("score < 0 OR score > 1").isEmpty()
    # two unseen texts of different languages as one: each half keeps its language
    rows = {r.lang: r.text for r in docs.where("held_out AND length(text) > 600").select("lang", "text").collect()}
    first, second = crf.Words([rows["de"]]), crf.Words([rows["en"]])
    words = crf.Words([rows["de"] + " " + rows["en"]])
    named = np.array(model.languages)[model.label_words(words).argmax(axis=1)]
    assert len(named) == len(first.text) + len(second.text)
    assert (named[: len(first.text)] == "de").mean() > 0.9 and (named[len(first.text) :] == "en").mean() > 0.9


def test_odd_rows(spark):
    texts = [*ODD_TEXTS, "12 + 30 = 42!", "́́", "é", "ab" * 200_000]
    docs = odd_documents(spark, texts).withColumn("score", F.lit("clashes"))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "even").when(F.col("doc_id") % 3 == 0, "odd"))
    found = {r.doc_id: r for r in crf.predict(docs, crf.fit(docs)).collect()}
    for i, text in enumerate(texts):
        lettered = any(c.isalpha() for c in text or "")
        assert found[i].lang_pred in (["even", "odd"] if lettered else ["und"]) and (found[i].score > 0) == lettered
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in crf.predict(docs, crf.fit(unlabelled)).collect()} == {"und"}
    assert crf.predict(docs.limit(0), crf.fit(docs.limit(0))).collect() == []
    one = docs.withColumn("lang", F.lit("en"))
    assert {r.lang_pred for r in crf.predict(one, crf.fit(one)).collect()} == {"en", "und"}
