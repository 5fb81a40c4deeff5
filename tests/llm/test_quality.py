from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.brute_force import ODD_TEXTS, odd_documents, words
from tillroll.llm import quality


def plain_measures(text):
    w = words(text)
    windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    inside = {i + j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(8)}
    lines, seen, again = (text or "").split("\n"), set(), 0
    for line in lines:
        again += bool(words(line)) and line in seen
        seen.add(line)
    failed = len(w) < 20 or 100 * len(inside) > 30 * len(w)
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), again, len(inside), failed


def test_measures_equal_plain_version(spark, data_dir):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    sampled = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts = ODD_TEXTS + sampled
    docs = odd_documents(spark, texts)
    found = quality.judge(docs, quality.fit(docs, labels)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:7] == plain_measures(texts[r.doc_id]), texts[r.doc_id]
        assert r.kept == (not r.base_failed)  # no trusted text, no further verdict


def test_held_out_labels(spark, data_dir):
    """The score keeps trusted documents and rejects most bad ones, also those it has not counted."""
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    train = labels.where("doc_id % 2 = 0")
    judged = quality.judge(docs, quality.fit(docs, train)).join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {r.quality: r.share for r in judged.where("NOT base_failed").groupBy("quality")
             .agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.98 and share[0] < 0.15


def test_empty_table_and_filter(spark):
    labels = spark.createDataFrame([(10, 1), (10, 1), (11, None), (None, 1)], "doc_id long, quality int")
    docs = odd_documents(spark)
    none = docs.limit(0)
    assert quality.judge(none, quality.fit(none, labels)).count() == 0
    model = quality.fit(docs, labels)
    kept = quality.keep_good(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality.judge(docs, model).where("kept").collect()}


def ratio(model, word):
    return model.ratios[quality.Words(pa.array([word])).sequences()[0][0]]


def test_toxic_documents_are_not_trusted(spark):
    docs = odd_documents(spark, [f"{'toxic' if i % 2 else 'kind'} words" for i in range(80)])
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(80)], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels)
    assert ratio(model, "toxic") < ratio(model, "kind") - 1


def test_all_trusted_documents_are_counted(spark):
    docs = odd_documents(spark, [f"own{i}" for i in range(80)])
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    trusted, other = ([ratio(model, f"own{i}") for i in some] for some in (range(40), range(40, 80)))
    assert all(one > max(other) for one in trusted)


def test_trusted_documents_are_scored_by_the_others():
    """Taking a text's own words out of the counts equals counting the other texts alone."""
    texts = ["one two two three", "two three four", "", "five one two"]
    each = [np.bincount(quality.Words(pa.array([text])).sequences()[0], minlength=quality.BUCKETS) for text in texts]
    totals = trusted = np.sum(each, axis=0).astype(float)
    found = quality.scores_without_own(quality.Words(pa.array(texts)), totals, trusted)
    for text, own, score in zip(texts, each, found, strict=True):
        others = trusted - own
        ratios = np.log((others + 1) / (others.sum() + quality.BUCKETS)) - np.log((totals + 1) / (totals.sum() + quality.BUCKETS))
        assert np.isclose(score, quality.scores(quality.Words(pa.array([text])), ratios)[0])
