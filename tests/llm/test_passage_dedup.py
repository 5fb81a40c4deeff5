import hashlib
import random

import numpy as np

from tests.llm.brute_force import ODD_TEXTS, odd_documents, words
from tillroll.llm import passage_dedup, repeats


def plain(texts, length=50):
    least, result = {}, {}
    split = {i: words(t) for i, t in enumerate(texts)}
    for i, w in split.items():
        for a in range(len(w) - length + 1):
            least.setdefault(tuple(w[a : a + length]), i)
    for i, w in split.items():
        gone = {j for a in range(len(w) - length + 1) if least[tuple(w[a : a + length])] < i for j in range(a, a + length)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        result[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return result


def repeating_texts(rng, n=40):
    vocabulary = ["a", "b", "cé", "d", "e."]
    shared = [" ".join(rng.choices(vocabulary, k=k)) for k in (30, 49, 50, 51, 80, 200)]
    texts = []
    for _ in range(n):
        parts = [rng.choice([rng.choice(shared), " ".join(rng.choices(vocabulary, k=rng.randrange(1, 40)))]) for _ in range(8)]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(parts))
    return texts + texts[:5] + ["a b " * 100, "a b " * 70]


def test_subtrees_of_every_size():
    rng = np.random.default_rng(1)
    stream = rng.integers(0, 3, 2000)
    stream[900:1300] = stream[100:500]
    places, doc_id = np.arange(1950), np.arange(1950) // 300
    least = {}
    for p in places:
        least.setdefault(tuple(stream[p : p + 20]), doc_id[p])
    expected = [least[tuple(stream[p : p + 20])] < doc_id[p] for p in places]
    for limit in (1, 7, 5000):
        assert passage_dedup.copied_windows(stream, places, doc_id, 20, limit).tolist() == expected
        assert all(len(g) <= limit or d == 20 for g, d in passage_dedup.prefix_groups(stream, places, 20, limit))


def test_equals_plain_version(spark, data_dir):
    texts = ODD_TEXTS + repeating_texts(random.Random(4))
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").orderBy("doc_id").select("text").collect()]
    docs = odd_documents(spark, texts).repartition(5)
    assert {r.doc_id: tuple(r)[1:] for r in passage_dedup.digests(docs).collect()} == plain(texts)


def test_empty_null_and_repeated_ids(spark):
    assert passage_dedup.digests(odd_documents(spark).limit(0)).count() == 0
    text = " ".join(map(str, range(60)))
    rows = [(None, text), (1, text), (1, text + "later"), (2, None)]
    found = passage_dedup.digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 60, 0), (1, 60, 60), (2, 0, 0)]


def test_line_in_every_document(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_PIECES", 50)
    rng = random.Random(2)
    line = " a line that stands in every document whatever else is in it and that goes on for some thirty words so that it is well below the length of a repeated passage "
    texts = [" ".join(map(str, rng.choices(range(999), k=40))) + rng.choice([" x", " y"]) * 15 + line + "z " * 12 + " ".join(map(str, rng.choices(range(999), k=40)))
             for _ in range(300)]
    docs = odd_documents(spark, texts).repartition(3)
    rule = repeats.WindowRule(50, passage_dedup.MARKED, within=False)
    assert len(repeats.common_marks(docs, passage_dedup._items, rule))
    # however many documents hold the line, few pieces around it meet
    met = repeats.find_pieces(docs, passage_dedup._items, rule).where("NOT copied").groupBy("mark").count().agg({"count": "max"}).first()[0]
    assert (met or 0) <= 2 * repeats.COMMON_PIECES
    assert {r.doc_id: tuple(r)[1:] for r in passage_dedup.digests(docs).collect()} == plain(texts)
