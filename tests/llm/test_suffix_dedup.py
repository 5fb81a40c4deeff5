import hashlib
import random

import numpy as np

from tests.llm.brute_force import ODD_TEXTS, odd_documents
from tillroll.llm import suffix_dedup, repeats


def plain(texts, length=100):
    seen, result = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - length + 1):
            part = data[a : a + length]
            if part in seen:
                gone[a : a + length] = True
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        result[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return result


def repeating_texts(rng, n=40):
    """Texts that share passages of lengths around the window's."""
    letters = "abcdefg \n"
    shared = ["".join(rng.choices(letters, k=k)) for k in (70, 99, 100, 101, 140, 300, 900)]
    texts = []
    for _ in range(n):
        parts = [rng.choice([rng.choice(shared), "".join(rng.choices(letters, k=rng.randrange(90)))]) for _ in range(8)]
        texts.append("".join(parts))
    return texts + texts[:5] + ["ab" * 200, "ab" * 150]


def test_suffix_order():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:1400] = data[200:600]
    places = np.sort(rng.choice(2800, 1500, replace=False))
    raw = data.tobytes()
    found = [raw[p : p + 100] for p in suffix_dedup.sort_suffixes(data, places, 100)]
    assert found == sorted(found) and len(found) == 1500


def test_equals_plain_version(spark, data_dir):
    texts = ODD_TEXTS + repeating_texts(random.Random(4))
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").select("text").collect()]
    docs = odd_documents(spark, texts).repartition(5)
    assert {r.doc_id: tuple(r)[1:] for r in suffix_dedup.digests(docs).collect()} == plain(texts)


def test_empty_null_and_repeated_ids(spark):
    assert suffix_dedup.digests(odd_documents(spark).limit(0)).count() == 0
    text = "0123456789" * 10 + "x"
    rows = [(None, text), (1, text), (1, text + "later"), (2, None)]
    found = suffix_dedup.digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [(0, 101, 0), (1, 101, 101), (2, 0, 0)]


def test_line_in_every_document(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_PIECES", 50)
    rng = random.Random(2)
    line = "a line that stands in every document, whatever else is in it\n"
    texts = [f"{rng.random()} {rng.random()} {rng.choice('ab') * 30}" + line + f"{rng.choice('ab') * 25} {rng.random()} {rng.random()}" for _ in range(300)]
    docs = odd_documents(spark, texts).repartition(3)
    rule = repeats.WindowRule(100, suffix_dedup.MARKED, within=True)
    assert len(repeats.common_marks(docs, suffix_dedup._items, rule))
    # however many documents hold the line, few pieces around it meet
    met = repeats.find_pieces(docs, suffix_dedup._items, rule).where("NOT copied").groupBy("mark").count().agg({"count": "max"}).first()[0]
    assert (met or 0) <= 2 * repeats.COMMON_PIECES
    assert {r.doc_id: tuple(r)[1:] for r in suffix_dedup.digests(docs).collect()} == plain(texts)
