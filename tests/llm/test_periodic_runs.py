"""Runs against a search over all stretches and periods."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa

from tests.llm.brute_force import ODD_TEXTS, odd_documents, words
from tillroll.llm import periodic_runs
from tillroll.llm.text_block import TextBlock


def plain_runs(text, shortest=12):
    """Every maximal stretch with a period, under its smallest one."""
    w, found = words(text), {}
    for period in range(1, len(w) // 2 + 1):
        start = 0
        while start + period < len(w):
            end = start
            while end + period < len(w) and w[end] == w[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_digests(text):
    w, runs = words(text), plain_runs(text)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
    milli = 1000 * longest[1] // longest[2] if runs else None
    listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
    left = " ".join(x for i, x in enumerate(w) if i not in dropped)
    return (len(runs), *longest, milli, sha256(listed.encode()).hexdigest(), sha256(left.encode()).hexdigest())


def periodic_texts():
    """Made-up texts of few words, in which periods of many lengths begin, end and overlap."""
    rng, texts = random.Random(3), ["a " * 700, "a b " * 300 + "b a " * 200, ("x y z " * 9 + "q ") * 20]
    thue_morse = [bin(i).count("1") % 2 for i in range(2048)]
    texts.append(" ".join("ab"[x] for x in thue_morse) + " " + " ".join("ba"[x] for x in thue_morse))
    for i in range(250):
        own = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 160))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(len(own)), rng.randint(1, 40)
            for j in range(at + period, min(len(own), at + rng.randint(2, 6) * period + rng.randint(0, 5))):
                own[j] = own[j - period]
        texts.append(rng.choice([" ", "\n", " \t"]).join(own))
    return texts


def test_equals_plain_search(spark):
    texts = ODD_TEXTS + periodic_texts()
    found = {r.doc_id: tuple(r)[1:] for r in periodic_runs.digests(odd_documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i] == plain_digests(text), (i, (text or "")[:200])
    assert len(found) == len(texts)


def test_fragments_are_stitched(spark):
    rows = [(1, 5, 0, 9), (1, 5, 8, 30), (1, 5, 30, 41), (1, 5, 60, 70), (1, 6, 0, 20), (2, 5, 41, 50), (3, 40, 0, 30)]
    found = periodic_runs.stitch(spark.createDataFrame(rows, "text_id long, period long, first long, last long"), 12)
    assert sorted((r.text_id, *r.run) for r in found.collect()) == [(1, 0, 26, 6), (1, 0, 46, 5), (1, 60, 15, 5), (2, 41, 14, 5)]


def test_empty_table_and_equal_ids(spark):
    assert periodic_runs.digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    twice = spark.createDataFrame([(1, "a " * 20), (1, "b " * 30), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.length or 0) for r in periodic_runs.digests(twice).collect()) == [(0, 0), (1, 20), (1, 30)]


def test_any_number_of_tiles_at_a_time(monkeypatch):
    def solved():
        w = periodic_runs.Words(TextBlock(pa.array(periodic_texts())))
        parts = [f for octave in range(11) for f in periodic_runs.solve_tiles(w, octave, 12)]
        return [x.tolist() for x in periodic_runs.merged(*map(np.concatenate, zip(*parts, strict=True)))]

    at_once = solved()
    monkeypatch.setattr(periodic_runs, "_TILED", 64)
    assert solved() == at_once


def test_long_text():
    rng = np.random.default_rng(5)
    own = rng.integers(0, 50, 120_000)
    text = " ".join(map(str, [*own, *own, *own[:7]]))
    w = periodic_runs.Words(TextBlock(pa.array([text])))
    found = [f for octave in range(17) for f in periodic_runs.solve_tiles(w, octave, 12)]
    assert max((last.max() - first.min() for _, first, last in found if len(first)), default=0) == 120_007
