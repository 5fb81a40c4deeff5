"""RFM segments for all 125 score triples and the score band edges."""

import itertools

from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.operators.customers import rfm_segment

LISTED = {score: name for name, scores in L.RFM_SEGMENT_SCORES for score in scores}


def expected_segment(r, f, m):
    score = 100 * r + 10 * f + m
    if score in LISTED:
        return LISTED[score]
    if r >= 4 and f >= 3:
        return "Лояльные"
    if r >= 4:
        return "Новые"
    if r in (2, 3):
        return "Засыпающие"
    return "Потерянные"


def test_all_triples(spark):
    rows = [(100 * r + 10 * f + m,) for r, f, m in itertools.product(range(1, 6), repeat=3)]
    got = {r.s: r.seg for r in spark.createDataFrame(rows, "s int").select(
        "s", rfm_segment(F.col("s")).alias("seg")).collect()}
    assert len(got) == 125
    for r, f, m in itertools.product(range(1, 6), repeat=3):
        assert got[100 * r + 10 * f + m] == expected_segment(r, f, m), (r, f, m)
    assert got[355] == "Засыпающие"  # unlisted score with r = 3


def test_score_band_edges(spark):
    from tillroll.functions.exprs import band
    vals = [(7.0,), (7.5,), (30.0,), (90.0,), (180.0,), (181.0,)]
    df = spark.createDataFrame(vals, "x double").select(band(F.col("x"), L.RECENCY_BANDS, L.RECENCY_ELSE).alias("s"))
    assert [r.s for r in df.collect()] == [5, 4, 4, 3, 2, 1]
    vals = [(1000.0,), (1000.01,), (50000.0,), (50000.01,)]
    df = spark.createDataFrame(vals, "x double").select(band(F.col("x"), L.MONETARY_BANDS, L.MONETARY_ELSE).alias("s"))
    assert [r.s for r in df.collect()] == [1, 2, 4, 5]
