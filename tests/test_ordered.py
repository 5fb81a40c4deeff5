"""Range-partitioned running sums and row numbers equal the single-task windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions import ordered
from tillroll.functions.quantiles import exact_percentiles


def data(spark):
    rng = random.Random(7)
    # Made-up rows for the test: skewed groups, many ties, a few NULL order keys.
    rows = [(rng.choice(["a"] * 8 + ["b", "c"]), rng.choice([None] + list(range(40))), i, rng.randint(0, 9))
            for i in range(5000)]
    return spark.createDataFrame(rows, "g string, k int, id int, v int")


def test_running_sum_matches_window(spark):
    df = data(spark)
    got = ordered.running_sum(df, ["g"], [("k", True, True)], "v", "cum", buckets=16)
    w = Window.partitionBy("g").orderBy(F.col("k").desc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("cum", F.sum("v").over(w))
    assert got.select("g", "id", "cum").exceptAll(want.select("g", "id", "cum")).count() == 0
    assert got.count() == want.count()


def test_row_number_matches_window(spark):
    df = data(spark)
    order = [F.col("k").asc_nulls_last(), F.col("id")]
    got = ordered.row_number(df, ["g"], [("k", False, True), ("id", False, True)], "pos", buckets=16)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("g", "id", "pos").exceptAll(want.select("g", "id", "pos").withColumn(
        "pos", F.col("pos").cast("long"))).count() == 0


def test_exact_percentiles_match_percentile(spark):
    df = data(spark)
    probs = [0.0, 0.25, 0.5, 0.8, 1.0]
    got = {r.g: r.q for r in exact_percentiles(df, ["g"], "k", probs, accuracy=100).collect()}
    want = {r.g: r.q for r in df.groupBy("g").agg(
        F.percentile(F.col("k").cast("double"), F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[g], want[g])), g
