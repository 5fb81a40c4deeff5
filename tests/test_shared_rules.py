"""Rules that many reports share, with expected values written by hand."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tillroll.functions.exprs import round_half
from tillroll.functions.quantiles import exact_percentiles
from tillroll.sources import exports
from tillroll.streaming import jobs as streams


def test_rounding_keeps_values_below_a_tie(spark):
    values = [(2.3449999999, 2.34), (2.345, 2.35), (379.415, 379.42), (-2.345, -2.35), (123456789.415, 123456789.42), (0.0, 0.0)]
    rows = spark.createDataFrame(values, "x double, expected double").select(round_half(F.col("x"), 2).alias("y"), "expected").collect()
    assert [r.y for r in rows] == [r.expected for r in rows]


def test_percentiles_of_tied_values(spark):
    rows = spark.range(20_000).select(F.lit("a").alias("k"), F.when(F.col("id") % 2 == 0, 3.0).otherwise(F.col("id").cast("double")).alias("x"))
    found = exact_percentiles(rows, ["k"], "x", [0.1, 0.5, 0.9], accuracy=100).first().q
    assert found == rows.agg(F.percentile("x", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))).first()[0]


def test_export_times_in_a_daylight_saving_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Chisinau")
    try:
        row = spark.createDataFrame([("31.03.2024 03:30:00",)], "v string").select(exports._timestamp(F.col("v")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2024-03-31 03:30:00"


@pytest.mark.parametrize("as_folder", [False, True])
def test_hourly_sales_of_part_files(spark, data_dir, tmp_path, as_folder):
    receipts = spark.read.parquet(f"{data_dir}/sf0.001/receipts.parquet")
    if as_folder:
        receipts.repartition(3).write.parquet(f"{tmp_path}/in/receipts.parquet")
    else:
        os.makedirs(f"{tmp_path}/in")
        shutil.copy(f"{data_dir}/sf0.001/receipts.parquet", f"{tmp_path}/in/receipts.parquet")
    streams.run_hourly_sales(spark, f"{tmp_path}/in", f"{tmp_path}/out").awaitTermination()
    found = streams.hourly_sales_result(spark, f"{tmp_path}/out").agg(F.sum("transactions"), F.sum("late_receipts")).first()
    assert sum(found) == receipts.count()
