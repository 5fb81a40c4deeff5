"""Streaming jobs: results do not depend on micro-batch size, arrival order or restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import compare
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming import jobs as ST


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture()
def scratch():
    d = tempfile.mkdtemp(prefix="tillroll-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def land(df, folder, parts, order_col, prefix):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order (the arrival order)."""
    from pyspark.sql import Window
    os.makedirs(folder, exist_ok=True)
    staged = df.withColumn("_chunk", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        tmp = f"{folder}/_stage{i}"
        staged.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.move(os.path.join(tmp, part), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))
        shutil.rmtree(tmp)


def batch_hourly(receipts, lateness=48):
    r = ST.classify_lateness(receipts, lateness)
    on = r.filter("on_time").groupBy("tenant_id", "window_start").agg(
        F.count(F.lit(1)).alias("transactions"), F.count("customer_id").alias("identified"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    late = r.filter(~F.col("on_time")).groupBy("tenant_id", "window_start").agg(
        F.count(F.lit(1)).alias("late_receipts"))
    j = on.join(late, ["tenant_id", "window_start"], "full")
    return j.select("tenant_id", "window_start", *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in
                    [("transactions", "long"), ("identified", "long"), ("revenue", "decimal(38,2)"),
                     ("late_receipts", "long")]])


def test_hourly_sales_restart(spark, wh, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(wh.receipts, src, 6, "loaded_at", "receipts")
    files = sorted(os.listdir(src))
    # First run sees half of the files, one per micro-batch; the restart sees the rest.
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    for f in files[3:]:
        shutil.move(os.path.join(src, f), os.path.join(hidden, f))
    ST.run_hourly_sales(spark, src, out, pattern="receipts-*.parquet", max_files_per_trigger=1,
                        schema=wh.receipts.schema).awaitTermination()
    for f in files[3:]:
        shutil.move(os.path.join(hidden, f), os.path.join(src, f))
    ST.run_hourly_sales(spark, src, out, pattern="receipts-*.parquet", max_files_per_trigger=2,
                        schema=wh.receipts.schema).awaitTermination()
    got = ST.hourly_sales_result(spark, out).toPandas()
    want = batch_hourly(wh.receipts).toPandas()
    assert compare(got, want) == []
    assert int(got.late_receipts.sum()) > 0
    # Closed windows were emitted exactly once, with their final on-time measures.
    emitted = spark.read.parquet(f"{out}/emitted")
    assert emitted.count() == emitted.select("tenant_id", "window_start").distinct().count()
    # Windows with only late receipts have nothing on time to emit; they appear in the final fold.
    closed = (ST.closed_windows(spark, out).filter(F.col("transactions") > 0)
              .select("tenant_id", "window_start", "transactions", "identified", "revenue"))
    assert compare(emitted.drop("emitted_in").toPandas(), closed.toPandas()) == []
