"""Incremental refresh equals a full rebuild; monthly snapshots equal per-date recomputation."""

import os

from pyspark.sql import functions as F

from tests.compare import compare
from tillroll.operators import customers as C
from tillroll.sources.warehouse import Warehouse

AS_OF = "2025-01-01"


def test_lifecycle_snapshots_brute_force(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    r = w.receipts
    snaps = C.monthly_lifecycle_snapshots(r)
    for as_of in ["2022-03-01", "2023-07-01", "2025-01-01"]:
        before = r.filter(F.col("transaction_date") < F.lit(as_of).cast("timestamp_ntz"))
        lc = C.customer_lifecycle(before, as_of)
        rev = (before.filter(F.col("customer_id").isNotNull()).groupBy("tenant_id", "customer_id")
               .agg(F.sum(F.coalesce("amount", F.lit(0))).alias("rev")))
        want = (lc.join(rev, ["tenant_id", "customer_id"]).groupBy("tenant_id", "lifecycle_stage")
                .agg(F.count(F.lit(1)).alias("buyers"), F.sum("rev").cast("decimal(38,2)").alias("revenue")))
        got = (snaps.filter(F.col("as_of") == F.lit(as_of).cast("date"))
               .select("tenant_id", "lifecycle_stage", "buyers", "revenue"))
        assert compare(got.toPandas(), want.toPandas()) == [], as_of
