"""Held-out quality of the product category model."""

import os

from pyspark.sql import functions as F

from tillroll.operators import category_model as M
from tillroll.sources.warehouse import Warehouse


def test_holdout_accuracy(spark, data_dir):
    products = Warehouse(spark, os.path.join(data_dir, "sf0.1")).products
    acc, n = M.holdout_accuracy(products, F.substring(F.col("id"), -1, 1) == "0")
    assert n >= 50
    assert acc >= 0.8


def test_predicts_every_unlabelled_named_product(spark, data_dir):
    products = Warehouse(spark, os.path.join(data_dir, "sf0.01")).products
    todo = products.filter((F.col("category").isNull() | (F.col("category") == "")) & F.col("name").isNotNull())
    pred = M.product_category_model(products)
    assert pred.count() == todo.count()
    assert pred.filter(~F.col("category").isin(M.L.TAXONOMY) | (F.col("confidence") < 0)
                       | (F.col("confidence") > 1)).count() == 0


def test_name_variants_share_terms(spark):
    df = spark.createDataFrame([("  МЯЧ\tфутбольный  ",), ("мяч Футбольный",), ("Ёлка",)], "name string")
    terms = [sorted(r.t) for r in df.select(M.name_terms(F.col("name")).alias("t")).collect()]
    assert terms[0] == terms[1]
    assert "елка" in terms[2]
