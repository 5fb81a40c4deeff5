"""Approximate reports stay within their stated error of exact answers."""

import os

import numpy as np
from tillroll.operators import products as P
from tillroll.sources.warehouse import Warehouse


def test_basket_medians_rank_error(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    k = P.baskets(w.receipt_lines, w.receipts, w.products).toPandas()
    est = {r.tenant_id: r for r in P.approx_basket_medians(w.receipt_lines, w.receipts, w.products).collect()}
    for tenant, g in k.groupby("tenant_id"):
        e = est[tenant]
        assert e.baskets == len(g)
        for col, v in [("items", e.median_items), ("value", e.median_basket_value)]:
            vals = g[col].dropna().astype(float).to_numpy()
            assert np.mean(vals <= v) >= 0.49 and np.mean(vals >= v) >= 0.49
