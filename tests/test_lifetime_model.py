"""The purchase model recovers known parameters; predictions are well-formed."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tillroll.operators import lifetime_model as LM
from tillroll.sources.warehouse import Warehouse


def simulate(n, r, alpha, a, b, T, seed=3):
    """Made-up buyers drawn from the BG/NBD process itself."""
    rng = np.random.default_rng(seed)
    lam = rng.gamma(r, 1 / alpha, n)
    p = rng.beta(a, b, n)
    rows = []
    for li, pi in zip(lam, p):
        t, x, tx = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / li)
            if t > T:
                break
            x, tx = x + 1, t
            if rng.random() < pi:
                break
        rows.append((x, tx, T))
    return pd.DataFrame(rows, columns=["x", "t_x", "T"])


def test_recovers_parameters():
    sim = simulate(4000, r=0.8, alpha=4.0, a=0.8, b=2.5, T=52.0)
    hist = sim.assign(n=1, tenant_id="x").groupby(["tenant_id", "x", "t_x", "T"], as_index=False)["n"].sum()
    fit = LM._fit_tenant(hist).iloc[0]
    assert abs(fit.r - 0.8) / 0.8 < 0.25
    assert abs(fit.alpha - 4.0) / 4.0 < 0.3
    assert abs(fit.a / (fit.a + fit.b) - 0.8 / 3.3) < 0.08  # mean dropout probability


def test_spend_of_few_very_large_buyers_stays_finite():
    """Made-up mean receipts with so heavy a tail that the best q by itself lies below 1."""
    rng = np.random.default_rng(5)
    m = np.exp(rng.normal(3, 4, 400))
    fit = LM._fit_spend(pd.DataFrame({"tenant_id": "x", "x": rng.integers(1, 30, 400), "m": m, "n": 1})).iloc[0]
    assert fit.q >= LM.LEAST_Q
    assert 0 < fit.p * fit.gamma / (fit.q - 1) < 10 * m.mean()


def test_predictions_well_formed(spark, data_dir):
    r = Warehouse(spark, os.path.join(data_dir, "sf0.01")).receipts
    out = LM.fitted_clv_model(r)
    buyers = r.filter(F.col("customer_id").isNotNull()).select("tenant_id", "customer_id").distinct().count()
    assert out.count() == buyers
    bad = out.filter((F.col("prob_alive") < 0) | (F.col("prob_alive") > 1) | (F.col("expected_orders_30d") < 0)
                     | (F.col("expected_orders_90d") < F.col("expected_orders_30d") - 1e-9)
                     | (F.col("expected_spend") <= 0) | F.col("predicted_value").isNull())
    assert bad.count() == 0
