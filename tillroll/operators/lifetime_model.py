"""Fitted lifetime value: a purchase model (BG/NBD) and a spend model (Gamma-Gamma) per tenant.

Per buyer, purchases are counted on distinct purchase days: x repeat days,
t_x = weeks from the first to the last purchase, T = weeks from the first
purchase to as_of, and m = mean day revenue over the repeat days.

Fitting runs on bounded summaries, not on buyers: buyers are counted per
(tenant, x, t_x in whole weeks, T in whole weeks) for the purchase model and per
(tenant, x, spend band) for the spend model (bands are 1 % wide on a log scale).
Both summaries are bounded by the calendar and the number of spend bands, not by
the number of buyers, so each tenant's maximum-likelihood fit is one small
``applyInPandas`` group. Predictions are Spark expressions over buyers with the
tenant's parameters joined on (one row per tenant), except the conditional
expected number of purchases, which needs a Gauss hypergeometric series and runs
as an Arrow-batched pandas UDF.

References: Fader, Hardie and Lee (2005), "Counting your customers the easy way";
Fader, Hardie and Lee (2005), "RFM and CLV: using iso-value curves".
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tillroll.functions.exprs import as_of_literal, days_between

DEFAULT_AS_OF = "2025-01-01"
KEY = ["tenant_id", "customer_id"]
LEAST_Q = 1.25  # expected spend divides by q - 1: near 1 it has no bound, below 1 it is negative
SPEND_BANDS_PER_DECADE = 230  # 10 ** (1 / 230) ≈ 1.01: bands 1 % wide


def buyer_summary(receipts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per buyer: x, t_x and T in weeks, and the mean revenue of repeat purchase days."""
    t = as_of_literal(as_of)
    r = receipts.filter(F.col("customer_id").isNotNull() & (F.col("transaction_date") < t))
    day = (r.groupBy(*KEY, F.to_date("transaction_date").alias("day"))
           .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("rev"), F.min("transaction_date").alias("ts")))
    b = day.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("days"), F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.sum("rev").alias("total"), F.min_by("rev", "day").alias("first_rev"))
    x = F.col("days") - 1
    return b.select(
        *KEY, x.alias("x"),
        (days_between(F.col("first"), F.col("last")) / 7.0).alias("t_x"),
        (days_between(F.col("first"), t) / 7.0).alias("T"),
        F.when(x > 0, (F.col("total") - F.col("first_rev")).cast("double") / x).alias("m"))


# ------------------------------------------------------------------ likelihoods

def _cumlog(base: float, upto: int) -> np.ndarray:
    """cs[k] = Σ_{i<k} log(base + i) = lnΓ(base + k) − lnΓ(base), for k = 0..upto."""
    return np.concatenate([[0.0], np.cumsum(np.log(base + np.arange(upto)))])


def bgnbd_loglik(params, x, tx, T, w) -> float:
    r, alpha, a, b = np.exp(params)
    xi = x.astype(int)
    mx = int(xi.max()) + 1
    ln_a1 = _cumlog(r, mx)[xi] + r * np.log(alpha)
    ln_beta = _cumlog(b, mx)[xi] - _cumlog(a + b, mx)[xi]
    t1 = -(r + x) * np.log(alpha + T)
    with np.errstate(divide="ignore", invalid="ignore"):
        t2 = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + tx), -np.inf)
    ll = ln_a1 + ln_beta + np.logaddexp(t1, t2)
    return float(np.sum(w * ll))


def gamma_gamma_loglik(params, x, m, w) -> float:
    p, q, g = np.exp(params)
    lg = np.vectorize(math.lgamma)
    ux, inv = np.unique(x, return_inverse=True)
    terms = (lg(p * ux + q) - lg(p * ux))[inv] - math.lgamma(q)
    ll = terms + q * np.log(g) + (p * x - 1) * np.log(m) + p * x * np.log(x) - (p * x + q) * np.log(g + x * m)
    return float(np.sum(w * ll))


def _nelder_mead(f, x0, iters: int = 2000, tol: float = 1e-10) -> np.ndarray:
    """Minimise f from x0 (a small, dependency-free simplex search)."""
    n = len(x0)
    pts = [np.array(x0, dtype=float)] + [np.array(x0, dtype=float) + np.eye(n)[i] * 0.5 for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (1 + abs(vals[0])):
            break
        c = np.mean(pts[:-1], axis=0)
        xr = c + (c - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = c + 2 * (c - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = c + 0.5 * (pts[-1] - c)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0] + 0.5 * (p - pts[0]) for p in pts]
                vals = [f(p) for p in pts]
    return pts[int(np.argmin(vals))]


def _safe(f):
    def g(p):
        try:
            v = f(p)
        except (ValueError, OverflowError, FloatingPointError):
            return 1e300
        return 1e300 if not np.isfinite(v) else v
    return g


def _fit_tenant(pdf: pd.DataFrame) -> pd.DataFrame:
    """BG/NBD parameters of one tenant from its (x, t_x, T, count) summary."""
    x, tx, T, w = (pdf[c].to_numpy(dtype=float) for c in ("x", "t_x", "T", "n"))
    best = _nelder_mead(_safe(lambda p: -bgnbd_loglik(p, x, tx, T, w)), [0.0, 0.0, 0.0, 0.0])
    r, alpha, a, b = np.exp(best)
    return pd.DataFrame({"tenant_id": [pdf["tenant_id"].iloc[0]], "r": [r], "alpha": [alpha], "a": [a], "b": [b],
                         "buyers": [int(w.sum())]})


def _fit_spend(pdf: pd.DataFrame) -> pd.DataFrame:
    """Gamma-Gamma parameters of one tenant, with q of at least ``LEAST_Q``."""
    x, m, w = (pdf[c].to_numpy(dtype=float) for c in ("x", "m", "n"))

    def bounded(found: np.ndarray) -> np.ndarray:
        return np.array([found[0], np.log(LEAST_Q + np.exp(found[1])), found[2]])

    best = _nelder_mead(_safe(lambda found: -gamma_gamma_loglik(bounded(found), x, m, w)), [1.0, 0.5, float(np.log(np.median(m)))])
    p, q, g = np.exp(bounded(best))
    return pd.DataFrame({"tenant_id": [pdf["tenant_id"].iloc[0]], "p": [p], "q": [q], "gamma": [g]})


def _ship_by_value() -> None:
    """Let executors unpickle this module's fitting functions without installing the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_lifetime_models(summary: DataFrame) -> DataFrame:
    """Per tenant: BG/NBD (r, alpha, a, b) and Gamma-Gamma (p, q, gamma) parameters."""
    _ship_by_value()
    hist = (summary.groupBy("tenant_id", "x", F.floor("t_x").alias("t_x"), F.floor("T").alias("T"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("t_x", F.col("t_x").cast("double") + 0.5)
            .withColumn("T", F.greatest(F.col("T").cast("double") + 0.5, F.col("t_x"))))
    purchase = hist.groupBy("tenant_id").applyInPandas(
        _fit_tenant, "tenant_id string, r double, alpha double, a double, b double, buyers long")
    band = F.round(F.log10("m") * SPEND_BANDS_PER_DECADE)
    spend_hist = (summary.filter((F.col("x") > 0) & (F.col("m") > 0))
                  .groupBy("tenant_id", "x", band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("m", F.pow(F.lit(10.0), F.col("band") / SPEND_BANDS_PER_DECADE)))
    spend = spend_hist.groupBy("tenant_id").applyInPandas(
        _fit_spend, "tenant_id string, p double, q double, gamma double")
    return purchase.join(spend, "tenant_id", "left")


# ------------------------------------------------------------------ predictions

def _hyp2f1(a, b, c, z, terms: int = 2000):
    """Gauss hypergeometric series, elementwise (|z| < 1)."""
    total = np.ones_like(z)
    term = np.ones_like(z)
    for k in range(terms):
        term = term * (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total = total + term
        if np.all(np.abs(term) < 1e-12 * np.abs(total)):
            break
    return total


@pandas_udf(DoubleType())
def expected_purchases(t: pd.Series, r: pd.Series, alpha: pd.Series, a: pd.Series, b: pd.Series,
                       x: pd.Series, tx: pd.Series, T: pd.Series) -> pd.Series:
    """BG/NBD conditional expected number of purchases in the next t weeks."""
    t, r, al, a, b, x, tx, T = (s.to_numpy(dtype=float) for s in (t, r, alpha, a, b, x, tx, T))
    z = t / (al + T + t)
    hyp = _hyp2f1(r + x, b + x, a + b + x - 1, z)
    num = (a + b + x - 1) / (a - 1) * (1 - ((al + T) / (al + T + t)) ** (r + x) * hyp)
    with np.errstate(divide="ignore", invalid="ignore"):
        den = 1 + np.where(x > 0, a / (b + x - 1) * ((al + T) / (al + tx)) ** (r + x), 0.0)
    return pd.Series(num / den)


def fitted_clv_model(receipts: DataFrame, as_of=DEFAULT_AS_OF, horizon_days: int = 365) -> DataFrame:
    """Per buyer: survival probability, expected purchases in 30 and 90 days and
    over the horizon, expected mean spend, and predicted value over the horizon."""
    _ship_by_value()
    s = buyer_summary(receipts, as_of)
    params = fit_lifetime_models(s)
    j = s.join(F.broadcast(params), "tenant_id")
    x, tx, T = F.col("x"), F.col("t_x"), F.col("T")
    r, al, a, b = F.col("r"), F.col("alpha"), F.col("a"), F.col("b")
    p_alive = F.lit(1.0) / (F.lit(1.0) + F.when(x > 0, a / (b + x - 1) * F.pow((al + T) / (al + tx), r + x))
                            .otherwise(F.lit(0.0)))
    pop_spend = F.col("p") * F.col("gamma") / (F.col("q") - 1)
    spend = F.when(x > 0, F.col("p") * (F.col("gamma") + x * F.col("m")) / (F.col("p") * x + F.col("q") - 1)
                   ).otherwise(pop_spend)

    def purchases(days):
        return expected_purchases(F.lit(days / 7.0), r, al, a, b, x.cast("double"), tx, T)

    out = j.select(*KEY, "x", F.round("t_x", 4).alias("t_x_weeks"), F.round("T", 4).alias("T_weeks"),
                   p_alive.alias("prob_alive"), purchases(30).alias("expected_orders_30d"),
                   purchases(90).alias("expected_orders_90d"), purchases(horizon_days).alias("expected_orders_horizon"),
                   spend.alias("expected_spend"))
    return out.withColumn("predicted_value", F.col("expected_orders_horizon") * F.col("expected_spend"))
