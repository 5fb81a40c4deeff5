"""Exact percentiles per group with bounded memory.

Spark's exact ``percentile`` keeps a value→count map per group, so one large
group (a tenant with half of all receipts) needs memory proportional to its
distinct values in one task. Here the answer is found in two passes:

1. a mergeable quantile sketch (``percentile_approx``, rank error ≤ n/accuracy)
   gives, for each target rank, bracket values that are certain to enclose it;
2. equal values are counted, so that a value that half of all rows share is one entry; per group,
   what lies below the bracket is only summed, and the distinct values inside it are collected with their
   counts, so the exact order statistics are picked from that short list.

Linear interpolation between the two neighbouring order statistics gives the
same result as ``percentile`` (continuous, like PostgreSQL's percentile_cont).
The bracket is twice as wide as the sketch's error, so it cannot miss; if it ever did, the job would stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                      accuracy: int = 10000, out: str = "q") -> DataFrame:
    """One row per group: ``keys`` plus ``out`` = array of exact percentiles of ``value``.

    NULL values are ignored; a group with no values has no row (join it with a left join).
    """
    if not keys:
        raise ValueError("exact_percentiles needs at least one grouping key")
    v = F.col(value).cast("double")
    vals = df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull())
    eps = 2.0 / accuracy
    lows = [max(0.0, p - eps) for p in probs]
    highs = [min(1.0, p + eps) for p in probs]
    sk = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lows, accuracy).alias("_lo"),
        F.percentile_approx("_v", highs, accuracy).alias("_hi"))
    # Bracket per group and probability: one row per (group, p) — a handful per group.
    br = sk.select(*keys, "_n", F.posexplode(F.arrays_zip(
        F.col("_lo").alias("lo"), F.col("_hi").alias("hi"),
        F.array(*[F.lit(p) for p in probs]).alias("p"))).alias("_i", "_b"))
    br = br.select(*keys, "_n", "_i", F.col("_b.lo").alias("_lo"), F.col("_b.hi").alias("_hi"),
                   F.col("_b.p").alias("_p"))
    counted = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    joined = counted.join(br, keys)
    value_and_count = F.struct("_v", "_c")
    below, above = F.col("_v") < F.col("_lo"), F.col("_v") > F.col("_hi")
    # The bracket plus its two neighbours (largest value below, smallest above), so
    # small groups, whose sketch ranks are exact, never miss the order statistics
    # just outside it.
    part = joined.groupBy(*keys, "_i", "_n", "_p").agg(
        F.coalesce(F.sum(F.when(below, F.col("_c"))), F.lit(0)).alias("_below"),
        F.max(F.when(below, value_and_count)).alias("_prev"),
        F.min(F.when(above, value_and_count)).alias("_next"),
        F.array_sort(F.collect_list(F.when(~below & ~above, value_and_count))).alias("_mid"))
    part = part.select(*keys, "_i", "_n", "_p",
                       (F.col("_below") - F.coalesce(F.col("_prev")["_c"], F.lit(0))).alias("_before"),
                       F.array_compact(F.concat(F.array("_prev"), F.col("_mid"), F.array("_next"))).alias("_near"))
    rank = (F.col("_n") - 1) * F.col("_p")

    def at(k: Column) -> Column:
        """The value at a rank: the first one whose running count exceeds it."""
        start = F.struct(F.col("_before").alias("seen"), F.lit(None).cast("double").alias("found"))
        step = lambda s, x: F.struct((s["seen"] + x["_c"]).alias("seen"), F.coalesce(
            s["found"], F.when(s["seen"] + x["_c"] > k, x["_v"])).alias("found"))
        found = F.aggregate("_near", start, step, lambda s: s["found"])
        return F.coalesce(found, F.raise_error(F.lit("a percentile lies outside its bracket")).cast("double"))

    low, high = at(F.floor(rank)), at(F.ceil(rank))
    picked = part.select(*keys, "_i", (low + (rank - F.floor(rank)) * (high - low)).alias("_q"))
    res = picked.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", "_q"))).alias("_qs"))
    return res.select(*keys, F.transform("_qs", lambda s: s["_q"]).alias(out))
