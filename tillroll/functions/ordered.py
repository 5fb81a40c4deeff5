"""Running sums and row numbers per group without putting a group in one task.

A window partitioned only by tenant sorts the whole tenant in one task. Here the rows are dealt out to
range partitions by group and sort key, and written once with the number of their partition, so that
both passes over them see the same ranges. Equal keys share a partition, so ties stay together. Each
(group, partition) is one window; per-(group, partition) totals, a table of groups × partitions rows at
most, give every range its starting offset, and offset plus local value is the global value.

Sort keys are (column, descending, nulls_last) specs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import saved


def _window_order(order: list[tuple[str, bool, bool]]) -> list[Column]:
    out = []
    for name, desc, nulls_last in order:
        c = F.col(name)
        if desc:
            out.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return out


def _bucketed(df: DataFrame, group: list[str], order: list[tuple[str, bool, bool]], buckets: int | None) -> DataFrame:
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g).asc() for g in group], *_window_order(order))
    return saved(ranged.withColumn("_bucket", F.spark_partition_id()), "ranges")


def _with_offsets(b: DataFrame, group: list[str], local: Column, total: Column, out: str,
                  order: list[tuple[str, bool, bool]], frame) -> DataFrame:
    w = Window.partitionBy(*group, "_bucket").orderBy(*_window_order(order))
    if frame is not None:
        w = w.rangeBetween(*frame)
    x = b.withColumn("_local", local.over(w))
    per = b.groupBy(*group, "_bucket").agg(total.alias("_t"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offs = per.select(*group, "_bucket", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return (x.join(offs, [*group, "_bucket"]).withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_bucket", "_off", "_local"))


def running_sum(df: DataFrame, group: list[str], order: list[tuple[str, bool, bool]], value: str, out: str,
                buckets: int | None = None) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over the group's rows ordered at or before this
    row's order key (ties included together, like a RANGE frame)."""
    b = _bucketed(df, group, order, buckets)
    return _with_offsets(b, group, F.sum(value), F.sum(value), out, order,
                         (Window.unboundedPreceding, Window.currentRow))


def row_number(df: DataFrame, group: list[str], order: list[tuple[str, bool, bool]], out: str,
               buckets: int | None = None) -> DataFrame:
    """Adds ``out`` = 1-based position of the row in its group by ``order`` (make the
    order total, e.g. end it with a unique key)."""
    b = _bucketed(df, group, order, buckets)
    r = _with_offsets(b, group, F.row_number(), F.count(F.lit(1)), out, order, None)
    return r.withColumn(out, F.col(out).cast("long"))
