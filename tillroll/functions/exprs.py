"""Column expressions shared by all reports.

All helpers build JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def as_of_literal(as_of) -> Column:
    """The reporting instant as a TIMESTAMP_NTZ literal (a date means its midnight)."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime(as_of.year, as_of.month, as_of.day)
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_of_date(as_of) -> _dt.date:
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    return as_of


def micros_between(a: Column, b: Column) -> Column:
    """Exact microseconds from a to b for TIMESTAMP_NTZ values (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", a, b)


def floor_div(x: Column, d: int) -> Column:
    """Integer floor division of a long by a positive constant."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def days_between(a: Column, b: Column) -> Column:
    """floor((b - a) / 24 h): whole elapsed days, negative when b is before a."""
    return floor_div(micros_between(a, b), DAY_MICROS)


def round_half(c: Column, places: int) -> Column:
    """Round half away from zero to a number of places, as a double.

    Values are doubles here (means, ratios, standard deviations), whose binary error can put an exact
    tie such as 379.415 just below it. A few units of a double's own precision restore the tie;
    values that truly lie below it, such as 2.3449999999, stay below.
    """
    scale = float(10 ** places)
    scaled = F.abs(c.cast("double")) * F.lit(scale)
    return (F.signum(c.cast("double")) * F.floor(scaled * F.lit(1 + 1e-14) + F.lit(0.5)) / F.lit(scale)).cast("double")


def mean(value: Column) -> Column:
    """The mean of an aggregate's decimals as a double; ``F.avg`` would round it to a few places."""
    return F.sum(value).cast("double") / F.nullif(F.count(value), F.lit(0))


def safe_ratio(num: Column, den: Column, default=0.0) -> Column:
    """num / den in double, or ``default`` when den is NULL or 0."""
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(
        num.cast("double") / den.cast("double"))


def band(value: Column, bands, otherwise, *, op: str = "le") -> Column:
    """First matching band, tested in order.

    ``bands`` is a list of (edge, label); ``op`` is the comparison of value with
    the edge: 'le' (value <= edge), 'lt', or 'ge'.
    """
    expr = None
    for edge, label in bands:
        if op == "le":
            cond = value <= F.lit(edge)
        elif op == "lt":
            cond = value < F.lit(edge)
        else:
            cond = value >= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as DATE."""
    return F.trunc(F.to_date(ts), "month")


def label_from_list(index: Column, labels) -> Column:
    """labels[index] for a 0-based integer index."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index.cast("int") + 1)


def hour_label(hour: Column) -> Column:
    return F.format_string("%02d:00", hour)


def top_k(df: DataFrame, partition_cols, order_cols, k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Rank rows within each partition and keep ranks <= k.

    Uses ``row_number`` so Spark plans a partial per-task limit
    (WindowGroupLimit) before the shuffle; only k rows per key and task move.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.filter(F.col(rank_col) <= k)
    return out


def receipt_pct(amount: Column, before: Column) -> Column:
    """Discount percentage of a receipt: 100·(before − amount)/before when before > 0, else 0.

    NULL when amount is NULL and before > 0. Computed in decimal arithmetic, so a
    discount of exactly 5 % is exactly 5 when tested against band edges.
    """
    return F.when(before > 0, (F.lit(100) * (before - amount) / before).cast("decimal(38,8)")
                  ).otherwise(F.lit(0).cast("decimal(38,8)"))


def is_discounted(amount: Column, before: Column) -> Column:
    """amount < amount_before_discount; false when either is NULL."""
    return F.coalesce(amount < before, F.lit(False))


def category_or_default(category: Column) -> Column:
    from tillroll.functions.labels import NO_CATEGORY
    return F.coalesce(category, F.lit(NO_CATEGORY))
