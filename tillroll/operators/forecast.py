"""Daily revenue forecasts from each tenant's own level, week and year."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import as_of_date

LEVEL_DAYS = 182
YEAR_DAYS = 364  # whole weeks, so that weekdays line up
SEASONS = 3


def daily_revenue_forecast(receipts: DataFrame, as_of="2025-01-01", horizon: int = 28) -> DataFrame:
    """Revenue per tenant and day for ``horizon`` days from ``as_of``, and a back-test on the same number before it.

    A forecast is the mean day of the last half-year, times the weekday's weight in the last year, times
    what the same weeks brought in earlier years against the half-year before them. Each half
    of the result uses only receipts from before its first day. Every tenant with a receipt before the back-test has rows.
    """
    end = as_of_date(as_of)
    start = end - timedelta(days=horizon)
    daily = receipts.groupBy("tenant_id", F.to_date("transaction_date").alias("date")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("actual"))
    origins = F.array(F.lit(start), F.lit(end))
    past = daily.select("tenant_id", "date", F.col("actual").cast("double").alias("revenue"), F.explode(origins).alias("origin")).where("date < origin")
    age = F.datediff("origin", "date")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("revenue"))), F.lit(0.0))

    seasons = [F.struct(total(age.between(YEAR_DAYS * y - horizon + 1, YEAR_DAYS * y)).alias("season"),
                        total(age.between(YEAR_DAYS * y + 1, YEAR_DAYS * y + LEVEL_DAYS)).alias("before"),
                        F.lit(YEAR_DAYS * y + LEVEL_DAYS).alias("needs")) for y in range(1, SEASONS + 1)]
    history = past.groupBy("tenant_id", "origin").agg(
        F.min("date").alias("first"), F.max(age).alias("days"), total(age <= LEVEL_DAYS).alias("recent"), total(age <= YEAR_DAYS).alias("year"),
        F.array(*[total((age <= YEAR_DAYS) & (F.weekday("date") == i)) for i in range(7)]).alias("weekdays"),
        F.array(*seasons).alias("seasons")).where(F.col("first") < F.lit(start))

    def over_years(field: str) -> Column:
        known = F.filter("seasons", lambda s: s["needs"] <= F.col("days"))
        return F.aggregate(known, F.lit(0.0), lambda sum_, s: sum_ + s[field])

    level = F.col("recent") / F.least("days", F.lit(LEVEL_DAYS))
    season = F.when((over_years("before") > 0) & (over_years("season") > 0),
                    over_years("season") / F.lit(horizon) / (over_years("before") / F.lit(LEVEL_DAYS))).otherwise(1.0)
    # a history of under four weeks says little about weekdays
    weight = F.when((F.col("days") >= 28) & (F.col("year") > 0), 7 * F.col("weekdays")[F.weekday("date")] / F.col("year")).otherwise(1.0)
    days = history.withColumn("date", F.explode(F.sequence("origin", F.date_add("origin", horizon - 1))))
    test = F.col("origin") == F.lit(start)
    forecast = days.select("tenant_id", "date", F.when(test, "test").otherwise("future").alias("kind"),
                           F.greatest(F.lit(0.0), level * season * weight).alias("forecast"))
    return forecast.join(daily, ["tenant_id", "date"], "left").select(
        "tenant_id", "date", "kind", "forecast",
        F.when(F.col("kind") == "test", F.coalesce("actual", F.lit(0))).cast("decimal(38,2)").alias("actual"))
