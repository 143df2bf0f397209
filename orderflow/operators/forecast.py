"""Daily realized-revenue forecast from the order fact's history.

The history is the realized line amount per order date.  The model is a
least-squares linear trend over the day number, scaled by a weekday factor
(actual to trend revenue per weekday) and a calendar-month factor (the same per
month of year, which carries the year-end peak).  As a month has few days, its
factor is drawn towards 1 by :data:`MONTH_PRIOR` days without a peak.  Everything
is fitted with Spark aggregates over the daily series, whose size is bounded
by the number of calendar days, and the forecast days are generated with
``sequence``; no rows pass through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REALIZED = "REVENUE_REALIZED"
MONTH_PRIOR = 90


def daily_realized(fact: DataFrame) -> DataFrame:
    """Realized line amount per order date, days without revenue as 0."""
    realized = fact.filter((F.col("revenue_impact_status") == REALIZED) & F.col("order_date").isNotNull())
    per_day = realized.groupBy("order_date").agg(F.coalesce(F.sum("line_item_amount"), F.lit(0)).alias("amount"))
    span = fact.filter(F.col("order_date").isNotNull()).agg(F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    days = span.select(F.explode(F.sequence("d0", "d1")).alias("order_date"))
    return days.join(per_day, "order_date", "left").select(
        "order_date", F.coalesce(F.col("amount"), F.lit(0)).cast("double").alias("amount"))


def _features(df: DataFrame, origin: dt.date) -> DataFrame:
    return df.withColumn("t", F.datediff("order_date", F.lit(origin)).cast("double")).withColumn(
        "dow", F.dayofweek("order_date")).withColumn("moy", F.month("order_date"))


def revenue_forecast(fact: DataFrame, start: dt.date, days: int = 28, origin: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Forecast realized revenue for ``days`` days from ``start``.

    Columns: forecast_date, day_of_week, trend_amount, forecast_amount.
    """
    hist = _features(daily_realized(fact), origin)
    fit = hist.agg(
        F.covar_pop("t", "amount").alias("cov"), F.var_pop("t").alias("var"),
        F.avg("t").alias("mt"), F.avg("amount").alias("ma"))
    fit = fit.select(
        F.coalesce(F.col("cov") / F.when(F.col("var") > 0, F.col("var")), F.lit(0.0)).alias("slope"),
        "mt", "ma").select("slope", (F.col("ma") - F.col("slope") * F.col("mt")).alias("intercept"))
    trend = F.greatest(F.col("intercept") + F.col("slope") * F.col("t"), F.lit(0.0))
    fitted = hist.crossJoin(F.broadcast(fit)).withColumn("trend", trend)
    total = F.sum("trend")
    dow = fitted.groupBy("dow").agg(F.coalesce(F.sum("amount") / F.when(total > 0, total), F.lit(1.0)).alias("dow_factor"))
    expected = fitted.join(F.broadcast(dow), "dow").withColumn("expected", F.col("trend") * F.col("dow_factor"))
    total, prior = F.sum("expected"), MONTH_PRIOR * F.avg("expected")
    moy = expected.groupBy("moy").agg(F.coalesce(
        (F.sum("amount") + prior) / F.when(total > 0, total + prior), F.lit(1.0)).alias("moy_factor"))
    future = fact.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), days - 1))).alias("order_date"))
    out = (_features(future, origin).crossJoin(F.broadcast(fit)).withColumn("trend", trend)
           .join(F.broadcast(dow), "dow", "left").join(F.broadcast(moy), "moy", "left"))
    forecast = F.col("trend") * F.coalesce(F.col("dow_factor"), F.lit(1.0)) * F.coalesce(F.col("moy_factor"), F.lit(1.0))
    return out.select(
        F.col("order_date").alias("forecast_date"), F.date_format("order_date", "EEE").alias("day_of_week"),
        F.round(F.col("trend"), 2).cast("decimal(18,2)").alias("trend_amount"),
        F.round(forecast, 2).cast("decimal(18,2)").alias("forecast_amount"),
    )
