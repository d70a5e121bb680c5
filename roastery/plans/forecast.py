"""How many orders each store can expect per day, to plan staff and stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 28
# Whole weeks, so that every weekday counts equally.
LEVEL_DAYS = 56
WEEKDAY_DAYS = 182


def store_demand_forecast(orders: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast orders per store and day from ``cutoff`` on, beside the orders really placed.

    A store's forecast is its own mean orders per day over the last eight
    weeks times the weekday's weight in the whole chain over the last half
    year: single stores have too few orders to show a weekday pattern of their
    own.  Orders from ``cutoff`` on never enter a forecast.
    """
    placed = orders.where(F.col("StoreId").isNotNull()).select(
        F.col("StoreId").alias("store_id"), F.col("OrderDate").alias("order_date"), "OrderId"
    )
    past = placed.where(F.col("order_date") < F.lit(cutoff))

    recent = F.col("order_date") >= F.lit(cutoff - dt.timedelta(days=LEVEL_DAYS))
    days_open = F.least(F.datediff(F.lit(cutoff), F.min("order_date")), F.lit(LEVEL_DAYS))
    levels = past.distinct().groupBy("store_id").agg((F.count_if(recent) / days_open).alias("level"))

    half_year = past.where(F.col("order_date") >= F.lit(cutoff - dt.timedelta(days=WEEKDAY_DAYS)))
    per_weekday = half_year.distinct().groupBy(F.dayofweek("order_date").alias("weekday")).agg(F.count(F.lit(1)).alias("orders"))
    # At most seven rows, so they may meet in one window.
    weights = per_weekday.select("weekday", (7 * F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias("weight"))

    last = cutoff + dt.timedelta(days=horizon - 1)
    actual = placed.where(F.col("order_date").between(cutoff, last)).distinct().groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders")
    )
    days = levels.withColumn("order_date", F.explode(F.sequence(F.lit(cutoff), F.lit(last))))
    days = days.withColumn("weekday", F.dayofweek("order_date")).join(F.broadcast(weights), "weekday", "left")
    return days.join(actual, ["store_id", "order_date"], "left").select(
        "store_id",
        "order_date",
        F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)).alias("forecast"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )
