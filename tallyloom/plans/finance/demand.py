"""Weekly demand forecasts per variant, pooled with the variant's product group."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.sources.dataset import ShopDataset


def daily_units(ds: ShopDataset) -> DataFrame:
    """Units sold per variant and day of the order; lines without an order don't count."""
    orders = ds.orders("created_at").select("order_id", F.to_date("created_at").alias("date"))
    return (ds.lines().select("order_id", "variant_id", "quantity").join(orders, "order_id")
            .groupBy("variant_id", "date").agg(F.sum("quantity").alias("units")))


def weekly_columns(units: DataFrame, start: datetime.date, first: int, last: int) -> DataFrame:
    """Per variant an array of its units in weeks ``first`` to ``last``, counted from the one that begins at ``start``."""
    week = F.floor(F.datediff("date", F.lit(start)) / 7)
    near = units.where((F.col("date") >= start + datetime.timedelta(weeks=first)) & (F.col("date") < start + datetime.timedelta(weeks=last + 1)))
    return near.groupBy("variant_id").agg(F.array(*[F.sum(F.when(week == w, F.col("units")).otherwise(0)) for w in range(first, last + 1)]).alias("weeks"))


def forecast_units(units: DataFrame, variants: DataFrame, start: datetime.date, weeks: int = 4, history: int = 12, half_life: float = 4.0,
                   pooled_weeks: float = 1.0) -> DataFrame:
    """Units expected of each variant in each of ``weeks`` weeks from ``start``, from days before it alone.

    A variant's rate is the mean of its last ``history`` weeks, recent ones counting more.  A week far
    above the variant's usual (a bulk order) counts as a high one.  The mean of the variant's product
    type takes part like ``pooled_weeks`` weeks of its own, which steadies variants that rarely sell.
    The forecast is the median of a Poisson law with that rate, since it has the least absolute error.
    """
    past = weekly_columns(units.where(F.col("date") < start), start, -history, -1)
    filled = variants.select("variant_id", "product_type").join(past, "variant_id", "left").withColumn(
        "weeks", F.coalesce("weeks", F.array_repeat(F.lit(0).cast("long"), history)))
    usual = F.element_at(F.array_sort("weeks"), history // 2 + 1)
    weights = [0.5 ** (age / half_life) for age in reversed(range(history))]
    capped = lambda week: F.least(F.element_at("weeks", week + 1), 3 * usual + 3)
    rate: Column = sum((capped(week) * weight for week, weight in enumerate(weights)), F.lit(0.0)) / sum(weights)
    rates = filled.withColumn("own", rate).withColumn("group", F.avg("own").over(Window.partitionBy("product_type")))
    own_weeks = sum(weights)
    blended = (F.col("own") * own_weeks + F.col("group") * pooled_weeks) / (own_weeks + pooled_weeks)
    ahead = F.explode(F.array(*[F.lit(start + datetime.timedelta(weeks=w)) for w in range(weeks)]))
    return rates.select("variant_id", ahead.alias("week_start"), F.greatest(F.floor(blended + 1 / 3), F.lit(0)).cast("double").alias("predicted_units"))


def compare_forecast(ds: ShopDataset, start: datetime.date, weeks: int = 4) -> DataFrame:
    """Forecasts made at ``start`` beside the units that were sold, for every variant of the catalogue."""
    units = daily_units(ds)
    sold = weekly_columns(units, start, 0, weeks - 1).select("variant_id", F.posexplode("weeks").alias("week", "actual")).select(
        "variant_id", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"), "actual")
    return (forecast_units(units, ds.table("product_variants"), start, weeks).join(sold, ["variant_id", "week_start"], "left")
            .select("variant_id", "week_start", F.coalesce("actual", F.lit(0)).cast("long").alias("actual_units"), "predicted_units"))
