"""Forecasts of each bank account's monthly operating cash flow."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.money import parse_money
from tallyloom.functions.text import bank_flag
from tallyloom.sources.dataset import ShopDataset


def forecast_cash(ds: ShopDataset, first: datetime.date, last: datetime.date) -> DataFrame:
    """Actual and predicted net cash flow per account for the months ``first`` to ``last``.

    A month's forecast is halfway between the account's usual month, the median of the twelve before,
    and the same month a year earlier, if the account has one; so a single large month doesn't carry
    over, but a season does.  Only earlier months take part.  Supplier payments are left out, since
    purchase orders tell those ahead.
    """
    bank = ds.table("bank_transactions").select("account_id", F.trunc("date", "month").alias("month"), parse_money("amount_gbp").alias("amount"),
                                                bank_flag("is_supplier").alias("is_supplier"))
    nets = bank.where(~F.col("is_supplier")).groupBy("account_id", "month").agg(F.sum("amount").alias("net"))
    began = bank.groupBy("account_id").agg(F.least(F.min("month"), F.lit(first)).alias("began"))
    months = began.select("account_id", F.explode(F.expr("sequence(began, date'{}', interval 1 month)".format(last))).alias("month"))
    account = Window.partitionBy("account_id").orderBy("month")
    year = F.array_sort(F.collect_list("net").over(account.rowsBetween(-12, -1)))
    middle = lambda values: (F.get(values, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(values, F.floor(F.size(values) / 2).cast("int"))).cast("double") / 2
    known = months.join(nets, ["account_id", "month"], "left").withColumn("net", F.coalesce("net", F.lit(0))).select(
        "*", F.coalesce(middle(year), F.lit(0.0)).alias("usual"), F.lag("net", 12).over(account).cast("double").alias("year_ago"))
    return known.where(F.col("month") >= F.lit(first)).select(
        "account_id", F.date_format("month", "yyyy-MM").alias("month"), F.col("net").cast("decimal(38,2)").alias("actual_net"),
        ((F.col("usual") + F.coalesce("year_ago", "usual")) / 2).alias("predicted_net"))
