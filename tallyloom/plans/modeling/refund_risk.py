"""How likely an order is to be refunded, told by what was ordered and by whom.

The model sees an order only as it stands when it is placed: its lines, their variants,
its discount and source, and the customer.  It is trained on orders and refunds from before
a day and saved; ``streaming.refund_scores`` scores later orders with it as they arrive.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import strip_ws
from tallyloom.operators.versions import distinct_by_key
from tallyloom.plans.features.parts import left_join_non_null
from tallyloom.session import stored
from tallyloom.sources.dataset import ShopDataset

ORDER_COLUMNS = ("created_at", "customer_id", "utm_source", "discount_code", "subtotal", "total_discounts")
OF_VARIANT = ("product_type", "option1_value", "gender_segment", "collection")
OF_CUSTOMER = ("acquisition_source", "default_country")
AMOUNTS = ("lines", "units", "goods", "discount")


def _sign(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}:"), value.cast("string"))


def _named(column: str) -> Column:
    """The values of an array column, marked with its name; none for an order without lines."""
    return F.coalesce(F.transform(column, lambda value: _sign(column, value)), F.array().cast("array<string>"))


def describe_orders(ds: ShopDataset, orders: DataFrame) -> DataFrame:
    """``orders`` (order_id and ORDER_COLUMNS) with ``signs``, a set of words, and AMOUNTS.

    Repeats of a line are copies, so they lie in one order and are found where the order's lines meet.
    Sums are decimals, so that an order gets the same values however its lines are spread over tasks.
    """
    theirs = distinct_by_key(ds.table("order_lines").join(orders.select("order_id"), "order_id", "left_semi"), ["order_id", "line_item_id"])
    bought = theirs.join(ds.table("product_variants").select("variant_id", *OF_VARIANT), "variant_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum(F.col("quantity") * theirs["price"]).alias("goods"),
        *[F.collect_set(c).alias(c) for c in OF_VARIANT])
    customers = ds.table("shop_customers").select("customer_id", *OF_CUSTOMER)
    known = left_join_non_null(orders, customers, ["customer_id"], ["customer_id"]).join(bought, "order_id", "left")
    kinds = [_named(c) for c in OF_VARIANT]
    others = F.array_compact(F.array(_sign("source", F.lower(strip_ws("utm_source"))), _sign("code", F.col("discount_code").isNotNull()),
                                     _sign("guest", F.col("customer_id").isNull()), *[_sign(c, F.col(c)) for c in OF_CUSTOMER]))
    amount = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
    share = F.coalesce(F.try_divide(F.col("total_discounts").cast("double"), F.col("subtotal").cast("double")), F.lit(0.0))
    return known.select(*orders.columns, F.concat(*kinds, others).alias("signs"), *[amount(c).alias(c) for c in AMOUNTS[:3]], share.alias("discount"))


def train_refund_risk(ds: ShopDataset, until: datetime.date) -> PipelineModel:
    """Learn from the orders placed and the refunds made before ``until`` (midnight, UTC).

    The examples are stored once, since the fit reads them more than once.
    """
    orders = ds.orders(*ORDER_COLUMNS).where(F.col("created_at") < F.lit(until)).select("order_id", *ORDER_COLUMNS)
    refunded = ds.table("refunds").where(F.col("created_at") < F.lit(until)).select("order_id").distinct().withColumn("label", F.lit(1.0))
    examples = describe_orders(ds, orders).join(refunded, "order_id", "left").fillna(0.0, ["label"]).select("signs", *AMOUNTS, "label")
    return Pipeline(stages=[
        HashingTF(inputCol="signs", outputCol="hashed", numFeatures=1 << 12, binary=True),
        VectorAssembler(inputCols=["hashed", *AMOUNTS], outputCol="features"),
        LogisticRegression(maxIter=60, regParam=1e-3, probabilityCol="both"),
    ]).fit(stored(examples, "examples"))


def refund_probability(ds: ShopDataset, model: PipelineModel, orders: DataFrame) -> DataFrame:
    """``orders`` with the ``probability`` that each is refunded."""
    scored = model.transform(describe_orders(ds, orders))
    return scored.select(*orders.columns, vector_to_array("both")[1].alias("probability"))
