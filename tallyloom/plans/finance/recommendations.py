"""Products to suggest to each customer, from what customers with like baskets bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import shared_dir
from tallyloom.sources.dataset import ShopDataset

CELLS = 2_000_000  # scores of customers and products that a task holds at once


def recommend_products(ds: ShopDataset, most: int = 5) -> DataFrame:
    """Up to ``most`` active products per customer that they haven't bought, best first.

    A product's score is the mean number of products that its buyers have in common with the
    customer.  That is the sum, over what the customer bought, of how many people bought both,
    divided by the product's buyers.  So customers never meet: each needs only their own basket
    and the counts of product pairs, a matrix of the catalogue's size that every task gets.
    """
    shared_dir(ds.spark)
    owners = ds.orders("customer_id").select("order_id", "customer_id").where("customer_id is not null")
    baskets = (ds.table("order_lines").select("order_id", "product_id").where("product_id is not null").join(owners, "order_id")
               .groupBy("customer_id").agg(F.collect_set("product_id").alias("basket")).checkpoint(eager=True))
    active = ds.table("product_variants").where("status = 'active'").select("product_id").distinct()
    pairs = (baskets.select(F.explode("basket").alias("product_id"), "basket").select("product_id", F.explode("basket").alias("other_id"))
             .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("people")).join(active, "product_id", "left_semi").toArrow())
    product, other, people = (pairs.column(c).to_numpy() for c in ("product_id", "other_id", "people"))
    products, others = np.unique(product), np.unique(other)
    both = np.zeros((len(others), len(products)))
    both[np.searchsorted(others, other), np.searchsorted(products, product)] = people
    buyers = both[np.searchsorted(others, products), np.arange(len(products))]
    known = ds.spark.sparkContext.broadcast((products, others, both, buyers))

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, others, both, buyers = known.value
        step = max(1, CELLS // max(1, len(others)))
        for batch in batches:
            for start in range(0, batch.num_rows if len(products) else 0, step):
                part = batch.slice(start, step)
                items = part.column("basket")
                customer = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
                has = np.zeros((len(items), len(others)))
                at = np.searchsorted(others, items.flatten().to_numpy())
                found = at < len(others)
                found[found] = others[at[found]] == items.flatten().to_numpy()[found]
                has[customer[found], at[found]] = 1
                # Counts are whole numbers, so sums are exact and equal fractions give equal scores.
                scores = has @ both / buyers
                scores[has[:, np.searchsorted(others, products)] > 0] = 0
                best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
                score = np.take_along_axis(scores, best, axis=1)
                who, rank = np.nonzero(score > 0)
                yield pa.RecordBatch.from_pydict({"customer_id": part.column("customer_id").take(pa.array(who)), "rank": pa.array(rank + 1, pa.int32()),
                                                  "product_id": products[best[who, rank]], "score": score[who, rank]})

    return baskets.mapInArrow(suggest, "customer_id bigint, rank int, product_id bigint, score double")
