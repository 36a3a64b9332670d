"""Payback of purchase orders unit by unit, learned bank categories, and the daily sales stream."""

import datetime
import random
import tempfile
from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom import jobs
from tallyloom.plans import reference_sql
from tallyloom.plans.finance.bank_categories import categorise_bank
from tallyloom.sources.dataset import open_dataset
from tallyloom.sources.schemas import SHOP_SCHEMAS
from tallyloom.streaming import sales
from tallyloom.streaming.snapshots import read_every
from tests.oracle import assert_same, data_dir, run_sql


def payback_by_hand(folder):
    """Walks every movement and matches single units."""
    read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    received, sold, stock = defaultdict(int), defaultdict(list), defaultdict(deque)
    moves = [m for m in read("stock_movements") if m["type"] in ("po_receipt", "sale")]
    for m in sorted(moves, key=lambda m: (m["date"], m["type"] == "sale", m["row_seq"])):
        queue, units = stock[m["variant_id"], m["location_id"]], abs(m["quantity_delta"])
        if m["type"] == "po_receipt":
            received[m["reference_id"], m["variant_id"]] += units
            queue.extend([(m["reference_id"], m["variant_id"])] * units)
        else:
            for _ in range(min(units, len(queue))):
                sold[queue.popleft()].append(m["date"].toordinal())
    lines = defaultdict(list)
    for line in read("po_lines"):
        lines[line["po_id"], line["variant_id"]].append((line["quantity_received"], float(line["landed_cost_per_unit_gbp"])))
    out = {}
    for order in read("purchase_orders"):
        mine = [key for key in received if key[0] == order["po_id"]]
        if not mine:
            continue
        days = [day for key in mine for day in sold[key]]
        mean = lambda key: sum(q * c for q, c in lines[key]) / (sum(q for q, _ in lines[key]) or 1)
        paid = [order[c] for c in ("deposit_paid_at", "balance_paid_at")]
        cycle = None if None in paid or not days else sum(days) / len(days) - sum(d.toordinal() for d in paid) / 2
        total = sum(received[key] for key in mine)
        out[order["po_id"]] = (total, len(days), total - len(days), sum((received[k] - len(sold[k])) * mean(k) for k in mine), cycle)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_payback_matches_single_units(spark, scale):
    folder = data_dir(scale)
    expected = payback_by_hand(folder)
    found = {r[0]: tuple(r)[1:] for r in jobs.purchase_order_payback(spark, folder).collect()}
    assert found.keys() == expected.keys() and sum(row[1] for row in expected.values()) > 0
    for po, row in expected.items():
        assert found[po][:3] == row[:3]
        assert found[po][3:] == (pytest.approx(row[3]), None if row[4] is None else pytest.approx(row[4]))


def test_bank_categories_are_learned(spark):
    ledger = open_dataset(spark, data_dir("sf0.01")).table("bank_transactions")
    rows = categorise_bank(ledger).cache()
    assert rows.count() == ledger.count() and rows.columns == [*ledger.columns, "holdout"]
    held = rows.where("holdout")
    known = rows.where("raw_category <> 'OTHER'")
    assert 0.1 < held.count() / known.count() < 0.3 and held.where("raw_category = 'OTHER'").isEmpty()
    assert held.where("category = raw_category").count() >= 0.9 * held.count()
    assert rows.where("category is null or category = 'OTHER'").isEmpty()
    # The same rows in other letters.
    changed = ledger.withColumn("description", F.concat(F.lit(" \t"), F.upper("description"), F.lit(" "))).withColumn("counterparty", F.lower("counterparty"))
    again = categorise_bank(changed)
    assert sorted(again.select("transaction_id", "category").collect()) == sorted(rows.select("transaction_id", "category").collect())
    assert categorise_bank(ledger.where("raw_category = 'OTHER'")).where("category is not null").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_sales_from_the_whole_table(spark, scale):
    assert_same(jobs.stream_daily_sales(spark, data_dir(scale)), run_sql(reference_sql("stream_daily_sales"), data_dir(scale)))


def test_daily_sales_in_any_order_and_after_a_restart(spark):
    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/shop_orders.parquet")
    order = list(range(table.num_rows))
    random.Random(3).shuffle(order)
    source, out = tempfile.mkdtemp(prefix="sales-in-"), tempfile.mkdtemp(prefix="sales-out-")
    size = -(-len(order) // 5)
    for part in range(5):
        if part in (3, 4):  # the stream stops here, and goes on from its checkpoint
            before = sales.run_daily_sales(spark, source, f"{out}/table", f"{out}/checkpoint", files_per_batch=1)
            assert before.agg(F.sum("orders")).first()[0] > 0
        pq.write_table(table.take(order[part * size:(part + 1) * size]), f"{source}/part-{part}.parquet")
    pq.write_table(table.take(order[:size]), f"{source}/sent-again.parquet")
    found = sales.run_daily_sales(spark, source, f"{out}/table", f"{out}/checkpoint", files_per_batch=1)
    assert_same(found, run_sql(reference_sql("stream_daily_sales"), folder))


def test_daily_sales_store_each_change_of_an_order_once(spark):
    day = lambda n: datetime.datetime(2026, 1, n)
    versions = [  # made-up versions of two orders, a file each
        [(1, day(1), day(1), "pending", 5), (2, day(1), day(2), "paid", 7)],
        [(1, day(1), day(3), "paid", 6)],
        [(1, day(1), day(2), "refunded", 9), (2, day(1), day(2), "paid", 7)],
    ]
    source, out = tempfile.mkdtemp(prefix="sales-in-"), tempfile.mkdtemp(prefix="sales-out-")
    for rows in versions:
        frame = spark.createDataFrame([(*r, 0) for r in rows], "order_id long, created_at timestamp, updated_at timestamp, financial_status string, total_price int, total_discounts int")
        money = [F.col(c).cast(SHOP_SCHEMAS["shop_orders"][c].dataType).alias(c) for c in ("total_price", "total_discounts")]
        frame.select("order_id", "created_at", "updated_at", "financial_status", *money).coalesce(1).write.mode("append").parquet(source)
        found = sales.run_daily_sales(spark, source, f"{out}/table", f"{out}/checkpoint")
    assert [(r.financial_status, r.orders, r.revenue) for r in found.collect()] == [("paid", 2, 13)]
    stored = read_every(spark, f"{out}/table/versions", sales.VERSIONS)
    assert sorted((r.order_id, r.sale.financial_status) for r in stored.collect()) == [(1, "paid"), (1, "pending"), (2, "paid")]
