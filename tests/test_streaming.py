"""Incremental jobs: stock stream over split, shuffled files with a restart; idempotent order merges."""

import random
import tempfile

import pyarrow.parquet as pq
import pytest

from tallyloom import jobs
from tallyloom.plans import reference_sql
from tallyloom.sources.dataset import open_dataset
from tallyloom.streaming import orders, stock
from tests.oracle import assert_same, data_dir, run_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_queries_match_reference(spark, scale):
    folder = data_dir(scale)
    assert_same(jobs.stream_variant_stock(spark, folder), run_sql(reference_sql("stream_variant_stock"), folder))
    assert_same(jobs.upsert_current_orders(spark, folder), run_sql(reference_sql("upsert_current_orders"), folder))
    assert_same(jobs.stock_movement_late_rows(spark, folder),
                run_sql(reference_sql("stock_movement_late_rows"), folder))


def test_stream_restart_counts_each_row_once(spark):
    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/stock_movements.parquet")
    n = table.num_rows
    # Late rows (the file's last rows) land in the last file; the rest arrive in shuffled chunks.
    cuts = sorted(random.Random(4).sample(range(1, n - 50), 5)) + [n - 50]
    chunks = [table.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, n])]
    order = list(range(len(chunks) - 1))
    random.Random(9).shuffle(order)
    order.append(len(chunks) - 1)
    src = tempfile.mkdtemp(prefix="stock-src-")
    out = tempfile.mkdtemp(prefix="stock-out-")
    for k, i in enumerate(order[:3]):
        pq.write_table(chunks[i], f"{src}/part-{k:03d}.parquet")
    first = stock.run_stock_stream(spark, src, f"{out}/table", f"{out}/ckpt", files_per_batch=1)
    assert first.count() > 0
    for k, i in enumerate(order[3:], start=3):
        pq.write_table(chunks[i], f"{src}/part-{k:03d}.parquet")
    final = stock.run_stock_stream(spark, src, f"{out}/table", f"{out}/ckpt", files_per_batch=2)
    assert_same(final, run_sql(reference_sql("stream_variant_stock"), folder))


def test_merge_in_any_batches_is_the_same(spark):
    folder = data_dir("odd")
    raw = open_dataset(spark, folder).table("shop_orders")
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=5)
    table_dir = tempfile.mkdtemp(prefix="orders-")
    for p in (parts[2], parts[0], parts[1], parts[0]):
        result = orders.merge_order_versions(spark, p, table_dir)
    assert_same(result, run_sql(reference_sql("upsert_current_orders"), folder))
