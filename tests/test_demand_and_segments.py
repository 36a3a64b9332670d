"""Demand forecasts against the naive one, and customer segments against their own centres."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom import jobs
from tallyloom.plans import reference_sql
from tallyloom.plans.finance import demand
from tallyloom.sources.dataset import ShopDataset, open_dataset
from tests.oracle import assert_same, data_dir, run_sql

START = datetime.date(2026, 5, 4)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_month(spark, scale):
    ds = open_dataset(spark, data_dir(scale))
    found = demand.compare_forecast(ds, START).toPandas()
    assert len(found) == 4 * ds.table("product_variants").count() and found.predicted_units.ge(0).all() and np.isfinite(found.predicted_units).all()
    units = demand.daily_units(ds).toPandas()
    units["week_start"] = [START + (date - START) // datetime.timedelta(7) * datetime.timedelta(7) for date in units.date]
    weekly = units.groupby(["variant_id", "week_start"]).units.sum()
    at = lambda weeks: np.array([weekly.get((v, w - datetime.timedelta(weeks=weeks)), 0) for v, w in zip(found.variant_id, found.week_start)])
    assert (found.actual_units == at(0)).all()
    error, naive = abs(found.predicted_units - at(0)).sum(), abs(at(4) - at(0)).sum()
    assert error <= 0.95 * naive


def test_later_orders_change_no_forecast(spark):
    ds = open_dataset(spark, data_dir("sf0.001"))
    names = ("shop_orders", "order_lines", "product_variants")
    cut = ShopDataset.from_frames(spark, {n: ds.table(n) for n in names} | {"shop_orders": ds.table("shop_orders").where(F.col("created_at") < F.lit(START))})
    rows = lambda source: sorted(demand.compare_forecast(source, START).select("variant_id", "week_start", "predicted_units").collect())
    assert rows(ds) == rows(cut)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_lie_nearest_their_own_segment(spark, scale):
    found = jobs.segment_customers(spark, data_dir(scale)).toPandas()
    points = np.log1p(found[["recency_days", "orders", "spend"]].astype(float).clip(lower=0)).to_numpy()
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    numbers = sorted(found.segment.unique())
    assert numbers == list(range(1, 6))
    centres = np.array([points[found.segment == n].mean(0) for n in numbers])
    distance = ((points[:, None] - centres) ** 2).sum(2)
    own = distance[np.arange(len(points)), found.segment - 1]
    assert (own <= distance.min(1) + 1e-9).mean() >= 0.99 and own.sum() <= 0.35 * (points ** 2).sum()
    spend = found.astype({"spend": float}).groupby("segment").spend.mean()
    assert spend.is_monotonic_decreasing


def test_no_customers_no_segments(spark):
    ds = open_dataset(spark, data_dir("sf0.001"))
    empty = ShopDataset.from_frames(spark, {"shop_orders": ds.table("shop_orders").limit(0)})
    assert jobs.segments.segment_customers(empty, START).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["reorder_plan", "stockout_losses"])
def test_stock_queries_match_reference(spark, name, scale):
    assert_same(getattr(jobs, name)(spark, data_dir(scale)), run_sql(reference_sql(name), data_dir(scale)), rel=1e-9, abs_tol=1e-9)
