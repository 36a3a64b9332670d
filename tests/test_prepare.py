"""Target preparation queries against DuckDB, plus split, subset and leakage behaviour."""

import pytest
from pyspark.sql import functions as F

from tallyloom import jobs
from tallyloom.plans import reference_sql
from tests.oracle import assert_same, data_dir, run_sql

NAMES = ["infer_target_tasks", "encode_categories", "standardize_customer_numbers", "profile_columns",
         "subset_orders"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder)
    assert_same(got, run_sql(reference_sql(name), folder), rel=1e-9, abs_tol=1e-9)


def test_split_holdout_counts(spark):
    folder = data_dir("sf0.01")
    got = jobs.split_holdout(spark, folder)
    rows = got.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if("holdout").alias("h")).collect()
    n = sum(r["n"] for r in rows)
    h = sum(r["h"] for r in rows)
    f = 0.3 if n < 1000 else 0.2
    import math
    assert h == math.ceil(f * n)
    for r in rows:
        assert r["h"] in (math.floor(f * r["n"]), math.floor(f * r["n"]) + 1)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    again = {r["order_id"] for r in jobs.split_holdout(spark, folder).where("holdout").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == {r["order_id"] for r in got.where("holdout").collect()}


# Columns that reveal a target whatever else is dropped.
REVEALS = {
    "has_refund": "financial_status refund_reason refund_amount damaged_in_transit size_issue",
    "has_ticket": "ticket_category resolved_by resolution_time_minutes satisfaction_rating support_channel msg_count customer_msg_count "
                  "avg_customer_msg_length n_escalations response_time_first_seconds avg_sentiment min_sentiment pct_negative_msgs",
    "damaged_in_transit": "refund_reason refund_amount has_refund financial_status size_issue",
    "size_issue": "refund_reason refund_amount has_refund financial_status damaged_in_transit",
    "landed_cost_per_unit_gbp": "gross_margin_est", "variant_price": "price gross_margin_est",
    "city": "postcode_district", "postcode_district": "city",
    "total_price": "total_spent price_components_sum subtotal total_discounts total_shipping total_tax",
    "subtotal": "price_components_sum total_price total_spent discount_pct", "google_spend": "total_ad_spend",
    "avg_sentiment": "min_sentiment pct_negative_msgs",
}
