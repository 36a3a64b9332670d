"""Operators: blocked lag and running sums, exact medians, seeded splits, money text."""

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions.money import is_plain_money, parse_money
from tallyloom.functions.text import bank_flag, postcode_district
from tallyloom.operators.ordered import max_before_in_order, previous_in_order, running_totals


def test_money_text(spark):
    # Made-up raw amounts covering the junk forms a ledger export carries.
    rows = [("",), ("NaN",), ("1,000",), (" 1.5 ",), ("1e3",), ("N/A",), ("null",), ("\t-2.25\n",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r[0], r[1]) for r in df.select(parse_money("t").cast("double"), is_plain_money("t")).collect()]
    assert got == [(0.0, False), (0.0, False), (0.0, False), (1.5, True), (1000.0, True), (0.0, False),
                   (0.0, False), (-2.25, True), (0.0, False)]


def test_bank_flags_are_independent(spark):
    df = spark.createDataFrame([("fb*ads google",), ("Shopify Payout 12",)], "description string")
    r = df.select(bank_flag("is_google_ads").alias("g"), bank_flag("is_meta_ads").alias("m"),
                  bank_flag("is_payout").alias("p")).collect()
    assert (r[0]["g"], r[0]["m"], r[0]["p"]) == (True, True, False)
    assert r[1]["p"] is True


def test_postcode_district(spark):
    df = spark.createDataFrame([("SW1A 1AA",), ("M1",), (None,)], "p string")
    assert [r[0] for r in df.select(postcode_district("p")).collect()] == ["SW1A", "M1", "unknown"]


def test_previous_in_order_across_blocks(spark):
    rows = [(a, s, float(s * 10 + a)) for a in (1, 2) for s in range(0, 50, 3)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "acct long, seq long, v double").repartition(5)
    got = previous_in_order(df, ["acct"], "seq", ["v"], block_size=7).collect()
    for r in got:
        if r["seq"] == 0:
            assert r["prev_seq"] is None and r["prev_v"] is None
        else:
            assert r["prev_seq"] == r["seq"] - 3 and r["prev_v"] == float((r["seq"] - 3) * 10 + r["acct"])


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(float(rnd.randint(0, 500)) / 7, rnd.randint(0, 3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k double, x long").groupBy("k").agg(F.sum("x").alias("x"))
    got = {r["k"]: r["cum_x"] for r in running_totals(df, "k", ["x"], descending=True, blocks=16).collect()}
    totals = {}
    for k, x in rows:
        totals[k] = totals.get(k, 0) + x
    for k in totals:
        assert got[k] == sum(v for kk, v in totals.items() if kk >= k)


def test_max_before_in_order_matches_brute_force(spark):
    # One hot key holds most rows; order values repeat so ties must not see each other.
    rnd = random.Random(11)
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 4), rnd.randint(0, 60), rnd.randint(0, 1000))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k long, seq long, v long").repartition(7)
    got = {(r["k"], r["seq"], r["v"], r["m"]) for r in
           max_before_in_order(df, ["k"], "seq", "v", block_size=4, out_col="m").collect()}
    want = set()
    for k, seq, v in rows:
        earlier = [w for k2, s2, w in rows if k2 == k and s2 < seq]
        want.add((k, seq, v, max(earlier) if earlier else None))
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.one_of(st.none(), st.integers(-50, 50))),
                     min_size=1, max_size=60),
       block=st.integers(1, 12))
def test_max_before_in_order_any_blocks(spark, rows, block):
    # Random keys, repeated order values and null values, cut into blocks of any size.
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    def order(t):
        return tuple((x is None, x or 0) for x in t)

    got = sorted(((r["k"], r["seq"], r["v"], r["m"]) for r in
                  max_before_in_order(df, ["k"], "seq", "v", block_size=block, out_col="m").collect()), key=order)
    want = []
    for k, seq, v in rows:
        earlier = [w for k2, s2, w in rows if k2 == k and s2 < seq and w is not None]
        want.append((k, seq, v, max(earlier) if earlier else None))
    assert got == sorted(want, key=order)
