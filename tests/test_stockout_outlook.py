"""Days of cover against a day-by-day replay."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

import pytest

from stockflow.operators.inventory import latest_inventory, stock_base
from stockflow.operators.replenishment import stockout_outlook, supplier_lead_time_actuals
from stockflow.plans import jobs
from stockflow.plans.outputs import Inputs
from stockflow.sources.tables import read_table

from .test_edge_cases import D, orders

RECEIPTS = "receipt_id bigint, supplier_id string, product_id string, warehouse_id string, ordered_date date, received_date date, units bigint"


def first_empty_day(stock, used, arrivals):
    day = 1
    while Fraction(day * used, 90) <= stock + sum(units for at, units in arrivals if 0 < at <= day):
        day += 1
    return day


def test_arrivals_prolong_the_cover_only_in_time(spark):
    # 4 units a day: 360 within the last 90 days; the day before these doesn't count.
    today = D(2024, 6, 30)
    feed = orders(spark, [{"order_date": today, "demand": 360, "inventory_level": 10.0},
                          {"order_date": today - dt.timedelta(days=90), "demand": 999, "inventory_level": 3.0},
                          {"order_date": today, "demand": None, "inventory_level": 7.0, "product_id": "idle"},
                          {"order_date": today, "demand": 360, "inventory_level": 0.0, "product_id": "empty"}])
    products = spark.createDataFrame([("SKU1", "S"), ("empty", "S"), ("idle", "S")], "product_id string, supplier_id string")
    suppliers = spark.createDataFrame([("S", 4)], "supplier_id string, avg_lead_time_days int")

    def outlook(*expected_in):
        rows = [(k, "S", "SKU1", "DC01", today + dt.timedelta(days=d - 4), None, 5) for k, d in enumerate(expected_in)]
        rows += [(90, "unknown", "SKU1", "DC01", today, None, 5), (91, "S", "SKU1", "DC01", today, None, None)] + rows[:1]
        found = stockout_outlook(stock_base(feed), spark.createDataFrame(rows, RECEIPTS), products, suppliers).collect()
        return {r["product_id"]: tuple(r)[2:] for r in found}

    assert outlook() == {"SKU1": (10.0, 4.0, 0, 0, 2, True), "idle": (7.0, 0.0, 0, 0, None, False), "empty": (0.0, 4.0, 0, 0, 0, True)}
    assert outlook(3)["SKU1"] == (10.0, 4.0, 5, 0, 3, True)
    assert outlook(4)["SKU1"] == (10.0, 4.0, 5, 0, 2, True)
    assert outlook(1, 3, 0, -2)["SKU1"] == (10.0, 4.0, 10, 10, 5, False)


def test_sample_equals_a_replay_by_day(spark, small_dir):
    src, receipts = Inputs.read(spark, small_dir), read_table(spark, small_dir, "receipts")
    feed = src.orders.select("warehouse_id", "product_id", "order_date", "demand").collect()
    today = max(r["order_date"] for r in feed)
    used, arrivals = defaultdict(int), defaultdict(list)
    for r in feed:
        if (today - r["order_date"]).days < 90:
            used[r["warehouse_id"], r["product_id"]] += r["demand"] or 0
    lead = {r["supplier_id"]: math.ceil(r["policy_lead_days"]) for r in supplier_lead_time_actuals(receipts, src.suppliers).collect()}
    for r in {r["receipt_id"]: r for r in receipts.collect()}.values():
        if r["received_date"] is None and r["units"] is not None and r["supplier_id"] in lead:
            arrivals[r["warehouse_id"], r["product_id"]].append(
                ((r["ordered_date"] - today).days + lead[r["supplier_id"]], r["units"]))
    supplier = {r["product_id"]: r["supplier_id"] for r in src.products.collect()}
    expected = {}
    for r in latest_inventory(src.orders).collect():
        pair = r["warehouse_id"], r["product_id"]
        cover = first_empty_day(Fraction(str(r["inventory_level"])), used[pair], arrivals[pair]) - 1 if used[pair] > 0 else None
        days = lead.get(supplier.get(r["product_id"]))
        expected[pair] = (r["inventory_level"], pytest.approx(used[pair] / 90), sum(u for d, u in arrivals[pair] if d > 0),
                          sum(u for d, u in arrivals[pair] if d <= 0), cover, None not in (cover, days) and cover < days)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.stockout_outlook(spark, small_dir).collect()} == expected
    assert any(r[2] for r in expected.values())
