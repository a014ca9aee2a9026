"""Stock history, transfers, lead times, freight alternatives and daily forecasts on hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from stockflow.operators.inventory import demand_stats, latest_inventory, latest_readings, reorder_policy, stock_base
from stockflow.operators.replenishment import supplier_lead_time_actuals, with_measured_lead_times
from stockflow.plans import jobs
from stockflow.plans.outputs import Inputs

from .test_edge_cases import D, orders

WAREHOUSES = "warehouse_id string, capacity_units bigint, avg_processing_days double"


def test_last_day_equals_the_latest_readings(spark, mid_dir):
    src = Inputs.read(spark, mid_dir)
    history = jobs.warehouse_stock_history(spark, mid_dir).toPandas()
    last = history[history["date"] == history["date"].max()].set_index("warehouse_id")["units"]
    level = latest_inventory(src.orders).toPandas().groupby("warehouse_id")["inventory_level"].sum()
    assert last.to_dict() == pytest.approx({w: level.get(w, 0.0) for w in last.index})


def test_measured_lead_times_reach_the_reorder_policy(spark):
    def receipt(number, supplier, days, repeat=1):
        received = None if days is None else D(2024, 3, 10) + dt.timedelta(days=days)
        return [(number, supplier, "SKU1", "DC01", D(2024, 3, 10), received, 5)] * repeat

    rows = [*receipt(1, "S1", 4), *receipt(2, "S1", 6, repeat=3), *receipt(3, "S1", 11), *receipt(4, "S1", None, repeat=2),
            *receipt(5, "S1", -1), *receipt(6, "S2", 9), *receipt(7, "s1", 50)]
    receipts = spark.createDataFrame(rows, "receipt_id bigint, supplier_id string, product_id string, warehouse_id string, "
                                           "ordered_date date, received_date date, units bigint")
    suppliers = spark.createDataFrame([("S1", "One", 7), ("S2", "Two", 9), ("S3", "Three", 5)],
                                      "supplier_id string, supplier_name string, avg_lead_time_days int")
    actuals = supplier_lead_time_actuals(receipts, suppliers)
    one, two, three = (tuple(r) for r in actuals.orderBy("supplier_id").collect())
    assert one == ("S1", 7, 3, 1, 7.0, pytest.approx(13 ** 0.5), 0.0, pytest.approx(1 / 3), 7.0)
    assert two == ("S2", 9, 1, 0, 9.0, None, 0.0, 0.0, 9.0)
    assert three == ("S3", 5, 0, 0, None, None, None, None, 5.0)

    feed = orders(spark, [{"demand": d, "order_date": D(2024, 1, 1 + d)} for d in range(1, 9)])
    slow = supplier_lead_time_actuals(receipts.selectExpr("receipt_id", "'S3' AS supplier_id", "ordered_date",
                                                          "date_add(ordered_date, 30) AS received_date"), suppliers)
    products = spark.createDataFrame([("SKU1", "S3", Decimal(5))], "product_id string, supplier_id string, base_procurement_cost decimal(18,2)")
    points = [reorder_policy(demand_stats(feed), latest_readings(feed, ["product_id"]), products, s).first()["reorder_point"]
              for s in (suppliers, with_measured_lead_times(suppliers, slow))]
    assert points[1] > 3 * points[0]


WEEK = [10, 20, 30, 40, 50, 0, 5]


def test_forecast_band_of_the_sample(spark, small_dir):
    rows = [r for r in jobs.daily_demand_forecast(spark, small_dir).orderBy("date").collect() if r["demand"] is None]
    assert len(rows) == 90 and all(0 <= r["lower"] < r["forecast"] < r["upper"] for r in rows)
    widths = [r["upper"] - r["forecast"] for r in rows]
    assert all(later >= earlier - 1e-9 for earlier, later in zip(widths, widths[1:]))
