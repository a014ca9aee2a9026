"""Hand-made tables for each rule and threshold, with the values they must give."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockflow.operators import (
    dashboards,
    inventory,
    reports,
    versions,
)
from stockflow.sources.tables import RAW_ORDERS_SCHEMA

D = dt.date


def orders(spark, rows: list[dict]):
    """Order rows with every feed column; unspecified columns take plain defaults."""
    base = {
        "customer_id": "CU1", "product_id": "SKU1", "product_name": "Thing", "category": "Cat",
        "warehouse_id": "DC01", "region": "North", "supplier_id": "SP1", "order_date": D(2024, 1, 1),
        "ship_date": D(2024, 1, 1), "delivery_date": None, "inventory_level": 10.0, "demand": 5,
        "stock_received": 0.0, "stock_issued": 1.0, "transportation_mode": "Road", "carrier": "C1",
        "distance_km": 100.0, "delivery_status": "Delivered", "order_status": "Delivered", "order_quantity": 1,
        "selling_price": Decimal("100.00"), "procurement_cost": Decimal("50.00"),
        "shipping_cost": Decimal("10.00"), "warehouse_cost": Decimal("5.00"), "return_flag": "No",
        "late_delivery_flag": "No", "forecast_demand": 5, "ingested_at": dt.datetime(2024, 1, 2),
    }
    full = []
    for i, r in enumerate(rows):
        row = dict(base, order_id=f"SO{i:04d}")
        row.update(r)
        full.append(tuple(row[f.name] for f in RAW_ORDERS_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_ORDERS_SCHEMA)


def test_sla_delay_buckets(spark):
    df = orders(spark, [{"transportation_mode": "Air", "delivery_date": D(2024, 1, 1) + dt.timedelta(days=d)}
                        for d in (3, 5, 8, 9)])
    got = sorted((r.delivery_delay_days, r.delay_bucket) for r in reports.delivery_view(df).collect())
    assert got == [(0, "On Time"), (2, "Slightly Late (1-2 days)"), (5, "Late (3-5 days)"),
                   (6, "Severely Late (5+ days)")]


def test_margin_tiers(spark):
    # price 100 and costs giving margins 25, 10, 0 and -0.01
    costs = {25: "75.00", 10: "90.00", 0: "100.00", -0.01: "100.01"}
    df = orders(spark, [{"procurement_cost": Decimal(c), "shipping_cost": Decimal("0.00"),
                         "warehouse_cost": Decimal("0.00")} for c in costs.values()])
    got = sorted((r.profit_margin_pct, r.margin_tier) for r in reports.order_financials(df).collect())
    assert got == [(-0.01, "Loss Making"), (0.0, "Low Margin"), (10.0, "Medium Margin"), (25.0, "High Margin")]


def test_cost_tiers(spark):
    df = orders(spark, [{"carrier": c, "shipping_cost": Decimal(v)}
                        for c, v in (("a", "500.00"), ("b", "5000.00"), ("c", "5000.01"))])
    got = {r.carrier: r.cost_tier for r in reports.carrier_mode_cost(df).collect()}
    assert got == {"a": "Low Cost", "b": "Medium Cost", "c": "High Cost"}


def _abc(spark, revenues):
    df = orders(spark, [{"product_id": f"P{i}", "selling_price": Decimal(v)} for i, v in enumerate(revenues)])
    products = spark.createDataFrame([(f"P{i}", "n", "c") for i in range(len(revenues))],
                                     "product_id string, product_name string, category string")
    return sorted(inventory.abc_classification(df, products).collect(), key=lambda r: r.revenue_rank)


def test_abc_classes(spark):
    assert [r.abc_class for r in _abc(spark, ["70", "20", "10"])] == ["A", "B", "C"]
    assert [r.abc_class for r in _abc(spark, ["80", "20"])] == ["B", "C"]


def test_abc_ties_count_once_and_pareto_ties_share(spark):
    rows = _abc(spark, ["50", "25", "25"])
    assert [round(r.cumulative_share, 6) for r in rows] == [0.5, 0.75, 1.0]
    df = orders(spark, [{"product_id": f"P{i}", "selling_price": Decimal(v)} for i, v in enumerate(["50", "25", "25"])])
    products = spark.createDataFrame([(f"P{i}", "n") for i in range(3)], "product_id string, product_name string")
    got = sorted(r.cumulative_pct for r in reports.revenue_pareto(df, products).collect())
    assert got == [50.0, 100.0, 100.0]


def test_zero_filled_daily_demand(spark):
    df = orders(spark, [{"product_id": "P", "demand": 4, "order_date": D(2024, 1, 1)},
                        {"product_id": "Q", "demand": 0, "order_date": D(2024, 1, 4)}])
    r = {x.product_id: x for x in inventory.demand_stats(df).collect()}["P"]
    assert (r.avg_daily_demand, r.std_daily_demand, r.total_demand) == (1.0, 2.0, 4)


def test_eoq_safety_stock_and_costs(spark):
    stats = spark.createDataFrame([("P", 10.0, 2.0, 2000)],
                                  "product_id string, avg_daily_demand double, std_daily_demand double, total_demand bigint")
    products = spark.createDataFrame([("P", "S", Decimal("50.00"))],
                                     "product_id string, supplier_id string, base_procurement_cost decimal(18,2)")
    suppliers = spark.createDataFrame([("S", 4)], "supplier_id string, avg_lead_time_days int")
    no_orders = orders(spark, [{"product_id": "X"}])
    latest = inventory.latest_readings(no_orders, ["product_id"])
    r = inventory.reorder_policy(stats, latest, products, suppliers).collect()[0]
    assert (r.annual_demand, r.holding_cost, r.eoq, r.orders_per_year) == (1000.0, 10.0, 316.0, 3.2)
    assert (r.ordering_cost, r.holding_cost_annual, r.total_inventory_cost) == (1600.0, 1580.0, 3180.0)
    assert (r.safety_stock, r.reorder_point) == (6.6, 46.6)


def test_latest_reading_breaks_same_day_ties_by_order_id(spark):
    df = orders(spark, [{"order_id": "SO2", "inventory_level": 7.0}, {"order_id": "SO1", "inventory_level": 3.0}])
    r = inventory.latest_inventory(df).collect()[0]
    assert (r.order_id, r.inventory_level) == ("SO2", 7.0)


def test_growth_skips_missing_months_but_period_growth_does_not(spark):
    df = orders(spark, [{"selling_price": Decimal("100.00"), "order_date": D(2024, 1, 5)},
                        {"selling_price": Decimal("150.00"), "order_date": D(2024, 3, 5)}])
    q10 = {r.month: r.growth_pct for r in reports.monthly_growth(df).collect()}
    assert q10["2024-03"] == 50.0
    k36 = {r.month_start: r.mom_growth for r in dashboards.revenue_period_growth(df).collect()}
    assert k36[D(2024, 3, 1)] == 0.0


# Monthly demand totals from 2024-01 to 2025-12 published with the forecast.
MONTHLY_DEMAND = [214400, 467665, 620596, 666631, 717759, 690225, 741253, 748247, 724012, 743877, 879562, 799470,
                  672193, 639861, 753765, 731339, 777530, 712425, 774729, 752473, 727617, 765358, 880004, 798310]


def _monthly_orders(spark):
    rows = [{"order_date": D(2024 + i // 12, i % 12 + 1, 1), "demand": v} for i, v in enumerate(MONTHLY_DEMAND)]
    return orders(spark, rows)


def test_current_orders_ignore_copies_and_row_order(spark):
    df = orders(spark, [{"order_id": "A", "ingested_at": dt.datetime(2024, 1, 2), "order_status": "In Transit"},
                        {"order_id": "A", "ingested_at": dt.datetime(2024, 1, 5), "order_status": "Delivered"},
                        {"order_id": "A", "ingested_at": dt.datetime(2024, 1, 5), "order_status": "Delivered"},
                        {"order_id": "B"}])
    once = {r.order_id: r.order_status for r in versions.current_orders(df).collect()}
    twice = {r.order_id: r.order_status for r in versions.current_orders(df.union(df).orderBy(F.rand(7))).collect()}
    assert once == twice == {"A": "Delivered", "B": "Delivered"}


def test_demand_deviation_of_a_single_day_is_null(spark):
    from stockflow.operators.inventory import demand_stats_from_base

    rows = [("P1", dt.date(2024, 1, 5), 4), ("P2", dt.date(2024, 1, 5), None)]
    base = spark.createDataFrame(rows, "product_id string, order_date date, _demand bigint")
    got = {r.product_id: (r.avg_daily_demand, r.std_daily_demand) for r in demand_stats_from_base(base).collect()}
    assert got == {"P1": (4.0, None), "P2": (0.0, None)}
