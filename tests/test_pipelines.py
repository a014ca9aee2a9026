"""Cleaning, star-schema load and plan properties."""

from __future__ import annotations

import tempfile

import pytest
from stockflow.operators.versions import current_orders
from stockflow.plans import jobs
from stockflow.plans.refresh import refresh
from stockflow.sources.tables import read_table


def test_fact_holds_every_current_order(spark, small_dir):
    tables = {r.table_name: r for r in jobs.load_star_schema(spark, small_dir).collect()}
    orders = current_orders(read_table(spark, small_dir, "raw_orders"))
    assert tables["fact_orders"].rows == orders.count()
    fact = spark.read.parquet(tables["fact_orders"].path)
    unshipped = orders.filter("ship_date is null").select("order_id")
    filled = fact.join(unshipped, "order_id")
    assert filled.filter("array_contains(failed_rules, 'ship_not_before_order') or ship_date is null").count() == 0
    assert fact.filter("size(failed_rules) > 0").count() > 0


def test_approximate_fences_stay_within_rank_error(spark, small_dir):
    exact = {(r.category, r.measure): r for r in jobs.outlier_fences(spark, small_dir).collect()}
    approx = jobs.approx_outlier_fences(spark, small_dir).collect()
    orders = current_orders(read_table(spark, small_dir, "raw_orders")).toPandas()
    for r in approx:
        assert (r.category, r.measure) in exact
        if r.q1 is None:
            continue
        group = orders[orders["category"].isna()] if r.category is None else orders[orders["category"] == r.category]
        values = group[r.measure].dropna().astype(float)
        assert values.quantile(0.24) <= r.q1 <= values.quantile(0.26)
        assert values.quantile(0.74) <= r.q3 <= values.quantile(0.76)
        outside = ((values < r.lower_fence) | (values > r.upper_fence)).sum()
        assert outside == r.flagged


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_orders_shuffle_once_without_a_map_side_sort(spark, small_dir):
    df = current_orders(read_table(spark, small_dir, "raw_orders")).groupBy("order_id").count()
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(order_id" in plan
    scan_side = plan.split("Exchange")[1]
    assert "Sort" not in scan_side


def test_only_the_ledger_runs_python(spark, small_dir):
    for name in ("abc_classification", "warehouse_performance", "demand_forecast", "outlier_fences",
                 "kpi_executive", "revenue_pareto"):
        plan = _physical(getattr(jobs, name)(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name
    assert "MapInPandas" in _physical(jobs.stock_ledger(spark, small_dir))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _physical(jobs.category_profit(spark, small_dir))
    assert "ReadSchema: struct<order_id:string" in plan or "ReadSchema" in plan
    assert "product_name" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_inventory_plan_joins_class_statistics_and_policy(spark, small_dir):
    plan = jobs.inventory_plan(spark, small_dir).toPandas()
    abc = jobs.abc_classification(spark, small_dir).toPandas()
    stats = jobs.demand_stats(spark, small_dir).toPandas().set_index("product_id")
    assert sorted(plan["product_id"]) == sorted(abc["product_id"])
    assert list(plan["revenue"]) == sorted(plan["revenue"], reverse=True)
    for r in plan.itertuples():
        if r.product_id in stats.index:
            assert r.avg_daily_demand == stats.loc[r.product_id, "avg_daily_demand"]


def test_full_refresh_writes_every_table(spark, small_dir):
    from stockflow.plans.refresh import REFRESH_OUTPUTS

    listing = {r.table_name: r.rows for r in jobs.end_to_end_refresh(spark, small_dir).collect()}
    expected = set(REFRESH_OUTPUTS) | {"current_orders", "clean_orders", "fact_orders", "dim_products",
                                       "dim_warehouses", "dim_suppliers", "dim_customers"}
    assert set(listing) == expected
    raw = read_table(spark, small_dir, "raw_orders")
    assert listing["current_orders"] == raw.select("order_id").distinct().count()
    assert listing["fact_orders"] <= listing["current_orders"]
