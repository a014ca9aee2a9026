"""Queries with several results over the same orders read them once."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stockflow.plans import outputs
from stockflow.plans.outputs import Inputs


@pytest.mark.parametrize("name", [
    "monthly_trends", "weekly_demand", "seasonal_decomposition", "actual_vs_forecast", "revenue_to_date", "revenue_period_growth",
    "kpi_by_month", "expensive_routes", "category_mix", "weekend_profile", "lead_time_split", "outlier_summary", "stock_ledger",
    "warehouse_stock_history", "stock_rebalancing_plan", "stock_ledger_reconciliation", "daily_demand_forecast",
    "air_freight_savings", "regional_freight_flows", "reorders_after_delay"])
def test_orders_are_read_once(spark, small_dir, name):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    src = Inputs.read(spark, small_dir)
    orders = spark.createDataFrame(src.orders.limit(300).collect(), src.orders.schema)
    src = replace(src, orders=orders.where(counted.asNondeterministic()("order_id")))
    getattr(outputs, name)(src).collect()
    assert read.value == 300
