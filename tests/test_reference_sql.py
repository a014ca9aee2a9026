"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Both engines read the same Parquet files: the smallest sample scale and the
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from stockflow.operators import (
    dashboards,
    inventory,
    replenishment,
    reports,
    versions,
)
from stockflow.plans import jobs

from .oracle import assert_same

REFERENCE_SQL = {
    "current_orders": versions.CURRENT_ORDERS_SQL,
    "upsert_fact_orders": versions.CURRENT_ORDERS_SQL,
    "stream_current_orders": versions.CURRENT_ORDERS_SQL,
    "stream_inventory_snapshot": inventory.LATEST_INVENTORY_SQL,
    "duplicate_versions_report": versions.DUPLICATE_VERSIONS_REPORT_SQL,
    "late_arrival_report": versions.LATE_ARRIVAL_REPORT_SQL,
    "demand_stats_summary": inventory.DEMAND_STATS_SUMMARY_SQL,
    "abc_classification": inventory.ABC_CLASSIFICATION_SQL,
    "abc_summary": inventory.ABC_SUMMARY_SQL,
    "demand_stats": inventory.DEMAND_STATS_SQL,
    "latest_inventory": inventory.LATEST_INVENTORY_SQL,
    "reorder_policy": inventory.REORDER_POLICY_SQL,
    "reorder_summary": inventory.REORDER_SUMMARY_SQL,
    "network_reorder_flags": inventory.NETWORK_REORDER_FLAGS_SQL,
    "flat_policy_gap": inventory.FLAT_POLICY_GAP_SQL,
    "demand_variability": inventory.DEMAND_VARIABILITY_SQL,
    "abc_policy_profile": inventory.ABC_POLICY_PROFILE_SQL,
    "supplier_lead_time_actuals": replenishment.SUPPLIER_LEAD_TIME_ACTUALS_SQL,
    "vw_valid_orders": reports.VW_VALID_ORDERS_SQL,
    "vw_order_financials": reports.VW_ORDER_FINANCIALS_SQL,
    "vw_delivery_performance": reports.VW_DELIVERY_PERFORMANCE_SQL,
    "warehouse_revenue": reports.WAREHOUSE_REVENUE_SQL,
    "carrier_mode_cost": reports.CARRIER_MODE_COST_SQL,
    "delivery_days_by_region": reports.DELIVERY_DAYS_BY_REGION_SQL,
    "fill_rate_by_category": reports.FILL_RATE_BY_CATEGORY_SQL,
    "inventory_turnover": reports.INVENTORY_TURNOVER_SQL,
    "late_by_region_carrier": reports.LATE_BY_REGION_CARRIER_SQL,
    "stock_availability": reports.STOCK_AVAILABILITY_SQL,
    "supplier_returns": reports.SUPPLIER_RETURNS_SQL,
    "capacity_utilization": reports.CAPACITY_UTILIZATION_SQL,
    "monthly_growth": reports.MONTHLY_GROWTH_SQL,
    "expensive_routes": reports.EXPENSIVE_ROUTES_SQL,
    "region_delay_rank": reports.REGION_DELAY_RANK_SQL,
    "category_profit": reports.CATEGORY_PROFIT_SQL,
    "carrier_cost_share": reports.CARRIER_COST_SHARE_SQL,
    "revenue_pareto": reports.REVENUE_PARETO_SQL,
    "kpi_by_month": dashboards.KPI_BY_MONTH_SQL,
    "revenue_to_date": dashboards.REVENUE_TO_DATE_SQL,
    "revenue_period_growth": dashboards.REVENUE_PERIOD_GROWTH_SQL,
    "revenue_breakdown": dashboards.REVENUE_BREAKDOWN_SQL,
    "profit_bridge": dashboards.PROFIT_BRIDGE_SQL,
    "kpi_vs_target": dashboards.KPI_VS_TARGET_SQL,
    "product_detail": dashboards.PRODUCT_DETAIL_SQL,
    "hub_summary": dashboards.HUB_SUMMARY_SQL,
    "warehouse_status_mix": dashboards.WAREHOUSE_STATUS_MIX_SQL,
    "on_time_heatmap": dashboards.ON_TIME_HEATMAP_SQL,
    "warehouse_rank_by_quarter": dashboards.WAREHOUSE_RANK_BY_QUARTER_SQL,
    "supplier_scorecard": dashboards.SUPPLIER_SCORECARD_SQL,
    "category_mix": dashboards.CATEGORY_MIX_SQL,
    "weekend_profile": dashboards.WEEKEND_PROFILE_SQL,
    "supplier_quality_drivers": dashboards.SUPPLIER_QUALITY_DRIVERS_SQL,
}

SAMPLES = ("sf0.001", "odd")


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, sample, name):
    folder = os.path.join(data_root, sample)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sample} sample")
    assert_same(getattr(jobs, name)(spark, folder), REFERENCE_SQL[name], folder)
