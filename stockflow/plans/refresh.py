"""The full refresh: raw feed and dimensions to every table the analyses publish.

The current version of each order is computed once and written as the
current-orders table; every later step reads that table, so the dedupe
shuffle runs once per refresh instead of once per output.  So are the stock ledger,
the stock base, fill values and outlier fences.  Cleaning with the
star-schema load and every output table are independent Spark jobs, so they
are submitted from a few threads at once and share the cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.versions import RAW_COLUMNS, current_orders
from stockflow.plans import outputs
from stockflow.plans.clean import every_order, write_clean_orders
from stockflow.plans.outputs import Inputs
from stockflow.plans.star import load_star_schema
from stockflow.sources.files import with_order_year, write_parquet

# Outputs written by a refresh: scorecards, forecasts, reports, measures and
# dashboard tables (the views are registered by the star-schema load).
REFRESH_OUTPUTS = (
    "null_audit", "structural_null_check", "impute_missing", "outlier_fences", "outlier_summary",
    "quality_checks", "table_profile", "orphan_keys", "key_constraints", "duplicate_versions_report",
    "late_arrival_report", "order_status_consistency",
    "abc_classification", "abc_summary", "demand_stats", "demand_stats_summary", "reorder_policy",
    "latest_inventory", "reorder_summary", "network_reorder_flags", "flat_policy_gap", "inventory_plan",
    "abc_policy_profile", "demand_variability", "stock_ledger",
    "delivery_performance", "logistics_cost", "warehouse_performance", "lead_time_split",
    "mode_mix_by_category", "logistics_breakdown", "logistics_cost_tree",
    "order_delivery_features", "order_financial_features", "freight_rating", "promised_lead_time",
    "standard_costing", "status_as_of",
    "monthly_trends", "regional_trends", "forecast_accuracy", "weekly_demand", "seasonal_decomposition",
    "seasonal_index", "demand_forecast", "forecast_backtest", "demand_forecast_by_key", "actual_vs_forecast",
    "peak_season_uplift", "date_dimension",
    "warehouse_revenue", "carrier_mode_cost", "delivery_days_by_region", "fill_rate_by_category",
    "inventory_turnover", "late_by_region_carrier", "stock_availability", "supplier_returns",
    "capacity_utilization", "monthly_growth", "expensive_routes", "region_delay_rank", "category_profit",
    "carrier_cost_share", "revenue_pareto",
    "kpi_executive", "kpi_delivery", "kpi_inventory", "kpi_stock_position", "kpi_logistics", "kpi_forecast",
    "kpi_supplier", "kpi_sliced", "kpi_by_month", "revenue_to_date", "revenue_period_growth",
    "revenue_breakdown", "profit_bridge", "kpi_vs_target", "product_detail", "hub_summary",
    "warehouse_status_mix", "on_time_heatmap", "warehouse_rank_by_quarter", "supplier_scorecard",
    "category_mix", "weekend_profile", "supplier_quality_drivers",
    "warehouse_stock_history", "stock_rebalancing_plan", "stock_ledger_reconciliation", "daily_demand_forecast",
    "air_freight_savings", "regional_freight_flows", "month_end_restatements", "reorders_after_delay",
)

# What several of these tables build on is stored first, so that none computes it again.
SHARED_OUTPUTS = (outputs.stock_ledger, outputs.stock_base, outputs.impute_missing, outputs.outlier_fences)


def refresh(spark: SparkSession, raw: DataFrame, products: DataFrame, warehouses: DataFrame,
            suppliers: DataFrame, customers: DataFrame, target: str, parallel_jobs: int = 8,
            output_names: tuple[str, ...] = REFRESH_OUTPUTS) -> DataFrame:
    """Run the whole refresh into ``target`` (a new folder); returns (table_name, path, rows)."""
    current_path = f"{target}/current_orders"
    write_parquet(with_order_year(current_orders(raw)), current_path, partition_by=["order_year"])
    orders = spark.read.parquet(current_path).select(*RAW_COLUMNS)
    src = Inputs(spark, raw, orders, products, warehouses, suppliers, customers)
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        list(pool.map(lambda output: outputs.keep(src, output), SHARED_OUTPUTS))

    paths = {"current_orders": current_path, "clean_orders": f"{target}/clean_orders"}

    def clean_and_load() -> dict[str, str]:
        write_clean_orders(spark, orders, f"{target}/clean_orders", already_current=True, already_stored=True,
                           fills=outputs.impute_missing(src))
        cleaned = every_order(spark, f"{target}/clean_orders")
        return load_star_schema(spark, cleaned, products, warehouses, suppliers, customers, f"{target}/star")

    def write_one(name: str) -> tuple[str, str]:
        path = f"{target}/outputs/{name}"
        write_parquet(getattr(outputs, name)(src), path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        star_tables = pool.submit(clean_and_load)
        for name, path in pool.map(write_one, output_names):
            paths[name] = path
        paths.update(star_tables.result())

    parts = [spark.read.parquet(p).agg(F.lit(n).alias("table_name"), F.lit(p).alias("path"),
                                       F.count(F.lit(1)).alias("rows")) for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
