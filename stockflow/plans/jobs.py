"""Job functions: read the input tables from a folder and compute one query.

Each function takes ``(spark, source_dir)``, where ``source_dir`` holds
``raw_orders``, ``products``, ``warehouses``, ``suppliers`` and ``customers``
as Parquet, and returns a DataFrame with the query's columns.  Every query
starts from the current version of each order.  Jobs that share intermediate
results compute these when called.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import replenishment
from stockflow.operators.inventory import stock_base
from stockflow.plans import outputs, refresh
from stockflow.plans.loads import store_tables
from stockflow.plans.outputs import Inputs
from stockflow.session import fresh_dir, lasting_dir, materialize
from stockflow.sources.tables import read_table

Job = Callable[[SparkSession, str], DataFrame]

#: What the trend and forecast tables need of an order.
TREND_COLUMNS = ("order_date", "region", "category", "transportation_mode", "order_status", "delivery_date", "demand",
                 "forecast_demand", "selling_price", "procurement_cost", "shipping_cost", "warehouse_cost")


def job(output: Callable[[Inputs], DataFrame]) -> Job:
    """The job that reads a folder and computes one output from it."""
    @wraps(output)
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return output(Inputs.read(spark, source_dir))
    return run


def stored_job(output: Callable[[Inputs], DataFrame], *others: Callable[[Inputs], DataFrame]) -> Job:
    """The job that stores an output, with others that belong to it, and returns it as stored.

    ``loads.current_paths`` finds the tables under the lasting folder ``results/<output>``.
    """
    @wraps(output)
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        src = Inputs.read(spark, source_dir)
        if others:  # they share one pass over the feed
            src = replace(src, orders=materialize(src.orders.select(*TREND_COLUMNS)))
        tables = {part.__name__: part(src) for part in (output, *others)}
        return store_tables(spark, lasting_dir(spark, f"results/{output.__name__}"), tables)[output.__name__]
    return run


duplicate_versions_report = job(outputs.duplicate_versions_report)
late_arrival_report = job(outputs.late_arrival_report)
abc_classification = job(outputs.abc_classification)
abc_summary = job(outputs.abc_summary)
demand_stats = job(outputs.demand_stats)
demand_stats_summary = job(outputs.demand_stats_summary)
latest_inventory = job(outputs.latest_inventory)
reorder_policy = job(outputs.reorder_policy)
reorder_summary = job(outputs.reorder_summary)
network_reorder_flags = job(outputs.network_reorder_flags)
flat_policy_gap = job(outputs.flat_policy_gap)
inventory_plan = job(outputs.inventory_plan)
abc_policy_profile = job(outputs.abc_policy_profile)
demand_variability = job(outputs.demand_variability)
delivery_performance = stored_job(outputs.delivery_performance)
logistics_cost = stored_job(outputs.logistics_cost)
warehouse_performance = stored_job(outputs.warehouse_performance)
lead_time_split = job(outputs.lead_time_split)
mode_mix_by_category = job(outputs.mode_mix_by_category)
logistics_breakdown = job(outputs.logistics_breakdown)
logistics_cost_tree = job(outputs.logistics_cost_tree)
null_audit = job(outputs.null_audit)
structural_null_check = job(outputs.structural_null_check)
impute_missing = job(outputs.impute_missing)
quality_checks = job(outputs.quality_checks)
table_profile = job(outputs.table_profile)
orphan_keys = job(outputs.orphan_keys)
key_constraints = job(outputs.key_constraints)
order_status_consistency = job(outputs.order_status_consistency)
outlier_fences = job(outputs.outlier_fences)
approx_outlier_fences = job(outputs.approx_outlier_fences)
outlier_summary = job(outputs.outlier_summary)
order_delivery_features = job(outputs.order_delivery_features)
order_financial_features = job(outputs.order_financial_features)
vw_valid_orders = job(outputs.vw_valid_orders)
vw_order_financials = job(outputs.vw_order_financials)
vw_delivery_performance = job(outputs.vw_delivery_performance)
warehouse_revenue = job(outputs.warehouse_revenue)
carrier_mode_cost = job(outputs.carrier_mode_cost)
delivery_days_by_region = job(outputs.delivery_days_by_region)
fill_rate_by_category = job(outputs.fill_rate_by_category)
inventory_turnover = job(outputs.inventory_turnover)
late_by_region_carrier = job(outputs.late_by_region_carrier)
stock_availability = job(outputs.stock_availability)
supplier_returns = job(outputs.supplier_returns)
capacity_utilization = job(outputs.capacity_utilization)
monthly_growth = job(outputs.monthly_growth)
expensive_routes = job(outputs.expensive_routes)
region_delay_rank = job(outputs.region_delay_rank)
category_profit = job(outputs.category_profit)
carrier_cost_share = job(outputs.carrier_cost_share)
revenue_pareto = job(outputs.revenue_pareto)
monthly_trends = job(outputs.monthly_trends)
regional_trends = job(outputs.regional_trends)
forecast_accuracy = job(outputs.forecast_accuracy)
weekly_demand = job(outputs.weekly_demand)
seasonal_decomposition = job(outputs.seasonal_decomposition)
seasonal_index = job(outputs.seasonal_index)
demand_forecast = stored_job(outputs.demand_forecast, outputs.monthly_trends, outputs.regional_trends, outputs.forecast_accuracy)
forecast_backtest = job(outputs.forecast_backtest)
demand_forecast_by_key = job(outputs.demand_forecast_by_key)
actual_vs_forecast = job(outputs.actual_vs_forecast)
peak_season_uplift = job(outputs.peak_season_uplift)
kpi_executive = job(outputs.kpi_executive)
kpi_delivery = job(outputs.kpi_delivery)
kpi_inventory = job(outputs.kpi_inventory)
kpi_logistics = job(outputs.kpi_logistics)
kpi_forecast = job(outputs.kpi_forecast)
kpi_stock_position = job(outputs.kpi_stock_position)
kpi_supplier = job(outputs.kpi_supplier)
kpi_sliced = job(outputs.kpi_sliced)
kpi_by_month = job(outputs.kpi_by_month)
revenue_to_date = job(outputs.revenue_to_date)
revenue_period_growth = job(outputs.revenue_period_growth)
revenue_breakdown = job(outputs.revenue_breakdown)
profit_bridge = job(outputs.profit_bridge)
kpi_vs_target = job(outputs.kpi_vs_target)
product_detail = job(outputs.product_detail)
hub_summary = job(outputs.hub_summary)
warehouse_status_mix = job(outputs.warehouse_status_mix)
on_time_heatmap = job(outputs.on_time_heatmap)
warehouse_rank_by_quarter = job(outputs.warehouse_rank_by_quarter)
supplier_scorecard = job(outputs.supplier_scorecard)
category_mix = job(outputs.category_mix)
weekend_profile = job(outputs.weekend_profile)
supplier_quality_drivers = job(outputs.supplier_quality_drivers)
freight_rating = job(outputs.freight_rating)
promised_lead_time = job(outputs.promised_lead_time)
standard_costing = job(outputs.standard_costing)
status_as_of = job(outputs.status_as_of)
stock_ledger = job(outputs.stock_ledger)
date_dimension = job(outputs.date_dimension)
upsert_fact_orders = job(outputs.upsert_fact_orders)
clean_orders = job(outputs.clean_orders)
load_star_schema = job(outputs.load_star_schema)
warehouse_stock_history = job(outputs.warehouse_stock_history)
stock_rebalancing_plan = job(outputs.stock_rebalancing_plan)
stock_ledger_reconciliation = job(outputs.stock_ledger_reconciliation)
air_freight_savings = job(outputs.air_freight_savings)
regional_freight_flows = job(outputs.regional_freight_flows)
month_end_restatements = job(outputs.month_end_restatements)
reorders_after_delay = job(outputs.reorders_after_delay)
incremental_refresh = job(outputs.incremental_refresh)
daily_demand_forecast = job(outputs.daily_demand_forecast)
csv_exchange = job(outputs.csv_exchange)
reconcile_star_load = job(outputs.reconcile_star_load)


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return outputs.current_orders_table(Inputs.read(spark, source_dir))


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole refresh into a new folder; list every table written with its rows."""
    src = Inputs.read(spark, source_dir)
    return refresh.refresh(spark, src.raw_orders, src.products, src.warehouses, src.suppliers, src.customers,
                           fresh_dir(spark, "refresh"))


def stream_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed files of ``source_dir`` into its current-orders table, from where the last call stopped."""
    return outputs.stream_current_orders(Inputs.read(spark, source_dir), source_dir, "raw_orders*.parquet")


def stream_inventory_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return outputs.stream_inventory_snapshot(Inputs.read(spark, source_dir), source_dir, "raw_orders*.parquet")


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return outputs.stream_daily_revenue(Inputs.read(spark, source_dir), source_dir, "raw_orders*.parquet")


def supplier_lead_time_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measured lead times from the folder's ``receipts``."""
    return replenishment.supplier_lead_time_actuals(read_table(spark, source_dir, "receipts"), read_table(spark, source_dir, "suppliers"))


def stockout_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days that the stock lasts, from the folder's orders and open ``receipts``."""
    src = Inputs.read(spark, source_dir)
    return replenishment.stockout_outlook(stock_base(src.orders), read_table(spark, source_dir, "receipts"), src.products, src.suppliers)
