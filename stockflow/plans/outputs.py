"""Query outputs computed from one set of inputs.

Every function takes an ``Inputs`` (the current orders and the dimensions)
and returns a lazy DataFrame with the query's columns.  ``Inputs.read`` builds
them from a folder of Parquet tables; the full refresh builds them once over
a materialised current-orders table, so all outputs share one dedupe.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import (
    dashboards,
    features,
    forecast,
    freight,
    inventory,
    ledger,
    logistics,
    loyalty,
    measures,
    outliers,
    quality,
    reports,
    restatements,
    rules,
    smoothing,
    stock,
    versions,
)
from stockflow.plans import clean, fact_table, scorecard, star
from stockflow.plans.loads import publish_load
from stockflow.session import fresh_dir, lasting_dir, materialize, store_rows
from stockflow.sources import calendar
from stockflow.sources.files import read_csv_table, with_order_year, write_csv, write_parquet
from stockflow.sources.tables import read_table
from stockflow.streaming import orders as orders_stream


@dataclass
class Inputs:
    """The tables every output is computed from."""

    spark: SparkSession
    raw_orders: DataFrame
    orders: DataFrame
    products: DataFrame
    warehouses: DataFrame
    suppliers: DataFrame
    customers: DataFrame
    cache: dict = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Inputs":
        raw = read_table(spark, source_dir, "raw_orders")
        return cls(spark, raw, versions.current_orders(raw), *(read_table(spark, source_dir, n) for n in
                                                                ("products", "warehouses", "suppliers", "customers")))

    def dimensions(self) -> dict[str, DataFrame]:
        return {"products": self.products, "warehouses": self.warehouses, "suppliers": self.suppliers,
                "customers": self.customers}


def shared(output: Callable[[Inputs], DataFrame]) -> Callable[[Inputs], DataFrame]:
    """An output that is read from storage if ``keep`` stored it for these inputs, else computed."""
    @wraps(output)
    def found(src: Inputs) -> DataFrame:
        return src.cache[output.__name__] if output.__name__ in src.cache else output(src)
    return found


def keep(src: Inputs, output: Callable[[Inputs], DataFrame]) -> None:
    """Compute a shared output once, for all outputs that build on it."""
    src.cache[output.__name__] = store_rows(output(src))


# ---------------------------------------------------------------- versions

def duplicate_versions_report(src: Inputs) -> DataFrame:
    return versions.duplicate_versions_report(src.raw_orders)


def late_arrival_report(src: Inputs) -> DataFrame:
    return versions.late_arrival_report(src.raw_orders)


# ---------------------------------------------------------------- inventory

_SHARED_LOCK = threading.RLock()


@shared
def stock_base(src: Inputs) -> DataFrame:
    """The per (product, warehouse, day) stock base."""
    return inventory.stock_base(src.orders)


def _classes(src: Inputs) -> DataFrame:
    """ABC classes from the stock base, materialised once per set of inputs for
    the outputs that build on them."""
    with _SHARED_LOCK:
        if "abc" not in src.cache:
            src.cache["abc"] = materialize(
                inventory.abc_from_revenue(inventory.valid_revenue_from_base(stock_base(src)), src.products))
        return src.cache["abc"]


def abc_classification(src: Inputs) -> DataFrame:
    return inventory.abc_classification(src.orders, src.products)


def abc_summary(src: Inputs) -> DataFrame:
    return inventory.abc_summary(_classes(src))


def demand_stats(src: Inputs) -> DataFrame:
    return inventory.demand_stats_from_base(stock_base(src))


def demand_stats_summary(src: Inputs) -> DataFrame:
    return inventory.demand_stats_summary(demand_stats(src))


def latest_inventory(src: Inputs) -> DataFrame:
    return inventory.latest_inventory(src.orders)


def reorder_policy(src: Inputs) -> DataFrame:
    return inventory.reorder_policy(demand_stats(src), inventory.latest_from_base(stock_base(src), ["product_id"]),
                                    src.products, src.suppliers)


def reorder_summary(src: Inputs) -> DataFrame:
    return inventory.reorder_summary(reorder_policy(src))


def network_reorder_flags(src: Inputs) -> DataFrame:
    return inventory.network_reorder_flags(reorder_policy(src),
                                           inventory.latest_from_base(stock_base(src), ["warehouse_id", "product_id"]))


def flat_policy_gap(src: Inputs) -> DataFrame:
    return inventory.flat_policy_gap(src.products, src.suppliers, reorder_policy(src))


def inventory_plan(src: Inputs) -> DataFrame:
    return inventory.inventory_plan(_classes(src), demand_stats(src), reorder_policy(src))


def abc_policy_profile(src: Inputs) -> DataFrame:
    return inventory.abc_policy_profile(_classes(src), reorder_policy(src))


def demand_variability(src: Inputs) -> DataFrame:
    return inventory.demand_variability(demand_stats(src))


def warehouse_stock_history(src: Inputs) -> DataFrame:
    return stock.warehouse_stock_history(stock_base(src), src.warehouses)


def stock_rebalancing_plan(src: Inputs) -> DataFrame:
    return stock.stock_rebalancing_plan(src.orders, src.warehouses)


# ---------------------------------------------------------------- logistics

def delivery_performance(src: Inputs) -> DataFrame:
    return logistics.delivery_performance(src.orders)


def logistics_cost(src: Inputs) -> DataFrame:
    return logistics.logistics_cost(src.orders)


def warehouse_performance(src: Inputs) -> DataFrame:
    return logistics.warehouse_performance(src.orders, src.warehouses)


def lead_time_split(src: Inputs) -> DataFrame:
    return logistics.lead_time_split(src.orders)


def mode_mix_by_category(src: Inputs) -> DataFrame:
    return logistics.mode_mix_by_category(src.orders)


def logistics_breakdown(src: Inputs) -> DataFrame:
    return logistics.logistics_breakdown(src.orders)


def logistics_cost_tree(src: Inputs) -> DataFrame:
    return logistics.logistics_cost_tree(src.orders)


# ---------------------------------------------------------------- quality

def null_audit(src: Inputs) -> DataFrame:
    return quality.null_audit(src.raw_orders)


def structural_null_check(src: Inputs) -> DataFrame:
    return quality.structural_null_check(src.orders)


@shared
def impute_missing(src: Inputs) -> DataFrame:
    return quality.imputation_values(src.orders)


def quality_checks(src: Inputs) -> DataFrame:
    return quality.quality_checks(src.orders)


def table_profile(src: Inputs) -> DataFrame:
    raw = src.raw_orders
    return quality.table_profile(raw, src.orders, src.dimensions())


def orphan_keys(src: Inputs) -> DataFrame:
    d = src.dimensions()
    return quality.orphan_keys(src.orders, d["products"], d["warehouses"],
                               d["suppliers"], d["customers"])


def key_constraints(src: Inputs) -> DataFrame:
    return quality.key_constraints(src.orders, src.dimensions())


def order_status_consistency(src: Inputs) -> DataFrame:
    return quality.order_status_consistency(src.orders)


@shared
def outlier_fences(src: Inputs) -> DataFrame:
    return outliers.outlier_fences(src.orders)


def approx_outlier_fences(src: Inputs) -> DataFrame:
    return outliers.approx_outlier_fences(src.orders)


def outlier_summary(src: Inputs) -> DataFrame:
    if "outlier_fences" in src.cache:
        return outliers.outlier_summary(outlier_fences(src), src.orders)
    orders = materialize(src.orders.select("category", *outliers.OUTLIER_MEASURES))
    return outliers.outlier_summary(outliers.outlier_fences(orders), orders)


# ---------------------------------------------------------------- features

def order_delivery_features(src: Inputs) -> DataFrame:
    return features.order_delivery_features(src.orders)


def order_financial_features(src: Inputs) -> DataFrame:
    return features.order_financial_features(src.orders)


# ---------------------------------------------------------------- views and reports

def vw_valid_orders(src: Inputs) -> DataFrame:
    reports.valid_orders(src.orders).createOrReplaceTempView("vw_valid_orders")
    return src.spark.table("vw_valid_orders")


def vw_order_financials(src: Inputs) -> DataFrame:
    reports.order_financials(src.orders).createOrReplaceTempView("vw_order_financials")
    return src.spark.table("vw_order_financials")


def vw_delivery_performance(src: Inputs) -> DataFrame:
    reports.delivery_view(src.orders).createOrReplaceTempView("vw_delivery_performance")
    return src.spark.table("vw_delivery_performance")


def warehouse_revenue(src: Inputs) -> DataFrame:
    return reports.warehouse_revenue(src.orders, src.warehouses)


def carrier_mode_cost(src: Inputs) -> DataFrame:
    return reports.carrier_mode_cost(src.orders)


def delivery_days_by_region(src: Inputs) -> DataFrame:
    return reports.delivery_days_by_region(src.orders)


def fill_rate_by_category(src: Inputs) -> DataFrame:
    return reports.fill_rate_by_category(src.orders)


def inventory_turnover(src: Inputs) -> DataFrame:
    return reports.inventory_turnover(src.orders, src.products)


def late_by_region_carrier(src: Inputs) -> DataFrame:
    return reports.late_by_region_carrier(src.orders)


def stock_availability(src: Inputs) -> DataFrame:
    return reports.stock_availability(src.orders)


def supplier_returns(src: Inputs) -> DataFrame:
    return reports.supplier_returns(src.orders, src.suppliers)


def capacity_utilization(src: Inputs) -> DataFrame:
    return reports.capacity_utilization(src.orders, src.warehouses)


def monthly_growth(src: Inputs) -> DataFrame:
    return reports.monthly_growth(src.orders)


def expensive_routes(src: Inputs) -> DataFrame:
    return reports.expensive_routes(src.orders)


def region_delay_rank(src: Inputs) -> DataFrame:
    return reports.region_delay_rank(src.orders)


def category_profit(src: Inputs) -> DataFrame:
    return reports.category_profit(src.orders)


def carrier_cost_share(src: Inputs) -> DataFrame:
    return reports.carrier_cost_share(src.orders)


def revenue_pareto(src: Inputs) -> DataFrame:
    return reports.revenue_pareto(src.orders, src.products)


# ---------------------------------------------------------------- trends and forecasts

def monthly_trends(src: Inputs) -> DataFrame:
    return forecast.monthly_trends(src.orders)


def regional_trends(src: Inputs) -> DataFrame:
    return forecast.regional_trends(src.orders)


def forecast_accuracy(src: Inputs) -> DataFrame:
    return forecast.forecast_accuracy(src.orders)


def weekly_demand(src: Inputs) -> DataFrame:
    return forecast.weekly_demand(src.orders)


def seasonal_decomposition(src: Inputs) -> DataFrame:
    return forecast.seasonal_decomposition(forecast.weekly_demand(src.orders))


def seasonal_index(src: Inputs) -> DataFrame:
    return forecast.seasonal_index(src.orders)


def demand_forecast(src: Inputs) -> DataFrame:
    return forecast.forecast_demand(src.orders)


def forecast_backtest(src: Inputs) -> DataFrame:
    return forecast.forecast_backtest(src.orders)


def demand_forecast_by_key(src: Inputs) -> DataFrame:
    return forecast.forecast_demand(src.orders, keys=["category"])


def actual_vs_forecast(src: Inputs) -> DataFrame:
    return forecast.actual_vs_forecast(src.orders)


def daily_demand_forecast(src: Inputs) -> DataFrame:
    return smoothing.daily_demand_forecast(src.orders)


def peak_season_uplift(src: Inputs) -> DataFrame:
    return forecast.peak_season_uplift(src.orders)


# ---------------------------------------------------------------- KPI measures

def kpi_executive(src: Inputs) -> DataFrame:
    return measures.measures(src.orders, measures.EXECUTIVE)


def kpi_delivery(src: Inputs) -> DataFrame:
    return measures.measures(src.orders, measures.DELIVERY)


def kpi_inventory(src: Inputs) -> DataFrame:
    return measures.measures(src.orders, measures.INVENTORY)


def kpi_logistics(src: Inputs) -> DataFrame:
    return measures.measures(src.orders, measures.LOGISTICS)


def kpi_forecast(src: Inputs) -> DataFrame:
    return measures.measures(src.orders, measures.FORECAST)


def kpi_stock_position(src: Inputs) -> DataFrame:
    return measures.stock_position(src.orders, src.products,
                                   src.warehouses)


def kpi_supplier(src: Inputs) -> DataFrame:
    return measures.supplier_cards(src.orders, src.suppliers)


def kpi_sliced(src: Inputs) -> DataFrame:
    return measures.sliced(src.orders)


# ---------------------------------------------------------------- dashboards and analyses

def kpi_by_month(src: Inputs) -> DataFrame:
    return dashboards.kpi_by_month(src.orders)


def revenue_to_date(src: Inputs) -> DataFrame:
    return dashboards.revenue_to_date(src.orders)


def revenue_period_growth(src: Inputs) -> DataFrame:
    return dashboards.revenue_period_growth(src.orders)


def revenue_breakdown(src: Inputs) -> DataFrame:
    return dashboards.revenue_breakdown(src.orders, _classes(src))


def profit_bridge(src: Inputs) -> DataFrame:
    return dashboards.profit_bridge(src.orders)


def kpi_vs_target(src: Inputs) -> DataFrame:
    return dashboards.kpi_vs_target(src.orders, src.warehouses)


def product_detail(src: Inputs) -> DataFrame:
    """Detail for every catalogue product (pass any product list to the operator)."""
    return dashboards.product_detail(src.orders, src.products)


def hub_summary(src: Inputs) -> DataFrame:
    return dashboards.hub_summary(src.orders, src.warehouses)


def warehouse_status_mix(src: Inputs) -> DataFrame:
    return dashboards.warehouse_status_mix(src.orders)


def on_time_heatmap(src: Inputs) -> DataFrame:
    return dashboards.on_time_heatmap(src.orders)


def warehouse_rank_by_quarter(src: Inputs) -> DataFrame:
    return dashboards.warehouse_rank_by_quarter(src.orders)


def supplier_scorecard(src: Inputs) -> DataFrame:
    return dashboards.supplier_scorecard(src.orders, src.suppliers)


def category_mix(src: Inputs) -> DataFrame:
    return dashboards.category_mix(src.orders)


def weekend_profile(src: Inputs) -> DataFrame:
    return dashboards.weekend_profile(src.orders)


def supplier_quality_drivers(src: Inputs) -> DataFrame:
    return dashboards.supplier_quality_drivers(supplier_scorecard(src))


# ---------------------------------------------------------------- business rules and ledger

def freight_rating(src: Inputs) -> DataFrame:
    return rules.freight_rating(src.orders, src.products)


def promised_lead_time(src: Inputs) -> DataFrame:
    return rules.promised_lead_time(src.orders, src.warehouses)


def standard_costing(src: Inputs) -> DataFrame:
    return rules.standard_costing(src.orders, src.products,
                                  src.warehouses)


def status_as_of(src: Inputs) -> DataFrame:
    return rules.status_as_of(src.orders)


@shared
def stock_ledger(src: Inputs) -> DataFrame:
    # The size check and the replay both read the orders.
    orders = materialize(src.orders.select("order_id", "product_id", "warehouse_id", "order_date", "demand", "order_quantity"))
    return ledger.stock_ledger(orders, src.products, src.suppliers)


def stock_ledger_reconciliation(src: Inputs) -> DataFrame:
    return stock.stock_ledger_reconciliation(src.orders, src.products, src.suppliers, ledger=src.cache.get("stock_ledger"))


def air_freight_savings(src: Inputs) -> DataFrame:
    return freight.mode_switch_savings(src.orders, src.products, src.warehouses)


def regional_freight_flows(src: Inputs) -> DataFrame:
    return freight.regional_freight_flows(src.orders, src.warehouses, src.customers)


def month_end_restatements(src: Inputs) -> DataFrame:
    return restatements.month_end_restatements(src.raw_orders)


def reorders_after_delay(src: Inputs) -> DataFrame:
    return loyalty.reorders_after_delay(src.orders, src.customers)


def date_dimension(src: Inputs) -> DataFrame:
    return calendar.date_dimension(src.raw_orders)


# ---------------------------------------------------------------- persisted tables

def current_orders_table(src: Inputs) -> DataFrame:
    """Write the current orders table (partitioned by order year) and read it back."""
    path = fresh_dir(src.spark, "current_orders")
    write_parquet(with_order_year(src.orders), path, partition_by=["order_year"])
    return src.spark.read.parquet(path).select(*versions.RAW_COLUMNS)


def upsert_fact_orders(src: Inputs, replay_first: bool = True) -> DataFrame:
    """Merge the feed into a new persisted order table in yearly batches of ingested_at.

    The first batch is merged again at the end to show that a replayed,
    out-of-order batch changes nothing.
    """
    path = fresh_dir(src.spark, "fact_orders")
    year = F.year("ingested_at")
    # One row per arrival year present: a calendar-bounded list of batch labels.
    labels = [r[0] for r in src.raw_orders.select(year.alias("y")).distinct().orderBy("y").collect()]
    batches = [src.raw_orders.filter(year == F.lit(y)) for y in labels]
    for batch in batches + (batches[:1] if replay_first and batches else []):
        fact_table.merge_order_versions(src.spark, path, batch)
    return fact_table.read_current(src.spark, path)


def incremental_refresh(src: Inputs) -> DataFrame:
    """Keep the monthly warehouse scorecard in a new store, refreshed with each half-year of arrivals."""
    store = fresh_dir(src.spark, "monthly_scorecard")
    half = F.year("ingested_at") * 2 + F.floor((F.month("ingested_at") - 1) / 6)
    # One row per half-year present: a calendar-bounded list of batch labels.
    labels = [r[0] for r in src.raw_orders.select(half.alias("h")).distinct().orderBy("h").collect()]
    for label in labels[:-1]:
        scorecard.refresh_scorecard(src.spark, store, src.raw_orders.where(half == label))
    return scorecard.refresh_scorecard(src.spark, store, src.raw_orders.where(half == labels[-1]) if labels else src.raw_orders)


def clean_orders(src: Inputs) -> DataFrame:
    """Write the cleaned orders (failing rows quarantined) and return the clean rows."""
    return clean.write_clean_orders(src.spark, src.orders, fresh_dir(src.spark, "clean_orders"),
                                    already_current=True)


def load_star_schema(src: Inputs, already_stored: bool = False) -> DataFrame:
    """Clean, load the five star tables as the current load, register the views; list the tables.

    The fact holds every current order; ``failed_rules`` names the quality rules it broke.
    Later sessions find the load with ``star.open_current_load`` in the same place.
    ``already_stored`` says that the orders come from stored files.
    """
    location = lasting_dir(src.spark, "star")
    target = f"{location}/{uuid.uuid4().hex}"
    clean.write_clean_orders(src.spark, src.orders, f"{target}/clean_orders", already_current=True,
                             already_stored=already_stored)
    orders = clean.every_order(src.spark, f"{target}/clean_orders")
    paths = star.load_star_schema(src.spark, orders, src.products, src.warehouses, src.suppliers,
                                  src.customers, f"{target}/tables")
    publish_load(src.spark, location, paths)
    return star.star_summary(src.spark, star.open_current_load(src.spark, location))


def reconcile_star_load(src: Inputs) -> DataFrame:
    """Load the star schema, open the stored load afresh and compare each table with its source."""
    src = replace(src, orders=store_rows(src.orders))
    load_star_schema(src, already_stored=True)
    paths = star.open_current_load(src.spark, lasting_dir(src.spark, "star"))
    sources = {"fact_orders": src.orders, **{f"dim_{name}": table for name, table in src.dimensions().items()}}
    tables = [star.reconcile_table(name, table, src.spark.read.parquet(paths[name]), ("late_delivery_flag",))
              for name, table in sources.items()]
    return reduce(DataFrame.unionAll, tables)


def csv_exchange(src: Inputs) -> DataFrame:
    """Write the current orders and the dimensions as CSV and return the orders as read from their files.

    Fails if a dimension does not come back as it was.
    """
    target = fresh_dir(src.spark, "csv")
    for name, table in src.dimensions().items():
        write_csv(table, f"{target}/{name}")
        copy = read_csv_table(src.spark, f"{target}/{name}", name)
        if not (table.exceptAll(copy).isEmpty() and copy.exceptAll(table).isEmpty()):
            raise ValueError(f"{name} changed on its way through CSV")
    write_csv(src.orders.drop("ingested_at"), f"{target}/orders")
    return read_csv_table(src.spark, f"{target}/orders", "raw_orders", leave_out=("ingested_at",))


# ---------------------------------------------------------------- streams

def _stream_dir(src: Inputs, name: str, folder: str) -> str:
    """Where a stream over ``folder`` keeps its table and progress, so that the next call carries on."""
    return lasting_dir(src.spark, f"{name}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}")


def stream_current_orders(src: Inputs, folder: str, file_pattern: str = "*.parquet") -> DataFrame:
    """Take the files that arrived in ``folder`` since the last call into the current-orders table; return it."""
    base = _stream_dir(src, "stream_current_orders", folder)
    stream = orders_stream.order_stream(src.spark, folder, file_pattern)
    orders_stream.run_current_orders(src.spark, stream, f"{base}/table", f"{base}/checkpoint")
    return orders_stream.current_orders_table(src.spark, f"{base}/table")


def stream_inventory_snapshot(src: Inputs, folder: str, file_pattern: str = "*.parquet") -> DataFrame:
    """Take the files that arrived since the last call into the table of latest stock readings; return it."""
    base = _stream_dir(src, "stream_inventory_snapshot", folder)
    stream = orders_stream.order_stream(src.spark, folder, file_pattern)
    orders_stream.run_inventory_snapshot(src.spark, stream, f"{base}/table", f"{base}/checkpoint")
    return orders_stream.inventory_snapshot(src.spark, f"{base}/table")


def stream_daily_revenue(src: Inputs, folder: str, file_pattern: str = "*.parquet") -> DataFrame:
    """Take the files that arrived since the last call into the daily revenue, late versions apart; return it."""
    base = _stream_dir(src, "stream_daily_revenue", folder)
    stream = orders_stream.order_stream(src.spark, folder, file_pattern)
    orders_stream.run_daily_revenue(src.spark, stream, f"{base}/accepted", f"{base}/late", f"{base}/checkpoint")
    return orders_stream.daily_revenue(src.spark, f"{base}/accepted", f"{base}/late")
