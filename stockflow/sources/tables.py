"""Declared schemas of the input tables and Parquet readers.

Schemas are declared, not inferred, so a change in the feed fails at read time
instead of silently changing a type downstream.  Reads stay lazy: Catalyst
prunes the columns and pushes filters into the Parquet scan of each query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

RAW_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("inventory_level", T.DoubleType()),
    T.StructField("demand", T.LongType()),
    T.StructField("stock_received", T.DoubleType()),
    T.StructField("stock_issued", T.DoubleType()),
    T.StructField("transportation_mode", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_quantity", T.LongType()),
    T.StructField("selling_price", MONEY),
    T.StructField("procurement_cost", MONEY),
    T.StructField("shipping_cost", MONEY),
    T.StructField("warehouse_cost", MONEY),
    T.StructField("return_flag", T.StringType()),
    T.StructField("late_delivery_flag", T.StringType()),
    T.StructField("forecast_demand", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("base_procurement_cost", MONEY),
    T.StructField("base_selling_price", MONEY),
    T.StructField("daily_demand_rate", T.DoubleType()),
    T.StructField("unit_weight_kg", T.DoubleType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("forecast_noise", T.DoubleType()),
])

WAREHOUSES_SCHEMA = T.StructType([
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("hub_city", T.StringType()),
    T.StructField("capacity_units", T.LongType()),
    T.StructField("avg_processing_days", T.DoubleType()),
    T.StructField("storage_cost_per_unit", MONEY),
])

SUPPLIERS_SCHEMA = T.StructType([
    T.StructField("supplier_id", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("avg_lead_time_days", T.IntegerType()),
    T.StructField("defect_rate", T.DoubleType()),
    T.StructField("reliability_score", T.DoubleType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_region", T.StringType()),
    T.StructField("customer_city", T.StringType()),
])

RECEIPTS_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("ordered_date", T.DateType()),
    T.StructField("received_date", T.DateType()),
    T.StructField("units", T.LongType()),
])

TABLE_SCHEMAS = {
    "raw_orders": RAW_ORDERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "warehouses": WAREHOUSES_SCHEMA,
    "suppliers": SUPPLIERS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "receipts": RECEIPTS_SCHEMA,
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The input tables of one feed, as lazy DataFrames."""

    raw_orders: DataFrame
    products: DataFrame
    warehouses: DataFrame
    suppliers: DataFrame
    customers: DataFrame
    receipts: DataFrame


def read_tables(spark: SparkSession, source_dir: str) -> Tables:
    """Read all input tables from a folder of Parquet files."""
    return Tables(**{name: read_table(spark, source_dir, name) for name in TABLE_SCHEMAS})
