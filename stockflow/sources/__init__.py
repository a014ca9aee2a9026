"""Table schemas, readers and writers."""

from stockflow.sources.tables import (
    CUSTOMERS_SCHEMA,
    PRODUCTS_SCHEMA,
    RAW_ORDERS_SCHEMA,
    SUPPLIERS_SCHEMA,
    TABLE_SCHEMAS,
    WAREHOUSES_SCHEMA,
    Tables,
    read_table,
    read_tables,
)

__all__ = [
    "CUSTOMERS_SCHEMA", "PRODUCTS_SCHEMA", "RAW_ORDERS_SCHEMA", "SUPPLIERS_SCHEMA",
    "TABLE_SCHEMAS", "WAREHOUSES_SCHEMA", "Tables", "read_table", "read_tables",
]
