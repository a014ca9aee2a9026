"""Row-level predicates and measures of an order line.

These are shared by every scorecard, report and KPI, so each business rule is
written once: which rows are valid or delivered, the service level per mode,
lateness, delay, profit and margin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.rounding import round_even

# Service level in days per transportation mode (exact spelling); other modes have none.
SLA_DAYS = {"Air": 3, "Rail": 5, "Road": 6, "Sea": 9}

# Order statuses whose line left the warehouse and reached the customer.
DELIVERED_STATUSES = ("Delivered", "Returned")

# Statuses for which a missing delivery date is expected.
UNDELIVERED_STATUSES = ("Cancelled", "Backordered", "In Transit")


def is_valid() -> Column:
    """Not cancelled; a null status is not valid."""
    s = F.col("order_status")
    return F.coalesce(s.isNotNull() & (s != F.lit("Cancelled")), F.lit(False))


def is_cancelled() -> Column:
    return F.coalesce(F.col("order_status") == F.lit("Cancelled"), F.lit(False))


def is_delivered() -> Column:
    """Status Delivered or Returned; null status is not delivered."""
    return F.coalesce(F.col("order_status").isin(*DELIVERED_STATUSES), F.lit(False))


def is_returned() -> Column:
    """The return flag says Yes (wider than status Returned)."""
    return F.coalesce(F.col("return_flag") == F.lit("Yes"), F.lit(False))


def sla_days() -> Column:
    """SLA days for the row's mode, null for other or missing modes."""
    mode = F.col("transportation_mode")
    expr = None
    for name, days in SLA_DAYS.items():
        expr = (F.when(mode == F.lit(name), F.lit(days)) if expr is None
                else expr.when(mode == F.lit(name), F.lit(days)))
    return expr.cast("int")


def delivery_days() -> Column:
    """Whole days from order to delivery; null without a delivery date."""
    return F.datediff(F.col("delivery_date"), F.col("order_date"))


def is_late() -> Column:
    """Delivered, SLA known and delivered later than the SLA allows."""
    return F.coalesce(is_delivered() & (delivery_days() > sla_days()), F.lit(False))


def delay_days() -> Column:
    """Days beyond the SLA for delivered rows (0 if on time), else null."""
    late_by = delivery_days() - sla_days()
    return F.when(is_delivered() & late_by.isNotNull(),
                  F.when(late_by > 0, late_by).otherwise(F.lit(0)))


def total_cost() -> Column:
    """Procurement + shipping + warehouse cost; null if any part is null."""
    return (F.col("procurement_cost") + F.col("shipping_cost") + F.col("warehouse_cost")).cast("decimal(18,2)")


def profit() -> Column:
    """Line revenue minus the three line costs; null if any input is null."""
    return (F.col("selling_price") - F.col("procurement_cost") - F.col("shipping_cost")
            - F.col("warehouse_cost")).cast("decimal(18,2)")


def margin_pct(rounded: bool = True) -> Column:
    """100 * profit / price (r2, ties to even when rounded); 0 when price <= 0."""
    price = F.col("selling_price")
    raw = F.lit(100.0) * profit().cast("double") / price.cast("double")
    value = round_even(raw, 2) if rounded else raw
    return F.when(price <= 0, F.lit(0.0)).otherwise(value)


def fill_rate() -> Column:
    """min(issued / quantity, 1); 1 when quantity <= 0; null if issued is null."""
    q = F.col("order_quantity")
    ratio = F.col("stock_issued").cast("double") / q.cast("double")
    return F.when(q <= 0, F.lit(1.0)).when(ratio > 1.0, F.lit(1.0)).otherwise(ratio)


def stockout() -> Column:
    """Stock at or below zero after the order; a missing level is not a stockout."""
    return F.coalesce(F.col("inventory_level") <= 0, F.lit(False))


def forecast_error_pct(rounded: bool = True) -> Column:
    """100 * |forecast - demand| / demand (r2 when rounded); 0 when demand <= 0."""
    demand = F.col("demand")
    err = F.abs(F.col("forecast_demand") - demand)
    raw = F.lit(100.0) * err.cast("double") / demand.cast("double")
    value = round_even(raw, 2) if rounded else raw
    return F.when(err.isNull(), F.lit(None).cast("double")).when(demand <= 0, F.lit(0.0)).otherwise(value)


def div0(a: Column, b: Column) -> Column:
    """a / b as a double, or 0 when b is 0 or null (the KPI convention)."""
    return F.coalesce(F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0))), F.lit(0.0))


def safe_div(a: Column, b: Column) -> Column:
    """a / b as a double, or null when b is 0 or null."""
    return F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0)))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column with few decimals (stock levels, distances, rounded
    percentages), added as decimals so the total does not depend on the order
    in which partitions are combined; returned as a double."""
    x = F.col(c) if isinstance(c, str) else c
    return F.sum(x.cast("decimal(38,6)")).cast("double")


def exact_avg(c: Column | str) -> Column:
    """Mean of such a column: exact decimal sum over the non-null count."""
    x = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(x.cast("decimal(38,6)")).cast("double"),
                        F.nullif(F.count(x), F.lit(0)).cast("double"))
