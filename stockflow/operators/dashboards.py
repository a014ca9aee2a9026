"""Tables behind the dashboard visuals and the published analyses.

Calendar-based series are built on a spine of days or months, so empty
periods appear and running totals restart per month or year.  Windows that
run over one of these spines are partitioned by year (at most 366 rows each)
or run over one row per month; order-level rows never meet an unpartitioned
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.joins import attach_row, join_null_safe
from stockflow.functions.orders import (
    div0,
    exact_sum,
    fill_rate,
    forecast_error_pct,
    is_delivered,
    is_late,
    is_returned,
    is_valid,
    margin_pct,
    profit,
    stockout,
)
from stockflow.operators.forecast import month_spine
from stockflow.operators.inventory import ABC_CLASSIFICATION_SQL, latest_inventory
from stockflow.operators.logistics import stack_dimensions
from stockflow.operators.measures import measures
from stockflow.session import materialize

MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Targets the dashboard compares against: fill rate, capacity utilisation, on-time rate.
TARGETS = {"fill_rate": 0.90, "utilization": 1.00, "on_time_rate": 0.923}


def revenue_to_date(orders: DataFrame) -> DataFrame:
    """Daily revenue with month-to-date and year-to-date totals on a gap-free calendar."""
    daily = materialize(orders.groupBy(F.col("order_date").alias("date")).agg(F.sum("selling_price").alias("_r")))
    span = daily.agg(F.min("date").alias("_a"), F.max("date").alias("_b"))
    days = span.select(F.explode(F.sequence("_a", "_b")).alias("date"))
    base = (days.join(daily, "date", "left")
            .select("date", F.coalesce("_r", F.lit(0)).cast("decimal(18,2)").alias("revenue")))
    mtd = Window.partitionBy(F.year("date"), F.month("date")).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ytd = Window.partitionBy(F.year("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return base.select("date", "revenue", F.sum("revenue").over(mtd).cast("decimal(18,2)").alias("revenue_mtd"),
                       F.sum("revenue").over(ytd).cast("decimal(18,2)").alias("revenue_ytd"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per month start over the spine, 0 for empty months."""
    agg = materialize(orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.sum("selling_price").alias("_r")))
    return (month_spine(agg.withColumnRenamed("month", "order_date")).join(agg, "month", "left")
            .select(F.col("month").alias("month_start"),
                    F.coalesce("_r", F.lit(0)).cast("decimal(18,2)").alias("revenue")))


def revenue_period_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue with the same month a year earlier and the previous month.

    Prior periods come from self-joins on shifted month starts, so month
    lengths and leap days do not matter and a missing prior stays null.
    """
    m = materialize(monthly_revenue(orders))
    py = m.select(F.add_months("month_start", 12).alias("month_start"), F.col("revenue").alias("revenue_py"))
    pm = m.select(F.add_months("month_start", 1).alias("month_start"), F.col("revenue").alias("revenue_pm"))
    def growth(prior: str) -> Column:
        return div0(F.col("revenue") - F.col(prior), F.col(prior))

    return (m.join(py, "month_start", "left").join(pm, "month_start", "left")
            .select("month_start", "revenue", "revenue_py", "revenue_pm",
                    growth("revenue_py").alias("yoy_growth"), growth("revenue_pm").alias("mom_growth")))


def kpi_by_month(orders: DataFrame) -> DataFrame:
    """Revenue, profit and late deliveries per month start, empty months as zero."""
    agg = materialize(orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("selling_price").alias("_r"), F.sum(profit()).alias("_p"), F.count_if(is_late()).alias("_l")))
    return (month_spine(agg.withColumnRenamed("month", "order_date")).join(agg, "month", "left")
            .select(F.col("month").alias("month_start"),
                    F.coalesce("_r", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                    F.coalesce("_p", F.lit(0)).cast("decimal(18,2)").alias("profit"),
                    F.coalesce("_l", F.lit(0)).cast("bigint").alias("late_deliveries")))


def revenue_breakdown(orders: DataFrame, abc: DataFrame) -> DataFrame:
    """Revenue and orders by category, by region and by ABC class, stacked."""
    classed = orders.join(abc.select("product_id", "abc_class"), "product_id", "left")
    rows = stack_dimensions(classed, ["category", "region", "abc_class"], ["selling_price"])
    return (rows.groupBy("dimension", "value")
            .agg(F.coalesce(F.sum("selling_price"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))


def profit_bridge(orders: DataFrame) -> DataFrame:
    """Waterfall from revenue through the three costs to profit (five rows)."""
    sums = orders.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
                        ("selling_price", "procurement_cost", "shipping_cost", "warehouse_cost")])
    steps = [("Revenue", F.col("selling_price")), ("Procurement cost", -F.col("procurement_cost")),
             ("Shipping cost", -F.col("shipping_cost")), ("Warehouse cost", -F.col("warehouse_cost"))]
    profit_amount = F.col("selling_price") - F.col("procurement_cost") - F.col("shipping_cost") - F.col("warehouse_cost")
    running = None
    structs = []
    for i, (name, amount) in enumerate(steps, start=1):
        running = amount if running is None else running + amount
        structs.append(F.struct(F.lit(i).alias("step_order"), F.lit(name).alias("step"),
                                amount.cast("decimal(18,2)").alias("amount"),
                                running.cast("decimal(18,2)").alias("running_total")))
    structs.append(F.struct(F.lit(5).alias("step_order"), F.lit("Profit").alias("step"),
                            profit_amount.cast("decimal(18,2)").alias("amount"),
                            profit_amount.cast("decimal(18,2)").alias("running_total")))
    return sums.select(F.inline(F.array(*structs)))


def network_utilization(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Summed latest readings over summed capacity (one row)."""
    units = latest_inventory(orders).agg(exact_sum("inventory_level").alias("_u"))
    cap = warehouses.agg(F.sum("capacity_units").alias("_c"))
    return attach_row(units, cap).select(div0(F.col("_u"), F.col("_c")).alias("utilization"))


def kpi_vs_target(orders: DataFrame, warehouses: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Fill rate, utilisation and on-time rate against their targets.

    One aggregate at (warehouse, product) grain carries the partial sums of
    all three measures, so the orders are read and deduplicated once.
    """
    t = {**TARGETS, **(targets or {})}
    fill = fill_rate()
    pairs = orders.groupBy("warehouse_id", "product_id").agg(
        F.sum(fill).alias("_fill_sum"), F.count(fill).alias("_fill_n"),
        F.count_if(is_delivered() & ~is_late()).alias("_on_time"), F.count_if(is_delivered()).alias("_delivered"),
        _latest_reading())
    totals = pairs.agg(
        F.try_divide(F.sum("_fill_sum"), F.nullif(F.sum("_fill_n"), F.lit(0)).cast("double")).alias("fill_rate"),
        div0(F.sum("_on_time"), F.sum("_delivered")).alias("on_time_rate"),
        exact_sum(F.col("_latest.inventory_level")).alias("_u"))
    capacity = warehouses.agg(F.sum("capacity_units").alias("_c"))
    m = attach_row(totals, capacity).withColumn("utilization", div0(F.col("_u"), F.col("_c")))
    rows = F.array(
        F.struct(F.lit("fill_rate").alias("measure"), F.col("fill_rate").alias("actual"),
                 F.lit(t["fill_rate"]).alias("target"), (F.col("fill_rate") >= t["fill_rate"]).alias("meets")),
        F.struct(F.lit("utilization").alias("measure"), F.col("utilization").alias("actual"),
                 F.lit(t["utilization"]).alias("target"), (F.col("utilization") <= t["utilization"]).alias("meets")),
        F.struct(F.lit("on_time_rate").alias("measure"), F.col("on_time_rate").alias("actual"),
                 F.lit(t["on_time_rate"]).alias("target"), (F.col("on_time_rate") >= t["on_time_rate"]).alias("meets")))
    return m.select(F.inline(rows))


def product_detail(orders: DataFrame, chosen: DataFrame) -> DataFrame:
    """Order history, delivery performance and forecast error for the chosen products.

    ``chosen`` is a DataFrame with a ``product_id`` column; products without
    orders get zeros.  Only orders of chosen products are aggregated.
    """
    ids = chosen.select("product_id").distinct()
    picked = orders.join(ids, "product_id", "left_semi")
    agg = picked.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("selling_price").alias("_rev"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count_if(is_delivered()).alias("delivered"),
        F.count_if(is_delivered() & ~is_late()).alias("_on_time"),
        F.avg(forecast_error_pct(rounded=False)).alias("mape"))
    return (ids.join(agg, "product_id", "left")
            .select("product_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("_rev", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                    "first_order_date", "last_order_date",
                    F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
                    div0(F.col("_on_time"), F.col("delivered")).alias("on_time_rate"),
                    F.when(F.col("orders").isNull(), F.lit(0.0)).otherwise(F.col("mape")).alias("mape")))


def _latest_reading() -> Column:
    return F.max(F.when(F.col("inventory_level").isNotNull(),
                        F.struct("order_date", "order_id", "inventory_level"))).alias("_latest")


def hub_summary(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every warehouse with its hub, region, capacity, orders and current stock units.

    One aggregate at (warehouse, product) grain carries the order count and
    the pair's latest reading; it is rolled up to warehouses.
    """
    pairs = orders.groupBy("warehouse_id", "product_id").agg(F.count(F.lit(1)).alias("_n"), _latest_reading())
    per_warehouse = pairs.groupBy("warehouse_id").agg(
        F.sum("_n").alias("_n"), exact_sum(F.col("_latest.inventory_level")).alias("_u"))
    return (warehouses.select("warehouse_id", "hub_city", "region", "capacity_units")
            .join(per_warehouse, "warehouse_id", "left")
            .select("warehouse_id", "hub_city", "region", "capacity_units",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("_u", F.lit(0.0)).alias("current_units")))


STATUS_COLUMNS = {"delivered": "Delivered", "returned": "Returned", "cancelled": "Cancelled",
                  "backordered": "Backordered", "in_transit": "In Transit"}


def warehouse_status_mix(orders: DataFrame) -> DataFrame:
    """Order counts per warehouse and status; the fixed status list needs no pivot pass."""
    s = F.col("order_status")
    known = F.coalesce(s.isin(*STATUS_COLUMNS.values()), F.lit(False))
    return orders.groupBy("warehouse_id").agg(
        *[F.count_if(s == F.lit(v)).alias(k) for k, v in STATUS_COLUMNS.items()],
        F.count_if(~known).alias("other_status"), F.count(F.lit(1)).alias("total"))


def on_time_heatmap(orders: DataFrame) -> DataFrame:
    """On-time rate of delivered orders per warehouse and calendar month, years pooled."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return (orders.filter(is_delivered())
            .groupBy("warehouse_id", F.month("order_date").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(~is_late()).alias("_on_time"))
            .select("warehouse_id", F.col("month_number").cast("int"),
                    F.element_at(names, F.col("month_number")).alias("month_name"), "delivered",
                    (F.col("_on_time") / F.col("delivered").cast("double")).alias("on_time_rate")))


def year_quarter(d: Column) -> Column:
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def warehouse_rank_by_quarter(orders: DataFrame) -> DataFrame:
    """Revenue rank of each warehouse within each year-quarter (ties share a rank)."""
    agg = (orders.groupBy(year_quarter(F.col("order_date")).alias("year_quarter"), "warehouse_id")
           .agg(F.coalesce(F.sum("selling_price"), F.lit(0)).cast("decimal(18,2)").alias("revenue")))
    w = Window.partitionBy("year_quarter").orderBy(F.col("revenue").desc())
    return agg.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def supplier_scorecard(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every supplier with its attributes, orders and return rate over valid orders."""
    agg = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_returned()).alias("_ret"), F.count_if(is_valid()).alias("_valid"))
    return (suppliers.join(agg, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "avg_lead_time_days", "defect_rate", "reliability_score",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"),
                    div0(F.col("_ret"), F.col("_valid")).alias("return_rate")))


def category_mix(orders: DataFrame) -> DataFrame:
    """Each category's share of orders and profit, mean row margin and stockout rate."""
    agg = materialize(orders.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(profit()).alias("profit"),
        F.avg(margin_pct(rounded=False)).alias("avg_margin_pct"), F.count_if(stockout()).alias("_so")))
    totals = agg.agg(F.sum("orders").alias("_rows"), F.sum("profit").alias("_profit"))
    return (attach_row(agg, totals)
            .select("category", "orders", (F.col("orders") / F.col("_rows").cast("double")).alias("order_share"),
                    F.col("profit").cast("decimal(18,2)").alias("profit"),
                    F.try_divide(F.col("profit").cast("double"), F.nullif(F.col("_profit").cast("double"), F.lit(0.0)))
                    .alias("profit_share"),
                    "avg_margin_pct", (F.col("_so") / F.col("orders").cast("double")).alias("stockout_rate")))


def weekend_profile(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value on weekends against weekdays."""
    agg = materialize(orders.groupBy(F.dayofweek("order_date").isin(1, 7).alias("is_weekend_order")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("selling_price").cast("decimal(18,2)").alias("revenue"),
        F.sum("selling_price").alias("_s"), F.count("selling_price").alias("_n")))
    total = agg.agg(F.sum("orders").alias("_rows"))
    return (attach_row(agg, total)
            .select("is_weekend_order", "orders", "revenue",
                    F.try_divide(F.col("_s").cast("double"), F.nullif(F.col("_n"), F.lit(0)).cast("double"))
                    .alias("avg_order_value"),
                    (F.col("orders") / F.col("_rows").cast("double")).alias("order_share")))


def supplier_quality_drivers(scorecard: DataFrame, best: int = 5) -> DataFrame:
    """Correlation of supplier return rates with defect rate and lead time, and the
    volume carried by the ``best`` lowest-return suppliers."""
    active = scorecard.filter(F.col("orders") > 0)

    def pearson(a: str, b: str) -> Column:
        ok = (F.count(F.lit(1)) >= 2) & (F.stddev_pop(a) > 0) & (F.stddev_pop(F.col(b).cast("double")) > 0)
        return F.when(ok, F.corr(a, F.col(b).cast("double")))

    stats = active.agg(pearson("return_rate", "defect_rate").alias("corr_defect"),
                       pearson("return_rate", "avg_lead_time_days").alias("corr_lead_time"),
                       F.sum("orders").alias("_all"))
    low = (active.orderBy(F.col("return_rate").asc(), F.col("supplier_id").asc()).limit(best)
           .agg(F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("low_return_orders")))
    return (attach_row(stats, low)
            .select("corr_defect", "corr_lead_time", "low_return_orders",
                    F.try_divide(F.col("low_return_orders").cast("double"), F.nullif(F.col("_all").cast("double"), F.lit(0.0)))
                    .alias("low_return_share")))


# Reference SQL (DuckDB dialect).
_CURRENT = "current_orders AS (SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)"
_VALID = "(order_status IS NOT NULL AND order_status <> 'Cancelled')"
_DELIVERED = "coalesce(order_status IN ('Delivered', 'Returned'), false)"
_SLA = "CASE transportation_mode WHEN 'Air' THEN 3 WHEN 'Rail' THEN 5 WHEN 'Road' THEN 6 WHEN 'Sea' THEN 9 END"
_LATE = f"coalesce({_DELIVERED} AND (delivery_date - order_date) > {_SLA}, false)"
_RETURNED = "coalesce(return_flag = 'Yes', false)"
_PROFIT = "CAST(selling_price - procurement_cost - shipping_cost - warehouse_cost AS DECIMAL(18,2))"
_MONTHS = """span AS (SELECT date_trunc('month', min(order_date)) AS m0, date_trunc('month', max(order_date)) AS m1 FROM current_orders),
spine AS (SELECT CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM span)"""
_LATEST = """latest AS (
  SELECT warehouse_id, product_id, inventory_level FROM current_orders WHERE inventory_level IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY order_date DESC, order_id DESC) = 1
)"""


def _div0(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0), 0.0)"


REVENUE_TO_DATE_SQL = f"""
WITH {_CURRENT},
span AS (SELECT min(order_date) AS a, max(order_date) AS b FROM current_orders),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
d AS (SELECT order_date AS date, sum(selling_price) AS r FROM current_orders GROUP BY 1),
b AS (SELECT date, CAST(coalesce(r, 0) AS DECIMAL(18,2)) AS revenue FROM days LEFT JOIN d USING (date))
SELECT date, revenue,
  CAST(sum(revenue) OVER (PARTITION BY year(date), month(date) ORDER BY date) AS DECIMAL(18,2)) AS revenue_mtd,
  CAST(sum(revenue) OVER (PARTITION BY year(date) ORDER BY date) AS DECIMAL(18,2)) AS revenue_ytd
FROM b
"""

REVENUE_PERIOD_GROWTH_SQL = f"""
WITH {_CURRENT}, {_MONTHS},
a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(selling_price) AS r FROM current_orders GROUP BY 1),
m AS (SELECT month_start, CAST(coalesce(r, 0) AS DECIMAL(18,2)) AS revenue FROM spine LEFT JOIN a USING (month_start))
SELECT m.month_start, m.revenue, py.revenue AS revenue_py, pm.revenue AS revenue_pm,
  {_div0('m.revenue - py.revenue', 'py.revenue')} AS yoy_growth, {_div0('m.revenue - pm.revenue', 'pm.revenue')} AS mom_growth
FROM m LEFT JOIN m py ON py.month_start = CAST(m.month_start - INTERVAL 12 MONTH AS DATE)
LEFT JOIN m pm ON pm.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
"""

KPI_BY_MONTH_SQL = f"""
WITH {_CURRENT}, {_MONTHS},
a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(selling_price) AS r, sum({_PROFIT}) AS p,
        count(*) FILTER (WHERE {_LATE}) AS l FROM current_orders GROUP BY 1)
SELECT month_start, CAST(coalesce(r, 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(p, 0) AS DECIMAL(18,2)) AS profit,
  CAST(coalesce(l, 0) AS BIGINT) AS late_deliveries
FROM spine LEFT JOIN a USING (month_start)
"""

PROFIT_BRIDGE_SQL = f"""
WITH {_CURRENT},
s AS (SELECT coalesce(sum(selling_price), 0) AS r, coalesce(sum(procurement_cost), 0) AS p,
        coalesce(sum(shipping_cost), 0) AS sh, coalesce(sum(warehouse_cost), 0) AS w FROM current_orders)
SELECT 1 AS step_order, 'Revenue' AS step, CAST(r AS DECIMAL(18,2)) AS amount, CAST(r AS DECIMAL(18,2)) AS running_total FROM s
UNION ALL SELECT 2, 'Procurement cost', CAST(-p AS DECIMAL(18,2)), CAST(r - p AS DECIMAL(18,2)) FROM s
UNION ALL SELECT 3, 'Shipping cost', CAST(-sh AS DECIMAL(18,2)), CAST(r - p - sh AS DECIMAL(18,2)) FROM s
UNION ALL SELECT 4, 'Warehouse cost', CAST(-w AS DECIMAL(18,2)), CAST(r - p - sh - w AS DECIMAL(18,2)) FROM s
UNION ALL SELECT 5, 'Profit', CAST(r - p - sh - w AS DECIMAL(18,2)), CAST(r - p - sh - w AS DECIMAL(18,2)) FROM s
"""

KPI_VS_TARGET_SQL = f"""
WITH {_CURRENT}, {_LATEST},
f AS (SELECT avg(CASE WHEN order_quantity <= 0 THEN 1.0 WHEN stock_issued / order_quantity > 1.0 THEN 1.0
                 ELSE stock_issued / order_quantity END) AS fr,
        {_div0('count(*) FILTER (WHERE ' + _DELIVERED + ' AND NOT ' + _LATE + ')', 'count(*) FILTER (WHERE ' + _DELIVERED + ')')} AS otr
      FROM current_orders),
u AS (SELECT {_div0('(SELECT CAST(sum(CAST(inventory_level AS DECIMAL(38,6))) AS DOUBLE) FROM latest)', '(SELECT sum(capacity_units) FROM warehouses)')} AS ut)
SELECT 'fill_rate' AS measure, fr AS actual, 0.90::DOUBLE AS target, fr >= 0.90 AS meets FROM f
UNION ALL SELECT 'utilization', ut, 1.00::DOUBLE, ut <= 1.00 FROM u
UNION ALL SELECT 'on_time_rate', otr, 0.923::DOUBLE, otr >= 0.923 FROM f
"""

PRODUCT_DETAIL_SQL = f"""
WITH {_CURRENT},
a AS (SELECT product_id, count(*) AS n, sum(selling_price) AS r, min(order_date) AS f, max(order_date) AS l,
        count(*) FILTER (WHERE {_DELIVERED}) AS d, count(*) FILTER (WHERE {_DELIVERED} AND NOT {_LATE}) AS ot,
        avg(CASE WHEN forecast_demand - demand IS NULL THEN NULL WHEN demand <= 0 THEN 0.0
                 ELSE 100.0 * CAST(abs(forecast_demand - demand) AS DOUBLE) / CAST(demand AS DOUBLE) END) AS mape
      FROM current_orders GROUP BY product_id)
SELECT p.product_id, CAST(coalesce(n, 0) AS BIGINT) AS orders, CAST(coalesce(r, 0) AS DECIMAL(18,2)) AS revenue,
  f AS first_order_date, l AS last_order_date, CAST(coalesce(d, 0) AS BIGINT) AS delivered,
  {_div0('ot', 'd')} AS on_time_rate, CASE WHEN n IS NULL THEN 0.0 ELSE mape END AS mape
FROM (SELECT DISTINCT product_id FROM products) p LEFT JOIN a USING (product_id)
"""

HUB_SUMMARY_SQL = f"""
WITH {_CURRENT}, {_LATEST},
n AS (SELECT warehouse_id, count(*) AS n FROM current_orders GROUP BY 1),
u AS (SELECT warehouse_id, CAST(sum(CAST(inventory_level AS DECIMAL(38,6))) AS DOUBLE) AS u FROM latest GROUP BY 1)
SELECT w.warehouse_id, w.hub_city, w.region, w.capacity_units, CAST(coalesce(n, 0) AS BIGINT) AS orders,
  coalesce(u, 0.0) AS current_units
FROM warehouses w LEFT JOIN n USING (warehouse_id) LEFT JOIN u USING (warehouse_id)
"""

WAREHOUSE_STATUS_MIX_SQL = f"""
WITH {_CURRENT}
SELECT warehouse_id, count(*) FILTER (WHERE order_status = 'Delivered') AS delivered,
  count(*) FILTER (WHERE order_status = 'Returned') AS returned, count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
  count(*) FILTER (WHERE order_status = 'Backordered') AS backordered, count(*) FILTER (WHERE order_status = 'In Transit') AS in_transit,
  count(*) FILTER (WHERE NOT coalesce(order_status IN ('Delivered', 'Returned', 'Cancelled', 'Backordered', 'In Transit'), false)) AS other_status,
  count(*) AS total
FROM current_orders GROUP BY warehouse_id
"""

ON_TIME_HEATMAP_SQL = f"""
WITH {_CURRENT}
SELECT warehouse_id, CAST(month(order_date) AS INTEGER) AS month_number, strftime(min(order_date), '%b') AS month_name,
  count(*) AS delivered, count(*) FILTER (WHERE NOT {_LATE}) / count(*) AS on_time_rate
FROM current_orders WHERE {_DELIVERED} GROUP BY 1, 2
"""

WAREHOUSE_RANK_BY_QUARTER_SQL = f"""
WITH {_CURRENT},
a AS (SELECT CAST(year(order_date) AS VARCHAR) || '-Q' || CAST(quarter(order_date) AS VARCHAR) AS year_quarter, warehouse_id,
        CAST(coalesce(sum(selling_price), 0) AS DECIMAL(18,2)) AS revenue FROM current_orders GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY year_quarter ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM a
"""

SUPPLIER_SCORECARD_SQL = f"""
WITH {_CURRENT},
a AS (SELECT supplier_id, count(*) AS n, count(*) FILTER (WHERE {_RETURNED}) AS ret, count(*) FILTER (WHERE {_VALID}) AS v
      FROM current_orders GROUP BY 1)
SELECT s.supplier_id, s.supplier_name, s.avg_lead_time_days, s.defect_rate, s.reliability_score,
  CAST(coalesce(n, 0) AS BIGINT) AS orders, {_div0('ret', 'v')} AS return_rate
FROM suppliers s LEFT JOIN a USING (supplier_id)
"""

CATEGORY_MIX_SQL = f"""
WITH {_CURRENT},
a AS (SELECT category, count(*) AS orders, sum({_PROFIT}) AS profit,
        avg(CASE WHEN selling_price <= 0 THEN 0.0 ELSE 100.0 * CAST({_PROFIT} AS DOUBLE) / CAST(selling_price AS DOUBLE) END) AS avg_margin_pct,
        count(*) FILTER (WHERE coalesce(inventory_level <= 0, false)) AS so
      FROM current_orders GROUP BY 1)
SELECT category, orders, orders / sum(orders) OVER () AS order_share, CAST(profit AS DECIMAL(18,2)) AS profit,
  CAST(profit AS DOUBLE) / NULLIF(CAST(sum(profit) OVER () AS DOUBLE), 0) AS profit_share, avg_margin_pct,
  so / orders AS stockout_rate
FROM a
"""

WEEKEND_PROFILE_SQL = f"""
WITH {_CURRENT},
a AS (SELECT dayofweek(order_date) IN (0, 6) AS is_weekend_order, count(*) AS orders,
        CAST(sum(selling_price) AS DECIMAL(18,2)) AS revenue,
        CAST(sum(selling_price) AS DOUBLE) / NULLIF(count(selling_price), 0) AS avg_order_value
      FROM current_orders GROUP BY 1)
SELECT *, orders / sum(orders) OVER () AS order_share FROM a
"""

REVENUE_BREAKDOWN_SQL = f"""
WITH {_CURRENT},
abc AS ({ABC_CLASSIFICATION_SQL}),
c AS (SELECT o.*, abc.abc_class FROM current_orders o LEFT JOIN abc USING (product_id))
SELECT 'category' AS dimension, category AS value, CAST(coalesce(sum(selling_price), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS orders FROM c GROUP BY 2
UNION ALL SELECT 'region', region, CAST(coalesce(sum(selling_price), 0) AS DECIMAL(18,2)), count(*) FROM c GROUP BY 2
UNION ALL SELECT 'abc_class', abc_class, CAST(coalesce(sum(selling_price), 0) AS DECIMAL(18,2)), count(*) FROM c GROUP BY 2
"""

SUPPLIER_QUALITY_DRIVERS_SQL = f"""
WITH sc AS ({SUPPLIER_SCORECARD_SQL}),
a AS (SELECT * FROM sc WHERE orders > 0),
st AS (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(return_rate) > 0 AND stddev_pop(defect_rate) > 0 THEN corr(return_rate, defect_rate) END AS corr_defect,
         CASE WHEN count(*) >= 2 AND stddev_pop(return_rate) > 0 AND stddev_pop(CAST(avg_lead_time_days AS DOUBLE)) > 0
              THEN corr(return_rate, CAST(avg_lead_time_days AS DOUBLE)) END AS corr_lead_time,
         sum(orders) AS total FROM a),
low AS (SELECT CAST(coalesce(sum(orders), 0) AS BIGINT) AS low_return_orders FROM (SELECT * FROM a ORDER BY return_rate, supplier_id LIMIT 5))
SELECT corr_defect, corr_lead_time, low_return_orders, CAST(low_return_orders AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS low_return_share
FROM st, low
"""
