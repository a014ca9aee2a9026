"""Reporting views and the standard business reports.

Reports aggregate before they join a dimension (the dimension side is then
one row per key and small), rank only aggregated rows, and cut top-k lists
with ``orderBy(...).limit(k)``, which Spark runs as a distributed top-k.
These reports round half away from zero, as SQL reports usually do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.orders import (
    delay_days,
    delivery_days,
    fill_rate,
    is_delivered,
    is_late,
    is_returned,
    is_valid,
    margin_pct,
    profit,
    safe_div,
    total_cost,
    exact_avg,
    exact_sum,
)
from stockflow.functions.rounding import round_half_up
from stockflow.functions.joins import attach_row
from stockflow.operators.inventory import latest_inventory
from stockflow.operators.ranking import running_sum
from stockflow.session import materialize


def _money(c: str):
    return F.col(c).cast("double")


# ---------------------------------------------------------------- views

def valid_orders_condition():
    return is_valid()


def valid_orders(orders: DataFrame) -> DataFrame:
    """Every column of the orders that are not cancelled (null status excluded)."""
    return orders.filter(is_valid())


def order_financials(orders: DataFrame) -> DataFrame:
    """Valid orders with cost, profit, margin (r2, ties to even) and a margin tier."""
    m = F.col("profit_margin_pct")
    return (orders.filter(is_valid())
            .select("order_id", "product_id", "category", "warehouse_id", "region", "order_date",
                    "selling_price", total_cost().alias("total_cost"), profit().alias("profit"),
                    margin_pct().alias("profit_margin_pct"))
            .withColumn("margin_tier", F.when(m >= 25, "High Margin").when(m >= 10, "Medium Margin")
                        .when(m >= 0, "Low Margin").otherwise("Loss Making")))


def delivery_view(orders: DataFrame) -> DataFrame:
    """Delivered orders with lead time, delay, recomputed late flag and a delay bucket."""
    delay = delay_days()
    late = F.coalesce(delay > 0, F.lit(False))
    return (orders.filter(is_delivered())
            .select("order_id", "warehouse_id", "region", "carrier", "transportation_mode", "order_date",
                    "delivery_date", delivery_days().alias("order_to_delivery_days"),
                    delay.alias("delivery_delay_days"),
                    F.when(late, "Yes").otherwise("No").alias("late_delivery_flag"),
                    F.when(~late, "On Time").when(delay <= 2, "Slightly Late (1-2 days)")
                    .when(delay <= 5, "Late (3-5 days)").otherwise("Severely Late (5+ days)")
                    .alias("delay_bucket")))


def register_views(spark: SparkSession, orders: DataFrame) -> None:
    """Register the three reporting views for ``spark.sql``."""
    valid_orders(orders).createOrReplaceTempView("vw_valid_orders")
    order_financials(orders).createOrReplaceTempView("vw_order_financials")
    delivery_view(orders).createOrReplaceTempView("vw_delivery_performance")


# ---------------------------------------------------------------- reports

def warehouse_revenue(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Valid revenue and profit per known warehouse, r0."""
    agg = (orders.filter(is_valid()).groupBy("warehouse_id")
           .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("selling_price").alias("_rev"),
                F.sum(profit()).alias("_profit")))
    return (agg.join(warehouses.select("warehouse_id", "region", "hub_city"), "warehouse_id")
            .select("warehouse_id", "region", "hub_city", "total_orders",
                    round_half_up(_money("_rev"), 0).alias("total_revenue"),
                    round_half_up(_money("_profit"), 0).alias("total_profit")))


def carrier_mode_cost(orders: DataFrame, top: int = 10, high: float = 5000.0, medium: float = 500.0) -> DataFrame:
    """The ``top`` costliest (carrier, mode) pairs of valid orders, with a cost tier."""
    agg = (orders.filter(is_valid()).groupBy("carrier", "transportation_mode")
           .agg(F.count(F.lit(1)).alias("shipments"), F.sum("shipping_cost").alias("_cost"),
                F.count("shipping_cost").alias("_n")))
    mean = safe_div(F.col("_cost"), F.col("_n"))
    return (agg.select("carrier", "transportation_mode", "shipments",
                       round_half_up(_money("_cost"), 0).alias("total_shipping_cost"),
                       round_half_up(mean, 1).alias("avg_shipping_cost"),
                       F.when(mean > high, "High Cost").when(mean > medium, "Medium Cost")
                       .otherwise("Low Cost").alias("cost_tier"))
            .orderBy(F.col("total_shipping_cost").desc_nulls_last(), F.col("carrier").asc_nulls_last(),
                     F.col("transportation_mode").asc_nulls_last())
            .limit(top))


def delivery_days_by_region(orders: DataFrame, total_label: str = "ALL REGIONS") -> DataFrame:
    """Mean delivery days of delivered orders per region plus an all-regions row.

    ``rollup`` yields the total from the same partial aggregate.
    """
    agg = (orders.filter(is_delivered()).rollup("region")
           .agg(F.count(F.lit(1)).alias("deliveries"), F.avg(delivery_days()).alias("_days"),
                F.grouping("region").alias("_g")))
    is_total = F.col("_g") == 1
    return agg.select(F.when(is_total, F.lit(total_label)).otherwise(F.col("region")).alias("region"),
                      is_total.alias("is_total"), "deliveries",
                      round_half_up("_days", 2).alias("avg_delivery_days"))


def fill_rate_by_category(orders: DataFrame) -> DataFrame:
    """Orders and mean fill rate (r1 %) per category, cancelled included."""
    return (orders.groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_orders"), F.avg(fill_rate()).alias("_fill"))
            .select("category", "total_orders",
                    round_half_up(F.lit(100.0) * F.col("_fill"), 1).alias("avg_fill_rate_pct")))


def inventory_turnover(orders: DataFrame, products: DataFrame, top: int = 15) -> DataFrame:
    """The ``top`` products by valid units sold over mean stock level (all rows)."""
    valid = is_valid()
    agg = (orders.groupBy("product_id")
           .agg(F.sum(F.when(valid, F.col("order_quantity"))).alias("units_sold"),
                F.count_if(valid).alias("_valid_rows"), exact_avg("inventory_level").alias("_inv"))
           .filter(F.col("_valid_rows") > 0))
    ratio = round_half_up(safe_div(F.col("units_sold"), F.col("_inv")), 2)
    return (agg.join(products.select("product_id", "product_name", "category"), "product_id")
            .select("product_id", "product_name", "category", F.col("units_sold").cast("bigint"),
                    round_half_up("_inv", 1).alias("avg_inventory"), ratio.alias("turnover_ratio"))
            .orderBy(F.col("turnover_ratio").desc_nulls_last(), F.col("product_id"))
            .limit(top))


def late_by_region_carrier(orders: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` (region, carrier) pairs by late percentage of delivered orders."""
    agg = (orders.filter(is_delivered()).groupBy("region", "carrier")
           .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(is_late()).alias("late_deliveries")))
    return (agg.withColumn("late_pct", round_half_up(
                F.lit(100.0) * F.col("late_deliveries") / F.col("deliveries").cast("double"), 1))
            .orderBy(F.col("late_pct").desc_nulls_last(), F.col("region").asc_nulls_last(),
                     F.col("carrier").asc_nulls_last())
            .limit(top))


def stock_availability(orders: DataFrame) -> DataFrame:
    """Products tracked and out of stock per warehouse, from the latest readings."""
    return (latest_inventory(orders).groupBy("warehouse_id")
            .agg(F.count(F.lit(1)).alias("products_tracked"),
                 F.count_if(F.col("inventory_level") <= 0).alias("stockout_products"))
            .withColumn("stockout_pct", round_half_up(
                F.lit(100.0) * F.col("stockout_products") / F.col("products_tracked").cast("double"), 1)))


def supplier_returns(orders: DataFrame, suppliers: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` known suppliers by return percentage over all their orders."""
    agg = (orders.groupBy("supplier_id")
           .agg(F.count(F.lit(1)).alias("total_orders"), F.count_if(is_returned()).alias("returns")))
    return (agg.join(suppliers, "supplier_id")
            .select("supplier_id", "supplier_name", "avg_lead_time_days", "defect_rate", "reliability_score",
                    "total_orders", "returns",
                    round_half_up(F.lit(100.0) * F.col("returns") / F.col("total_orders").cast("double"), 2)
                    .alias("return_pct"))
            .orderBy(F.col("return_pct").desc_nulls_last(), F.col("supplier_id"))
            .limit(top))


def capacity_utilization(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Current stock units per warehouse against capacity (may exceed 100%)."""
    units = latest_inventory(orders).groupBy("warehouse_id").agg(exact_sum("inventory_level").alias("_units"))
    return (units.join(warehouses.select("warehouse_id", "hub_city", "capacity_units"), "warehouse_id")
            .select("warehouse_id", "hub_city", "capacity_units",
                    round_half_up("_units", 0).alias("current_units"),
                    round_half_up(safe_div(F.lit(100.0) * F.col("_units"), F.col("capacity_units")), 1)
                    .alias("utilization_pct")))


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Valid revenue per month (r0) and growth against the previous month present.

    The window runs over one row per calendar month, so its single task holds
    at most twelve rows per year of history.
    """
    months = (orders.filter(is_valid())
              .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
              .agg(round_half_up(F.sum("selling_price").cast("double"), 0).alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    change = F.col("revenue") - F.col("_prev")
    return (months.withColumn("_prev", prev)
            .select("month", "revenue", change.alias("revenue_change"),
                    round_half_up(safe_div(F.lit(100.0) * change, F.col("_prev")), 1).alias("growth_pct")))


def expensive_routes(orders: DataFrame, top: int = 10, min_share_divisor: float = 300.0) -> DataFrame:
    """Busy-enough (region, carrier, mode) routes with the highest mean valid shipping cost.

    A route must carry more shipments than all orders / ``min_share_divisor``;
    that scalar is a one-row aggregate attached to the route table.
    """
    valid = is_valid()
    cost = F.when(valid, F.col("shipping_cost"))
    agg = materialize(orders.groupBy("region", "carrier", "transportation_mode")
                      .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(valid).alias("shipments"),
                           exact_avg(F.when(valid, F.col("distance_km"))).alias("_km"),
                           F.sum(cost).alias("_cost"), F.count(cost).alias("_n")))
    threshold = agg.agg((F.sum("_rows") / F.lit(min_share_divisor)).alias("_min"))
    return (attach_row(agg, threshold).filter(F.col("shipments") > F.col("_min"))
            .select("region", "carrier", "transportation_mode", "shipments",
                    round_half_up("_km", 0).alias("avg_distance_km"),
                    round_half_up(safe_div(F.col("_cost"), F.col("_n")), 0).alias("avg_shipping_cost"))
            .orderBy(F.col("avg_shipping_cost").desc_nulls_last(), F.col("region").asc_nulls_last(),
                     F.col("carrier").asc_nulls_last(), F.col("transportation_mode").asc_nulls_last())
            .limit(top))


def region_delay_rank(orders: DataFrame) -> DataFrame:
    """Regions ranked by rounded late percentage of delivered orders; ties share a rank."""
    agg = (orders.filter(is_delivered()).groupBy("region")
           .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(is_late()).alias("_late"))
           .withColumn("late_pct", round_half_up(
               F.lit(100.0) * F.col("_late") / F.col("deliveries").cast("double"), 1)))
    return agg.select("region", "deliveries", "late_pct",
                      F.rank().over(Window.orderBy(F.col("late_pct").desc())).cast("int").alias("delay_rank"))


def category_profit(orders: DataFrame) -> DataFrame:
    """Valid orders, revenue, profit (r0) and mean row margin (r1) per category."""
    return (orders.filter(is_valid()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("selling_price").alias("_rev"),
                 F.sum(profit()).alias("_profit"), exact_avg(margin_pct()).alias("_margin"))
            .select("category", "total_orders", round_half_up(_money("_rev"), 0).alias("total_revenue"),
                    round_half_up(_money("_profit"), 0).alias("total_profit"),
                    round_half_up("_margin", 1).alias("avg_margin_pct")))


def carrier_cost_share(orders: DataFrame) -> DataFrame:
    """Valid shipping cost per carrier (r0) and its share of the total (r1 %)."""
    agg = orders.filter(is_valid()).groupBy("carrier").agg(F.sum("shipping_cost").alias("_cost"))
    total = agg.agg(F.sum("_cost").alias("_total"))
    return (attach_row(agg, total)
            .select("carrier", round_half_up(_money("_cost"), 0).alias("total_shipping_cost"),
                    round_half_up(safe_div(F.lit(100.0) * _money("_cost"), _money("_total")), 1)
                    .alias("cost_share_pct")))


def revenue_pareto(orders: DataFrame, products: DataFrame, top: int = 20, buckets: int = 16) -> DataFrame:
    """Top products by valid revenue with the cumulative revenue percentage.

    Tied revenues share one cumulative value, so the running total is taken
    over distinct revenue values (weighted by how many products hold each),
    before the limit, and joined back.
    """
    per_product = materialize(orders.filter(is_valid()).groupBy("product_id").agg(F.sum("selling_price").alias("S"))
                              .join(products.select("product_id", "product_name"), "product_id"))
    levels = per_product.groupBy("S").agg(F.sum("S").alias("_at_level"))
    cumulative = running_sum(levels, "S", "_at_level", buckets=buckets, sum_name="_through")
    total = levels.agg(F.sum("_at_level").alias("_total"))
    return (attach_row(per_product.join(cumulative.select("S", "_through"), "S"), total)
            .select("product_id", "product_name", round_half_up(_money("S"), 0).alias("revenue"),
                    round_half_up(safe_div(F.lit(100.0) * _money("_through"), _money("_total")), 1)
                    .alias("cumulative_pct"), "S")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("S").desc_nulls_last(), F.col("product_id"))
            .limit(top)
            .drop("S"))


# Reference SQL (DuckDB dialect).
_CURRENT = "current_orders AS (SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)"
_VALID = "(order_status IS NOT NULL AND order_status <> 'Cancelled')"
_DELIVERED = "coalesce(order_status IN ('Delivered', 'Returned'), false)"
_SLA = "CASE transportation_mode WHEN 'Air' THEN 3 WHEN 'Rail' THEN 5 WHEN 'Road' THEN 6 WHEN 'Sea' THEN 9 END"
_LATE = f"coalesce({_DELIVERED} AND (delivery_date - order_date) > {_SLA}, false)"
_DELAY = f"CASE WHEN {_DELIVERED} AND (delivery_date - order_date) - {_SLA} IS NOT NULL THEN greatest((delivery_date - order_date) - {_SLA}, 0) END"
_PROFIT = "CAST(selling_price - procurement_cost - shipping_cost - warehouse_cost AS DECIMAL(18,2))"
_MARGIN = f"CASE WHEN selling_price <= 0 THEN 0.0 ELSE round_even(100.0 * CAST({_PROFIT} AS DOUBLE) / CAST(selling_price AS DOUBLE) * 100.0, 0) / 100.0 END"
_LATEST = """latest AS (
  SELECT warehouse_id, product_id, inventory_level FROM current_orders WHERE inventory_level IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY order_date DESC, order_id DESC) = 1
)"""


def _h(x: str, n: int) -> str:
    return f"(sign({x}) * floor(abs({x}) * {10.0 ** n} + 0.5) / {10.0 ** n})"


VW_VALID_ORDERS_SQL = f"WITH {_CURRENT} SELECT * FROM current_orders WHERE {_VALID}"

VW_ORDER_FINANCIALS_SQL = f"""
WITH {_CURRENT},
v AS (
  SELECT order_id, product_id, category, warehouse_id, region, order_date, selling_price,
    CAST(procurement_cost + shipping_cost + warehouse_cost AS DECIMAL(18,2)) AS total_cost,
    {_PROFIT} AS profit, {_MARGIN} AS profit_margin_pct
  FROM current_orders WHERE {_VALID}
)
SELECT *, CASE WHEN profit_margin_pct >= 25 THEN 'High Margin' WHEN profit_margin_pct >= 10 THEN 'Medium Margin'
  WHEN profit_margin_pct >= 0 THEN 'Low Margin' ELSE 'Loss Making' END AS margin_tier
FROM v
"""

VW_DELIVERY_PERFORMANCE_SQL = f"""
WITH {_CURRENT},
d AS (SELECT *, CAST({_DELAY} AS INTEGER) AS delay FROM current_orders WHERE {_DELIVERED})
SELECT order_id, warehouse_id, region, carrier, transportation_mode, order_date, delivery_date,
  CAST(delivery_date - order_date AS INTEGER) AS order_to_delivery_days, delay AS delivery_delay_days,
  CASE WHEN coalesce(delay > 0, false) THEN 'Yes' ELSE 'No' END AS late_delivery_flag,
  CASE WHEN NOT coalesce(delay > 0, false) THEN 'On Time' WHEN delay <= 2 THEN 'Slightly Late (1-2 days)'
       WHEN delay <= 5 THEN 'Late (3-5 days)' ELSE 'Severely Late (5+ days)' END AS delay_bucket
FROM d
"""

WAREHOUSE_REVENUE_SQL = f"""
WITH {_CURRENT},
a AS (SELECT warehouse_id, count(*) AS total_orders, CAST(sum(selling_price) AS DOUBLE) AS rev,
        CAST(sum({_PROFIT}) AS DOUBLE) AS pr FROM current_orders WHERE {_VALID} GROUP BY warehouse_id)
SELECT a.warehouse_id, w.region, w.hub_city, total_orders, {_h('rev', 0)} AS total_revenue, {_h('pr', 0)} AS total_profit
FROM a JOIN warehouses w USING (warehouse_id)
"""

CARRIER_MODE_COST_SQL = f"""
WITH {_CURRENT},
a AS (SELECT carrier, transportation_mode, count(*) AS shipments, CAST(sum(shipping_cost) AS DOUBLE) AS cost,
        CAST(sum(shipping_cost) AS DOUBLE) / NULLIF(count(shipping_cost), 0) AS mean
      FROM current_orders WHERE {_VALID} GROUP BY carrier, transportation_mode)
SELECT carrier, transportation_mode, shipments, {_h('cost', 0)} AS total_shipping_cost,
  {_h('mean', 1)} AS avg_shipping_cost,
  CASE WHEN mean > 5000 THEN 'High Cost' WHEN mean > 500 THEN 'Medium Cost' ELSE 'Low Cost' END AS cost_tier
FROM a ORDER BY total_shipping_cost DESC NULLS LAST, carrier ASC NULLS LAST, transportation_mode ASC NULLS LAST
LIMIT 10
"""

DELIVERY_DAYS_BY_REGION_SQL = f"""
WITH {_CURRENT},
d AS (SELECT region, delivery_date - order_date AS days FROM current_orders WHERE {_DELIVERED})
SELECT region, false AS is_total, count(*) AS deliveries, {_h('avg(days)', 2)} AS avg_delivery_days FROM d GROUP BY region
UNION ALL
SELECT 'ALL REGIONS', true, count(*), {_h('avg(days)', 2)} FROM d
"""

FILL_RATE_BY_CATEGORY_SQL = f"""
WITH {_CURRENT},
f AS (SELECT category, CASE WHEN order_quantity <= 0 THEN 1.0 WHEN stock_issued / order_quantity > 1.0 THEN 1.0
        ELSE stock_issued / order_quantity END AS fr FROM current_orders)
SELECT category, count(*) AS total_orders, {_h('100.0 * avg(fr)', 1)} AS avg_fill_rate_pct FROM f GROUP BY category
"""

INVENTORY_TURNOVER_SQL = f"""
WITH {_CURRENT},
a AS (SELECT product_id, CAST(sum(order_quantity) FILTER (WHERE {_VALID}) AS BIGINT) AS units_sold,
        count(*) FILTER (WHERE {_VALID}) AS n_valid,
        CAST(sum(CAST(inventory_level AS DECIMAL(38,6))) AS DOUBLE) / NULLIF(count(inventory_level), 0) AS inv
      FROM current_orders GROUP BY product_id)
SELECT a.product_id, p.product_name, p.category, units_sold, {_h('inv', 1)} AS avg_inventory,
  {_h('units_sold / NULLIF(inv, 0)', 2)} AS turnover_ratio
FROM a JOIN products p USING (product_id) WHERE n_valid > 0
ORDER BY turnover_ratio DESC NULLS LAST, a.product_id LIMIT 15
"""

LATE_BY_REGION_CARRIER_SQL = f"""
WITH {_CURRENT},
a AS (SELECT region, carrier, count(*) AS deliveries, count(*) FILTER (WHERE {_LATE}) AS late_deliveries
      FROM current_orders WHERE {_DELIVERED} GROUP BY region, carrier)
SELECT *, {_h('100.0 * late_deliveries / deliveries', 1)} AS late_pct FROM a
ORDER BY late_pct DESC NULLS LAST, region ASC NULLS LAST, carrier ASC NULLS LAST LIMIT 10
"""

STOCK_AVAILABILITY_SQL = f"""
WITH {_CURRENT}, {_LATEST}
SELECT warehouse_id, count(*) AS products_tracked, count(*) FILTER (WHERE inventory_level <= 0) AS stockout_products,
  {_h('100.0 * count(*) FILTER (WHERE inventory_level <= 0) / count(*)', 1)} AS stockout_pct
FROM latest GROUP BY warehouse_id
"""

SUPPLIER_RETURNS_SQL = f"""
WITH {_CURRENT},
a AS (SELECT supplier_id, count(*) AS total_orders, count(*) FILTER (WHERE return_flag = 'Yes') AS returns
      FROM current_orders GROUP BY supplier_id)
SELECT s.supplier_id, s.supplier_name, s.avg_lead_time_days, s.defect_rate, s.reliability_score,
  total_orders, returns, {_h('100.0 * returns / total_orders', 2)} AS return_pct
FROM a JOIN suppliers s USING (supplier_id)
ORDER BY return_pct DESC NULLS LAST, s.supplier_id LIMIT 10
"""

CAPACITY_UTILIZATION_SQL = f"""
WITH {_CURRENT}, {_LATEST},
u AS (SELECT warehouse_id, CAST(sum(CAST(inventory_level AS DECIMAL(38,6))) AS DOUBLE) AS units FROM latest GROUP BY warehouse_id)
SELECT u.warehouse_id, w.hub_city, w.capacity_units, {_h('units', 0)} AS current_units,
  {_h('100.0 * units / NULLIF(CAST(w.capacity_units AS DOUBLE), 0)', 1)} AS utilization_pct
FROM u JOIN warehouses w USING (warehouse_id)
"""

MONTHLY_GROWTH_SQL = f"""
WITH {_CURRENT},
m AS (SELECT strftime(order_date, '%Y-%m') AS month, {_h('CAST(sum(selling_price) AS DOUBLE)', 0)} AS revenue
      FROM current_orders WHERE {_VALID} GROUP BY 1),
l AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, revenue, revenue - prev AS revenue_change, {_h('100.0 * (revenue - prev) / NULLIF(prev, 0)', 1)} AS growth_pct
FROM l
"""

EXPENSIVE_ROUTES_SQL = f"""
WITH {_CURRENT},
a AS (SELECT region, carrier, transportation_mode, count(*) AS shipments,
        CAST(sum(CAST(distance_km AS DECIMAL(38,6))) AS DOUBLE) / NULLIF(count(distance_km), 0) AS km,
        CAST(sum(shipping_cost) AS DOUBLE) / NULLIF(count(shipping_cost), 0) AS cost
      FROM current_orders WHERE {_VALID} GROUP BY region, carrier, transportation_mode)
SELECT region, carrier, transportation_mode, shipments, {_h('km', 0)} AS avg_distance_km, {_h('cost', 0)} AS avg_shipping_cost
FROM a WHERE shipments > (SELECT count(*) FROM current_orders) / 300.0
ORDER BY avg_shipping_cost DESC NULLS LAST, region ASC NULLS LAST, carrier ASC NULLS LAST, transportation_mode ASC NULLS LAST
LIMIT 10
"""

REGION_DELAY_RANK_SQL = f"""
WITH {_CURRENT},
a AS (SELECT region, count(*) AS deliveries, {_h('100.0 * count(*) FILTER (WHERE ' + _LATE + ') / count(*)', 1)} AS late_pct
      FROM current_orders WHERE {_DELIVERED} GROUP BY region)
SELECT region, deliveries, late_pct, CAST(rank() OVER (ORDER BY late_pct DESC) AS INTEGER) AS delay_rank FROM a
"""

CATEGORY_PROFIT_SQL = f"""
WITH {_CURRENT}
SELECT category, count(*) AS total_orders, {_h('CAST(sum(selling_price) AS DOUBLE)', 0)} AS total_revenue,
  {_h('CAST(sum(' + _PROFIT + ') AS DOUBLE)', 0)} AS total_profit,
  {_h('CAST(sum(CAST(' + _MARGIN + ' AS DECIMAL(38,6))) AS DOUBLE) / NULLIF(count(' + _MARGIN + '), 0)', 1)} AS avg_margin_pct
FROM current_orders WHERE {_VALID} GROUP BY category
"""

CARRIER_COST_SHARE_SQL = f"""
WITH {_CURRENT},
a AS (SELECT carrier, CAST(sum(shipping_cost) AS DOUBLE) AS cost FROM current_orders WHERE {_VALID} GROUP BY carrier)
SELECT carrier, {_h('cost', 0)} AS total_shipping_cost,
  {_h('100.0 * cost / NULLIF(CAST(sum(cost) OVER () AS DOUBLE), 0)', 1)} AS cost_share_pct
FROM a
"""

REVENUE_PARETO_SQL = f"""
WITH {_CURRENT},
a AS (SELECT c.product_id, p.product_name, sum(c.selling_price) AS s
      FROM current_orders c JOIN products p USING (product_id) WHERE {_VALID} GROUP BY c.product_id, p.product_name),
r AS (SELECT *, sum(s) OVER (ORDER BY s DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through,
        sum(s) OVER () AS total FROM a)
SELECT product_id, product_name, {_h('CAST(s AS DOUBLE)', 0)} AS revenue,
  {_h('100.0 * CAST(through AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0)', 1)} AS cumulative_pct
FROM r ORDER BY revenue DESC NULLS LAST, s DESC, product_id LIMIT 20
"""
