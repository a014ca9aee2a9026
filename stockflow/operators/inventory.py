"""Inventory policy: ABC classes, daily demand statistics, order quantities,
safety stock, reorder points, yearly costs and reorder flags.

All operators take current orders (one row per order_id) and the product and
supplier dimensions.  Money stays decimal until a ratio is formed, so sums do
not depend on partitioning; policy steps round at the same points as the
planning rules they implement, each step using the rounded earlier values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.orders import exact_sum, is_valid
from stockflow.functions.joins import attach_row
from stockflow.functions.rounding import round_even
from stockflow.operators.ranking import running_sum
from stockflow.session import materialize

# Planning constants of the reorder policy.
ORDER_COST = 500.0          # cost of placing one replenishment order
HOLDING_RATE = 0.20         # yearly holding cost as a share of unit cost
SERVICE_Z = 1.65            # z-score of the 95% cycle service level
YEARS_OF_HISTORY = 2.0      # years the demand history covers
ABC_CUTOFFS = (0.70, 0.90)  # cumulative revenue share closing classes A and B


def valid_revenue(orders: DataFrame) -> DataFrame:
    """Valid revenue per product with at least one valid order: ``(product_id, revenue)``."""
    return (orders.filter(is_valid()).groupBy("product_id")
            .agg(F.coalesce(F.sum("selling_price"), F.lit(0)).cast("decimal(18,2)").alias("revenue")))


def abc_classification(orders: DataFrame, products: DataFrame,
                       a_cut: float = ABC_CUTOFFS[0], b_cut: float = ABC_CUTOFFS[1],
                       buckets: int = 16) -> DataFrame:
    """Rank products by valid revenue and class them A, B or C.

    Products are ordered by revenue descending, then product_id; the running
    share counts each product once, so tied products may fall in different
    classes, and the product that crosses ``a_cut`` is already B.
    """
    return abc_from_revenue(valid_revenue(orders), products, a_cut, b_cut, buckets)


def abc_from_revenue(revenue: DataFrame, products: DataFrame, a_cut: float = ABC_CUTOFFS[0],
                     b_cut: float = ABC_CUTOFFS[1], buckets: int = 16) -> DataFrame:
    """ABC classes from a ``(product_id, revenue)`` table (see ``abc_classification``)."""
    revenue = materialize(revenue)
    total = revenue.agg(F.sum("revenue").cast("double").alias("_total"))
    ranked = running_sum(revenue, "revenue", "revenue", tiebreak=["product_id"],
                         buckets=buckets, sum_name="_running", position_name="revenue_rank")
    names = products.select("product_id", "product_name", "category")
    cumulative = F.try_divide(F.col("_running").cast("double"), F.nullif(F.col("_total"), F.lit(0.0)))
    return (attach_row(ranked, total)
            .join(names, "product_id", "left")
            .select("product_id", "product_name", "category", "revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.nullif(F.col("_total"), F.lit(0.0)))
                    .alias("revenue_share"),
                    cumulative.alias("cumulative_share"),
                    F.when(cumulative <= a_cut, "A").when(cumulative <= b_cut, "B").otherwise("C")
                    .alias("abc_class"),
                    "revenue_rank"))


def abc_summary(abc: DataFrame) -> DataFrame:
    """Products and revenue share (r3) per ABC class present."""
    return (abc.groupBy("abc_class")
            .agg(F.count(F.lit(1)).alias("products"),
                 round_even(F.sum("revenue_share"), 3).alias("revenue_share")))


def stock_base(orders: DataFrame) -> DataFrame:
    """Per (product, warehouse, order day): summed demand, the day's latest
    non-null stock reading, and valid revenue and rows.

    One shuffle of the current orders feeds every inventory statistic: daily
    demand, latest readings per product or per (warehouse, product), and ABC
    revenue.  The result is much smaller than the orders and several branches
    read it, so it is materialised once.
    """
    reading = F.when(F.col("inventory_level").isNotNull(),
                     F.struct("order_date", "order_id", "inventory_level"))
    valid = is_valid()
    return materialize(orders.groupBy("product_id", "warehouse_id", "order_date").agg(
        F.sum("demand").alias("_demand"), F.max(reading).alias("_latest"),
        F.sum(F.when(valid, F.col("selling_price"))).alias("_valid_revenue"),
        F.count_if(valid).alias("_valid_rows")))


def valid_revenue_from_base(base: DataFrame) -> DataFrame:
    """``valid_revenue`` computed from ``stock_base``."""
    return (base.groupBy("product_id")
            .agg(F.coalesce(F.sum("_valid_revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                 F.sum("_valid_rows").alias("_rows"))
            .filter(F.col("_rows") > 0).drop("_rows"))


def latest_from_base(base: DataFrame, keys: list[str]) -> DataFrame:
    """Latest readings per ``keys`` (product, or warehouse and product) from ``stock_base``."""
    return (base.filter(F.col("_latest").isNotNull()).groupBy(*keys).agg(F.max("_latest").alias("_l"))
            .select(*keys, F.col("_l.inventory_level").alias("inventory_level"),
                    F.col("_l.order_date").alias("as_of_date"), F.col("_l.order_id").alias("order_id")))


def demand_stats(orders: DataFrame) -> DataFrame:
    """Daily demand statistics per product from current orders (see ``demand_stats_from_base``)."""
    return demand_stats_from_base(stock_base(orders))


def demand_stats_from_base(base: DataFrame) -> DataFrame:
    """Daily demand mean and sample deviation per product, zero-filled.

    The calendar is every day from the first to the last order date of all
    orders.  Zero days add nothing to the sums, so no dense calendar is built:
    with N days, mean = S1 / N and variance = (N*S2 - S1^2) / (N*(N-1)), where
    S1 and S2 are the sums of daily demand and of its squares, kept exact as
    decimals.
    """
    span = base.agg((F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("_days"))
    daily = (base.groupBy("product_id", "order_date")
             .agg(F.coalesce(F.sum("_demand"), F.lit(0)).alias("_day")))
    sums = (daily.groupBy("product_id")
            .agg(F.sum(F.col("_day").cast("decimal(38,0)")).alias("_s1"),
                 F.sum(F.col("_day").cast("decimal(38,0)") * F.col("_day").cast("decimal(38,0)")).alias("_s2")))
    n = F.col("_days").cast("decimal(38,0)")
    variance = F.try_divide((n * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double"),
                            F.nullif((n * (n - 1)).cast("double"), F.lit(0.0)))
    return (attach_row(sums, span)
            .select("product_id",
                    round_even(F.col("_s1").cast("double") / F.col("_days").cast("double"), 3)
                    .alias("avg_daily_demand"),
                    round_even(F.sqrt(variance), 3).alias("std_daily_demand"),
                    F.col("_s1").cast("bigint").alias("total_demand")))


def describe(df: DataFrame, columns: list[str], places: int = 2) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of each column (rN, ties to even).

    One aggregate pass; its single row is then unpacked into eight rows.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).cast("double").alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"), F.max(x).alias(f"{c}__max")]
    one = df.agg(*aggs)
    stats = [("count", "__count", None), ("mean", "__mean", None), ("std", "__std", None),
             ("min", "__min", None), ("25%", "__q", 0), ("50%", "__q", 1), ("75%", "__q", 2),
             ("max", "__max", None)]
    rows = []
    for label, suffix, idx in stats:
        cols = [F.lit(label).alias("statistic")]
        for c in columns:
            v = F.col(f"{c}{suffix}")
            v = v[idx] if idx is not None else v
            cols.append(round_even(v, places).alias(c))
        rows.append(F.struct(*cols))
    return one.select(F.inline(F.array(*rows)))


def demand_stats_summary(stats: DataFrame) -> DataFrame:
    """Describe the per-product demand statistics, r2."""
    return describe(stats, ["avg_daily_demand", "std_daily_demand", "total_demand"])


def latest_readings(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Latest non-null stock reading per ``keys`` by (order_date, order_id).

    ``max`` over a (date, id, level) struct picks the latest row in one
    aggregate with a map-side partial step, so a hot product or warehouse never
    lands whole in one task.
    """
    latest = F.max(F.struct("order_date", "order_id", "inventory_level")).alias("_latest")
    return (orders.filter(F.col("inventory_level").isNotNull())
            .groupBy(*keys).agg(latest)
            .select(*keys,
                    F.col("_latest.inventory_level").alias("inventory_level"),
                    F.col("_latest.order_date").alias("as_of_date"),
                    F.col("_latest.order_id").alias("order_id")))


def latest_inventory(orders: DataFrame) -> DataFrame:
    """Latest stock reading for every (warehouse, product) pair with one."""
    return latest_readings(orders, ["warehouse_id", "product_id"])


def reorder_policy(stats: DataFrame, latest: DataFrame, products: DataFrame, suppliers: DataFrame,
                   years: float = YEARS_OF_HISTORY, order_cost: float = ORDER_COST,
                   holding_rate: float = HOLDING_RATE, z: float = SERVICE_Z) -> DataFrame:
    """EOQ, safety stock, reorder point, yearly costs and the reorder flag.

    ``latest`` holds the latest reading per product in any warehouse
    (``latest_readings(orders, ["product_id"])`` or ``latest_from_base``).  The
    flag compares that one reading with a reorder point built on network-wide
    demand.
    """
    lead = products.select("product_id", "supplier_id", "base_procurement_cost").join(
        suppliers.select("supplier_id", F.col("avg_lead_time_days").alias("lead_time_days")),
        "supplier_id", "left")
    current = latest.select("product_id", F.col("inventory_level").alias("current_inventory"))
    L = F.col("lead_time_days").cast("double")
    base = (stats.join(lead, "product_id")
            .withColumn("annual_demand", round_even(F.col("total_demand") / F.lit(years), 1))
            .withColumn("holding_cost", round_even(F.lit(holding_rate) * F.col("base_procurement_cost").cast("double"), 2))
            .withColumn("eoq", F.when(F.col("holding_cost") != 0, round_even(
                F.sqrt(F.lit(2.0) * F.col("annual_demand") * F.lit(order_cost) / F.col("holding_cost")), 0)))
            .withColumn("safety_stock", round_even(F.lit(z) * F.col("std_daily_demand") * F.sqrt(L), 1))
            .withColumn("reorder_point", round_even(F.col("avg_daily_demand") * L + F.col("safety_stock"), 1))
            .withColumn("orders_per_year", F.when(F.col("eoq") != 0,
                                                  round_even(F.col("annual_demand") / F.col("eoq"), 1)))
            .withColumn("ordering_cost", round_even(F.lit(order_cost) * F.col("orders_per_year"), 0))
            .withColumn("holding_cost_annual", round_even(F.col("eoq") / F.lit(2.0) * F.col("holding_cost"), 0))
            .withColumn("total_inventory_cost", F.col("ordering_cost") + F.col("holding_cost_annual")))
    return (base.join(current, "product_id", "left")
            .select("product_id", "annual_demand", "holding_cost", "eoq", "lead_time_days",
                    "safety_stock", "reorder_point", "orders_per_year", "ordering_cost",
                    "holding_cost_annual", "total_inventory_cost", "current_inventory",
                    F.coalesce(F.col("current_inventory") < F.col("reorder_point"), F.lit(False))
                    .alias("reorder_needed")))


def reorder_summary(policy: DataFrame) -> DataFrame:
    """Products planned, products needing a reorder, and their share (r3)."""
    return policy.agg(F.count(F.lit(1)).alias("products"),
                      F.count_if("reorder_needed").alias("reorder_needed")).select(
        "products", "reorder_needed",
        F.when(F.col("products") > 0,
               round_even(F.col("reorder_needed") / F.col("products").cast("double"), 3)).alias("reorder_share"))


def network_reorder_flags(policy: DataFrame, latest: DataFrame) -> DataFrame:
    """Compare stock summed over warehouses with the network reorder point.

    ``latest`` holds the latest reading per (warehouse, product).
    """
    units = (latest.groupBy("product_id")
             .agg(exact_sum("inventory_level").alias("network_units")))
    return (policy.select("product_id", "reorder_point")
            .join(units, "product_id", "left")
            .select("product_id", "network_units", "reorder_point",
                    F.coalesce(F.col("network_units") < F.col("reorder_point"), F.lit(False))
                    .alias("reorder_needed")))


def inventory_plan(abc: DataFrame, stats: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per classed product: class, demand statistics and policy, by revenue.

    Products with only cancelled orders have no class and drop out.
    """
    return (abc.join(stats, "product_id", "left")
            .join(policy, "product_id", "left")
            .orderBy(F.col("revenue").desc(), F.col("product_id")))


def abc_policy_profile(abc: DataFrame, policy: DataFrame) -> DataFrame:
    """Products, revenue, revenue share and mean EOQ per ABC class."""
    total = abc.agg(F.sum("revenue").cast("double").alias("_total"))
    per_class = (abc.join(policy.select("product_id", "eoq"), "product_id", "left")
                 .groupBy("abc_class")
                 .agg(F.count(F.lit(1)).alias("products"),
                      F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
                      F.avg("eoq").alias("avg_eoq")))
    return (attach_row(per_class, total)
            .select("abc_class", "products", "revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.nullif(F.col("_total"), F.lit(0.0)))
                    .alias("revenue_share"),
                    "avg_eoq"))


def demand_variability(stats: DataFrame) -> DataFrame:
    """Coefficient of variation of daily demand per product, and its mean."""
    cv = stats.select("product_id", "avg_daily_demand", "std_daily_demand",
                      F.try_divide(F.col("std_daily_demand"), F.nullif(F.col("avg_daily_demand"), F.lit(0.0)))
                      .alias("cv"))
    mean_cv = cv.agg(F.avg("cv").alias("mean_cv"))
    return attach_row(cv, mean_cv)


def flat_policy_gap(products: DataFrame, suppliers: DataFrame, policy: DataFrame,
                    z: float = SERVICE_Z) -> DataFrame:
    """Rule-of-thumb policy from catalogue demand rates beside the statistical one.

    sigma = max(0.3 r, 0.5); safety = z sigma sqrt(L); reorder point = r L + safety;
    batch = max(20 r, 20).  Unrounded.
    """
    return (flat_policy(products, suppliers, z)
            .join(policy.select("product_id", F.col("reorder_point").alias("policy_reorder_point")),
                  "product_id", "left")
            .select("product_id", "flat_safety_stock", "flat_reorder_point", "batch_size",
                    "policy_reorder_point",
                    (F.col("policy_reorder_point") - F.col("flat_reorder_point")).alias("reorder_point_gap")))


def flat_policy(products: DataFrame, suppliers: DataFrame, z: float = SERVICE_Z) -> DataFrame:
    """Per product: flat safety stock, reorder point and batch size, plus lead time."""
    r = F.col("daily_demand_rate")
    L = F.col("avg_lead_time_days").cast("double")
    sigma = F.greatest(F.lit(0.3) * r, F.lit(0.5))
    safety = F.lit(z) * sigma * F.sqrt(L)
    return (products.select("product_id", "supplier_id", "daily_demand_rate")
            .join(suppliers.select("supplier_id", "avg_lead_time_days"), "supplier_id", "left")
            .select("product_id", "avg_lead_time_days",
                    safety.alias("flat_safety_stock"),
                    (r * L + safety).alias("flat_reorder_point"),
                    F.greatest(F.lit(20.0) * r, F.lit(20.0)).alias("batch_size")))


# Reference SQL (DuckDB dialect) for the inventory operators.
_CURRENT = "current_orders AS (SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1)"
_VALID = "order_status IS NOT NULL AND order_status <> 'Cancelled'"

ABC_CLASSIFICATION_SQL = f"""
WITH {_CURRENT},
revenue AS (
  SELECT product_id, CAST(coalesce(sum(selling_price), 0) AS DECIMAL(18,2)) AS revenue
  FROM current_orders WHERE {_VALID} GROUP BY product_id
),
ranked AS (
  SELECT *,
    CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
      / NULLIF(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS cumulative_share,
    CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share,
    row_number() OVER (ORDER BY revenue DESC, product_id) AS revenue_rank
  FROM revenue
)
SELECT r.product_id, p.product_name, p.category, r.revenue, r.revenue_share, r.cumulative_share,
  CASE WHEN r.cumulative_share <= 0.70 THEN 'A' WHEN r.cumulative_share <= 0.90 THEN 'B' ELSE 'C' END AS abc_class,
  r.revenue_rank
FROM ranked r LEFT JOIN products p USING (product_id)
"""

ABC_SUMMARY_SQL = f"""
WITH abc AS ({ABC_CLASSIFICATION_SQL})
SELECT abc_class, count(*) AS products, round_even(sum(revenue_share) * 1000.0, 0) / 1000.0 AS revenue_share
FROM abc GROUP BY abc_class
"""

DEMAND_STATS_SQL = f"""
WITH {_CURRENT},
span AS (SELECT min(order_date) AS d0, max(order_date) AS d1 FROM current_orders),
days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
products_seen AS (SELECT DISTINCT product_id FROM current_orders),
daily AS (
  SELECT product_id, order_date, coalesce(sum(demand), 0) AS qty FROM current_orders GROUP BY ALL
),
dense AS (
  SELECT p.product_id, coalesce(x.qty, 0) AS qty
  FROM products_seen p CROSS JOIN days
  LEFT JOIN daily x ON x.product_id = p.product_id AND x.order_date = days.d
)
SELECT product_id,
  round_even(avg(qty) * 1000.0, 0) / 1000.0 AS avg_daily_demand,
  round_even(stddev_samp(qty) * 1000.0, 0) / 1000.0 AS std_daily_demand,
  CAST(sum(qty) AS BIGINT) AS total_demand
FROM dense GROUP BY product_id
"""

LATEST_INVENTORY_SQL = f"""
WITH {_CURRENT}
SELECT warehouse_id, product_id, inventory_level, order_date AS as_of_date, order_id
FROM current_orders WHERE inventory_level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY order_date DESC, order_id DESC) = 1
"""

REORDER_POLICY_SQL = f"""
WITH {_CURRENT},
stats AS ({DEMAND_STATS_SQL}),
latest AS (
  SELECT product_id, inventory_level AS current_inventory FROM current_orders
  WHERE inventory_level IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC, order_id DESC) = 1
),
a AS (
  SELECT s.product_id, s.avg_daily_demand, s.std_daily_demand,
    round_even(s.total_demand / 2.0 * 10.0, 0) / 10.0 AS annual_demand,
    round_even(0.20 * CAST(p.base_procurement_cost AS DOUBLE) * 100.0, 0) / 100.0 AS holding_cost,
    sp.avg_lead_time_days AS lead_time_days
  FROM stats s JOIN products p USING (product_id) LEFT JOIN suppliers sp ON sp.supplier_id = p.supplier_id
),
b AS (
  SELECT *,
    CASE WHEN holding_cost <> 0 THEN round_even(sqrt(2.0 * annual_demand * 500.0 / holding_cost), 0) END AS eoq,
    round_even(1.65 * std_daily_demand * sqrt(CAST(lead_time_days AS DOUBLE)) * 10.0, 0) / 10.0 AS safety_stock
  FROM a
),
c AS (
  SELECT *,
    round_even((avg_daily_demand * CAST(lead_time_days AS DOUBLE) + safety_stock) * 10.0, 0) / 10.0 AS reorder_point,
    CASE WHEN eoq <> 0 THEN round_even(annual_demand / eoq * 10.0, 0) / 10.0 END AS orders_per_year,
    round_even(eoq / 2.0 * holding_cost, 0) AS holding_cost_annual
  FROM b
)
SELECT c.product_id, annual_demand, holding_cost, eoq, lead_time_days, safety_stock, reorder_point,
  orders_per_year, round_even(500.0 * orders_per_year, 0) AS ordering_cost, holding_cost_annual,
  round_even(500.0 * orders_per_year, 0) + holding_cost_annual AS total_inventory_cost,
  l.current_inventory,
  coalesce(l.current_inventory < reorder_point, false) AS reorder_needed
FROM c LEFT JOIN latest l USING (product_id)
"""

REORDER_SUMMARY_SQL = f"""
WITH policy AS ({REORDER_POLICY_SQL})
SELECT count(*) AS products, count(*) FILTER (WHERE reorder_needed) AS reorder_needed,
  CASE WHEN count(*) > 0 THEN round_even(count(*) FILTER (WHERE reorder_needed) / count(*) * 1000.0, 0) / 1000.0 END AS reorder_share
FROM policy
"""

NETWORK_REORDER_FLAGS_SQL = f"""
WITH policy AS ({REORDER_POLICY_SQL}),
latest AS ({LATEST_INVENTORY_SQL}),
units AS (SELECT product_id, CAST(sum(CAST(inventory_level AS DECIMAL(38,6))) AS DOUBLE) AS network_units FROM latest GROUP BY product_id)
SELECT p.product_id, u.network_units, p.reorder_point,
  coalesce(u.network_units < p.reorder_point, false) AS reorder_needed
FROM policy p LEFT JOIN units u USING (product_id)
"""

FLAT_POLICY_GAP_SQL = f"""
WITH policy AS ({REORDER_POLICY_SQL}),
flat AS (
  SELECT p.product_id, p.daily_demand_rate AS r, CAST(s.avg_lead_time_days AS DOUBLE) AS lt,
    1.65 * greatest(0.3 * p.daily_demand_rate, 0.5) * sqrt(CAST(s.avg_lead_time_days AS DOUBLE)) AS flat_safety_stock,
    greatest(20.0 * p.daily_demand_rate, 20.0) AS batch_size
  FROM products p LEFT JOIN suppliers s USING (supplier_id)
)
SELECT f.product_id, f.flat_safety_stock, f.r * f.lt + f.flat_safety_stock AS flat_reorder_point, f.batch_size,
  p.reorder_point AS policy_reorder_point,
  p.reorder_point - (f.r * f.lt + f.flat_safety_stock) AS reorder_point_gap
FROM flat f LEFT JOIN policy p USING (product_id)
"""

DEMAND_VARIABILITY_SQL = f"""
WITH stats AS ({DEMAND_STATS_SQL}),
cv AS (SELECT product_id, avg_daily_demand, std_daily_demand, std_daily_demand / NULLIF(avg_daily_demand, 0) AS cv FROM stats)
SELECT *, avg(cv) OVER () AS mean_cv FROM cv
"""

ABC_POLICY_PROFILE_SQL = f"""
WITH abc AS ({ABC_CLASSIFICATION_SQL}), policy AS ({REORDER_POLICY_SQL})
SELECT abc_class, count(*) AS products, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
  CAST(sum(revenue) AS DOUBLE) / NULLIF(CAST(sum(sum(revenue)) OVER () AS DOUBLE), 0) AS revenue_share,
  avg(eoq) AS avg_eoq
FROM abc LEFT JOIN policy USING (product_id) GROUP BY abc_class
"""


def _describe_sql(source: str, columns: list[str]) -> str:
    stats = [("count", "count({c})"), ("mean", "avg({c})"), ("std", "stddev_samp({c})"), ("min", "min({c})"),
             ("25%", "quantile_cont({c}, 0.25)"), ("50%", "quantile_cont({c}, 0.5)"),
             ("75%", "quantile_cont({c}, 0.75)"), ("max", "max({c})")]
    rows = []
    for label, expr in stats:
        values = ", ".join(
            f"round_even(CAST({expr.format(c=f'CAST({c} AS DOUBLE)')} AS DOUBLE) * 100.0, 0) / 100.0 AS {c}"
            for c in columns)
        rows.append(f"SELECT '{label}' AS statistic, {values} FROM {source}")
    return "\nUNION ALL ".join(rows)


DEMAND_STATS_SUMMARY_SQL = (f"WITH stats AS ({DEMAND_STATS_SQL})\n"
                            + _describe_sql("stats", ["avg_daily_demand", "std_daily_demand", "total_demand"]))
