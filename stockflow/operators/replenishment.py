"""Measured lead times of replenishment orders, and how long stock lasts until they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.joins import attach_row
from stockflow.operators.inventory import latest_from_base

PAIR = ["warehouse_id", "product_id"]


def supplier_lead_time_actuals(receipts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Measured against catalogue lead time for every supplier, and the days to plan with.

    Repeated receipts count once.  A receipt before its order date is an error and is not
    measured.  Receipts are counted per supplier and lead time first, so a supplier with
    many of them has only a few rows left when the figures are computed, from whole numbers.
    """
    days = F.datediff("received_date", "ordered_date")
    counted = (receipts.select("receipt_id", "supplier_id", "ordered_date", "received_date").dropDuplicates(["receipt_id"])
               .groupBy("supplier_id", F.when(days >= 0, days).alias("days"))
               .agg(F.count("*").alias("n"), F.count_if(F.col("received_date").isNull()).alias("open")))
    n = F.when(F.col("days").isNotNull(), F.col("n"))
    late = F.when(F.col("days") > F.col("avg_lead_time_days"), n)
    sums = (suppliers.select("supplier_id", "avg_lead_time_days").join(counted, "supplier_id", "left")
            .groupBy("supplier_id", "avg_lead_time_days")
            .agg(F.coalesce(F.sum(n), F.lit(0)).alias("measured_receipts"), F.coalesce(F.sum("open"), F.lit(0)).alias("open_receipts"),
                 F.sum(n * F.col("days")).cast("double").alias("_sum"),
                 F.sum(n * F.col("days") * F.col("days")).cast("double").alias("_squares"),
                 F.coalesce(F.sum(late), F.lit(0)).cast("double").alias("_late")))
    measured = F.nullif(F.col("measured_receipts"), F.lit(0)).cast("double")
    mean = F.col("_sum") / measured
    spread = F.col("_squares") - F.col("_sum") * F.col("_sum") / measured
    return sums.select(
        "supplier_id", "avg_lead_time_days", "measured_receipts", "open_receipts", mean.alias("mean_lead_days"),
        F.when(measured > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / F.greatest(measured - 1, F.lit(1.0)))).alias("std_lead_days"),
        (mean - F.col("avg_lead_time_days")).alias("lead_gap_days"), (F.col("_late") / measured).alias("late_share"),
        F.coalesce(mean, F.col("avg_lead_time_days").cast("double")).alias("policy_lead_days"))


def with_measured_lead_times(suppliers: DataFrame, actuals: DataFrame) -> DataFrame:
    """The supplier table with measured lead times, as input of the reorder policy."""
    return (suppliers.join(actuals.select("supplier_id", "policy_lead_days"), "supplier_id", "left")
            .withColumn("avg_lead_time_days", F.coalesce("policy_lead_days", F.col("avg_lead_time_days").cast("double")))
            .select(*suppliers.columns))


def stockout_outlook(base: DataFrame, receipts: DataFrame, products: DataFrame, suppliers: DataFrame,
                     use_days: int = 90) -> DataFrame:
    """Days that each product's stock covers in each warehouse, expected replenishments included.

    ``base`` is ``stock_base`` of the orders.  Use is the mean of the last ``use_days`` days.
    Stock only rises when something arrives, so it is enough to find the first day without
    stock between one arrival and the next.  Overdue replenishments aren't counted on.
    Amounts are compared as whole millionths of a unit.
    """
    lead = supplier_lead_time_actuals(receipts, suppliers).select("supplier_id", F.ceil("policy_lead_days").alias("lead_days"))
    today = base.agg(F.max("order_date").alias("today"))
    used = (attach_row(base, today).where(F.col("order_date") > F.date_sub("today", use_days))
            .groupBy(*PAIR).agg(F.sum("_demand").alias("used")))
    stock = (latest_from_base(base, PAIR).select(*PAIR, F.col("inventory_level").alias("stock"))
             .join(used, PAIR, "left").withColumn("used", F.coalesce("used", F.lit(0))))
    expected = F.datediff(F.date_add("ordered_date", F.col("lead_days").cast("int")), "today")
    arrivals = (attach_row(receipts.dropDuplicates(["receipt_id"]).where("received_date IS NULL AND units IS NOT NULL")
                           .join(lead, "supplier_id"), today)
                .groupBy(*PAIR, F.greatest(expected, F.lit(0)).alias("day")).agg(F.sum("units").alias("units")))
    # Day 0 stands for today's stock and holds what is overdue.
    steps = (arrivals.unionByName(stock.select(*PAIR, F.lit(0).alias("day"), F.lit(0).cast("bigint").alias("units")))
             .groupBy(*PAIR, "day").agg(F.sum("units").alias("units")))
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    incoming = F.when(F.col("day") > 0, F.col("units")).otherwise(F.lit(0))
    steps = steps.select(*PAIR, "day", "units", F.sum(incoming).over(by_day).alias("arrived"), F.lead("day").over(by_day).alias("next_day"))
    available = F.round(F.col("stock").cast("decimal(38,6)") * 1_000_000).cast("bigint") + F.col("arrived") * 1_000_000
    lasting = (stock.join(steps, PAIR).withColumn("available", available * use_days)
               .withColumn("empty", F.when(F.col("used") > 0, F.greatest(F.expr("available DIV (used * 1000000)") + 1, F.col("day"), F.lit(1)))))
    found = F.when(F.col("next_day").isNull() | (F.col("empty") < F.col("next_day")), F.col("empty"))
    outlook = lasting.groupBy(*PAIR, "stock", "used").agg(
        F.sum(F.when(F.col("day") > 0, F.col("units")).otherwise(F.lit(0))).alias("incoming_units"),
        F.sum(F.when(F.col("day") == 0, F.col("units")).otherwise(F.lit(0))).alias("overdue_units"), (F.min(found) - 1).alias("cover_days"))
    leads = products.select("product_id", "supplier_id").join(lead, "supplier_id").select("product_id", "lead_days")
    return outlook.join(leads, "product_id", "left").select(
        *PAIR, "stock", (F.col("used") / use_days).alias("daily_use"), "incoming_units", "overdue_units", "cover_days",
        F.coalesce(F.col("cover_days") < F.col("lead_days"), F.lit(False)).alias("reorder_too_late"))


# Reference SQL (DuckDB dialect).
SUPPLIER_LEAD_TIME_ACTUALS_SQL = """
WITH once AS (SELECT DISTINCT ON (receipt_id) * FROM receipts),
measured AS (
  SELECT s.supplier_id, s.avg_lead_time_days, r.receipt_id IS NOT NULL AND r.received_date IS NULL AS open,
    CASE WHEN r.received_date >= r.ordered_date THEN r.received_date - r.ordered_date END AS days
  FROM suppliers s LEFT JOIN once r USING (supplier_id))
SELECT supplier_id, avg_lead_time_days, count(days) AS measured_receipts, count(*) FILTER (WHERE open) AS open_receipts,
  avg(days) AS mean_lead_days, stddev_samp(days) AS std_lead_days, avg(days) - avg_lead_time_days AS lead_gap_days,
  avg(CASE WHEN days IS NOT NULL THEN CAST(days > avg_lead_time_days AS INTEGER) END) AS late_share,
  coalesce(avg(days), avg_lead_time_days) AS policy_lead_days
FROM measured GROUP BY supplier_id, avg_lead_time_days
"""
