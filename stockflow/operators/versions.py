"""Order versions: reduce the feed to current orders and profile its history.

The feed holds one row per received version of an order; a newer version has a
later ``ingested_at`` and replaces the older one, and re-sent rows are exact
copies (they share ``order_id`` and ``ingested_at``).  Every analysis starts from
the current version of each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.orders import utc_date
from stockflow.sources.tables import RAW_ORDERS_SCHEMA

RAW_COLUMNS = [f.name for f in RAW_ORDERS_SCHEMA.fields]


def current_orders(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Latest version of every order_id, all columns unchanged.

    One hash shuffle on ``order_id``, then a sort and ``row_number`` inside
    each partition.  The shuffle is requested explicitly so the optimizer does
    not add a per-split sort before it to drop superseded versions early: only
    a few percent of rows are superseded, so that sort would cost more than the
    rows it saves.  Only the columns a query uses are carried.  Copies tie on
    ``ingested_at`` and are identical, so the kept row does not depend on row
    order.  ``partitions`` sets how many the shuffle makes, else the session does.
    """
    latest_first = Window.partitionBy("order_id").orderBy(F.col("ingested_at").desc())
    dealt = raw.repartition(partitions, "order_id") if partitions else raw.repartition("order_id")
    return (dealt
            .withColumn("_version", F.row_number().over(latest_first))
            .filter(F.col("_version") == 1)
            .drop("_version"))


def duplicate_versions_report(raw: DataFrame) -> DataFrame:
    """Rows, re-sent copies and superseded versions per UTC arrival day.

    Both windows cluster on ``order_id`` (the copy window's keys extend it), so
    a single exchange serves them.
    """
    by_order = Window.partitionBy("order_id")
    by_copy = Window.partitionBy("order_id", "ingested_at").orderBy("ingested_at")
    marked = (raw.select("order_id", "ingested_at")
              .withColumn("_latest", F.max("ingested_at").over(by_order))
              .withColumn("_copy", F.row_number().over(by_copy)))
    return (marked.groupBy(utc_date("ingested_at").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_copy") > 1).alias("resent_rows"),
                 F.count_if((F.col("_copy") == 1) & (F.col("ingested_at") < F.col("_latest")))
                 .alias("superseded_rows")))


def late_arrival_report(raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Distinct versions per order month, and how many arrived late.

    A version is late when more than ``late_after_days`` whole days pass from
    its order date to the UTC day it arrived.  Copies share ``order_id`` and
    ``ingested_at``.  One sort within each partition brings them together, which
    takes less memory than sets of distinct values and can spill.
    """
    lag = F.datediff(utc_date("ingested_at"), F.col("order_date"))
    arrivals = Window.partitionBy("month", "order_id").orderBy("ingested_at", F.col("lag_days").desc())
    late = F.coalesce(F.col("lag_days") > late_after_days, F.lit(False))
    marked = (raw.select("order_id", "ingested_at", "order_date").repartition("order_id")
              .select("order_id", "ingested_at", F.trunc("order_date", "month").alias("month"), lag.alias("lag_days"))
              .withColumn("first", ~F.col("ingested_at").eqNullSafe(F.lag("ingested_at").over(arrivals)))
              .withColumn("late", F.col("first") & late)
              .withColumn("late_before", F.max("late").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))))
    return (marked.groupBy(F.date_format("month", "yyyy-MM").alias("order_month"))
            .agg(F.count_if("first").alias("versions"), F.count_if("late").alias("late_versions"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.count_if(F.col("late") & ~F.coalesce("late_before", F.lit(False))).alias("late_orders")))


# Reference SQL (DuckDB dialect, tables registered under their own names) for
# the current version of each order; the other reference queries build on it.
CURRENT_ORDERS_SQL = """
SELECT * FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
"""

DUPLICATE_VERSIONS_REPORT_SQL = """
WITH marked AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date,
         row_number() OVER (PARTITION BY order_id, ingested_at) AS copy_no,
         ingested_at < max(ingested_at) OVER (PARTITION BY order_id) AS older
  FROM raw_orders
)
SELECT arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE copy_no > 1) AS resent_rows,
       count(*) FILTER (WHERE copy_no = 1 AND older) AS superseded_rows
FROM marked GROUP BY arrival_date
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH versions AS (
  SELECT DISTINCT order_id, ingested_at, strftime(order_date, '%Y-%m') AS order_month,
         CAST(timezone('UTC', ingested_at) AS DATE) - order_date AS lag_days
  FROM raw_orders
)
SELECT order_month, count(*) AS versions,
       count(*) FILTER (WHERE lag_days > 30) AS late_versions,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       count(DISTINCT order_id) FILTER (WHERE lag_days > 30) AS late_orders
FROM versions GROUP BY order_month
"""
