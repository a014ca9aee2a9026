"""stockflow: order, inventory and logistics analytics as Spark DataFrame jobs.

The package turns a versioned order feed plus four small dimensions (products,
warehouses, suppliers, customers) into cleaned orders, a star schema, inventory
policy, delivery and freight scorecards, demand forecasts, report tables and KPI
measures.  Every operator is a function from DataFrames to a DataFrame, so Spark
plans and distributes the whole chain; nothing is collected to the driver.

Layout:
  sources/    table schemas, readers, CSV and Parquet sinks, the calendar table
  functions/  reusable column expressions: rounding rules, order predicates, features
  operators/  the analytic operators, grouped by business area
  plans/      multi-step jobs (cleaning, star-schema load, full refresh) and the
              per-query job functions that read tables from a folder
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
