"""Restated months, orders after deliveries and the incremental scorecard on hand-made orders."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from stockflow.operators.versions import late_arrival_report

from .test_edge_cases import orders


def version(order_id, day, arrived, price, **other):
    return {"order_id": order_id, "order_date": day, "ingested_at": dt.datetime(*arrived),
            "selling_price": None if price is None else Decimal(price), **other}


def figures(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_late_arrivals_are_counted_without_sets_of_versions(spark):
    """Copies count once, and so does an order with several late versions."""
    rows = [("a", "2024-01-05", "2024-01-06"), ("a", "2024-01-05", "2024-03-01"), ("a", "2024-01-05", "2024-03-01"),
            ("a", "2024-01-05", "2024-03-02"), ("b", "2024-01-31", "2024-03-01"), ("b", "2024-02-01", "2024-06-01")]
    feed = (spark.createDataFrame(rows, "order_id string, day string, at string")
            .selectExpr("order_id", "date(day) AS order_date", "timestamp(at) AS ingested_at"))
    report = late_arrival_report(feed)
    assert sorted(map(tuple, report.collect())) == [("2024-01", 4, 2, 57, 1), ("2024-02", 1, 1, 121, 1)]
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange") == 1
