"""Persisted and streaming tables end equal to the batch result, whatever the
batch split, replays, arrival order or restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from stockflow.operators.inventory import LATEST_INVENTORY_SQL
from stockflow.operators.versions import CURRENT_ORDERS_SQL, current_orders
from stockflow.plans import jobs, outputs
from stockflow.plans.outputs import Inputs
from stockflow.session import fresh_dir
from stockflow.sources.tables import read_table

from .oracle import assert_same


def _split_feed(spark, source_dir: str, parts: int) -> str:
    """Write raw_orders as ``parts`` files split by ingested_at into a new folder."""
    folder = tempfile.mkdtemp(prefix="feed-")
    raw = read_table(spark, source_dir, "raw_orders")
    bucket = (F.unix_micros("ingested_at") % F.lit(parts)).cast("int")
    for i in range(parts):
        raw.filter(bucket == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    return folder


def _land(folder: str, i: int) -> None:
    src = os.path.join(folder, f"part{i}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(folder, "landing", f"raw_orders_{i}.parquet"))


def test_stream_jobs_carry_on_where_they_stopped(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/raw_orders.parquet")
    folder = fresh_dir(spark, "arrivals")
    middle = feed.approxQuantile("order_quantity", [0.5], 0)[0]
    for rows in (feed.where(feed.order_quantity <= middle), feed.where(feed.order_quantity > middle)):
        rows.coalesce(1).write.mode("append").parquet(folder)
        stored = spark.read.parquet(folder)
        src = Inputs(spark, stored, current_orders(stored), *[stored] * 4)
        for _ in range(2):  # the second call finds nothing new
            found = outputs.stream_current_orders(src, folder)
            assert {(r.order_id, r.ingested_at) for r in found.select("order_id", "ingested_at").collect()} == \
                {(r.order_id, r.ingested_at) for r in src.orders.select("order_id", "ingested_at").collect()}


def _feed_as_folder(spark, source_dir: str) -> str:
    """The tables of ``source_dir`` with the order feed stored as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="feed-")
    read_table(spark, source_dir, "raw_orders").repartition(3).write.parquet(f"{folder}/raw_orders.parquet")
    for name in ("products", "warehouses", "suppliers", "customers"):
        os.symlink(f"{source_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_order_stream_reads_a_folder_of_files(spark, small_dir):
    assert_same(jobs.stream_current_orders(spark, _feed_as_folder(spark, small_dir)), CURRENT_ORDERS_SQL, small_dir)


def test_inventory_stream_reads_a_folder_of_files(spark, small_dir):
    assert_same(jobs.stream_inventory_snapshot(spark, _feed_as_folder(spark, small_dir)), LATEST_INVENTORY_SQL, small_dir)
