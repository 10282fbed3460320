"""Streams fed file by file in shuffled order, stopped and restarted, end where the batch jobs end."""

import os

from pyspark.sql import functions as F

from outletflow.plans import ingest, sales
from outletflow.sources.inputs import Inputs
from outletflow.sources.tables import TableStore
from outletflow.streaming import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split(spark, df, name, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a random row order (late rows land in later files)."""
    os.makedirs(folder, exist_ok=True)
    shuffled = df.withColumn("_r", F.rand(seed)).withColumn("_p", (F.col("_r") * parts).cast("int"))
    for i in range(parts):
        chunk = shuffled.where(F.col("_p") == i).drop("_r", "_p")
        out = os.path.join(folder, f"_part_{name}_{i}")
        chunk.coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.rename(os.path.join(out, f), os.path.join(folder, f"{name}_{i:03d}.parquet"))


def test_ticket_stream_with_restart_equals_batch(spark, data_dir, scratch_dir):
    tickets = Inputs(spark, os.path.join(data_dir, "sf0.001")).table("order_tickets")
    # every row twice: a replayed export must not change the result
    feed = os.path.join(scratch_dir, "feed")
    _split(spark, tickets.unionByName(tickets), "order_tickets", feed, 6, seed=1)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    q = jobs.start_ticket_upsert(store, jobs.read_stream(spark, feed, "order_tickets", max_files=1), ckpt, {"processingTime": "0 seconds"})
    while q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1:
        q.awaitTermination(0.5)
    q.stop()
    # restart from the checkpoint and drain the rest
    final = jobs.maintain_orders(spark, feed, store, ckpt, max_files=1)
    assert _rows(final) == _rows(ingest.order_tickets_batch(tickets))


def test_sales_streams_equal_batch(spark, data_dir, scratch_dir):
    ops = Inputs(spark, os.path.join(data_dir, "sf0.001")).table("retail_operations")
    feed = os.path.join(scratch_dir, "ops")
    _split(spark, ops, "retail_operations", feed, 4, seed=2)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    expense = jobs.maintain_expense(spark, feed, store, ckpt, max_files=1)
    assert _rows(expense) == _rows(ingest.expense_batch(ops, since=ingest.DEFAULT_SALES_START))
    daily = jobs.maintain_daily_outlet_sales(spark, feed, store, ckpt, max_files=1)
    assert _rows(daily) == _rows(sales.daily_outlet_sales(ops))


def test_delivery_stream_fills_outlets_from_late_orders(spark, data_dir, scratch_dir):
    inp = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    feed = os.path.join(scratch_dir, "feed")
    _split(spark, inp.table("auto_deliveries"), "auto_deliveries", feed, 2, seed=3)
    _split(spark, inp.table("urgent_deliveries"), "urgent_deliveries", feed, 2, seed=4)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    # deliveries first, with no tickets yet ...
    jobs.maintain_deliveries(spark, feed, store, ckpt, max_files=1)
    # ... then the tickets arrive
    _split(spark, inp.table("order_tickets"), "order_tickets", feed, 2, seed=5)
    final = jobs.maintain_deliveries(spark, feed, store, ckpt, max_files=1)
    assert _rows(final) == _rows(inp.deliveries)


def test_alert_stream_with_late_tickets_equals_batch(spark, odd_dir, scratch_dir):
    inp = Inputs(spark, odd_dir)
    tickets = inp.table("order_tickets")
    feed = os.path.join(scratch_dir, "feed")
    _split(spark, tickets, "order_tickets", feed, 5, seed=9)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    alerts = jobs.maintain_repeat_order_alerts(spark, feed, store, os.path.join(scratch_dir, "ckpt"), max_files=1)
    assert _rows(alerts) == _rows(jobs.repeat_order_alerts(ingest.order_tickets_batch(tickets)))
