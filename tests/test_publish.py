"""Steps that write results: regional reports, quarantine, snapshots and report exports."""

import csv
import glob
import os

from pyspark.sql import functions as F

from outletflow.plans import hours, ledger, orders
from outletflow.sources.inputs import Inputs
from outletflow.sources.tables import TableStore


def test_regional_reports_are_ordered_files_of_each_region(spark, data_dir, scratch_dir):
    """Several writer tasks share the regions, as they do for large ones."""
    schedule = Inputs(spark, os.path.join(data_dir, "sf0.001")).table("hours_schedule")
    out = os.path.join(scratch_dir, "reports")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = hours.publish_regional_reports(schedule, TableStore(spark, scratch_dir), out, with_vip=False, with_ul=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {r.slug: r["count"] for r in report.groupBy("slug").count().collect()}
    assert expected and set(expected) <= {s for _, s in hours.DEFAULT_REGIONS}
    caption = hours.hours_report_period(schedule).first()["caption"]
    files = {slug: sorted(glob.glob(os.path.join(out, f"slug={slug}", "*.csv"))) for slug in expected}
    assert max(map(len, files.values())) > 1
    for slug, count in expected.items():
        rows = []
        for path in files[slug]:
            with open(path, encoding="utf-8") as f:
                rows += list(csv.DictReader(f))
        assert [int(r["row_no"]) for r in rows] == list(range(1, count + 1))
        assert {r["caption"] for r in rows} == {caption}


def test_audience_drops_only_the_rows_it_names(spark):
    rows = [(1, None), (1, "other"), (0, hours.CORPORATE_CATEGORY), (None, hours.CORPORATE_CATEGORY), (None, None), (0, "other")]
    schedule = spark.createDataFrame(rows, "vip int, category_serv string")
    kept = {flags: [tuple(r) for r in hours.audience(schedule, *flags).collect()] for flags in [(True, True), (False, True), (True, False), (False, False)]}
    assert kept[True, True] == rows
    assert kept[False, True] == rows[2:]
    assert kept[True, False] == rows[:2] + rows[4:]
    assert kept[False, False] == rows[4:]


def test_quarantine_splits_every_row(spark, odd_dir, scratch_dir):
    tickets = Inputs(spark, odd_dir).table("order_tickets")
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    bad = orders.quarantine_tickets(tickets, store)
    assert store.read("ticket_rows", tickets.schema).count() + bad.count() == tickets.count()
    assert bad.where(F.col("reasons") == "").count() == 0


def test_snapshot_rerun_keeps_one_row_per_outlet(spark, data_dir, scratch_dir):
    inp = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    first = ledger.save_closing_snapshot(store, inp.orders, inp.deliveries, inp.expense).count()
    again = ledger.save_closing_snapshot(store, inp.orders, inp.deliveries, inp.expense)
    assert again.count() == first == again.select("vsp").distinct().count()
