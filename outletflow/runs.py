"""Entry points: ``run_<job>(spark, tables_dir)`` reads the raw tables of a folder and runs one job.

Parameters that the business would pass at run time (the report date
``as_of``, the ledger end) default to values derived from the data: the
common horizon of the stored feeds, i.e. the last day all of them cover.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import adhoc, branches, forecast, hours, ingest, ledger, network, orders, rejection, repair, replenishment, sales, stock, triage
from .sources.export import export_report
from .sources.inputs import Inputs
from .sources.tables import TableStore

DEFAULT_TICKET_LINK = orders.DEFAULT_TICKET_LINK


def _horizon(inp: Inputs):
    return ledger.common_horizon(inp.orders, inp.deliveries, inp.expense)


def store_root(spark: SparkSession) -> str:
    """Where runs keep their stored tables: ``outletflow.store.dir``, else the session's warehouse."""
    root = spark.conf.get("outletflow.store.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh, empty table store for one run of ``job``."""
    return TableStore(spark, f"{store_root(spark)}/outletflow/{job}-{uuid.uuid4().hex[:12]}")


def _store_with_feeds(spark: SparkSession, inp: Inputs, job: str) -> TableStore:
    """A fresh store holding the ingested orders, deliveries and expense tables."""
    store = new_store(spark, job)
    store.write("orders", inp.orders)
    store.write("deliveries", inp.deliveries)
    store.write("expense", inp.expense)
    return store


def _published(spark: SparkSession, report: DataFrame, job: str) -> DataFrame:
    """Export ``report`` with its columns in order; returns it as exported."""
    path = export_report(report, f"{store_root(spark)}/outletflow/reports/{job}-{uuid.uuid4().hex[:12]}", fmt="parquet")
    return spark.read.schema(report.schema).parquet(path)


# -- ingest ------------------------------------------------------------------
def run_ingest_order_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.store_order_tickets(new_store(spark, "orders"), Inputs(spark, tables_dir).table("order_tickets"))


def run_ingest_auto_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.store_auto_deliveries(new_store(spark, "auto-deliveries"), Inputs(spark, tables_dir).table("auto_deliveries"))


def run_ingest_urgent_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, inp = new_store(spark, "urgent-deliveries"), Inputs(spark, tables_dir)
    ingest.store_order_tickets(store, inp.table("order_tickets"))
    return ingest.store_urgent_deliveries(store, inp.table("urgent_deliveries"))


def run_ingest_sales_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reload_stored_sales(new_store(spark, "sales"), Inputs(spark, tables_dir).table("retail_operations"))


def run_sales_by_employee_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.sales_by_employee_named(Inputs(spark, tables_dir).table("retail_operations"))


# -- ledger --------------------------------------------------------------------
def run_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return _published(spark, ledger.stock_ledger(inp.orders, inp.deliveries, inp.expense), "ledger")


def run_stock_ledger_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return ledger.stock_ledger_from_snapshot(inp.orders, inp.deliveries, inp.expense, inp.balances)


def run_closing_balance_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    store = new_store(spark, "snapshot")
    store.write("balances", inp.balances)
    return ledger.save_closing_snapshot(store, inp.orders, inp.deliveries, inp.expense)


def run_balance_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    asof = _horizon(inp)
    return ledger.balance_asof(ledger.stock_ledger(inp.orders, inp.deliveries, inp.expense, end=asof), asof)


def run_feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return ledger.feed_freshness(inp.orders, inp.deliveries, inp.expense)


# -- triage ----------------------------------------------------------------------
def _triage(spark, tables_dir, per_order):
    inp = Inputs(spark, tables_dir)
    end = _horizon(inp)
    book = ledger.stock_ledger_from_snapshot(inp.orders, inp.deliveries, inp.expense, inp.balances, end=end)
    report = triage.order_triage(inp.orders, inp.deliveries, inp.expense, book, as_of=end, per_order=per_order)
    return _published(spark, report, "triage")


def run_order_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _triage(spark, tables_dir, per_order=False)


def run_order_triage_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _triage(spark, tables_dir, per_order=True)


def run_open_orders_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return triage.open_orders_overview(inp.orders, inp.deliveries, inp.expense, as_of=_horizon(inp))


def run_nearby_orders_prior_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.nearby_orders_prior_only(Inputs(spark, tables_dir).orders)


def run_latest_delivery_per_outlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triage.latest_delivery(Inputs(spark, tables_dir).deliveries)


def run_outlet_sales_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return triage.outlet_sales_buckets(inp.expense, as_of=_horizon(inp))


def run_triage_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    book = ledger.stock_ledger(inp.orders, inp.deliveries, inp.expense, end=dt.date.max)
    return triage.triage_backtest(inp.orders, inp.deliveries, book)


def run_outlet_key_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, inp = new_store(spark, "repair"), Inputs(spark, tables_dir)
    ingest.store_order_tickets(store, inp.table("order_tickets"))
    ingest.store_auto_deliveries(store, inp.table("auto_deliveries"))
    ingest.store_urgent_deliveries(store, inp.table("urgent_deliveries"))
    return repair.repair_outlet_keys(store)


# -- ledger analytics ------------------------------------------------------------
def _default_ledger(inp: Inputs):
    end = _horizon(inp)
    return ledger.stock_ledger(inp.orders, inp.deliveries, inp.expense, end=end), end


def run_stockout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    book, _ = _default_ledger(Inputs(spark, tables_dir))
    return stock.stockout_days(book)


def run_days_of_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    book, end = _default_ledger(Inputs(spark, tables_dir))
    return stock.days_of_cover(book, end)


def run_stock_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    book, end = _default_ledger(Inputs(spark, tables_dir))
    return stock.stock_age(book, end)


def run_reorder_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.reorder_levels(sales.daily_outlet_sales(Inputs(spark, tables_dir).table("retail_operations")))


def run_monthly_outlet_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    book, _ = _default_ledger(inp)
    return stock.monthly_outlet_movements(book, inp.orders)


def run_reported_vs_computed_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    book, _ = _default_ledger(Inputs(spark, tables_dir))
    return stock.reported_vs_computed_stock(book)


# -- sales analytics -------------------------------------------------------------
def run_daily_outlet_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_outlet_sales(Inputs(spark, tables_dir).table("retail_operations"))


def run_employee_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.employee_sales_ranking(Inputs(spark, tables_dir).table("retail_operations"))


def run_sales_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_yoy(Inputs(spark, tables_dir).expense)


def run_top_outlets_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_outlets_by_sales(Inputs(spark, tables_dir, reuse=False).expense)


def run_approx_distinct_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.approx_distinct_employees(Inputs(spark, tables_dir).table("retail_operations"))


def run_approx_daily_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.approx_daily_sales_quantiles(Inputs(spark, tables_dir).table("retail_operations"))


def run_approx_top_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.heavy_outlets(Inputs(spark, tables_dir).table("retail_operations"))


def run_daily_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    origin = inp.expense.agg(F.max("dt")).first()[0]
    return forecast.daily_sales_forecast(inp.expense, origin)


def run_reload_sales_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the last 14 days of an expense table that was loaded up to 45 days before the last sale."""
    ops = Inputs(spark, tables_dir).table("retail_operations")
    last = ops.agg(F.max("date_report")).first()[0]
    stored = ingest.expense_batch(ops.where(F.col("date_report") < F.lit(last - dt.timedelta(days=45))), since=ingest.DEFAULT_SALES_START)
    store = new_store(spark, "reload")
    store.write("expense", stored)
    return ingest.reload_stored_sales(store, ops)


# -- orders and deliveries ---------------------------------------------------------
def run_order_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_reason_counts(Inputs(spark, tables_dir).table("order_tickets"))


def run_ticket_export_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.ticket_export_history(Inputs(spark, tables_dir).table("order_tickets"))


def run_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "versions")
    store.write("order_versions", orders.order_versions(Inputs(spark, tables_dir).table("order_tickets")))
    return store.read("order_versions")


def run_ticket_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.ticket_status_transitions(Inputs(spark, tables_dir).table("order_tickets"))


def run_quarantine_bad_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.quarantine_tickets(Inputs(spark, tables_dir).table("order_tickets"), new_store(spark, "tickets"))


def run_reorder_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.reorder_intervals(Inputs(spark, tables_dir, reuse=False).orders)


def run_urgent_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return orders.urgent_fulfilment(inp.table("order_tickets"), inp.urgent_batch)


def run_ticket_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.ticket_links(Inputs(spark, tables_dir, reuse=False).orders, DEFAULT_TICKET_LINK)


def run_delivery_fulfilment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return orders.delivery_fulfilment_rate(inp.auto_batch.unionByName(inp.urgent_batch))


def run_division_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return orders.division_monthly_summary(inp.orders, inp.deliveries, inp.expense)


def run_supply_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return orders.supply_kpis(inp.orders, inp.deliveries, inp.expense, as_of=_horizon(inp))


def run_outlet_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return orders.outlet_key_map(
        inp.table("order_tickets"), inp.table("auto_deliveries"), inp.table("retail_operations"),
        inp.table("branch_plan"), inp.table("branch_registry"), inp.table("hours_raw"),
    )


def run_order_rejection_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return rejection.order_rejection_model(inp.orders, inp.deliveries, inp.expense)


# -- branches ----------------------------------------------------------------------
def _branch_inputs(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return inp, inp.table("branch_plan"), inp.table("branch_registry")


def run_branch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, plan, reg = _branch_inputs(spark, tables_dir)
    return _published(spark, branches.branch_reconciliation(plan, reg, inp.table("divisions")), "reconciliation")


def run_registry_plan_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, plan, reg = _branch_inputs(spark, tables_dir)
    return branches.registry_plan_diff(plan, reg)


def run_duplicate_outlet_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, plan, reg = _branch_inputs(spark, tables_dir)
    return branches.duplicate_outlet_codes(plan, reg)


def run_nearest_outlet_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, reg = _branch_inputs(spark, tables_dir)
    return branches.nearest_outlet_links(reg)


def run_branch_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, reg = _branch_inputs(spark, tables_dir)
    return branches.branch_clusters(reg, checkpoint_dir=_checkpoints(spark))


def run_division_branch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, plan, reg = _branch_inputs(spark, tables_dir)
    return branches.division_branch_summary(plan, reg, inp.table("divisions"))


def run_orphan_outlet_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, _, reg = _branch_inputs(spark, tables_dir)
    return branches.orphan_outlet_keys(inp.orders, inp.deliveries, inp.expense, reg)


def run_outlet_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, plan, reg = _branch_inputs(spark, tables_dir)
    closing = ledger.closing_balance_snapshot(inp.orders, inp.deliveries, inp.expense)
    return branches.outlet_profile(inp.orders, inp.deliveries, inp.expense, plan, reg, closing)


def run_address_check_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, plan, reg = _branch_inputs(spark, tables_dir)
    return branches.address_check_cases(plan, reg)


def _checkpoints(spark: SparkSession) -> str:
    return f"{store_root(spark)}/outletflow/checkpoints"


def run_branch_address_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, plan, reg = _branch_inputs(spark, tables_dir)
    return network.branch_address_matches(plan, reg)


def run_nearest_open_outlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, _, reg = _branch_inputs(spark, tables_dir)
    return network.nearest_open_outlet(inp.table("hours_schedule"), reg, checkpoint_dir=_checkpoints(spark))


def run_restocking_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, _, reg = _branch_inputs(spark, tables_dir)
    book, end = _default_ledger(inp)
    return network.restocking_plan(book, reg, end, checkpoint_dir=_checkpoints(spark))


def run_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, plan, reg = _branch_inputs(spark, tables_dir)
    return network.closure_impact(plan, reg, inp.expense, checkpoint_dir=_checkpoints(spark))


# -- opening hours -------------------------------------------------------------------
def run_regional_hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "hours")
    return hours.publish_regional_reports(Inputs(spark, tables_dir).table("hours_schedule"), store, f"{store.root}/reports/hours")


def run_hours_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return hours.hours_enriched(inp.table("hours_raw"), inp.table("branch_registry"))


def run_hours_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.hours_coverage(Inputs(spark, tables_dir).table("hours_schedule"))


def run_hours_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return hours.hours_conflicts(inp.table("hours_schedule"), inp.table("hours_raw"))


def run_hours_report_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.hours_report_period(Inputs(spark, tables_dir).table("hours_schedule"))


# -- ad-hoc table work ----------------------------------------------------------------
def run_preview_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    store = _store_with_feeds(spark, inp, "preview")
    store.write("balances", inp.balances)
    adhoc.register_views(store)
    return adhoc.preview_query(spark, "SELECT * FROM orders ORDER BY dttm DESC NULLS LAST, id")


def run_templated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    inp.expense.createOrReplaceTempView("expense")
    since = inp.expense.agg(F.max("dt")).first()[0] - dt.timedelta(days=ingest.SALES_RELOAD_DAYS)
    text = "SELECT vsp, dt, sum(expense_cnt) AS sales FROM expense WHERE dt >= {since} GROUP BY vsp, dt"
    return adhoc.templated_query(spark, text, {"since": since})


def run_create_table_as(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    store = new_store(spark, "create")
    urgent_open = inp.orders.where((F.col("order_type") == 0) & F.col("status").isNotNull())
    return adhoc.create_table(store, "urgent_orders", urgent_open)


def run_insert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    store = new_store(spark, "insert")
    store.write("balances", inp.balances)
    rows = inp.balances.where(F.col("dt") == F.lit(ledger.DEFAULT_SNAPSHOT_DATE))
    return adhoc.insert_rows(store, "balances", rows)


def run_update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    store = new_store(spark, "update")
    store.write("orders", inp.orders)
    return adhoc.update_where(store, "orders", "status = 'Назначено'", {"status": "'В работе'"})


def run_delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    store = new_store(spark, "delete")
    store.write("orders", inp.orders)
    return adhoc.delete_where(store, "orders", "status = 'Закрыто'")


def run_list_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    store = _store_with_feeds(spark, inp, "catalog")
    store.write("balances", ledger.closing_balance_snapshot(inp.orders, inp.deliveries, inp.expense))
    return adhoc.list_catalog(store, ["orders", "deliveries", "expense", "balances"])


def run_replenishment_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, "replenishment")
    return replenishment.replenishment_run(Inputs(spark, tables_dir), store, report_path=f"{store.root}/reports/triage")


# -- streaming ---------------------------------------------------------------------------
def _stream_store(spark: SparkSession, job: str):
    from .streaming import jobs as streams

    store = new_store(spark, job)
    return streams, store, f"{store.root}/_checkpoints"


def run_stream_ticket_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    streams, store, ckpt = _stream_store(spark, "stream-tickets")
    return streams.maintain_orders(spark, tables_dir, store, ckpt)


def run_stream_delivery_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    streams, store, ckpt = _stream_store(spark, "stream-deliveries")
    return streams.maintain_deliveries(spark, tables_dir, store, ckpt)


def run_stream_expense_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    streams, store, ckpt = _stream_store(spark, "stream-expense")
    return streams.maintain_expense(spark, tables_dir, store, ckpt)


def run_stream_daily_outlet_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    streams, store, ckpt = _stream_store(spark, "stream-daily-sales")
    return streams.maintain_daily_outlet_sales(spark, tables_dir, store, ckpt)


def run_stream_repeat_order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    streams, store, ckpt = _stream_store(spark, "stream-alerts")
    return streams.maintain_repeat_order_alerts(spark, tables_dir, store, ckpt)


def run_stream_supply_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    streams, store, ckpt = _stream_store(spark, "stream-kpis")
    return streams.maintain_supply_kpis(spark, tables_dir, store, ckpt)


def run_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return ledger.snapshot_drift(inp.orders, inp.deliveries, inp.expense, inp.balances)


def run_delivery_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return orders.delivery_lead_times(inp.orders, inp.deliveries)
