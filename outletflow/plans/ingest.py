"""Ingest jobs: raw exports -> the stored orders, deliveries and expense tables.

Each ``*_batch`` function turns one raw export into rows of the stored
table (one row per key, newest export wins); ``load_*`` applies the batch to
the stored table (upsert by key, or a windowed reload for sales).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import dates, keys, numbers, text
from ..operators.latest import latest_per_key
from ..operators.upsert import reload_if_nonempty, upsert_by_key
from ..sources.tables import TableStore

# Warehouse product and operation codes that make up SIM-card sales.
SIM_PRODUCT_IDS = [435, 557, 558, 559, 613, 635]
SIM_SALE_OPERATION_IDS = [118, 268]

# First date considered when the expense table is still empty.
DEFAULT_SALES_START = dt.date(2015, 1, 1)
# Days reloaded back from the latest stored sale, so late corrections land.
SALES_RELOAD_DAYS = 14


# -- order tickets -------------------------------------------------------------
def latest_tickets(tickets: DataFrame) -> DataFrame:
    """One raw row per ticket: latest export, then greatest status, description, registered."""
    return latest_per_key(
        tickets, ["ticket_id"], ["exported_at", "status", "description", "registered"]
    )


def parse_tickets(tickets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw ticket rows (already one per ticket) into the orders shape, with the raw columns ``keep`` after it.

    The regex fields are extracted in a first projection and derived in a
    second, so each pattern runs once per row even where a field is used
    several times.
    """
    f = text.ticket_fields("description")
    fields = tickets.select(
        "ticket_id", "registered", "dep_id", "short_desc", "status", "client", *keep,
        *[c.alias(name) for name, c in f.items() if name != "reason"],
    )
    return fields.select(
        F.col("ticket_id").alias("id"),
        dates.parse_dayfirst_timestamp("registered").alias("dttm"),
        F.col("dep_id"),
        keys.key_from_dash("vsp_src").alias("vsp"),
        text.digits_or_zero("order_count_raw").alias("order_count"),
        text.digits_or_zero("balance_raw").alias("balance"),
        text.order_type("short_desc").alias("order_type"),
        F.col("status"),
        F.col("address"),
        text.client_short_name("client").alias("client_short"),
        F.col("phone"),
        *keep,
    )


def order_tickets_batch(tickets: DataFrame, registered_since=None) -> DataFrame:
    """Orders rows from a ticket export, optionally only those registered since a time."""
    orders = parse_tickets(latest_tickets(tickets))
    if registered_since is not None:
        orders = orders.where(F.col("dttm") >= F.lit(registered_since))
    return schemas.conform(orders, schemas.ORDERS)


def store_order_tickets(store: TableStore, tickets: DataFrame, registered_since=None) -> DataFrame:
    """Upsert a ticket export into the stored ``orders`` by id; returns the table."""
    store.upsert("orders", order_tickets_batch(tickets, registered_since), ["id"])
    return store.read("orders")


# -- automatic deliveries ---------------------------------------------------------
def auto_deliveries_batch(auto: DataFrame) -> DataFrame:
    """Deliveries rows (type 0) from an automatic-replenishment export."""
    latest = latest_per_key(auto, ["request_id"], ["exported_at", "status", "delivery_date", "vsp"])
    cnt = numbers.packs_to_units("delivery_cnt")
    out = latest.select(
        F.col("request_id").alias("id"),
        dates.parse_iso_date("delivery_date").alias("dt"),
        F.col("dep_id"),
        keys.remap_division(keys.key_from_slash("vsp")).alias("vsp"),
        cnt.alias("delivery_cnt"),
        F.lit(0).alias("delivery_type"),
        F.col("status"),
        F.when(cnt > 0, F.lit(1)).alias("is_delivered"),
    )
    return schemas.conform(out, schemas.DELIVERIES)


def store_auto_deliveries(store: TableStore, auto: DataFrame) -> DataFrame:
    """Upsert an automatic-delivery export into the stored ``deliveries``; ids of stored urgent deliveries keep those."""
    urgent = store.read("deliveries").where(F.col("delivery_type") == 1).select("id")
    store.upsert("deliveries", auto_deliveries_batch(auto).join(urgent, on="id", how="left_anti"), ["id"])
    return store.read("deliveries")


# -- urgent deliveries ------------------------------------------------------------
def urgent_deliveries_batch(urgent: DataFrame, orders: DataFrame) -> DataFrame:
    """Deliveries rows (type 1) from a courier export; outlet and department come from ``orders``."""
    latest = latest_per_key(urgent, ["order_no"], ["exported_at", "state", "order_status", "delivery_date"])
    delivered = F.col("state").isin(*text.DELIVERED_STATES) | (F.col("order_status") == text.DELIVERED_ORDER_STATUS)
    rows = latest.select(
        F.col("order_no").alias("id"),
        dates.parse_dayfirst_date("delivery_date").alias("dt"),
        numbers.amount_to_units("amount").alias("delivery_cnt"),
        F.lit(1).alias("delivery_type"),
        text.combine_status("state", "order_status").alias("status"),
        F.when(delivered, F.lit(1)).alias("is_delivered"),
    )
    owners = orders.select("id", "vsp", "dep_id")
    out = rows.join(owners, on="id", how="left")
    return schemas.conform(out, schemas.DELIVERIES)


def store_urgent_deliveries(store: TableStore, urgent: DataFrame) -> DataFrame:
    """Upsert a courier export into the stored ``deliveries``; the orders have to be stored before."""
    store.upsert("deliveries", urgent_deliveries_batch(urgent, store.read("orders")), ["id"])
    return store.read("deliveries")


def deliveries_table(auto_batch: DataFrame, urgent_batch: DataFrame) -> DataFrame:
    """Automatic and urgent deliveries keyed by id; an id in both keeps the urgent row."""
    return upsert_by_key(auto_batch, urgent_batch, ["id"])


# -- sales operations -----------------------------------------------------------
def sim_sales_rows(operations: DataFrame) -> DataFrame:
    """Warehouse operations that are SIM-card sales."""
    return operations.where(
        F.col("product_id").isin(*SIM_PRODUCT_IDS) & F.col("operation_id").isin(*SIM_SALE_OPERATION_IDS)
    )


def sales_outlet_key(c="urf_code_uni"):
    """Canonical outlet key of a warehouse outlet code (underscore rule, old division remapped)."""
    return keys.remap_division(keys.key_from_underscore(c))


def expense_batch(operations: DataFrame, since=None) -> DataFrame:
    """Expense rows: SIM sales summed per day, employee, outlet and position group."""
    ops = sim_sales_rows(operations)
    if since is not None:
        # The report date decides both what is fetched and what is replaced,
        # so a reload never duplicates the days between a month start and
        # the cutoff (and never trusts date_month to agree with date_report).
        ops = ops.where(F.col("date_report") >= F.lit(since).cast("date"))
    grouped = ops.groupBy(
        F.col("date_report").alias("dt"),
        text.clean_employee_id("employee_id").alias("tab_num"),
        sales_outlet_key().alias("vsp"),
        F.col("employee_position_gr").alias("pos_gr"),
    ).agg(F.sum("quantity").alias("expense_cnt"))
    return schemas.conform(grouped.withColumn("expense_type", F.lit(0)), schemas.EXPENSE)


def sales_cutoff(expense: DataFrame, days: int = SALES_RELOAD_DAYS, default=DEFAULT_SALES_START) -> dt.date:
    """Latest stored sale minus ``days``; ``default`` when the table has no dated rows."""
    latest = expense.agg(F.max("dt")).first()[0]
    return default if latest is None else latest - dt.timedelta(days=days)


def load_sales(expense: DataFrame, operations: DataFrame, days: int = SALES_RELOAD_DAYS) -> DataFrame:
    """The expense table after reloading the last ``days`` days from the warehouse.

    Stored rows from the cutoff on are replaced by the fresh aggregate; an
    empty batch leaves the table as it is.
    """
    cutoff = sales_cutoff(expense, days)
    batch = expense_batch(operations, since=cutoff)
    return reload_if_nonempty(expense, batch, "dt", cutoff)


def reload_stored_sales(store: TableStore, operations: DataFrame, days: int = SALES_RELOAD_DAYS) -> DataFrame:
    """``load_sales`` on the stored ``expense`` table; only the days from the cutoff on are written."""
    cutoff = sales_cutoff(store.read("expense"), days)
    if not sim_sales_rows(operations).where(F.col("date_report") >= F.lit(cutoff)).isEmpty():
        store.replace_days("expense", expense_batch(operations, since=cutoff), cutoff)
    return store.read("expense")


def sales_by_employee_named(operations: DataFrame) -> DataFrame:
    """SIM sales per day, employee, name, raw outlet code and position group, all dates."""
    ops = sim_sales_rows(operations)
    return ops.groupBy(
        F.col("date_report").alias("dt"),
        text.clean_employee_id("employee_id").alias("tab_num"),
        F.col("urf_code_uni").alias("vsp"),
        F.col("employee_fio").alias("fio"),
        F.col("employee_position_gr").alias("pos_gr"),
    ).agg(F.sum("quantity").alias("expense_cnt")).select(
        "dt", "tab_num", "vsp", "expense_cnt", F.lit(0).alias("expense_type"), "fio", "pos_gr"
    )
