"""Keep the stored stock ledger up to date as records arrive, without computing it anew.

A new or late record changes an outlet's ledger from its own day on, never before.  So each update finds
the first changed day of every outlet, takes the stored balance before it, and computes the days from
there.  Outlets without changes aren't touched.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..operators.upsert import reload_if_nonempty, upsert_by_key
from ..sources.tables import TableStore
from . import ingest
from .ledger import DEC, DEFAULT_START, common_horizon, ledger_from_movements, ledger_movements

LEDGER_KEY = ["vsp", "dt"]
_CHANGES = schemas._schema(
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LEDGER.fields) + ", change STRING, balance_before DECIMAL(18,2)"
)


def stored_ledger(store: TableStore) -> DataFrame:
    """The stored ledger; an outlet-day that has been removed is kept as a row without a balance."""
    return store.read("ledger", schemas.LEDGER).where(F.col("balance").isNotNull())


def _moved(before: DataFrame, after: DataFrame, day: Column, facts: list[str]) -> DataFrame:
    """``vsp, day`` of the records that differ in ``facts``, as they were and as they are."""
    old = before.join(after.select("id"), "id", "left_semi").select("id", F.struct("vsp", day.alias("day"), *facts).alias("old"))
    new = after.select("id", F.struct("vsp", day.alias("day"), *facts).alias("new"))
    both = new.join(old, "id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
    return both.select("new.vsp", "new.day").unionByName(both.select("old.vsp", "old.day"))


def _moved_sales(before: DataFrame, after: DataFrame, cutoff: dt.date) -> DataFrame:
    """``vsp, day`` from ``cutoff`` on whose sales differ, or that only one of the tables has."""
    sides = [side.where(F.col("dt") >= F.lit(cutoff)).select("vsp", "dt", "expense_cnt", F.lit(sign).alias("sign")) for side, sign in ((before, -1), (after, 1))]
    sums = sides[0].unionByName(sides[1]).groupBy("vsp", "dt").agg(
        F.sum(F.col("expense_cnt") * F.col("sign")).alias("more"), F.min("sign").alias("least"), F.max("sign").alias("most")
    )
    return sums.where((F.col("more") != 0) | (F.col("least") == F.col("most"))).select("vsp", F.col("dt").alias("day"))


def changed_deliveries(deliveries: DataFrame, changed_orders: DataFrame, orders: DataFrame, auto: DataFrame, urgent: DataFrame) -> DataFrame:
    """New states of stored deliveries: the arrived ones, and urgent ones whose order has changed its outlet or department."""
    couriers = ingest.urgent_deliveries_batch(urgent, orders)
    stored_urgent = deliveries.where(F.col("delivery_type") == 1)
    automatic = ingest.auto_deliveries_batch(auto).join(couriers.select("id").unionByName(stored_urgent.select("id")), "id", "left_anti")
    owners = changed_orders.select("id", F.col("vsp").alias("owner"), F.col("dep_id").alias("department"))
    relabelled = stored_urgent.join(couriers.select("id"), "id", "left_anti").join(owners, "id").withColumns({"vsp": F.col("owner"), "dep_id": F.col("department")})
    return couriers.unionByName(automatic).unionByName(relabelled.select(*couriers.columns))


def ledger_from(first: DataFrame, stored: DataFrame, orders: DataFrame, deliveries: DataFrame, expense: DataFrame, end: dt.date | None) -> DataFrame:
    """The ledger rows of the outlets in ``first(vsp, first)`` from that day on, continuing from their ``stored`` balance."""

    def recent(feed: DataFrame, day: Column) -> DataFrame:
        return feed.join(first, "vsp").where(day >= F.col("first")).drop("first")

    moves = ledger_movements(
        recent(orders, F.to_date("dttm")), recent(deliveries, F.col("dt")), recent(expense, F.col("dt")), DEFAULT_START, end
    )
    opening = stored.join(first, "vsp").where(F.col("dt") < F.col("first")).groupBy("vsp").agg(F.max("dt").alias("dt"), F.max_by("balance", "dt").alias("opening"))
    zero = {c: F.lit(0).cast(moves.schema[c].dataType) for c in ("sales", "delivery", "order_balance", "is_order_balance")}
    book = ledger_from_movements(moves.unionByName(opening.withColumns(zero).select(*moves.columns)))
    return book.join(first, "vsp").where(F.col("dt") >= F.col("first")).drop("first")


def update_stored_ledger(store: TableStore, tickets: DataFrame, auto: DataFrame, urgent: DataFrame, operations: DataFrame) -> DataFrame:
    """Load arrived exports into the stored feeds and bring the stored ``ledger`` up to date.

    ``tickets``, ``auto`` and ``urgent`` hold the rows that have arrived, ``operations`` the warehouse table,
    whose last days are reloaded.  Returns the outlet-days that were added, changed or removed, with their
    balance before and after.  The ledger is stored before the feeds, so an update that stops midway finds
    the same changed records again and ends with the same ledger.
    """
    def arrived(name: str, rows: DataFrame) -> DataFrame:
        # Used several times below, so it is parsed and written once.
        store.write(f"arrived_{name}", rows)
        return store.read(f"arrived_{name}", rows.schema)

    orders, deliveries, expense = store.read("orders"), store.read("deliveries"), store.read("expense")
    cutoff = ingest.sales_cutoff(expense)
    order_rows = arrived("orders", ingest.order_tickets_batch(tickets))
    new_orders = upsert_by_key(orders, order_rows, ["id"])
    delivery_rows = arrived("deliveries", changed_deliveries(deliveries, order_rows, new_orders, auto, urgent))
    new_deliveries = upsert_by_key(deliveries, delivery_rows, ["id"])
    sales_rows = arrived("sales", ingest.expense_batch(operations, since=cutoff))
    new_expense = reload_if_nonempty(expense, sales_rows, "dt", cutoff)

    old_end, end = common_horizon(orders, deliveries, expense), common_horizon(new_orders, new_deliveries, new_expense)
    moved = [
        _moved(orders, order_rows, F.to_date("dttm"), ["dttm", "balance"]),
        _moved(deliveries, delivery_rows, F.col("dt"), ["delivery_cnt"]),
        _moved_sales(expense, new_expense, cutoff),
    ]
    # Days beyond the old end were known but not part of the ledger yet.
    later = F.col("day") > F.lit(old_end if old_end is not None else DEFAULT_START)
    moved += [feed.select("vsp", day.alias("day")).where(later) for feed, day in (
        (new_orders, F.to_date("dttm")), (new_deliveries, F.col("dt")), (new_expense, F.col("dt")))]
    touched = reduce(DataFrame.unionByName, moved).where(F.col("vsp").isNotNull() & (F.col("day") > F.lit(DEFAULT_START)))
    if end is not None:
        touched = touched.where(F.col("day") <= F.lit(end))
    first = arrived("first_days", touched.groupBy("vsp").agg(F.min("day").alias("first")))

    stored = stored_ledger(store)
    beyond = F.col("dt") > F.lit(end) if end is not None else F.lit(False)
    before = stored.join(first, "vsp", "left").where((F.col("dt") >= F.col("first")) | beyond).select(*LEDGER_KEY, F.struct(*stored.columns).alias("old"))
    after = ledger_from(first, stored, new_orders, new_deliveries, new_expense, end)
    after = after.select(*LEDGER_KEY, F.struct(*stored.columns).alias("new"))
    both = after.join(before, LEDGER_KEY, "full").where(~F.col("new").eqNullSafe(F.col("old")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = both.select(
        *LEDGER_KEY, *[F.col(f"new.{c}") for c in stored.columns if c not in LEDGER_KEY], change.alias("change"), F.col("old.balance").alias("balance_before")
    )
    store.write("ledger_changes", schemas.conform(rows, _CHANGES))
    changes = store.read("ledger_changes", _CHANGES)
    store.upsert("ledger", schemas.conform(changes, schemas.LEDGER), LEDGER_KEY)
    # Deliveries look at the stored orders, so they are stored first.
    store.upsert("deliveries", delivery_rows, ["id"])
    store.upsert("orders", order_rows, ["id"])
    if not sales_rows.isEmpty():
        store.replace_days("expense", sales_rows, cutoff)
    return changes.select(*LEDGER_KEY, "change", F.col("balance_before").cast(DEC), F.col("balance").cast(DEC).alias("balance_after"))
