"""The updated ledger equals one computed from all records, also after a stop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from outletflow.plans import ingest, ledger, ledger_update
from outletflow.sources.inputs import Inputs
from outletflow.sources.tables import TableStore

ARRIVAL = dt.date(2021, 2, 1)


def _book(df):
    return {(r.vsp, r.dt): tuple(r) for r in df.collect()}


def _feeds(store):
    return store.read("orders"), store.read("deliveries"), store.read("expense")


@pytest.fixture()
def exports(spark, data_dir):
    """The exports of a part of the outlets, and the store that holds those before the arrival of the others."""
    inp = Inputs(spark, os.path.join(data_dir, "sf0.001"), reuse=False)
    some = {
        "order_tickets": F.crc32(F.col("ticket_id").cast("binary")) % 4 == 0,
        "auto_deliveries": F.crc32(F.col("request_id").cast("binary")) % 4 == 0,
        "urgent_deliveries": F.crc32(F.col("order_no").cast("binary")) % 4 == 0,
    }
    return {name: inp.table(name).where(rows) for name, rows in some.items()}, inp.table("retail_operations")


def test_update_equals_full_ledger_also_after_a_stop(spark, exports, scratch_dir, monkeypatch):
    feeds, sales = exports
    store = TableStore(spark, scratch_dir)
    early = {name: df.where(F.col("exported_at") < F.lit(ARRIVAL)) for name, df in feeds.items()}
    late = [df.where(F.col("exported_at") >= F.lit(ARRIVAL)) for df in feeds.values()]
    ingest.store_order_tickets(store, early["order_tickets"])
    ingest.store_auto_deliveries(store, early["auto_deliveries"])
    ingest.store_urgent_deliveries(store, early["urgent_deliveries"])
    ingest.reload_stored_sales(store, sales.where(F.col("date_report") < F.lit(ARRIVAL)))
    store.write("ledger", ledger.stock_ledger(*_feeds(store)))
    old = _book(ledger_update.stored_ledger(store))

    upsert = store.upsert

    def stops_before_orders(name, batch, keys):
        if name == "orders":
            raise InterruptedError
        return upsert(name, batch, keys)

    monkeypatch.setattr(store, "upsert", stops_before_orders)
    with pytest.raises(InterruptedError):
        ledger_update.update_stored_ledger(store, *late, sales)
    monkeypatch.undo()
    changes = store.read("ledger_changes").collect()
    assert ledger_update.update_stored_ledger(store, *late, sales).count() == 0

    orders = ingest.order_tickets_batch(feeds["order_tickets"])
    deliveries = ingest.deliveries_table(ingest.auto_deliveries_batch(feeds["auto_deliveries"]), ingest.urgent_deliveries_batch(feeds["urgent_deliveries"], orders))
    new = _book(ledger.stock_ledger(orders, deliveries, ingest.expense_batch(sales, since=ingest.DEFAULT_SALES_START)))
    assert _book(ledger_update.stored_ledger(store)) == new
    assert _book(ledger.stock_ledger(*_feeds(store))) == new
    assert {(r.vsp, r.dt) for r in changes} == {key for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    assert {r.change for r in changes} >= {"added", "changed"}
