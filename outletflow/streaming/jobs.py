"""Structured Streaming jobs that keep the stored tables current.

Each stream reads export files as they land in a folder.  A stateful
streaming aggregation (no watermark: late rows of any age still count)
keeps the newest export per key, or the running sum per group, in Spark's
checkpointed state store; ``foreachBatch`` upserts the keys a micro-batch
touched into the stored table.  An upsert writes only the batch's rows; the
store merges them from time to time.  Upserts replace rows by key, so replaying
a micro-batch after a failure gives the same table: together with the
checkpoint this is exactly-once.

For very large state, set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider; nothing here depends on the provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from .. import schemas
from ..plans import ingest, ledger, orders, triage
from ..sources.tables import TableStore


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files ``<name>*.parquet`` that appear in ``folder``."""
    reader = spark.readStream.schema(schemas.RAW[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _latest_rows(stream: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Streaming newest-row-per-key: state holds one row per key."""
    payload = F.struct(*[F.col(c) for c in stream.columns if c != key])
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in stream.columns if c != key])
    return stream.groupBy(key).agg(F.max_by(payload, ordering).alias("_row")).select(key, "_row.*")


def _start(df: DataFrame, name: str, checkpoint: str, handler: Callable[[DataFrame], None], trigger: dict, store: TableStore) -> StreamingQuery:
    def locked(batch: DataFrame, batch_id: int) -> None:
        with store.lock:
            handler(batch)

    return (
        df.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(locked)
        .trigger(**trigger)
        .start()
    )


def _stored(store: TableStore, name: str, batch: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    """Upsert ``batch`` and return its rows as stored, so that the state behind the stream is read only once."""
    return store.spark.read.schema(schema).parquet(store.upsert(name, schemas.conform(batch, schema), keys))


# -- tickets -> orders ---------------------------------------------------------------
def start_ticket_upsert(store: TableStore, tickets: DataFrame, checkpoint: str, trigger: dict, after=None) -> StreamingQuery:
    """Keep ``ticket_latest`` (newest export per ticket) and the parsed ``orders`` table current."""
    latest = _latest_rows(tickets, "ticket_id", ["exported_at", "status", "description", "registered"])

    def handler(batch: DataFrame) -> None:
        newest = _stored(store, "ticket_latest", batch, schemas.ORDER_TICKETS, ["ticket_id"])
        parsed = _stored(store, "orders", ingest.parse_tickets(newest), schemas.ORDERS, ["id"])
        if after is not None:
            after(store, parsed)

    return _start(latest, "ticket_upsert", checkpoint, handler, trigger, store)


# -- deliveries ---------------------------------------------------------------------
def refresh_deliveries(store: TableStore, ids: DataFrame | None = None) -> None:
    """Re-derive ``deliveries`` rows from the newest raw delivery rows and the current orders.

    With ``ids`` (a one-column frame of delivery ids) only those rows are
    recomputed and upserted; urgent deliveries take outlet and department from
    the orders table at that moment, so an order that arrives after its
    delivery still fills them when its id is refreshed.
    """
    auto = store.read("auto_latest", schemas.AUTO_DELIVERIES)
    urgent = store.read("urgent_latest", schemas.URGENT_DELIVERIES)
    if ids is not None:
        ids = ids.select(F.col(ids.columns[0]).alias("_id")).distinct()
        auto = auto.join(ids, auto.request_id == ids._id, "left_semi")
        urgent = urgent.join(ids, urgent.order_no == ids._id, "left_semi")
    rows = ingest.deliveries_table(
        ingest.auto_deliveries_batch(auto), ingest.urgent_deliveries_batch(urgent, store.read("orders"))
    )
    if ids is None:
        store.write("deliveries", rows)
    else:
        store.upsert("deliveries", rows, ["id"])


def start_delivery_upsert(store: TableStore, auto: DataFrame, urgent: DataFrame, checkpoint: str, trigger: dict) -> list[StreamingQuery]:
    """Keep the newest automatic and urgent delivery rows and the combined ``deliveries`` table current."""
    a = _latest_rows(auto, "request_id", ["exported_at", "status", "delivery_date", "vsp"])
    u = _latest_rows(urgent, "order_no", ["exported_at", "state", "order_status", "delivery_date"])

    def on_auto(batch: DataFrame) -> None:
        newest = _stored(store, "auto_latest", batch, schemas.AUTO_DELIVERIES, ["request_id"])
        refresh_deliveries(store, newest.select("request_id"))

    def on_urgent(batch: DataFrame) -> None:
        newest = _stored(store, "urgent_latest", batch, schemas.URGENT_DELIVERIES, ["order_no"])
        refresh_deliveries(store, newest.select("order_no"))

    return [
        _start(a, "auto_delivery_upsert", f"{checkpoint}/auto", on_auto, trigger, store),
        _start(u, "urgent_delivery_upsert", f"{checkpoint}/urgent", on_urgent, trigger, store),
    ]


# -- sales -> expense ------------------------------------------------------------------
def _kept_sales(operations: DataFrame) -> DataFrame:
    return ingest.sim_sales_rows(operations).where(F.col("date_report") >= F.lit(ingest.DEFAULT_SALES_START))


def start_expense_table(store: TableStore, operations: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Running sums per (dt, tab_num, vsp, pos_gr) upserted into ``expense``."""
    keys = ["dt", "tab_num", "vsp", "pos_gr"]
    sums = (
        _kept_sales(operations)
        .groupBy(
            F.col("date_report").alias("dt"),
            F.col("employee_id").cast("bigint").cast("string").alias("tab_num"),
            ingest.sales_outlet_key().alias("vsp"),
            F.col("employee_position_gr").alias("pos_gr"),
        )
        .agg(F.sum("quantity").alias("expense_cnt"))
        .withColumn("expense_type", F.lit(0))
    )

    def handler(batch: DataFrame) -> None:
        store.upsert("expense", schemas.conform(batch, schemas.EXPENSE), keys)

    return _start(sums, "expense_table", checkpoint, handler, trigger, store)


DAILY_SALES = schemas._schema("vsp STRING, dt DATE, sales BIGINT, n_employees BIGINT")
DAILY_EMPLOYEE_SALES = schemas._schema("vsp STRING, dt DATE, employee_id BIGINT, sales BIGINT")


def start_daily_outlet_sales(store: TableStore, operations: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Daily sales and distinct sellers per outlet.

    The stream keeps sums per (outlet, day, employee); each micro-batch
    re-derives only the outlet-days it touched from that table, so the
    distinct-employee count stays exact without a distinct aggregate in state.
    """
    per_emp = (
        _kept_sales(operations)
        .groupBy(ingest.sales_outlet_key().alias("vsp"), F.col("date_report").alias("dt"), "employee_id")
        .agg(F.sum("quantity").alias("sales"))
    )

    def handler(batch: DataFrame) -> None:
        rows = _stored(store, "daily_employee_sales", batch, DAILY_EMPLOYEE_SALES, ["vsp", "dt", "employee_id"])
        touched = rows.select("vsp", "dt").distinct()
        detail = store.read("daily_employee_sales", DAILY_EMPLOYEE_SALES).join(touched, on=["vsp", "dt"], how="left_semi")
        fresh = detail.groupBy("vsp", "dt").agg(
            F.sum("sales").cast("bigint").alias("sales"), F.count("employee_id").cast("bigint").alias("n_employees")
        )
        store.upsert("daily_outlet_sales", fresh, ["vsp", "dt"])

    return _start(per_emp, "daily_outlet_sales", checkpoint, handler, trigger, store)


# -- derived tables ------------------------------------------------------------------
ALERTS = schemas._schema("id STRING, dttm TIMESTAMP_NTZ, vsp STRING, dep_id STRING, id_prev STRING")
KPIS = schemas._schema(
    "orders_current BIGINT, orders_prev BIGINT, dt_order STRING, delivery_current BIGINT, delivery_prev BIGINT, "
    "dt_delivery STRING, dt_sales STRING"
)


def repeat_order_alerts(orders_table: DataFrame) -> DataFrame:
    """Urgent orders that have an earlier order of the same outlet or department within 14 days."""
    prev = triage.nearby_orders_prior_only(orders_table).select("id", "id_prev")
    urgent = orders_table.where(F.col("order_type") == 0).select("id", "dttm", "vsp", "dep_id")
    return urgent.join(prev, on="id").where(F.col("id_prev").isNotNull()).select("id", "dttm", "vsp", "dep_id", "id_prev")


def _sharing(orders_table: DataFrame, vsps: DataFrame, deps: DataFrame) -> DataFrame:
    by_vsp = orders_table.join(vsps, on="vsp", how="left_semi")
    by_dep = orders_table.join(deps, on="dep_id", how="left_semi")
    return by_vsp.unionByName(by_dep).distinct()


def refresh_alerts(store: TableStore, changed: DataFrame | None = None) -> None:
    """Bring ``repeat_order_alerts`` up to date.

    Only orders that share an outlet or department with a changed order, or
    whose stored alert names one, can change their answer.  Their answers are
    recomputed over every order that shares a key with them, which holds all
    their candidates, and replace the earlier answers of those orders.  Nothing
    depends on the orders as they were, so a replayed batch mends what a stop
    between the two tables left.
    """
    current = store.read("orders")
    if changed is None or not store.exists("repeat_order_alerts"):
        store.write("repeat_order_alerts", repeat_order_alerts(current))
        return
    touched = changed.select("id", "vsp", "dep_id")
    affected = _sharing(current, touched.select("vsp").where(F.col("vsp").isNotNull()).distinct(),
                        touched.select("dep_id").where(F.col("dep_id").isNotNull()).distinct())
    named = store.read("repeat_order_alerts", ALERTS).join(touched.select(F.col("id").alias("id_prev")), on="id_prev", how="left_semi")
    again = touched.select("id").unionByName(named.select("id"))
    affected = affected.unionByName(current.join(again, on="id", how="left_semi")).distinct()
    scope = _sharing(current, affected.select("vsp").where(F.col("vsp").isNotNull()).distinct(),
                     affected.select("dep_id").where(F.col("dep_id").isNotNull()).distinct())
    scope = scope.unionByName(affected).distinct()
    fresh = affected.select("id").join(repeat_order_alerts(scope), on="id", how="left")
    store.upsert("repeat_order_alerts", schemas.conform(fresh, ALERTS), ["id"])


def current_alerts(store: TableStore) -> DataFrame:
    """The stored alerts; rows without ``id_prev`` are orders that have none any more."""
    return store.read("repeat_order_alerts", ALERTS).where(F.col("id_prev").isNotNull())


def refresh_kpis(store: TableStore, as_of) -> None:
    o, d, e = store.read("orders"), store.read("deliveries"), store.read("expense")
    store.write("supply_kpis", orders.supply_kpis(o, d, e, as_of))


# -- runners ------------------------------------------------------------------------
def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` streams to finish (or for continuous ones to drain what has arrived)."""
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def maintain_orders(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, trigger=None, max_files=None) -> DataFrame:
    trigger = trigger or {"availableNow": True}
    q = start_ticket_upsert(store, read_stream(spark, folder, "order_tickets", max_files), f"{checkpoint}/tickets", trigger)
    run_until_caught_up([q])
    return store.read("orders")


def maintain_deliveries(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, trigger=None, max_files=None) -> DataFrame:
    trigger = trigger or {"availableNow": True}
    def after_orders(s: TableStore, changed: DataFrame) -> None:
        if s.exists("urgent_latest") or s.exists("auto_latest"):
            refresh_deliveries(s, changed.select("id"))

    qs = [start_ticket_upsert(store, read_stream(spark, folder, "order_tickets", max_files), f"{checkpoint}/tickets", trigger,
                              after=after_orders)]
    qs += start_delivery_upsert(
        store, read_stream(spark, folder, "auto_deliveries", max_files), read_stream(spark, folder, "urgent_deliveries", max_files),
        f"{checkpoint}/deliveries", trigger,
    )
    run_until_caught_up(qs)
    return store.read("deliveries")


def maintain_expense(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, trigger=None, max_files=None) -> DataFrame:
    trigger = trigger or {"availableNow": True}
    q = start_expense_table(store, read_stream(spark, folder, "retail_operations", max_files), f"{checkpoint}/expense", trigger)
    run_until_caught_up([q])
    return store.read("expense")


def maintain_daily_outlet_sales(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, trigger=None, max_files=None) -> DataFrame:
    trigger = trigger or {"availableNow": True}
    q = start_daily_outlet_sales(store, read_stream(spark, folder, "retail_operations", max_files), f"{checkpoint}/daily", trigger)
    run_until_caught_up([q])
    return store.read("daily_outlet_sales", DAILY_SALES)


def maintain_repeat_order_alerts(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, trigger=None, max_files=None) -> DataFrame:
    trigger = trigger or {"availableNow": True}
    q = start_ticket_upsert(store, read_stream(spark, folder, "order_tickets", max_files), f"{checkpoint}/tickets", trigger, after=refresh_alerts)
    run_until_caught_up([q])
    return current_alerts(store)


def maintain_supply_kpis(spark: SparkSession, folder: str, store: TableStore, checkpoint: str, as_of=None, trigger=None, max_files=None) -> DataFrame:
    """Orders, deliveries and expense streams; the KPI row is refreshed from the stored tables."""
    maintain_deliveries(spark, folder, store, checkpoint, trigger, max_files)
    maintain_expense(spark, folder, store, checkpoint, trigger, max_files)
    o, d, e = store.read("orders"), store.read("deliveries"), store.read("expense")
    if as_of is None:
        as_of = ledger.common_horizon(o, d, e)
    refresh_kpis(store, as_of)
    return store.read("supply_kpis", KPIS)
