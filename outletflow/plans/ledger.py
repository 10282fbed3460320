"""Daily stock ledger per outlet and the jobs built on it.

Movements per (outlet, day): SIM sales, distinct deliveries, the stock the
latest order of the day reports, and optionally an opening balance from a
stored snapshot.  The balance follows the floored running rule in
``operators.ledger``; ``real_balance`` is the unfloored expectation
previous balance - sales + delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.latest import latest_per_key
from ..operators.ledger import floored_running_balance

# History starts after this day unless an opening snapshot is used.
DEFAULT_START = dt.date(2015, 1, 1)
# Date of the stored opening snapshot the ledger resumes from.
DEFAULT_SNAPSHOT_DATE = dt.date(2020, 1, 1)

DEC = "decimal(18,2)"


def feed_latest_dates(orders: DataFrame, deliveries: DataFrame, expense: DataFrame) -> DataFrame:
    """One row per feed: latest non-NULL date and stored row count."""
    return (
        orders.agg(F.lit("orders").alias("feed"), F.max(F.to_date("dttm")).alias("latest"), F.count(F.lit(1)).alias("n_rows"))
        .unionByName(deliveries.agg(F.lit("deliveries").alias("feed"), F.max("dt").alias("latest"), F.count(F.lit(1)).alias("n_rows")))
        .unionByName(expense.agg(F.lit("expense").alias("feed"), F.max("dt").alias("latest"), F.count(F.lit(1)).alias("n_rows")))
    )


def common_horizon(orders: DataFrame, deliveries: DataFrame, expense: DataFrame) -> dt.date | None:
    """The earliest of the three feeds' latest dates: the ledger is complete up to it."""
    return feed_latest_dates(orders, deliveries, expense).agg(F.min("latest")).first()[0]


def feed_freshness(orders: DataFrame, deliveries: DataFrame, expense: DataFrame) -> DataFrame:
    """Latest date and row count per feed, with the common horizon on every row."""
    latest = feed_latest_dates(orders, deliveries, expense)
    # Three rows, so a window over all of them is a cheap way to spread the minimum.
    everything = Window.partitionBy(F.lit(1))
    return latest.select(
        "feed", "latest", F.col("n_rows").cast("bigint"), F.min("latest").over(everything).alias("horizon")
    )


def _in_range(day, start, end):
    cond = day.isNotNull() & (day > F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return cond


def ledger_movements(
    orders: DataFrame,
    deliveries: DataFrame,
    expense: DataFrame,
    start=DEFAULT_START,
    end=None,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Per (vsp, dt) in (start, end]: sales, delivery, order_balance, is_order_balance, opening.

    ``opening`` holds (vsp, opening) rows dated ``start``.  Each feed is
    aggregated on its own first (map-side partial aggregation absorbs hot
    outlets), then the small per-day rows are combined on one partitioning
    by outlet that the ledger windows reuse.
    """
    sales = (
        expense.where(F.col("vsp").isNotNull() & _in_range(F.col("dt"), start, end))
        .groupBy("vsp", "dt")
        .agg(F.sum("expense_cnt").alias("sales"))
    )
    delivered = (
        deliveries.where(F.col("vsp").isNotNull() & _in_range(F.col("dt"), start, end))
        .groupBy("vsp", "dt")
        .agg(F.sum_distinct("delivery_cnt").alias("delivery"))
    )
    day = F.to_date("dttm")
    reported = latest_per_key(
        orders.where(F.col("vsp").isNotNull() & _in_range(day, start, end)).select(
            "vsp", day.alias("dt"), "dttm", "id", F.col("balance").alias("order_balance")
        ),
        ["vsp", "dt"], ["dttm", "id"], ["order_balance"],
    ).withColumn("is_order_balance", F.lit(1))
    parts = [sales, delivered, reported]
    if opening is not None:
        parts.append(opening.select("vsp", F.lit(start).cast("date").alias("dt"), "opening"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    if "opening" not in stacked.columns:
        stacked = stacked.withColumn("opening", F.lit(None).cast(DEC))
    return (
        stacked.repartition("vsp")
        .groupBy("vsp", "dt")
        .agg(
            F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales"),
            F.coalesce(F.sum("delivery"), F.lit(0)).cast(DEC).alias("delivery"),
            F.coalesce(F.sum("order_balance"), F.lit(0)).cast("bigint").alias("order_balance"),
            F.coalesce(F.max("is_order_balance"), F.lit(0)).cast("int").alias("is_order_balance"),
            F.coalesce(F.sum("opening"), F.lit(0)).cast(DEC).alias("opening"),
        )
    )


def ledger_from_movements(movements: DataFrame, delivery_after_report: bool = False) -> DataFrame:
    """Floored balance and unfloored expected balance over movement rows.

    On a report day the reported stock replaces the day's movements; with
    ``delivery_after_report`` a delivery of that day is counted on top of it
    (the count was taken before the delivery arrived).
    """
    reset = F.col("order_balance") + (F.col("delivery") if delivery_after_report else F.lit(0))
    with_change = movements.withColumns(
        {"_change": F.col("delivery") - F.col("sales") + F.col("opening"), "_reset": reset}
    )
    bal = floored_running_balance(
        with_change, key="vsp", order="dt", change="_change", is_reset="is_order_balance",
        reset_value="_reset", segment="_segment",
    )
    # (segment, dt) is the same order as dt and reuses the balance windows' sort
    w = Window.partitionBy("vsp").orderBy("_segment", "dt")
    out = bal.withColumn(
        "real_balance", F.lag("balance").over(w) - F.col("sales") + F.col("delivery")
    )
    return schemas.conform(out, schemas.LEDGER)


def default_end(orders, deliveries, expense, end):
    return end if end is not None else common_horizon(orders, deliveries, expense)


def stock_ledger(
    orders: DataFrame,
    deliveries: DataFrame,
    expense: DataFrame,
    start=DEFAULT_START,
    end=None,
    delivery_after_report: bool = False,
) -> DataFrame:
    """Daily ledger from the start of history (``start`` exclusive) to ``end``.

    ``end`` defaults to the common horizon of the three feeds.
    """
    end = default_end(orders, deliveries, expense, end)
    return ledger_from_movements(ledger_movements(orders, deliveries, expense, start, end), delivery_after_report)


def snapshot_openings(balances: DataFrame, snapshot_date) -> DataFrame:
    """Opening stock per outlet: the sum of its distinct balances stored at ``snapshot_date``."""
    return (
        balances.where((F.col("dt") == F.lit(snapshot_date).cast("date")) & F.col("vsp").isNotNull())
        .groupBy("vsp")
        .agg(F.sum_distinct("balance").alias("opening"))
    )


def stock_ledger_from_snapshot(
    orders: DataFrame,
    deliveries: DataFrame,
    expense: DataFrame,
    balances: DataFrame,
    snapshot_date=DEFAULT_SNAPSHOT_DATE,
    end=None,
) -> DataFrame:
    """The ledger resumed from the snapshot stored at ``snapshot_date``; movements after it count."""
    end = default_end(orders, deliveries, expense, end)
    opening = snapshot_openings(balances, snapshot_date)
    return ledger_from_movements(
        ledger_movements(orders, deliveries, expense, snapshot_date, end, opening=opening)
    )


def closing_balances(ledger: DataFrame, end) -> DataFrame:
    """Balance of each outlet's latest ledger row on or before ``end``, stamped ``dt = end``."""
    return (
        ledger.where(F.col("dt") <= F.lit(end))
        .groupBy("vsp")
        .agg(F.max_by("balance", "dt").alias("balance"))
        .select("vsp", F.lit(end).cast("date").alias("dt"), F.col("balance").cast(DEC))
    )


def closing_balance_snapshot(orders, deliveries, expense, end=None) -> DataFrame:
    end = default_end(orders, deliveries, expense, end)
    return closing_balances(stock_ledger(orders, deliveries, expense, end=end), end)


def balance_asof(ledger: DataFrame, asof) -> DataFrame:
    """Stock of every outlet as of ``asof``: its latest ledger row on or before that day."""
    return (
        ledger.where(F.col("dt") <= F.lit(asof))
        .groupBy("vsp")
        .agg(F.max("dt").alias("last_dt"), F.max_by("balance", "dt").alias("balance"))
        .select("vsp", F.lit(asof).cast("date").alias("asof"), "last_dt", F.col("balance").cast(DEC))
    )


def save_closing_snapshot(store, orders: DataFrame, deliveries: DataFrame, expense: DataFrame, end=None) -> DataFrame:
    """Store the ledger-end closing balances in ``balances``, replacing earlier rows of that date."""
    end = default_end(orders, deliveries, expense, end)
    snapshot = closing_balance_snapshot(orders, deliveries, expense, end)
    if end is not None:
        store.replace_days("balances", snapshot, end, end)
    return store.read("balances").where(F.col("dt") == F.lit(end))


def snapshot_drift(orders: DataFrame, deliveries: DataFrame, expense: DataFrame, balances: DataFrame,
                   snapshot_date=DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Stored snapshot balance per outlet against the balance a full-history ledger gives for that day.

    A resumed ledger equals the full one only when the snapshot is right, so
    this shows which outlets would carry an error forward.
    """
    stored = snapshot_openings(balances, snapshot_date).withColumnRenamed("opening", "stored_balance")
    computed = closing_balances(
        stock_ledger(orders, deliveries, expense, end=snapshot_date), snapshot_date
    ).select("vsp", F.col("balance").alias("computed_balance"))
    both = stored.join(computed, on="vsp", how="full")
    return both.select(
        "vsp",
        F.lit(snapshot_date).cast("date").alias("dt"),
        F.col("stored_balance").cast(DEC),
        F.col("computed_balance").cast(DEC),
        (F.col("stored_balance") - F.col("computed_balance")).cast(DEC).alias("diff"),
    )
