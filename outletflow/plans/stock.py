"""Analytics on the daily stock ledger."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ledger import DEC, closing_balances

# Days of recent sales behind the cover estimate.
COVER_WINDOW_DAYS = 28


def stockout_days(ledger: DataFrame) -> DataFrame:
    """Per outlet: ledger days, days where demand exceeded stock, total shortfall, zero-stock days."""
    short = F.col("real_balance") < 0
    return ledger.groupBy("vsp").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.count_if(short).cast("bigint").alias("n_short"),
        F.coalesce(F.sum(F.when(short, -F.col("real_balance"))), F.lit(0)).cast(DEC).alias("shortfall"),
        F.count_if(F.col("balance") == 0).cast("bigint").alias("n_zero"),
        F.min(F.when(short, F.col("dt"))).alias("first_short"),
        F.max(F.when(short, F.col("dt"))).alias("last_short"),
    )


def closing_and_recent_sales(ledger: DataFrame, end: dt.date, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """``vsp, balance, recent_sales``: closing stock at ``end`` and the sales of the last ``window_days`` days (NULL without a row)."""
    lo = end - dt.timedelta(days=window_days - 1)
    recent = ledger.where((F.col("dt") >= F.lit(lo)) & (F.col("dt") <= F.lit(end))).groupBy("vsp").agg(
        F.sum("sales").alias("recent_sales")
    )
    return closing_balances(ledger, end).select("vsp", "balance").join(recent, on="vsp", how="left")


def days_of_cover(ledger: DataFrame, end: dt.date, window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Closing stock divided by the average daily sales of the last ``window_days`` days to ``end``."""
    avg = F.coalesce(F.col("recent_sales"), F.lit(0)).cast("double") / F.lit(float(window_days))
    return closing_and_recent_sales(ledger, end, window_days).select(
        "vsp",
        "balance",
        avg.alias("avg_sales"),
        F.when(avg != 0, F.col("balance").cast("double") / avg).alias("cover_days"),
    )


def monthly_outlet_movements(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Per outlet and month with a ledger row or an order: sales, deliveries, orders, month-end stock."""
    month = F.trunc("dt", "month")
    by_ledger = ledger.groupBy("vsp", month.alias("month")).agg(
        F.sum("sales").alias("sales"),
        F.sum("delivery").alias("delivery"),
        F.max_by("balance", "dt").alias("_last_balance"),
    )
    by_orders = (
        orders.where(F.col("vsp").isNotNull() & F.col("dttm").isNotNull())
        .groupBy("vsp", F.trunc("dttm", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("order_type") == 0).alias("n_urgent"))
    )
    months = by_ledger.join(by_orders, on=["vsp", "month"], how="full")
    w = Window.partitionBy("vsp").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "vsp",
        "month",
        F.coalesce(F.col("sales"), F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce(F.col("delivery"), F.lit(0)).cast(DEC).alias("delivery"),
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce(F.col("n_urgent"), F.lit(0)).cast("bigint").alias("n_urgent"),
        F.last("_last_balance", ignorenulls=True).over(w).cast(DEC).alias("end_balance"),
    )


def reported_vs_computed_stock(ledger: DataFrame) -> DataFrame:
    """Reported stock on order days against the ledger's expectation from the previous day."""
    reports = ledger.where((F.col("is_order_balance") == 1) & F.col("real_balance").isNotNull())
    diff = F.abs(F.col("order_balance") - F.col("real_balance"))
    return reports.groupBy("vsp").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reports"),
        F.avg(diff.cast("double")).alias("mean_abs_diff"),
        F.max(diff).cast(DEC).alias("max_abs_diff"),
        F.count_if(F.col("order_balance") == 0).cast("bigint").alias("n_zero_reports"),
    )


def stock_age(ledger: DataFrame, end: dt.date) -> DataFrame:
    """The deliveries that each outlet's stock at ``end`` came from, if the oldest units are sold first.

    What the deliveries don't cover is a row without a date.
    """
    newest_first = Window.partitionBy("vsp").orderBy(F.desc("dt"))
    delivery = F.when(F.col("delivery") > 0, F.col("delivery")).otherwise(0)
    newer = F.coalesce(F.sum(delivery).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One pass over the ledger, which is far larger than the result.
    days = ledger.where(F.col("dt") <= F.lit(end)).select(
        "vsp", "dt", delivery.cast(DEC).alias("delivery"), newer.cast(DEC).alias("newer"),
        F.first("balance").over(newest_first).alias("balance"), F.lead("dt").over(newest_first).isNull().alias("oldest"),
    )
    left = F.col("balance") - F.col("newer")
    traced = F.struct("dt", F.least("delivery", left).cast(DEC).alias("units"))
    untraced = F.struct(F.lit(None).cast("date").alias("dt"), F.when(F.col("oldest"), left - F.col("delivery")).cast(DEC).alias("units"))
    parts = days.where(left > 0).select("vsp", F.explode(F.array(traced, untraced)).alias("part")).where("part.units > 0")
    return parts.select("vsp", "part.dt", "part.units", F.datediff(F.lit(end), "part.dt").alias("age_days"))


def _replayed(sales: np.ndarray, lead_days: int, pack: int) -> tuple[np.ndarray, int]:
    """End-of-day stock and ordered packs over consecutive days of ``sales``, for the reorder level 0.

    Another level orders the same packs on the same days, so its stock is higher by that level every day."""
    stock = available = pack  # what is available is in stock or on order
    coming, stocks, packs = [0] * lead_days, [], 0
    for day, sold in enumerate(sales.tolist()):
        stock += coming[day % lead_days] - sold
        available -= sold
        ordered = -available // pack + 1 if available <= 0 else 0
        coming[day % lead_days] = ordered * pack
        available += ordered * pack
        packs += ordered
        stocks.append(stock)
    return np.array(stocks, np.int64), packs


def reorder_levels(daily_sales: DataFrame, lead_days: int = 7, pack: int = 100, short_percent: int = 5) -> DataFrame:
    """The lowest stock level at which reordering keeps an outlet short on at most ``short_percent`` of its days.

    Each outlet's days (``vsp, dt, sales``; a few hundred at most, however large the outlet) are replayed once;
    the level then has to make up for the lowest stock outside the days that may be short.
    """

    def lowest(table: pa.Table) -> pa.Table:
        days = table["dt"].cast(pa.int32()).to_numpy()
        sales = np.zeros(days.max() - days.min() + 1, np.int64)
        np.add.at(sales, days - days.min(), table["sales"].to_numpy())
        stocks, packs = _replayed(sales, lead_days, pack)
        may_be_short = short_percent * len(sales) // 100
        level = max(0, -int(np.sort(stocks)[may_be_short])) if may_be_short < len(sales) else 0
        stocks = stocks + level
        row = {"vsp": table["vsp"][0].as_py(), "n_days": len(sales), "reorder_level": level, "short_days": int((stocks < 0).sum()), "packs": packs}
        return pa.Table.from_pylist([row | {"mean_stock": float(np.maximum(stocks, 0).sum() / len(sales))}])

    rows = daily_sales.where(F.col("dt").isNotNull()).select("vsp", "dt", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"))
    levels = rows.groupBy("vsp").applyInArrow(lowest, "vsp string, n_days bigint, reorder_level bigint, short_days bigint, packs bigint, mean_stock double")
    # An earlier filter would reach down to the single sales and derive the outlet of each once more.
    return levels.where("vsp != ''")
