"""Floored running balance with resets, as window aggregates.

The sequential rule "balance = reported stock on a report day, otherwise
previous + change, and never below zero" is Lindley's recursion.  Split each
outlet's rows into segments that start at a report day (a running count of
report days); inside a segment with running sum ``S`` of the changes (the
reported stock counting as the first change) the floored balance is

    balance = S - least(0, running min of S)

which needs only running sums and minima -- no row-by-row state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def floored_running_balance(
    df: DataFrame,
    key: str,
    order: str,
    change: str,
    is_reset: str,
    reset_value: str,
    out: str = "balance",
    segment: str | None = None,
) -> DataFrame:
    """Add ``out``: per ``key`` in ``order``, reset to ``reset_value`` where ``is_reset`` = 1,
    otherwise previous + ``change``; floored at 0 on every step.

    With ``segment``, the segment number is kept in that column: ordering a
    later window by (segment, order) matches the sort already done here, since
    segments only grow along ``order``.
    """
    by_key = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = df.withColumn("_seg", F.sum(F.col(is_reset)).over(by_key)).withColumn(
        "_x", F.when(F.col(is_reset) == 1, F.col(reset_value)).otherwise(F.col(change))
    )
    by_seg = (
        Window.partitionBy(key, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seg = seg.withColumn("_s", F.sum("_x").over(by_seg))
    seg = seg.withColumn("_m", F.min("_s").over(by_seg))
    seg = seg.withColumn(out, F.col("_s") - F.least(F.lit(0), F.col("_m"))).drop("_x", "_s", "_m")
    return seg.withColumnRenamed("_seg", segment) if segment else seg.drop("_seg")
