"""Running totals within groups of any size.

A window over a group sorts the whole group in one task.  Here rows are dealt to tasks by ranges of the
order instead, so that a large group spans several tasks; each task adds up its own rows and starts from
the totals of the tasks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import ensure_checkpoint_dir


def total_before(df: DataFrame, key: str, order: Sequence[str], value: str, out: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` that come earlier in ``order``.

    NULLs sort first.  ``order`` has to tell the rows of a key apart; a first row gets 0.
    """
    ensure_checkpoint_dir(df, checkpoint_dir)
    # The ranges are drawn from a sample, so they have to be fixed before they are used twice.
    dealt = df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(key, "_range").agg(F.sum(value).alias("_sum")).withColumn("_offset", F.coalesce(F.sum("_sum").over(ranges), F.lit(0))).drop("_sum")
    within = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = dealt.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0))).join(offsets, [key, "_range"])
    return joined.withColumn(out, F.col("_own") + F.col("_offset")).select(*df.columns, out)
