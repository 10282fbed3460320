"""Exact lower median per group without gathering a group into one buffer.

Values are first counted per (group, value); the histogram is usually far
smaller than the input and is aggregated map-side.  A running count over the
histogram then finds the first value whose cumulative count reaches
``ceil(n / 2)`` -- the lower median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """One row per group with the lower median of non-NULL ``value`` (groups without values are absent)."""
    groups = list(groups)
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*groups)
    ranked = hist.withColumn("_cum", F.sum("_c").over(w_run)).withColumn("_n", F.sum("_c").over(w_all))
    hit = ranked.where(F.col("_cum") >= F.ceil(F.col("_n") / 2))
    return hit.groupBy(*groups).agg(F.min(value).alias(out))
