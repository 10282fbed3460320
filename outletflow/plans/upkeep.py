"""Upkeep of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import TableStore


def merge_tables(store: TableStore, amounts: Mapping[str, str]) -> DataFrame:
    """Merge the parts that loads have left in tables by day, so that reads stay fast and replaced rows free their space.

    ``amounts`` names each table and its amount column.  Returns the rows and the total amount that every
    table holds per day after merging.
    """
    totals = []
    for name, amount in amounts.items():
        store.merge(name)
        by_day = store.read(name).groupBy("dt").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.sum(amount).cast("decimal(28,2)").alias("units"))
        totals.append(by_day.select(F.lit(name).alias("table_name"), "dt", "n_rows", "units"))
    return reduce(DataFrame.unionByName, totals)
