"""Find the outlet of orders and deliveries that name none, or name it in a way the other feeds don't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import keys
from ..sources.tables import TableStore

_REPAIRS = schemas._schema("feed STRING, id STRING, dep_id STRING, vsp STRING, vsp_repaired STRING, how STRING")


def outlet_repairs(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders and deliveries whose outlet key is missing, unreadable or of an old division, with the right one.

    An unreadable key is replaced by the outlet that more than half of the department's records name.
    """
    records = orders.select(F.lit("orders").alias("feed"), "id", "dep_id", "vsp").unionByName(
        deliveries.select(F.lit("deliveries").alias("feed"), "id", "dep_id", "vsp")
    )
    readable = F.coalesce(F.col("vsp").rlike(r"\A[0-9]{4}_[0-9]{5,}\z"), F.lit(False))
    records = records.withColumn("current", F.when(readable, keys.remap_division("vsp")))
    named = records.where(F.col("dep_id").isNotNull() & F.col("current").isNotNull()).groupBy("dep_id", "current").agg(F.count(F.lit(1)).alias("n"))
    main = named.groupBy("dep_id").agg(F.max_by("current", "n").alias("main"), F.max("n").alias("most"), F.sum("n").alias("all"))
    main = main.where(F.col("most") * 2 > F.col("all")).select("dep_id", "main")
    wrong = records.where(~F.col("vsp").eqNullSafe(F.col("current")) | F.col("vsp").isNull())
    how = F.when(F.col("current").isNotNull(), "division").when(F.col("main").isNotNull(), "department").otherwise("unknown")
    return wrong.join(main, "dep_id", "left").select("feed", "id", "dep_id", "vsp", F.coalesce("current", "main").alias("vsp_repaired"), how.alias("how"))


def repair_outlet_keys(store: TableStore) -> DataFrame:
    """Put the right outlets into the stored orders and deliveries; returns what was wrong.

    The findings are stored as ``outlet_repairs`` first, so that they outlive the repair."""
    tables = {"orders": store.read("orders"), "deliveries": store.read("deliveries")}
    store.write("outlet_repairs", outlet_repairs(tables["orders"], tables["deliveries"]))
    repairs = store.read("outlet_repairs", _REPAIRS)
    for name, table in tables.items():
        right = repairs.where((F.col("feed") == name) & F.col("vsp_repaired").isNotNull()).select("id", "vsp_repaired")
        store.upsert(name, table.join(right, "id").withColumn("vsp", F.col("vsp_repaired")).select(*table.columns), ["id"])
    return repairs
