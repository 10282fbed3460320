"""How outlets of the network stand in for each other: by address, on days off and with their stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from ..functions.keys import py_strip
from ..operators.follow import first_stop
from ..operators.running import total_before
from ..operators.similar import most_similar, text_words
from .branches import NEW_OUTLET_SUFFIX, nearest_outlet_links, plan_keyed
from .hours import DAY_OFF
from .ledger import DEC
from .stock import COVER_WINDOW_DAYS, closing_and_recent_sales

# Addresses with this share of common words are taken to be the same place.
ADDRESS_SIMILARITY = 0.7
# Planned action of an outlet that closes for good.
CLOSING = "закрытие"
# SIM cards of one delivered pack.
PACK = 100


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct outlet keys of the registry rows that have a code."""
    return registry.where(F.col("vsp_code").isNotNull()).select(keys.key_from_fixed_width("vsp_code").alias("vsp_mod")).distinct()


def nearest_links(registry: DataFrame) -> DataFrame:
    """Each outlet's nearest declared neighbour: ``vsp_mod, near_mod, dist``; unknown distances count as farthest."""
    nearest = F.min(F.struct(F.col("dist").isNull().alias("unknown"), "dist", "near_mod")).alias("n")
    return nearest_outlet_links(registry).groupBy("vsp_mod").agg(nearest).select("vsp_mod", "n.near_mod", "n.dist")


def branch_address_matches(plan: DataFrame, registry: DataFrame, at_least: float = ADDRESS_SIMILARITY) -> DataFrame:
    """For plan outlets whose code the registry doesn't know, the registry entry with the most similar address.

    Wrong and missing codes are mended by hand from this list.  Case, punctuation and word order don't count.
    """
    unknown = plan_keyed(plan).join(registry_keys(registry), "vsp_mod", "left_anti")
    addresses = unknown.select("vsp_mod", F.coalesce("fact_address", "ul_address").alias("address")).distinct()
    known = registry.select(keys.key_from_fixed_width("vsp_code").alias("reg_vsp"), F.col("ul_address").alias("reg_address"))
    found = most_similar(
        addresses.withColumn("words", text_words("address")), known.withColumn("words", text_words("reg_address")),
        "words", ["reg_vsp", "reg_address"], at_least,
    )
    return found.select("vsp_mod", "address", "reg_vsp", "reg_address", "similarity")


def nearest_open_outlet(schedule: DataFrame, registry: DataFrame, checkpoint_dir: str | None = None) -> DataFrame:
    """For every closed outlet and holiday, the first open outlet along the declared nearest-outlet links.

    Without one, because the links end or go in a circle, ``open_vsp`` and what follows from it are NULL.
    """
    hours = F.lower(py_strip("worktime"))
    open_hours = (
        schedule.where(hours.isNotNull() & ~hours.isin("", DAY_OFF))
        .groupBy(F.concat(keys.pad_code("gosb", 4), F.lit("_"), keys.pad_code("vsp", 5)).alias("open_vsp"), "dt")
        .agg(F.min("worktime").alias("worktime"))
    )
    # A holiday period has few days, however many outlets it lists.
    days = sorted(row["dt"] for row in schedule.select("dt").where(F.col("dt").isNotNull()).distinct().collect())
    outlets = registry_keys(registry).join(nearest_links(registry), "vsp_mod", "left")
    reached = first_stop(
        outlets.select(F.col("vsp_mod").alias("node"), F.col("near_mod").alias("next"), F.col("dist").alias("length")),
        open_hours.select(F.col("open_vsp").alias("node"), "dt"), days, checkpoint_dir,
    ).select(F.col("node").alias("vsp_mod"), "dt", F.col("stop").alias("open_vsp"), "hops", F.col("length").alias("dist"))
    closed = outlets.select("vsp_mod", F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>")).alias("dt")).join(
        open_hours.select(F.col("open_vsp").alias("vsp_mod"), "dt"), ["vsp_mod", "dt"], "left_anti"
    )
    return closed.join(reached, ["vsp_mod", "dt"], "left").join(open_hours, ["open_vsp", "dt"], "left").select(
        "vsp_mod", "dt", "open_vsp", "hops", "dist", "worktime"
    )


def restocking_plan(
    ledger: DataFrame, registry: DataFrame, end: dt.date, window_days: int = COVER_WINDOW_DAYS, pack: int = PACK, checkpoint_dir: str | None = None,
) -> DataFrame:
    """For each outlet whose stock won't last another ``window_days`` days: what its nearest outlet can send, and what has to be delivered.

    A donor keeps what it needs for itself and serves the outlets that name it from near to far.
    """
    stock = closing_and_recent_sales(ledger, end, window_days).where(F.col("vsp") != "").select(
        "vsp", "balance", F.greatest(F.coalesce("recent_sales", F.lit(0)), F.lit(0)).cast("bigint").alias("demand")
    )
    short = (
        stock.where(F.col("demand") > F.col("balance"))
        .withColumn("short", F.ceil(F.col("demand") - F.col("balance")).cast("bigint"))
        .join(nearest_links(registry).select(F.col("vsp_mod").alias("vsp"), F.col("near_mod").alias("donor"), "dist"), "vsp", "left")
    )
    spare = stock.where(F.col("balance") > F.col("demand")).select(
        F.col("vsp").alias("donor"), F.floor(F.col("balance") - F.col("demand")).cast("bigint").alias("spare")
    )
    asking = short.join(spare, "donor").withColumn("unknown", F.col("dist").isNull())
    queued = total_before(asking, "donor", ["unknown", "dist", "vsp"], "short", "before", checkpoint_dir)
    moved = queued.select("vsp", F.greatest(F.least("short", F.col("spare") - F.col("before")), F.lit(0)).alias("moved"))
    known = registry_keys(registry).select(F.col("vsp_mod").alias("vsp"), F.lit(True).alias("in_registry"))
    served = short.join(moved, "vsp", "left").withColumn("moved", F.coalesce("moved", F.lit(0)).cast("bigint"))
    return served.join(known, "vsp", "left").select(
        "vsp", F.col("balance").cast(DEC).alias("balance"), "demand", "short", "donor", "moved",
        (F.ceil((F.col("short") - F.col("moved")) / F.lit(pack)) * pack).cast("bigint").alias("to_deliver"),
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
    )


def closure_impact(plan: DataFrame, registry: DataFrame, expense: DataFrame, days: int = 365, checkpoint_dir: str | None = None) -> DataFrame:
    """Which outlets take over the customers of outlets planned to close, and the SIM sales that come with them.

    Customers go to the first outlet along the declared nearest-outlet links that stays open.  Outlets with
    no such neighbour are listed in a row without ``vsp``.  Sales are those of the last ``days`` days.
    """
    action = F.lower(py_strip("actions"))
    closing = plan_keyed(plan).where((action == CLOSING) & ~F.col("vsp_mod").endswith(NEW_OUTLET_SUFFIX)).select("vsp_mod").distinct()
    last = expense.agg(F.max("dt")).first()[0] or dt.date.max
    recent = expense.where(F.col("dt") > F.lit(last - dt.timedelta(days=days))).groupBy("vsp").agg(F.sum("expense_cnt").alias("sales"))
    links = nearest_links(registry).join(closing, "vsp_mod")
    open_ = links.select(F.col("near_mod").alias("vsp_mod")).distinct().join(closing, "vsp_mod", "left_anti")
    taken = first_stop(
        links.select(F.col("vsp_mod").alias("node"), F.col("near_mod").alias("next"), F.col("dist").alias("length")),
        open_.select(F.col("vsp_mod").alias("node"), F.lit(last).alias("dt")), [last], checkpoint_dir,
    ).select(F.col("node").alias("vsp_mod"), F.col("stop").alias("taker"))
    moved = closing.join(taken, "vsp_mod", "left").join(recent.withColumnRenamed("vsp", "vsp_mod"), "vsp_mod", "left")
    totals = moved.groupBy(F.col("taker").alias("vsp")).agg(
        F.array_sort(F.collect_list("vsp_mod")).alias("closing"), F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales_added")
    )
    own = F.when(F.col("vsp").isNotNull(), F.coalesce("sales", F.lit(0))).cast("bigint").alias("sales")
    return totals.join(recent, "vsp", "left").select("vsp", "closing", own, "sales_added")
