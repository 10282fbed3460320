"""Follow links from node to node until a node where they may stop.

Every node has at most one link, so all chains are followed at once by pointer doubling: each round a node
that hasn't arrived takes over how far the node it points to has come.  After ``r`` rounds every stop up to
``2^r`` links away is found.  If a round finds none, no later one can: the nodes left over run into a cycle
or a dead end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import ensure_checkpoint_dir


def first_stop(links: DataFrame, stops: DataFrame, days: Sequence[dt.date], checkpoint_dir: str | None = None) -> DataFrame:
    """``links(node, next, length)`` and ``stops(node, dt)`` -> ``(node, dt, stop, hops, length)``.

    One row for each node with a link, and each of ``days`` on which it is no stop itself: the first stop of
    that day along its links, the number of links to it and their total length (NULL if one is NULL).  All
    three are NULL if the links end or go in a circle before a stop.  ``links`` has one row per node.
    """
    ensure_checkpoint_dir(links, checkpoint_dir)
    stops = stops.select("node", "dt").distinct()
    calendar = F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>"))
    at_stop = stops.select(F.col("node").alias("next"), "dt", F.lit(True).alias("arrived"))
    state = (
        links.where(F.col("next").isNotNull())
        .withColumn("dt", calendar)
        .join(stops, ["node", "dt"], "left_anti")
        .join(at_stop, ["next", "dt"], "left")
        .select("node", "dt", "next", F.lit(1).alias("hops"), "length", F.coalesce("arrived", F.lit(False)).alias("arrived"))
        .checkpoint()
    )
    found, before = state.where("arrived").count(), 0
    while found > before:
        ahead = state.select(
            F.col("node").alias("next"), "dt", F.col("next").alias("beyond"), F.col("hops").alias("more"),
            F.col("length").alias("further"), F.col("arrived").alias("there"),
        )
        moved = (
            state.where(~F.col("arrived") & F.col("next").isNotNull())
            .join(ahead, ["next", "dt"], "left")
            .select("node", "dt", F.col("beyond").alias("next"), (F.col("hops") + F.col("more")).alias("hops"),
                    (F.col("length") + F.col("further")).alias("length"), F.coalesce("there", F.lit(False)).alias("arrived"))
        )
        # A checkpoint per round keeps the lineage short; a lost executor costs one round.
        state = state.where(F.col("arrived") | F.col("next").isNull()).unionByName(moved).checkpoint()
        found, before = state.where("arrived").count(), found
    return state.select("node", "dt", *[F.when(F.col("arrived"), F.col(c)).alias(name) for c, name in (("next", "stop"), ("hops", "hops"), ("length", "length"))])
