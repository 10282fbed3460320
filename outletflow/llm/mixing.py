"""Mixing sources to target weights.

Sources share a word budget by weight.  No source gives more than ``max_epochs`` times its own words;
what it can't give goes to the others by weight (capped water-filling).  A source's target is made of
whole repetitions of all its documents and one fractional repetition, the first documents in a seeded
order up to the exact number of words.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletflow.llm.scratch import written
from outletflow.llm.words import word_count

SLICES = 4096
BROADCAST_SOURCES = 100_000


def fill_targets(sizes: dict, weights: dict, total: float, max_epochs: float = 2.0) -> dict:
    """Words per source: ``total`` shared by weight, none above ``max_epochs`` times its size.

    The whole is less than ``total`` only if all sources are at their limit or have no weight."""
    targets, free, left = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0}, total
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] >= max_epochs * sizes[s]}
        for s in full or free:
            targets[s] = max_epochs * sizes[s] if full else share * weights[s]
        if not full:
            break
        free -= full
        left -= sum(targets[s] for s in full)
    return targets


def _order(id: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id))


def plan_mix(sizes: DataFrame, weights: dict | None = None, total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 7, cycle: tuple = (3, 1, 2)) -> DataFrame:
    """One row per source: its size, target, whole repetitions, and where the fractional one ends.

    ``sizes`` has ``id, source, size``.  Without ``weights``, sources sorted by code point (null last)
    weigh ``cycle`` in turn.  The driver handles one row per source, and no row per document."""
    totals = {r["source"]: r["size"] for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    weights = weights or {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    targets = fill_targets(totals, weights, total_share * sum(totals.values()), max_epochs)
    rows = []
    for s in names:
        whole, words = divmod(round(targets[s]), totals[s]) if totals[s] else (0, 0)
        rows.append((s, totals[s], targets[s], whole, words))
    # An Arrow table needs no Python workers to become rows.
    columns = {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "whole": pa.int64(), "words": pa.int64()}
    values = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(columns.values())]
    plan = sizes.sparkSession.createDataFrame(pa.Table.from_arrays(values, list(columns)))

    # The seeded order is cut into slices; only the slice in which the fractional repetition ends is sorted.
    order = F.col("order")
    placed = sizes.select("source", "size", _order("id", seed).alias("order")).withColumn("slice", F.shiftright("order", 64 - int(math.log2(SLICES))))
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    small = F.broadcast if len(names) <= BROADCAST_SOURCES else (lambda df: df)
    goals = small(plan.select(F.col("source").alias("s"), "words"))
    ends = slices.withColumn("before", before).join(goals, F.col("source").eqNullSafe(F.col("s")))
    ends = ends.where("before <= words and words < before + slice_size").select("s", F.col("slice").alias("end_slice"), "before", "words")
    inside = placed.join(small(ends), F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("end_slice")))
    tied = inside.groupBy("s", "order", "before", "words").agg(F.sum("size").alias("size"))
    until = F.col("before") + F.sum("size").over(Window.partitionBy("s").orderBy(order)) - F.col("size")
    last = tied.withColumn("until", until).where("until <= words and words < until + size")
    last = last.select("s", F.col("order").alias("last"), (F.col("words") - F.col("until")).alias("rest"))
    return written(plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "words"))


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7, **settings) -> DataFrame:
    """``id, source, size, source_size, target, taken`` for each row of ``docs``.

    ``size`` is the number of words (0 for null texts) and ``taken`` the words that the mix takes from
    the row, repetitions counted.  Rows that repeat an id in a source are taken alike.  A null source is
    a source of its own.  ``settings`` are those of ``plan_mix``; the same seed gives the same mix."""
    sizes = written(docs.select(F.col(id).alias("id"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size")))
    return _taken(sizes, plan_mix(sizes, seed=seed, **settings), seed).select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", "taken")


def _taken(sizes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Adds the plan and ``partial``, the words of the fractional repetition, to rows with ``id, source, size``."""
    plan = plan.withColumnRenamed("source", "s")
    order = _order("id", seed)
    partial = F.when(order < F.col("last"), F.col("size")).when(order == F.col("last"), F.least("rest", "size")).otherwise(0)
    joined = sizes.join(plan, F.col("source").eqNullSafe(F.col("s"))).withColumn("partial", partial)
    return joined.withColumn("taken", F.col("whole") * F.col("size") + F.col("partial")).drop("s")


def mixed_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it, with all their columns.

    The document in which a source's fractional repetition ends is cut after the last word taken.
    Documents without words are kept once."""
    words = word_count(F.col(text))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id).alias("id"), F.col(source).cast("string").alias("source"), words.alias("size"), F.col(text).alias("text"))
    sizes = written(rows.select("id", "source", "size"))
    taken = _taken(rows, plan_mix(sizes, seed=seed, **settings), seed)
    copies = F.when(F.col("size") == 0, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.concat(F.array_repeat("size", F.col("whole").cast("int")), F.when(F.col("partial") > 0, F.array("partial")).otherwise(F.array().cast("array<bigint>")))
    )
    word_ends = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", -1)
    cut = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(word_ends, 1, F.col("words").cast("int")), "")).otherwise(F.col("text"))
    return taken.withColumn("words", F.explode(copies)).select(*(cut.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))
