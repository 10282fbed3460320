"""The most similar word set of another table, without comparing all pairs.

Two sets that share most of their words also share one of their few rarest words, so sets only meet
through those: of ``n`` words the first ``n - ceil(t n) + 1`` in an order that puts rare words first.
Equal sets are compared once.  A word that every set holds comes last in the order and brings no sets
together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are counted by hash in a table of fixed size; any order gives the right result.
WORD_BUCKETS = 1 << 16


def text_words(text: Column | str) -> Column:
    """The distinct runs of letters and digits of a text, lower-cased and sorted; empty for text without any."""
    c = F.col(text) if isinstance(text, str) else text
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def _rare_first(sets: DataFrame, words: str) -> Column:
    """``words`` from rare to frequent; words as frequent as each other by their text."""

    def bucket(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")

    frequency = bytearray(WORD_BUCKETS)
    for row in sets.select(F.explode(words).alias("word")).groupBy(bucket(F.col("word")).alias("bucket")).count().collect():
        frequency[row["bucket"]] = min(255, round(6 * math.log2(row["count"] + 1)))
    table = F.lit(bytes(frequency))
    ranked = F.array_sort(F.transform(words, lambda w: F.struct(F.substring(table, bucket(w) + 1, F.lit(1)).alias("n"), w.alias("w"))))
    return F.transform(ranked, lambda s: s["w"])


def most_similar(left: DataFrame, right: DataFrame, words: str, labels: Sequence[str], at_least: float) -> DataFrame:
    """``left`` with the ``labels`` of the most similar row of ``right`` and their ``similarity``.

    Both tables have an array ``words`` of distinct texts.  Similarity is the number of words in both sets
    divided by the number in either.  Ties go to the smallest labels in their order.  Where nothing reaches
    ``at_least`` (above 0), or a row has no words, labels and similarity are NULL.
    """
    asked = left.where(F.size(words) > 0).select(F.col(words).alias("_words")).distinct()
    known = right.where(F.size(words) > 0).groupBy(F.col(words).alias("_known")).agg(F.min(F.struct(*labels)).alias("_label"))
    both = asked.unionByName(known.select(F.col("_known").alias("_words")))
    ordered = _rare_first(both, "_words")

    def by_rare_words(sets: DataFrame, column: str, name: str) -> DataFrame:
        size = F.size(column)
        # Rounding must not shorten the prefix: ceil(0.7 * 10) is 7 only without its last bits.
        prefix = F.slice(ordered, F.lit(1), size - F.ceil(size * F.lit(at_least) - F.lit(1e-9)).cast("int") + 1)
        keyed = sets.withColumn("_words", F.col(column)).withColumn(name, prefix)
        return keyed.drop(*{"_words"} - {column}).withColumn("_word", F.explode(name))

    pairs = by_rare_words(asked, "_words", "_rare").join(by_rare_words(known, "_known", "_known_rare"), "_word")
    # A pair that shares several rare words counts at the first one only.
    pairs = pairs.where(F.element_at(F.array_intersect("_rare", "_known_rare"), 1) == F.col("_word"))
    common = F.size(F.array_intersect("_words", "_known"))
    similarity = common / (F.size("_words") + F.size("_known") - common)
    best = (
        pairs.withColumn("similarity", similarity)
        .where(F.col("similarity") >= at_least)
        .groupBy("_words")
        .agg(F.min(F.struct((-F.col("similarity")).alias("far"), "_label")).alias("_best"))
    )
    return left.join(best, left[words] == best["_words"], "left").select(
        *[left[c] for c in left.columns],
        *[F.col(f"_best._label.{c}").alias(c) for c in labels],
        (-F.col("_best.far")).alias("similarity"),
    )
