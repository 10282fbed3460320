"""Exact search for the largest inner products, with bounds from segment statistics.

Each vector is cut into segments.  Within a segment of ``n`` components with means ``m`` and ``m'`` and
deviations ``s`` and ``s'`` the squared distance is at least ``n ((m - m')² + (s - s')²)``, which is the
same as an inner product of at most ``n (m m' + s s')``.  Long segments give a coarse bound, short ones a
fine bound.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.llm.vector_scan import best_products, pack_vectors


class SegmentScreen:
    """Upper bounds of inner products from the means and deviations of ever shorter segments."""

    def __init__(self, lengths: Sequence[int] = (32, 8, 2)):
        self.lengths = lengths

    def describe(self, values: np.ndarray, asked: bool) -> list[tuple[np.ndarray, ...]]:
        values = values.astype(np.float64)
        reach = np.sqrt((values**2).sum(axis=1))
        levels = []
        for length in self.lengths:
            starts = np.arange(0, values.shape[1], length)
            sizes = np.diff(np.append(starts, values.shape[1]))
            sums = np.add.reduceat(values, starts, axis=1)
            rest = np.maximum(np.add.reduceat(values**2, starts, axis=1) - sums**2 / sizes, 0)
            levels.append((np.append(sums / np.sqrt(sizes), np.sqrt(rest), axis=1).astype(np.float32), reach))
        return levels

    def bounds(self, asked: tuple[np.ndarray, ...], held: tuple[np.ndarray, ...]) -> tuple[None, np.ndarray]:
        """Single precision can be off by a share of the lengths' product, which is added."""
        (mine, reach), (theirs, others) = asked, held
        slack = 4e-7 * (mine.shape[1] + 8) * reach * others.max(initial=0)
        return None, mine @ theirs.T + slack.astype(np.float32)[:, None]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the largest inner product.

    Components count as ``floor(scale * x)``, so scores are whole numbers and exact; ties go to the smaller
    id.  A query isn't its own neighbour.  Vectors without an id, null or empty vectors, and those with a
    null, non-finite or (after scaling) 2^24 or larger component take no part.  Vectors are compared with
    those of as many components.  Of rows that share an id only the one with the greatest components counts."""

    def rows(table: DataFrame) -> DataFrame:
        return table.select(F.col(id).alias("id"), F.lit(0).alias("label"), F.col(embedding).alias("vector"))

    found = best_products(pack_vectors(rows(vectors), scale), rows(queries), scale, k, SegmentScreen)
    return found.select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
