"""Hard negatives: rows of another label that are nearly as close to an anchor as a row of its own label.

Vectors are rotated and described by one-bit codes.  The first code holds the signs of the components, each
further one the signs of what the codes before leave over; how far the vector reaches along each code is
stored with it.  Counting equal bits estimates an inner product, and by the Cauchy-Schwarz inequality the
error is at most the product of the lengths of what is left over.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.llm.scratch import written
from outletflow.llm.vector_scan import best_products, pack_vectors


class CodeScreen:
    """Bounds of inner products from ``codes`` one-bit codes of a vector and ``query_codes`` of a query."""

    def __init__(self, codes: int = 3, query_codes: int = 4, seed: int = 7):
        self.codes, self.query_codes, self.seed = codes, query_codes, seed
        self.rotations: dict[int, np.ndarray] = {}

    def rotation(self, size: int) -> np.ndarray:
        if size not in self.rotations:
            self.rotations[size] = np.linalg.qr(np.random.default_rng(self.seed).normal(size=(size, size)))[0]
        return self.rotations[size]

    def describe(self, values: np.ndarray, asked: bool) -> list[tuple[np.ndarray, ...]]:
        """Bits, reach along each code, and the lengths of the vector, of its coded part and of what is left over."""
        whole = left = values @ self.rotation(values.shape[1])
        bits, reach = [], []
        for _ in range(self.query_codes if asked else self.codes):
            up = left > 0
            along = np.abs(left).mean(axis=1)
            left = left - np.where(up, along[:, None], -along[:, None])
            bits.append(np.packbits(np.pad(up, ((0, 0), (0, -up.shape[1] % 64))), axis=1).view(np.uint64))
            reach.append(along)
        lengths = np.sqrt(np.stack([(x**2).sum(axis=1) for x in (whole, whole - left, left)], axis=1))
        return [(np.stack(bits, axis=1), np.stack(reach, axis=1).astype(np.float32), lengths, np.full(len(left), values.shape[1]))]

    def bounds(self, asked: tuple[np.ndarray, ...], held: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        (bits, reach, lengths, size), (codes, along, others, _) = asked, held
        estimate = np.zeros((len(bits), len(codes)), np.float32)
        for j in range(codes.shape[1]):
            part = np.zeros_like(estimate)
            for i in range(bits.shape[1]):
                unequal = np.bitwise_count(bits[:, i, None, 0] ^ codes[None, :, j, 0])
                for word in range(1, bits.shape[2]):
                    unequal = unequal + np.bitwise_count(bits[:, i, None, word] ^ codes[None, :, j, word]).astype(np.uint16)
                part += reach[:, i, None] * (size[0] - 2 * unequal.astype(np.float32))
            estimate += along[:, j] * part
        (length, _, rest), (whole, coded, left_over) = lengths.T[:, :, None], others.T
        error = (rest * coded + length * left_over + 1e-5 * length * whole).astype(np.float32)
        return estimate - error, estimate + error


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
    scale: int = 256, id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the nearest other rows of its label, by the inner product of components
    ``floor(scale * x)``.  For each of them the result has the nearest rows of other labels whose score is
    within ``percent`` of the positive's; ties go to the smaller id.  A positive without such rows, or with
    a negative score, has none.  Rows without an id or a label, null or empty vectors, and those with a
    null, non-finite or (after scaling) 2^24 or larger component take no part.  Of rows that share an id
    only the one with the greatest label and components counts."""

    def rows(table: DataFrame) -> DataFrame:
        return table.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("vector"))

    held, asked = pack_vectors(rows(vectors), scale), rows(anchors)
    near = written(best_products(held, asked, scale, positives, CodeScreen, same_label=True).select("id", F.col("vec_id").alias("of"), F.col("score").alias("positive_score")))
    limits = {c: F.lit(p) * F.col("positive_score") for c, p in zip(("low", "high"), percent, strict=True)}
    pairs = asked.join(near, "id").withColumns(limits)
    pairs = pairs.withColumns({"low": F.expr("(low + pmod(-low, 100)) div 100"), "high": F.expr("(high - pmod(high, 100)) div 100")})
    found = best_products(held, pairs, scale, negatives, CodeScreen, same_label=False)
    return found.join(near, ["id", "of"]).select(
        F.col("id").alias("anchor_id"), F.col("of").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
