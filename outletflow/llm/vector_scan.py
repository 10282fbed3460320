"""Exact search for the largest integer inner products, one block of vectors against one block of queries.

A screen gives cheap bounds of the products of a block; only pairs that can still matter are multiplied
out.  Each query first meets about the square root of all blocks.  The worst of its best products there
is the least that the other blocks have to beat, so they return few rows however many blocks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletflow.llm.scratch import written
from outletflow.llm.words import per_batch

#: Rows of a block.  There are at least ``LEAST_BLOCKS`` blocks of vectors, so that all cores have work.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK, LEAST_BLOCKS = 1 << 20, 1 << 19, 16
#: Vectors with a component of this size are treated like those with infinite ones; all others have exact products.
TOO_LARGE = 1 << 24
#: Queries and vectors that are compared at a time.
_QUERIES, _VECTORS = 512, 4096
_LAST_ID = np.iinfo(np.int64).max

_HELD = {"id": np.int64, "label": np.int64}
_ASKED = _HELD | {"of": np.int64, "low": np.int64, "low_id": np.int64, "high": np.int64}


class Screen(Protocol):
    """Bounds of inner products, coarse ones first."""

    def describe(self, values: np.ndarray, asked: bool) -> list[tuple[np.ndarray, ...]]:
        """For each level what its bounds need to know of the vectors; every array has a row per vector."""

    def bounds(self, asked: tuple[np.ndarray, ...], held: tuple[np.ndarray, ...]) -> tuple[np.ndarray | None, np.ndarray]:
        """The least and the greatest value that each product can have; no array where there is no lower bound."""


def packed(rows: DataFrame, scale: int, columns: Sequence[str]) -> DataFrame:
    """Vectors as ``floor(scale * x)`` in few wide rows: one per batch, ``part`` and number of components.

    ``rows`` has ``part``, ``vector`` and the whole-number ``columns``.  Rows with a null in one of these,
    an empty vector, or a null, non-finite or too large component are left out."""

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = batch["vector"]
        sizes = np.diff(vectors.offsets.to_numpy())
        starts = vectors.offsets.to_numpy()[:-1] - vectors.offsets[0].as_py()
        with np.errstate(all="ignore"):
            whole = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        wrong = np.append(0, np.cumsum(~(np.abs(whole) < TOO_LARGE)))
        good = np.flatnonzero((sizes > 0) & (wrong[starts + sizes] == wrong[starts]))
        part = batch["part"].to_numpy()
        out = []
        for size, at in np.unique(np.stack([sizes[good], part[good]], axis=1), axis=0):
            own = good[(sizes[good] == size) & (part[good] == at)]
            values = whole[starts[own][:, None] + np.arange(size)]
            kind = next(np.dtype(t) for t in ("i1", "i2", "i4") if np.abs(values + 0.5).max() < np.iinfo(t).max + 1)
            out.append((size, at, kind.itemsize, values.astype(kind).tobytes(), *(batch[c].to_numpy()[own].tobytes() for c in columns)))
        names = ["size", "part", "width", "vectors", *columns]
        kinds = [pa.int32()] * 3 + [pa.binary()] * (len(columns) + 1)
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names)

    usable = rows.select("part", F.col("vector").cast("array<double>").alias("vector"), *[F.col(c).cast("bigint").alias(c) for c in columns]).dropna()
    return usable.mapInArrow(per_batch(pack), "size int, part int, width int, vectors binary, " + ", ".join(f"{c} binary" for c in columns))


def _unpacked(table: pa.Table, columns: Sequence[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    size = table["size"][0].as_py()
    rows = zip(table["vectors"].to_pylist(), table["width"].to_pylist(), strict=True)
    parts = [np.frombuffer(blob, f"i{width}").reshape(-1, size) for blob, width in rows]
    return np.concatenate(parts), {c: np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in columns}


def _taken(values: np.ndarray, columns: dict, rows: np.ndarray) -> tuple[np.ndarray, dict]:
    return values[rows], {c: x[rows] for c, x in columns.items()}


def _one_per_id(values: np.ndarray, columns: dict, keys: Sequence[str]) -> tuple[np.ndarray, dict]:
    """Of rows with equal ``keys`` the one with the greatest label and components, in the order of the keys."""
    order = np.lexsort([columns[c] for c in reversed(keys)])
    same = np.all([columns[c][order][1:] == columns[c][order][:-1] for c in keys], axis=0)
    if same.any():
        order = np.lexsort([*values.T[::-1], columns["label"], *(columns[c] for c in reversed(keys))])
        order = order[np.append(~same, True)]
    return _taken(values, columns, order)


def _without_surplus(values: np.ndarray, columns: dict, most: int) -> tuple[np.ndarray, dict]:
    """Of equal vectors with one label only those with the ``most`` smallest ids; others can't be among the best."""
    factors = np.random.default_rng(1).integers(1, 1 << 62, values.shape[1] + 1, np.int64)
    code = columns["label"] * factors[-1]
    for x, factor in zip(values.T, factors, strict=False):
        code = code + x.astype(np.int64) * factor
    order = np.lexsort((columns["id"], code))
    before, after = order[:-1], order[1:]
    again = np.flatnonzero(code[before] == code[after])
    again = again[(columns["label"][before[again]] == columns["label"][after[again]]) & (values[before[again]] == values[after[again]]).all(axis=1)]
    first = np.arange(len(order))
    first[again + 1] = 0
    place = np.arange(len(order)) - np.maximum.accumulate(first)
    return _taken(values, columns, np.sort(order[place < most]))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole-number vectors, exactly: in the smallest type that holds every sum."""
    largest = int(np.abs(left.astype(np.int64)).max()) * int(np.abs(right.astype(np.int64)).max()) * left.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


class _Best:
    """The ``k`` best products of some queries so far, and what a further one must beat."""

    def __init__(self, asked: dict[str, np.ndarray], chunk: slice, k: int):
        self.chunk, self.k = chunk, k
        self.low, self.low_id, self.high = (asked[c][chunk].copy() for c in ("low", "low_id", "high"))
        self.rows, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        better = (scores > self.low[rows]) | ((scores == self.low[rows]) & (ids < self.low_id[rows]))
        if not better.any():
            return
        rows, ids, scores = (np.append(old, new[better]) for old, new in ((self.rows, rows), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = place == self.k - 1
        self.low[rows[last]], self.low_id[rows[last]] = scores[last], ids[last]
        self.rows, self.ids, self.scores = (x[place < self.k] for x in (rows, ids, scores))


def _compare(asked: pa.Table, held: pa.Table, k: int, screen: Screen, same_label: bool | None) -> pa.Table:
    """``id, of, vec_id, score`` of the best products of a block of queries with a block of vectors."""
    if not asked.num_rows or not held.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("id", "of", "vec_id", "score")})
    queries, ask = _one_per_id(*_unpacked(asked, _ASKED), ["id", "of"])
    vectors, have = _without_surplus(*_one_per_id(*_unpacked(held, _HELD), ["id"]), k + 1)
    bests = [_Best(ask, slice(start, start + _QUERIES), k) for start in range(0, len(queries), _QUERIES)]
    for at in range(0, len(vectors), _VECTORS):
        some, ids, labels = (x[at : at + _VECTORS] for x in (vectors, have["id"], have["label"]))
        levels = screen.describe(some, asked=False)
        for best in bests:
            asking = ask["id"][best.chunk]
            # A query that asks several times is compared once.
            _, first, every = np.unique(asking, return_index=True, return_inverse=True)
            own = queries[best.chunk][first]
            unlike = ask["label"][best.chunk][:, None] != labels
            open_ = np.ones(unlike.shape, bool) if same_label is None else unlike != same_label
            place = np.minimum(np.searchsorted(ids, asking), len(ids) - 1)
            open_[np.arange(len(asking)), place] &= ids[place] != asking
            low, high = best.low[:, None], best.high[:, None]
            columns = np.arange(len(ids))
            for mine, theirs in zip(screen.describe(own, asked=True), levels, strict=True):
                least, most = screen.bounds(mine, tuple(x[columns] for x in theirs))
                open_ &= most[every] >= low
                if least is not None:
                    open_ &= least[every] <= high
                wanted = open_.any(axis=0)
                columns, open_ = columns[wanted], open_[:, wanted]
            if not len(columns):
                continue
            scores = products(own, some[columns])[every]
            open_ &= (scores >= low) & (scores <= high)
            if open_.sum() > 4 * k * len(asking) and len(columns) > k:
                # Early on nearly all products beat the best so far: find the k-th best of each query first.
                reached = np.where(open_, scores, -np.inf)
                open_ &= reached >= np.partition(reached, -k, axis=1)[:, -k][:, None]
            row, column = np.nonzero(open_)
            best.add(row, ids[columns[column]], scores[row, column].astype(np.int64))
    found = {c: [ask[c][best.chunk][best.rows] for best in bests] for c in ("id", "of")}
    found |= {"vec_id": [best.ids for best in bests], "score": [best.scores for best in bests]}
    return pa.table({c: np.concatenate(x) for c, x in found.items()})


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query with their ``rank``; ties go to the smaller id."""
    order = Window.partitionBy("id", "of").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def pack_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """The vectors ``id, label, vector`` dealt to blocks by their ids and written once, and the number of blocks."""
    blocks = max(LEAST_BLOCKS, -(-vectors.count() // VECTORS_PER_BLOCK))
    return written(packed(vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), scale, list(_HELD))), blocks


def best_products(
    vectors: tuple[DataFrame, int], queries: DataFrame, scale: int, k: int, screen: Callable[[], Screen], same_label: bool | None = None,
) -> DataFrame:
    """``id, of, rank, vec_id, score``: the ``k`` largest products of each query, ties to the smaller id.

    ``vectors`` comes from ``pack_vectors``.  ``queries`` has ``id, label, vector``, and may have ``of`` to
    tell several searches of one query apart, and ``low`` and ``high``, the least and the greatest product
    wanted.  With ``same_label`` only vectors of the query's label count, or only those of other labels."""
    held, blocks = vectors
    defaults = {"of": F.lit(0), "low": F.lit(-(1 << 62)), "high": F.lit(1 << 62)}
    asks = queries.withColumns({c: x for c, x in defaults.items() if c not in queries.columns})
    sides = -(-max(asks.count(), 1) // QUERIES_PER_BLOCK)
    asks = asks.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(sides)).cast("int"))

    def search(asked: DataFrame, first: int, last: int) -> DataFrame:
        left = packed(asked, scale, list(_ASKED)).withColumnRenamed("part", "side").withColumn("part", F.explode(F.sequence(F.lit(first), F.lit(last - 1))))
        right = held.where(F.col("part").between(first, last - 1)).withColumn("side", F.explode(F.sequence(F.lit(0), F.lit(sides - 1))))
        cell = ["size", "side", "part"]
        pairs = left.groupBy(*cell).cogroup(right.groupBy(*cell))
        return pairs.applyInArrow(lambda a, b: _compare(a, b, k, screen(), same_label), "id bigint, of bigint, vec_id bigint, score bigint")

    opening = int(np.ceil(blocks**0.5))
    found = written(ranked(search(asks.withColumn("low_id", F.lit(_LAST_ID)), 0, opening), k))
    reached = found.where(F.col("rank") == k).select("id", "of", F.col("score").alias("reached"), F.col("vec_id").alias("low_id"))
    further = asks.join(reached, ["id", "of"], "left").withColumns({"low": F.coalesce("reached", "low"), "low_id": F.coalesce("low_id", F.lit(_LAST_ID))})
    return ranked(found.drop("rank").unionByName(search(further, opening, blocks)), k).select("id", "of", "rank", "vec_id", "score")
