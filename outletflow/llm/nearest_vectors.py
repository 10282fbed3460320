"""Approximate nearest neighbours by inner product, over balanced posting lists.

The space is split into lists of about equal size.  A vector near a border is in several lists.  The
lists' centroids form a graph that each worker searches in memory, and a query reads the lists with the
nearest centroids.  How many it takes depends on the data and grows with the table, so it is measured: a
few queries are compared with all vectors.  The nearest lists are read first: the last of the best found
there is the least that vectors of the other lists have to reach, so most of those return nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletflow.llm.scratch import written
from outletflow.llm.words import per_batch

MAX_LISTS = 16_384


@dataclass(frozen=True)
class Lists:
    """Centroids of lists of about equal size, and their neighbours in the graph.

    Vectors get one more component that brings all to the same length, so that the largest inner
    product is the smallest distance; ``longest`` is that length."""

    centroids: np.ndarray
    neighbours: np.ndarray
    longest: float

    def lifted(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        if queries:
            scale = self.longest / np.linalg.norm(vectors, axis=1, keepdims=True)
            return np.append(vectors * scale, np.zeros((len(vectors), 1)), axis=1)
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1, keepdims=True), 0)
        return np.append(vectors, np.sqrt(rest), axis=1)

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each point and their distances, nearest first.

        Best-first search for all points at once: each keeps its ``width`` best centroids and follows the
        edges of the nearest one not yet followed.  Where that would look at as many centroids as there
        are, each is looked at once instead."""
        count, width = len(self.centroids), min(width, len(self.centroids))
        squares = (self.centroids**2).sum(axis=1)
        own = (points**2).sum(axis=1)
        if width * self.neighbours.shape[1] >= count:
            far = squares - 2 * points @ self.centroids.T
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            return order, np.sqrt(np.maximum(np.take_along_axis(far, order, 1) + own[:, None], 0))
        entries = np.unique(np.linspace(0, count - 1, max(width, int(count**0.5))).astype(np.int64))
        near = squares[entries] - 2 * points @ self.centroids[entries].T
        order = np.argsort(near, axis=1, kind="stable")[:, :width]
        beam, near = entries[order], np.take_along_axis(near, order, 1)
        seen = np.zeros((len(points), count), bool)
        np.put_along_axis(seen, np.broadcast_to(entries, (len(points), len(entries))), True, 1)
        followed = np.zeros(beam.shape, bool)
        active = np.arange(len(points))
        while len(active):
            step = np.argmin(np.where(followed[active], np.inf, near[active]), axis=1)
            followed[active, step] = True
            new = self.neighbours[beam[active, step]]
            fresh = ~np.take_along_axis(seen[active], new, 1)
            seen[active[:, None], new] = True
            far = np.where(fresh, squares[new] - 2 * np.einsum("qd,qnd->qn", points[active], self.centroids[new]), np.inf)
            joined = np.append(near[active], far, axis=1)
            order = np.argsort(joined, axis=1, kind="stable")[:, :width]
            near[active] = np.take_along_axis(joined, order, 1)
            beam[active] = np.take_along_axis(np.append(beam[active], new, axis=1), order, 1)
            followed[active] = np.take_along_axis(np.append(followed[active], ~fresh, axis=1), order, 1)
            active = active[(~followed[active]).any(axis=1)]
        return beam, np.sqrt(np.maximum(near + own[:, None], 0))

    def holding(self, vectors: np.ndarray, replicas: int, border: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's place and a list that holds it."""
        near, far = self.search(self.lifted(vectors), 4 * replicas)
        take = far <= (1 + border) * far[:, :1]
        rows, places = np.nonzero(take & (np.cumsum(take, axis=1) <= replicas))
        return rows, near[rows, places]

    def read_by(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's place and one of the ``width`` lists that it reads, nearest first."""
        near = self.search(self.lifted(queries, True), max(width, 32))[0][:, :width]
        return np.repeat(np.arange(len(near)), near.shape[1]), near.reshape(-1)


def build_lists(sample: np.ndarray, lists: int, longest: float, degree: int = 24, seed: int = 3) -> Lists:
    """Splits the sample in two, at the median between two centres, until there are ``lists`` even parts."""
    empty = Lists(np.empty((0, 0)), np.empty((0, 0), np.int64), longest)
    points = empty.lifted(sample)
    random = np.random.default_rng(seed)
    parts = [np.arange(len(points))]
    while len(parts) < min(lists, len(points)):
        split = []
        for part in parts:
            if len(part) < 2:
                split.append(part)
                continue
            centres = points[random.choice(part, 2, replace=False)]
            for _ in range(8):
                side = (points[part] @ (centres[1] - centres[0])).argsort(kind="stable")
                halves = part[side[: len(part) // 2]], part[side[len(part) // 2 :]]
                centres = np.array([points[h].mean(axis=0) for h in halves])
            split += halves
        parts = split
    centroids = np.array([points[part].mean(axis=0) for part in parts])
    far = (centroids**2).sum(axis=1) - 2 * centroids @ centroids.T
    np.fill_diagonal(far, np.inf)
    near = np.argsort(far, axis=1, kind="stable")[:, : max(1, min(degree, len(parts) - 1))]
    return Lists(centroids, near, longest)


def _usable(vectors: DataFrame, id: str, embedding: str) -> DataFrame:
    value = F.col(embedding).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id).cast("bigint").alias("id"), value.alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id", "vector"])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", embedding: str = "embedding",
    list_size: int = 128, replicas: int = 4, border: float = 0.15, recall: float = 0.95, probes: int = 200, max_sample: int = 20_000,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` nearest found of each query, ties to the smaller id.

    ``score`` is the inner product in double precision.  A query isn't its own neighbour.  A vector is in
    up to ``replicas`` lists whose centroids are at most ``1 + border`` times as far as the nearest.  A query
    reads as many lists as it takes to find the share ``recall`` of the true neighbours of ``probes`` queries,
    and enough of them to hold 8 times ``k`` vectors.  Centroids come from a sample of about ``max_sample`` vectors, and there are at most 16,384.
    Vectors or queries that are null or zero, hold null or non-finite components, or lack an id take no
    part, nor do those of another dimension than most; equal rows count once."""
    data = _usable(vectors, id, embedding)
    asked = _usable(queries, id, embedding)
    common = data.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")).orderBy(F.desc("n"), "size").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if common is None:
        return data.sparkSession.createDataFrame([], result)
    same_size = F.size("vector") == common["size"]
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of any query.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    data = written(data.where(same_size).withColumn("n", smallest).where(F.col("n") <= k + 1).drop("n"))
    total = data.count()
    part = min(1.0, max_sample / total)
    sample = data.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(part * (1 << 20)) + 1).orderBy("id").toArrow()
    points = _matrix(sample["vector"])
    count = 1 << int(np.clip(np.log2(max(total / list_size, 1)), 0, np.log2(min(MAX_LISTS, max(len(points) // 8, 1)))))
    lists = build_lists(points, count, common["square"] ** 0.5)
    asked = asked.where(same_size)
    width = max(_lists_to_read(lists, data, asked, k, replicas, border, recall, probes), -(-8 * k * count // total))
    shared = data.sparkSession.sparkContext.broadcast(lists)

    first = int(np.ceil(width**0.5))

    def assign(batch: pa.RecordBatch, turn: int | None) -> pa.RecordBatch:
        """Vectors with the lists that hold them, or queries with those they read in their first or second turn."""
        values = _matrix(batch["vector"])
        chosen_rows, chosen = [], []
        for start in range(0, len(values), 1024):
            part = values[start : start + 1024]
            if turn is None:
                rows, near = shared.value.holding(part, replicas, border)
            else:
                rows, near = shared.value.read_by(part, width)
                place = np.arange(len(rows)) % (len(rows) // len(part))
                rows, near = (x[(place >= first) == bool(turn)] for x in (rows, near))
            chosen_rows.append(rows + start)
            chosen.append(near)
        rows = pa.array(np.concatenate(chosen_rows))
        others = [batch[c].take(rows) for c in batch.schema.names]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen), pa.int64()), *others], ["list", *batch.schema.names])

    def compare(asked, held):
        ids, sources = held["id"].to_numpy(), asked["id"].to_numpy()
        out = [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        if len(ids) and len(sources):
            query, at, scores = _best_of_each(sources, _matrix(asked["vector"]), ids, _matrix(held["vector"]), k)
            enough = scores >= asked["least"].to_numpy()[query]
            out = [sources[query[enough]], ids[at[enough]], scores[enough]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)

    schema = "list bigint, id bigint, vector array<double>"
    postings = data.mapInArrow(per_batch(lambda batch: assign(batch, None)), schema)

    def search(asked: DataFrame, turn: int) -> DataFrame:
        reads = asked.mapInArrow(per_batch(lambda batch: assign(batch, turn)), f"{schema}, least double")
        return reads.groupBy("list").cogroup(postings.groupBy("list")).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")

    found = written(best(search(asked.withColumn("least", F.lit(float("-inf"))), 0)))
    least = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    asked = asked.join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    return best(found.drop("rank").unionByName(search(asked, 1))).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.array(whole.flatten()).reshape(len(vectors), -1)


def _lists_to_read(lists: Lists, data: DataFrame, asked: DataFrame, k: int, replicas: int, border: float, recall: float, probes: int) -> int:
    """How many of its nearest lists a query must read to find the share ``recall`` of its neighbours.

    A sample of the queries is compared with all vectors.  Each neighbour found needs the lists up to the
    nearest one that holds it."""
    sample = asked.orderBy(F.xxhash64("id", "vector"), "id").limit(probes).toArrow()
    if not sample.num_rows or len(lists.centroids) == 1:
        return 1
    sources, queries = sample["id"].to_numpy(), _matrix(sample["vector"])

    def best(batches):
        ids, vectors = np.empty(0, np.int64), np.empty((0, queries.shape[1]))
        found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            ids, vectors = np.append(ids, batch["id"].to_numpy()), np.append(vectors, _matrix(batch["vector"]), axis=0)
            found = _best_of_each(sources, queries, ids, vectors, k)
            held, at = np.unique(found[1], return_inverse=True)
            ids, vectors, found = ids[held], vectors[held], (found[0], at, found[2])
        flat = pa.array(vectors[found[1]].reshape(-1))
        offsets = pa.array(np.arange(len(found[0]) + 1) * queries.shape[1], pa.int32())
        columns = [pa.array(found[0]), pa.array(ids[found[1]]), pa.array(found[2]), pa.ListArray.from_arrays(offsets, flat)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score", "vector"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    nearest = data.mapInArrow(best, "query bigint, id bigint, score double, vector array<double>")
    nearest = nearest.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "vector").toArrow()
    if not nearest.num_rows:
        return 1
    order = lists.search(lists.lifted(queries, True), len(lists.centroids))[0]
    place = np.argsort(order, axis=1)
    rows, holding = lists.holding(_matrix(nearest["vector"]), replicas, border)
    needed = np.full(nearest.num_rows, len(lists.centroids))
    np.minimum.at(needed, rows, place[nearest["query"].to_numpy()[rows], holding] + 1)
    return int(np.sort(needed)[int(np.ceil(recall * len(needed))) - 1])


def _best_of_each(sources: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Places of queries, places of their ``k`` best vectors, and the scores."""
    parts = [_best(i, sources[i], queries[i], ids, vectors, row, k) for start in range(0, len(queries), 256) for i, row in enumerate(queries[start : start + 256] @ vectors.T, start)]
    return [np.concatenate(x) for x in zip(*parts, strict=True)]


def _best(place: int, source: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, k: int) -> tuple:
    """The k best of a list.  Matrix products differ in the last bits by position, so the scores of all that
    could be among the best are summed anew, the same way for each vector."""
    own = ids == source
    rough = np.where(own, -np.inf, rough)
    least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
    close = np.flatnonzero((rough >= least - 1e-9 * max(1.0, abs(least)) if np.isfinite(least) else True) & ~own)
    scores = (vectors[close] * query).sum(axis=1)
    order = np.lexsort((ids[close], -scores))[:k]
    return np.full(len(order), place), close[order], scores[order]
