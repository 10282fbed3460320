"""Removal of passages that an earlier document, or an earlier place in the same one, has already.

Anchors make it cheap to find them.  Positions modulo ``PERIOD`` that belong to a difference cover have
an aligned partner in any two equal windows, so only short runs of words at those positions are hashed
and compared.  Where a run recurs, the windows around it are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.llm.scratch import named, numbered
from outletflow.llm.words import mixed, per_batch, run_hashes, word_hashes

#: Every difference modulo PERIOD is one of two members of COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Documents per bucket set: the hashes of so many documents go to 1024 buckets.
BUCKETS, DOCS_PER_BUCKETS = 1024, 1_000_000

_BLOB = "bucket bigint, hashes binary, rows binary, places binary, known binary"
#: The arrays of a blob and how they are stored; differences of sorted rows are small and compress well.
_ARRAYS = {"hashes": np.uint64, "rows": np.int64, "places": np.int32, "known": np.int8}
#: A false match of anchors does no harm, so half of their bits will do.
_ANCHOR_ARRAYS = _ARRAYS | {"hashes": np.uint32}
_NOT_COVERED = np.array([p not in COVER for p in range(PERIOD)])


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    found = run_hashes(hashes, window - PERIOD + 1) if len(hashes) >= window else np.empty(0, np.uint64)
    places = np.arange(len(found))
    places = places[~_NOT_COVERED[places % PERIOD]]
    return found[places], places


def _windows(hashes: np.ndarray, window: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the windows that hold one of the anchors."""
    full = run_hashes(hashes, window)
    near = np.zeros(len(full) + 1, np.int64)
    np.add.at(near, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(near, np.minimum(anchors + 1, len(full)), -1)
    starts = np.flatnonzero(np.cumsum(near[:-1]) > 0)
    return full[starts], starts


def _stored(parts: dict[str, np.ndarray]) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(np.diff(x, prepend=0).tobytes() if name == "rows" else x.tobytes()) for name, x in parts.items()]


def _loaded(table: pa.Table, kinds: dict) -> list[np.ndarray]:
    restore = zstandard.ZstdDecompressor().decompress
    parts = [[np.frombuffer(restore(x), kind) for x in table[name].to_pylist()] for name, kind in kinds.items()]
    parts[1] = [np.cumsum(x) for x in parts[1]]
    return [np.concatenate(x) for x in parts]


def _deal(hashes: np.ndarray, rows: np.ndarray, places: np.ndarray, buckets: int, keep_first: bool) -> pa.RecordBatch:
    """One row per bucket of hashes.  Of equal hashes in a batch one is compared with other batches, and the
    rest, known to recur, go to buckets by chance: no bucket grows with the number of copies."""
    order = np.lexsort((places, rows, hashes))
    hashes, rows, places = hashes[order], rows[order], places[order]
    again = np.append(False, hashes[1:] == hashes[:-1])
    known = again.astype(np.int8) * 2
    if not keep_first:
        known[:-1] += again[1:] & ~again[:-1]
    spread = mixed(np.where(again, rows.view(np.uint64) * np.uint64(31) + places.astype(np.uint64), hashes))
    bucket = (spread % np.uint64(buckets)).astype(np.int64)
    if not keep_first:
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    arrays = dict(zip(_ARRAYS, (np.where(known == 2, hashes.dtype.type(0), hashes), rows, places.astype(np.int32), known), strict=True))
    order = np.lexsort((rows, bucket))
    edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)[: len(order)]).tolist() + [len(order)]
    blobs = [_stored({name: x[order[a:b]] for name, x in arrays.items()}) for a, b in zip(edges, edges[1:], strict=False)]
    columns = [pa.array(c, pa.binary()) for c in zip(*blobs, strict=True)] or [pa.array([], pa.binary())] * len(_ARRAYS)
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][edges[:-1]], pa.int64()), *columns], ["bucket", *_ARRAYS])


def _recurring(blobs: DataFrame, keep_first: bool) -> DataFrame:
    """``row, places``: where a hash recurs, but for its first place if ``keep_first``."""

    def compare(table):
        hashes, rows, places, known = _loaded(table, _ARRAYS if keep_first else _ANCHOR_ARRAYS)
        open_ = np.flatnonzero(known < 2)
        open_ = open_[np.lexsort((places[open_], rows[open_], hashes[open_]))]
        same = hashes[open_][1:] == hashes[open_][:-1]
        recurs = np.append(False, same)[: len(open_)]
        if not keep_first:
            recurs |= np.append(same, False)[: len(open_)] | (known[open_] == 1)
        hit = np.concatenate([open_[recurs], np.flatnonzero(known == 2)])
        hit = hit[np.argsort(rows[hit], kind="stable")]
        starts = np.flatnonzero(np.append(True, rows[hit][1:] != rows[hit][:-1])[: len(hit)])
        parts = [x.tobytes() for x in np.split(places[hit], starts[1:])] if len(hit) else []
        return pa.table({"row": pa.array(rows[hit][starts], pa.int64()), "places": pa.array(parts, pa.binary())})

    found = blobs.groupBy("bucket").applyInArrow(compare, "row bigint, places binary")
    return found.groupBy("row").agg(F.collect_list("places").alias("places"))


def _places(parts: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(parts or []), np.int32).astype(np.int64)


def _hashed(find: Callable, buckets: int, keep_first: bool) -> Callable:
    """A function for ``mapInArrow`` over ``row, text`` and what else ``find`` takes."""

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [find(*values) for values in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)]
        rows = np.repeat(batch["row"].to_numpy(), [len(h) for h, _ in found])
        return _deal(np.concatenate([h for h, _ in found]), rows, np.concatenate([p for _, p in found]), buckets, keep_first)

    return per_batch(build)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """``id, n_words, n_removed, kept_text`` for each row of ``docs``.

    A word goes if it lies in a window of ``window`` words that also starts earlier: in a document with a
    smaller id, or before in the same one.  Kept words are joined by one space.  Null and empty texts have
    no words.  Rows that repeat an id, or have none, follow each other in the order of their texts."""
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    data, own = numbered(docs, id, text)
    buckets = BUCKETS * (1 + docs.count() // DOCS_PER_BUCKETS)
    texts = data.select("row", F.col("text").cast("binary").alias("text")).where("row is not null")

    def find_anchors(value):
        return _anchors(word_hashes(value or b""), window)

    def find_windows(value, anchors):
        return _windows(word_hashes(value or b""), window, _places(anchors))

    def keep(batch):
        counts, removed, kept = [], [], []
        for value, parts in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
            words = (value or b"").split()
            if parts:
                edges, starts = np.zeros(len(words) + 1, np.int64), _places(parts)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            else:
                left = words
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode("utf-8", "replace"))
        return pa.RecordBatch.from_arrays([batch["row"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "kept_text"])

    anchors = _recurring(texts.mapInArrow(_hashed(find_anchors, buckets, False), _BLOB), keep_first=False)
    around = texts.join(anchors.hint("shuffle_hash"), "row").select("row", "text", "places")
    repeats = _recurring(around.mapInArrow(_hashed(find_windows, buckets, True), _BLOB), keep_first=True)
    # Both joins deal out the same texts by row, so that Spark shuffles them once.
    rows = texts.join(repeats.hint("shuffle_hash"), "row", "left").select("row", "text", "places")
    kept = rows.mapInArrow(per_batch(keep), "row bigint, n_words bigint, n_removed bigint, kept_text string")
    return named(kept, data, own).withColumnRenamed("id", id)
