"""Runs of words that repeat themselves with a period, and their removal.

A run with a period of ``B`` to ``2 B`` words holds a whole block of ``B`` words that comes again one period
later.  At each block length, from one word up in powers of two, a convolution gives the sum of the squared
differences between every block and each stretch of the window behind it.  Where that is zero the block
recurs, and the distance is a period to try.  Sums are taken modulo a prime, so the stretch around each such
place is compared word by word before it counts as a run.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.llm.words import mixed, per_batch, word_hashes

#: A prime with roots of unity of every order up to 2^27, and a generator of its residues.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
_P = np.uint64(PRIME)
#: Words that are searched together, and numbers that are transformed together.
_GROUP, _CHUNK = 1 << 18, 1 << 16


@cache
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, PRIME - 2, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.append(powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P)
    return powers[:, None]


@cache
def _negated(size: int) -> np.ndarray:
    """Where the transform has the opposite of each frequency; frequencies stand in bit-reversed order."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.append(2 * order, 2 * order + 1)
    return order[-order % size]


def _sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = a + b
    return np.minimum(total, total - _P)


def _difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    rest = a - b
    return np.minimum(rest, rest + _P)


def transformed(blocks: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each column, padded with zeros to twice its length."""
    half, count = blocks.shape
    x = np.concatenate([blocks, blocks * _powers(half, False) % _P])
    while half > 1:
        half //= 2
        pairs = x.reshape(-1, 2, half, count)
        left, right = pairs[:, 0], pairs[:, 1]
        pairs[:, 0], pairs[:, 1] = _sum(left, right), (left + _P - right) * _powers(half, False) % _P
    return x


def restored(x: np.ndarray) -> np.ndarray:
    """The inverse transform of each column, times the length; overwrites ``x``."""
    half, count = 1, x.shape[1]
    while half < len(x):
        pairs = x.reshape(-1, 2, half, count)
        left, right = pairs[:, 0], pairs[:, 1] * _powers(half, True) % _P
        pairs[:, 0], pairs[:, 1] = _sum(left, right), _difference(left, right)
        half *= 2
    return x


def _recurring_blocks(codes: np.ndarray, block: int, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of blocks, and distances of ``block`` to ``2 block`` words at which they come again.

    ``codes`` has two blocks more than ``room``, which tells how many words from each place on belong to a
    run already known.  Blocks that recur within such a run are left out."""
    values = codes % _P
    squares = np.append(np.uint64(0), np.cumsum(values * values % _P * np.uint64(block) % _P))
    blocks = values.reshape(-1, block).T
    starts = np.arange(0, len(room), block)
    known = room[starts]
    step = max(16, _CHUNK // (2 * block))
    found = [(np.empty(0, np.int64),) * 2]
    for first in range(0, len(starts), step):
        at = starts[first : first + step]
        if (known[first : first + step] >= 3 * block).all():
            continue
        spectrum = transformed(np.ascontiguousarray(blocks[:, first : first + len(at) + 2]))
        own, following, last = spectrum[_negated(2 * block), :-2], spectrum[:, 1:-1], spectrum[:, 2:]
        window = np.concatenate([_sum(following[:block], last[:block]), _difference(following[block:], last[block:])])
        twice_product = restored(own * window % _P)[: block + 1]
        place = at + block + np.arange(block + 1)[:, None]
        both = squares[at + block] - squares[at] + squares[place + block] - squares[place]
        offset, column = np.nonzero(both % _P == twice_product)
        new = known[first + column] < 2 * block + offset
        found.append((first + column[new], block + offset[new]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _runs_around(codes: np.ndarray, block: int, blocks: np.ndarray, periods: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of the runs that hold chains of neighbouring blocks with one distance."""
    order = np.lexsort((blocks, periods))
    blocks, periods = blocks[order], periods[order]
    first = np.flatnonzero(np.append(True, (np.diff(periods) != 0) | (np.diff(blocks) != 1))[: len(blocks)])
    lengths = np.diff(np.append(first, len(blocks)))
    # A chain is at most one word short of a whole block longer on either side.
    reach = lengths * block + 2 * (block - 1)
    enough = reach >= np.maximum(least, times * periods[first]) - periods[first]
    runs = []
    for at, length, period in zip((blocks[first[enough]] * block).tolist(), (lengths[enough] * block).tolist(), periods[first[enough]].tolist(), strict=True):
        start, end = max(at - block, 0), min(at + length + block, len(codes) - period)
        same = np.concatenate([[False], codes[start:end] == codes[start + period : end + period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        runs += [(start + a, b - a + period, period) for a, b in edges.tolist() if b - a + period >= max(least, times * period)]
    return runs


def find_runs(codes: np.ndarray, sizes: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """``start, length, period`` of all runs in documents of ``sizes`` words that follow each other in ``codes``.

    A run has its smallest period, at least ``least`` words and ``times`` periods, and no longer run around
    it has the same period."""
    begins = np.cumsum(sizes) - sizes
    room, found, block = np.zeros(len(codes), np.int64), np.empty((0, 3), np.int64), 1
    while (fits := sizes >= max(least, times * block)).any():
        # The documents that are long enough, each with a word of its own behind it that occurs nowhere else.
        widths = sizes[fits] + 1
        ends = np.cumsum(widths)
        origin = np.arange(ends[-1]) + np.repeat(begins[fits] - (ends - widths), widths)
        some = codes[np.minimum(origin, len(codes) - 1)]
        inside = room[np.minimum(origin, len(codes) - 1)]
        padding = -len(some) % block + 2 * block
        some = np.append(some, np.zeros(padding, np.uint64))
        alone = np.append(ends - 1, np.arange(ends[-1], len(some)))
        some[alone] = mixed(~alone.astype(np.uint64))
        inside[ends - 1] = 0
        inside = np.append(inside, np.zeros(padding - 2 * block, np.int64))
        new = _runs_around(some, block, *_recurring_blocks(some, block, inside), least, times)
        if new:
            found = np.concatenate([found, [(origin[start], length, period) for start, length, period in new]])
            # The same words also repeat with each multiple of their smallest period.
            found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
            found = found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))]
            reach = np.zeros(len(codes), np.int64)
            np.maximum.at(reach, found[:, 0], found[:, 0] + found[:, 1])
            room = np.maximum(np.maximum.accumulate(reach) - np.arange(len(codes)), 0)
        block *= 2
    return found


def collapse_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """``id, runs, collapsed`` for each row of ``docs``: its periodic runs, and its text without their repeats.

    ``runs`` is an array of ``start, length, period`` in words, by start and period.  A run is a stretch that
    repeats its first ``period`` words, the fewest possible, at least ``times`` (3 or more) times, has
    ``least`` words or more, and can't be made longer.  Each run keeps its first period, unless another run
    takes words of it.  Kept words are joined by one space.  Null and empty texts have no runs and an empty
    text; rows stand for themselves, whatever their ids."""
    if times < 3:
        raise ValueError("runs have at least 3 periods")

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [value or b"" for value in batch["text"].to_pylist()]
        out, start = [], 0
        while start < len(texts):
            hashes, total = [], 0
            while start < len(texts) and (not hashes or total + len(texts[start]) // 2 < _GROUP):
                hashes.append(word_hashes(texts[start]))
                total += len(hashes[-1])
                start += 1
            sizes = np.array([len(x) for x in hashes])
            runs = find_runs(np.concatenate(hashes), sizes, least, times)
            begins = np.cumsum(sizes) - sizes
            bounds = np.searchsorted(runs[:, 0], np.append(begins, sizes.sum()))
            for value, begin, a, b in zip(texts[start - len(sizes) : start], begins.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = [(at - begin, length, period) for at, length, period in runs[a:b].tolist()]
                words = value.split()
                dropped = np.zeros(len(words), bool)
                for at, length, period in own:
                    dropped[at + period : at + length] = True
                kept = [words[i] for i in np.flatnonzero(~dropped)] if own else words
                out.append((own, b" ".join(kept).decode("utf-8", "replace")))
        kind = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
        runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own, _ in out]
        return pa.RecordBatch.from_arrays([batch["id"], pa.array(runs, pa.list_(kind)), pa.array([t for _, t in out], pa.string())], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    key = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(per_batch(collapse), f"id {key}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return found.withColumnRenamed("id", id)
