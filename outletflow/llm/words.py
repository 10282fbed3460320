"""Words of a text, and hashes of words and runs of words.

A word is a run of characters other than ASCII white space, which is how ``bytes.split`` cuts UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Number of words as a bigint; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, in doubling steps; empty for shorter texts."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, done, power, width = np.zeros(count, np.uint64), 0, hashes, 1
    while length:
        if length & 1:
            out = mixed(out + _STEP) ^ power[done : done + count]
            done += width
        length >>= 1
        if length:
            power = mixed(power[:-width] + _STEP) + power[width:]
            width *= 2
    return mixed(out)


def per_batch(build: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable:
    """A function for ``mapInArrow`` that turns each batch of rows into another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := build(batch)) is not None:
                yield out

    return run
