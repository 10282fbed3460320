"""Packing token sequences of a fixed length.

Documents are tokenised where they lie.  Only the lengths of their pieces are shuffled, into random
groups, and each group fills sequences first-fit decreasing: a tournament tree over the free room of
all open sequences finds the first one in which a piece fits.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletflow.llm.scratch import written
from outletflow.llm.words import per_batch

END_OF_DOCUMENT = 0
#: Rows tokenised at once; a task holds the token ids of no more.
ROWS_AT_ONCE = 256
#: How the vocabulary's own tokenizer splits text before merging bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def document_encoder(ranks_file: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit numbers.

    ``ranks_file`` (``<name>.tiktoken``) holds a byte-level BPE vocabulary, a base64 token and its id per line.
    Texts with about a million spaces in a row are too much for its fast reader; they are encoded by the
    same vocabulary in ``<name>.json`` beside it."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @cache
    def slower():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(f"{ranks_file.removesuffix('.tiktoken')}.json")

    def encode(text: str) -> bytes:
        try:
            ids = encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = slower().encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    return encode


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, first-fit decreasing; lengths are from 1 to ``capacity``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # each inner node holds the most room below it
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        while node < leaves:
            node = 2 * node if room[2 * node] >= length else 2 * node + 1
        sequence[i], offset[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def cut_documents(batches: Iterable[pa.RecordBatch], encode: Callable[[str], bytes], capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of documents (``id, text, copy_id``), with their token ids as bytes on request.

    A mix holds the copies of a document one after the other; they are encoded once."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    last, ids = None, b""

    def build(batch):
        nonlocal last, ids
        out = {name: [] for name in ("id", "start", "length", "ids_crc32", "doc_tokens", "copy_id")}
        pieces = []
        for key, value, copy in zip(*(batch[c].to_pylist() for c in ("id", "text", "copy_id")), strict=True):
            if last != (value or ""):
                last = value or ""
                ids = encode(last) + end
            for start in range(0, len(ids), 4 * capacity):
                piece = ids[start : start + 4 * capacity]
                for name, x in zip(out, (key, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, copy), strict=True):
                    out[name].append(x)
                if with_ids:
                    pieces.append(piece)
        columns = {"id": pa.array(out["id"], batch["id"].type)} | {name: pa.array(out[name], pa.int64()) for name in list(out)[1:]}
        if with_ids:
            columns["ids"] = pa.array(pieces, pa.binary())
        return pa.RecordBatch.from_pydict(columns)

    return per_batch(build)(batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, ROWS_AT_ONCE))


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, id: str = "doc_id", text: str = "text", capacity: int = 1024, group_pieces: int = 2000, seed: int = 11,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: ``id, start, length, ids_crc32, doc_tokens, copy_id, sequence_id, offset``.

    ``copy_id`` differs between rows of ``docs``, also between those that repeat an id.  ``with_ids`` adds the
    token ids of each piece as ``ids``: all pieces of a ``copy_id`` by ``start`` give its document, all pieces of a
    ``sequence_id`` by ``offset`` the training sequence.

    A document is its token ids and one end id.  It is cut only where it exceeds ``capacity``; the last
    piece shares a sequence with others.  ``tokenizer`` is a ranks file, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.  Null texts count as empty (the end id
    alone); rows that repeat an id are packed like any others."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("copy_id"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches):
        return cut_documents(batches, document_encoder(path), capacity, with_ids)

    def pack(key, table):
        sequence, offset = pack_lengths(table["length"].to_numpy(), capacity)
        first = key[0].as_py() << 32
        if with_ids:
            ends = np.cumsum([0, *table["length"].to_pylist()]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(table["ids"].to_pylist()), "<i4"))
            table = table.set_column(table.column_names.index("ids"), "ids", ids)
        return table.drop_columns("part").append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    schema = f"id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, copy_id bigint"
    # Until they are packed, token ids are bytes: Spark would copy the elements of an array one by one.
    pieces = written(rows.mapInArrow(cut, schema + ", ids binary" * with_ids))
    groups = max(1, pieces.count() // group_pieces)
    part = F.pmod(F.xxhash64(F.lit(seed), "copy_id", "start"), F.lit(groups)).cast("bigint").alias("part")
    return pieces.select("*", part).groupBy("part").applyInArrow(pack, schema + ", ids array<int>" * with_ids + ", sequence_id bigint, offset bigint").withColumnRenamed("id", id)
