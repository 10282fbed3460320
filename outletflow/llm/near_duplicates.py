"""Near-duplicate documents by weighted min-hashing.

A document is the multiset of its runs of five words.  BagMinHash signatures estimate the weighted
Jaccard similarity: each element starts Poisson processes over a hierarchy of weight intervals, and a
signature value is the earliest point that falls within the element's weight.  Documents that agree in
a band of values are candidates, whose multisets are then compared.

Comparing all pairs of candidates would take the square of a group's size.  So bands that the same documents
share count once, bands with mostly the same documents become one, and each document is first compared with
a few that stand for its candidates.  What is left is compared within tasks, which return only links that
join two classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from outletflow.llm.scratch import discard, has_unique_ids, numbered, written
from outletflow.llm.words import mixed, per_batch, run_hashes, unused_name, word_hashes

SHINGLE = 5
#: At a similarity of 0.8 a pair shares one of the bands with a probability of 0.9999.
BANDS, ROWS = 24, 5
#: How often each open candidate is compared with one that stands for its bucket, before tasks compare the rest.
CENTRE_ROUNDS = 3
ELEMENTS_AT_ONCE = 400_000
#: Runs of words that one task compares with each other.
ELEMENTS_PER_CELL = 2_000_000

_UNIT = 2.0**-53


def shingles(text: bytes | None) -> np.ndarray:
    """A hash of each run of five words, repeats included; shorter texts are one run, empty ones none."""
    hashes = word_hashes(text or b"")
    return run_hashes(hashes, min(SHINGLE, len(hashes))) if len(hashes) else hashes


def _uniform(state: np.ndarray, salt: int) -> np.ndarray:
    return ((mixed(state + np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(11)) + 0.5) * _UNIT


def bag_signatures(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash values, a row per bag: two bags agree in a value with the probability of their similarity.

    The bags follow each other in ``elements``, ``sizes`` of them each and none empty; weights are
    positive.  The interval (2^(k-1), 2^k] of weights has a process of its own for each element, with a
    rate of its width.  A point carries the weight at which it lies and counts for elements that are at
    least as heavy.  Points come in order of time, so an element is done when its next point is later
    than all values of its bag; time limits that double keep the points few."""
    top = np.maximum(np.ceil(np.log2(weights)), 0).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), top + 1)
    level = np.arange(len(element)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    floor = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, floor)
    weight, bag = weights[element], np.repeat(np.arange(len(sizes)), sizes)[element]
    state = mixed(elements[element] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    at = -np.log(_uniform(state, 1)) / width
    values = np.full((len(sizes), size), np.inf)
    limit = size * (np.log(size) + 2) / np.add.reduceat(weights, np.cumsum(sizes) - sizes)
    while True:
        live = np.flatnonzero(at <= limit[bag])
        while len(live):
            now = state[live]
            counts = floor[live] + width[live] * _uniform(now, 2) <= weight[live]
            np.minimum.at(values.reshape(-1), (bag[live] * size + (_uniform(now, 3) * size).astype(np.int64))[counts], at[live][counts])
            state[live] = now = mixed(now + np.uint64(0xA0761D6478BD642F))
            at[live] -= np.log(_uniform(now, 1)) / width[live]
            live = live[at[live] <= limit[bag[live]]]
        short = values.max(axis=1) > limit
        if not short.any():
            return values
        limit = np.where(short, 2 * limit, limit)


def packed_bag(text: bytes | None) -> bytes:
    """The runs of a text as sorted 32-bit hashes, repeats included."""
    return np.sort((shingles(text) >> np.uint64(32)).astype(np.uint32)).tobytes()


def bag_similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed bags; 0 for two empty ones."""
    both = np.sort(np.concatenate([_numbered_copies(a), _numbered_copies(b)]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared) if len(both) else 0.0


def _numbered_copies(bag: bytes) -> np.ndarray:
    """Elements in the low and the number of the copy in the high half, so that no value recurs."""
    x = np.frombuffer(bag, np.uint32).astype(np.int64)
    first = np.append(True, x[1:] != x[:-1])[: len(x)]
    at = np.arange(len(x))
    return x | (at - np.maximum.accumulate(np.where(first, at, 0))) << 32


def _signed(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    keys, bands = [None] * len(texts), [[]] * len(texts)
    waiting: list[tuple[int, np.ndarray, np.ndarray]] = []

    def sign() -> None:
        rows, elements, counts = zip(*waiting, strict=True)
        values = bag_signatures(np.concatenate(elements), np.concatenate(counts).astype(float), np.array([len(e) for e in elements]))
        values = values.view(np.uint64).reshape(-1, BANDS, ROWS)
        band = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            band = mixed(band + values[:, :, k])
        for row, found in zip(rows, band.view(np.int64), strict=True):
            bands[row] = found
        waiting.clear()

    held = 0
    for i, text in enumerate(texts):
        if len(found := shingles(text)):
            keys[i] = xxh3_128_digest(b" ".join(text.split()))
            waiting.append((i, *np.unique(found, return_counts=True)))
            held += len(waiting[-1][1])
            if held > ELEMENTS_AT_ONCE:
                sign()
                held = 0
    if waiting:
        sign()
    return pa.RecordBatch.from_arrays([batch["row"], pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["row", "key", "bands"])


def _bags(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch["row"], pa.array(map(packed_bag, batch["text"].to_pylist()), pa.binary())], ["row", "bag"])


def near_duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``id, class_id, row, class_row`` for each row of ``docs``.

    Documents with the same words share a class, and so do those whose bags of five-word runs are at
    least ``similarity`` alike, directly or through others.  ``class_id`` is the smallest id of the class;
    exactly one row of a class has ``row = class_row``.  Null texts and texts without words are classes of
    their own.  Rows that repeat an id, or have none, count as documents of their own."""
    data, _ = numbered(docs, id, text)
    texts = data.select("row", F.col("text").cast("binary").alias("text"))
    signed = written(texts.mapInArrow(per_batch(_signed), "row bigint, key binary, bands array<bigint>"))
    first = signed.where("key is not null").groupBy("key").agg(F.min("row").alias("first"))
    copies = signed.select("row", "key").join(first, "key").select("row", "first")

    distinct = signed.join(first.select(F.col("first").alias("row")), "row")
    places = distinct.select("row", F.explode("bands").alias("bucket"))
    # Close copies share most bands, and only with each other: one of the buckets with the same members will do.
    members = [F.count("*").alias("size"), F.bit_xor(F.xxhash64("row")).alias("all"), F.min("row").alias("first"), F.max("row").alias("last")]
    shared = places.groupBy("bucket").agg(*members).where("size > 1")
    shared = shared.groupBy("size", "all", "first", "last").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    places = written(places.join(shared, "bucket"))
    # Written first, so that Spark knows how few they are and needn't shuffle the texts for them.
    members = written(places.select("row").distinct())
    bags = written(texts.join(members, "row").mapInArrow(per_batch(_bags), "row bigint, bag binary"))
    linked = _linked_classes(places, bags, similarity)

    classes = copies.join(linked.select(F.col("row").alias("first"), "label"), "first", "left")
    classes = classes.select("row", F.coalesce("label", "first").alias("class_row"))
    ids = data.select("row", "id")
    rows = ids.join(classes, "row", "left").withColumn("class_row", F.coalesce("class_row", "row"))
    return rows.join(ids.select(F.col("row").alias("class_row"), F.col("id").alias("class_id")), "class_row").select(F.col("id").alias(id), "class_id", "row", "class_row")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row of each class of ``near_duplicate_classes``, the one with the smallest id, with all its columns.

    Rows are told apart by a number of their own where ids repeat or are missing, so exactly one row of
    each class stays."""
    rows, own = docs, id
    if not has_unique_ids(docs, id):
        own = unused_name(docs, "own_row")
        rows = written(docs.orderBy(F.asc_nulls_last(id), text).withColumn(own, F.monotonically_increasing_id()))
    surplus = written(near_duplicate_classes(rows, own, text, similarity).where("row != class_row").select(own))
    return rows.join(surplus, own, "left_anti").select(docs.columns)


def _alike(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``src, dst`` whose bags are alike."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        alike = [bag_similarity(a, b) >= similarity for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)]
        return batch.select(["src", "dst"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(bags.select(F.col("row").alias("dst"), F.col("bag").alias("b")), "dst")
    both = both.join(bags.select(F.col("row").alias("src"), F.col("bag").alias("a")), "src")
    return both.select("src", "dst", "a", "b").mapInArrow(per_batch(compare), "src bigint, dst bigint")


def _components(links: DataFrame) -> DataFrame:
    """``node, component`` for the linked nodes that aren't the smallest of their component.

    A node takes the smallest label around it and then that label's own label.  Rounds are written once
    each and say themselves whether anything changed."""
    links = written(links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    both = links.union(links.select("dst", "src"))
    labels = written(both.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("component"), F.lit(True).alias("changed")))
    while not labels.where("changed").isEmpty():
        near = both.join(labels.select(F.col("node").alias("dst"), "component"), "dst").select(F.col("src").alias("node"), "component", F.lit(None).cast("bigint").alias("before"))
        own = labels.select("node", "component", F.col("component").alias("before"))
        least = near.union(own).groupBy("node").agg(F.min("component").alias("component"), F.max("before").alias("before"))
        roots = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        jumped = least.join(roots, "component", "left").withColumn("component", F.least("component", "root"))
        labels = written(jumped.select("node", "component", (F.col("component") < F.col("before")).alias("changed")))
    return labels.where("node != component").select("node", "component")


def _links_in_cell(cell: pa.Table, similarity: float) -> pa.Table:
    """``src, dst``: labels of a cell's documents that alike documents connect, as few as it takes.

    If the runs of all documents are ordered from rare to frequent, two alike documents share one within the
    first ``1 - similarity`` of each.  So a document is compared only with those it meets there."""
    bags = [_numbered_copies(b) for b in cell["bag"].to_pylist()]
    sizes = np.array([len(b) for b in bags])
    owner = np.repeat(np.arange(len(bags)), sizes)
    _, element, counts = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    order = np.lexsort((rank[element], owner))
    element, begins = element[order], np.cumsum(sizes) - sizes
    early = np.arange(len(element)) - begins[owner] <= (sizes - np.ceil(sizes * similarity - 1e-6))[owner]

    def holders(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents at these places by element, and where each element's begin."""
        return owner[places][np.argsort(element[places], kind="stable")], np.append(0, np.cumsum(np.bincount(element[places], minlength=len(counts))))

    def meeting(elements: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        documents, edges = found
        lengths = edges[elements + 1] - edges[elements]
        ends = np.cumsum(lengths)
        return documents[np.arange(ends[-1]) + np.repeat(edges[elements] - (ends - lengths), lengths)]

    everywhere, at_start = holders(np.arange(len(element))), holders(np.flatnonzero(early))
    labels, links = cell["label"].to_numpy().copy(), []
    _, given, members = np.unique(labels, return_inverse=True, return_counts=True)
    # Documents with the most frequent label needn't search: all others find them.
    for i in np.flatnonzero(given != members.argmax()).tolist():
        begin = begins[i]
        own = element[begin : begin + sizes[i]]
        near = np.unique(meeting(own[early[begin : begin + sizes[i]]], at_start))
        near = near[labels[near] != labels[i]]
        if not len(near):
            continue
        shared = np.bincount(meeting(own, everywhere), minlength=len(bags))[near]
        for label in np.unique(labels[near[shared / (sizes[i] + sizes[near] - shared) >= similarity]]).tolist():
            links.append((labels[i], label))
            labels[labels == label] = labels[i]
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


def _in_cells(rows: DataFrame) -> DataFrame:
    """``rows(bucket, row, label, bag)`` dealt to cells, so that any two of a bucket with different labels meet.

    A small bucket is one cell.  In a large one the documents of its most frequent label needn't meet each
    other: blocks of the others meet each other and the blocks of that label."""
    length = F.length("bag") / 4
    sizes = rows.groupBy("bucket", "label").agg(F.sum(length).alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.max("n").alias("most"), F.sum("n").alias("all"))

    def blocks(total: Column) -> Column:
        return F.greatest(F.ceil(total / (ELEMENTS_PER_CELL / 2)), F.lit(1)).cast("int")

    small = F.col("all") <= ELEMENTS_PER_CELL
    rows = rows.join(largest, "bucket").withColumns({"others": blocks(F.col("all") - F.col("most")), "alike": blocks(F.col("most"))})
    is_largest = F.col("label") == F.col("largest")
    block = F.pmod(F.xxhash64("row"), F.when(is_largest, F.col("alike")).otherwise(F.col("others"))).cast("int")
    rows = rows.withColumn("block", block)
    with_others = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda i: F.struct(F.least(i, "block").alias("i"), F.greatest(i, "block").alias("j")))
    with_largest = F.transform(F.sequence(F.lit(0), F.col("alike") - 1), lambda j: F.struct(F.col("block").alias("i"), (j + F.col("others")).alias("j")))
    from_largest = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda i: F.struct(i.alias("i"), (F.col("block") + F.col("others")).alias("j")))
    whole = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    cells = F.when(small, whole).when(is_largest, from_largest).otherwise(F.concat(with_others, with_largest))
    return rows.select("bucket", "row", "label", "bag", F.explode(cells).alias("cell")).select("bucket", "cell.i", "cell.j", "row", "label", "bag")


def _open(places: DataFrame, labels: DataFrame) -> DataFrame:
    """``bucket, row, label, company`` of the buckets that still hold different labels."""
    labelled = places.select("bucket", "row").join(labels, "row")
    mixed_ = labelled.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most").select("bucket")
    return written(labelled.join(mixed_, "bucket"))


def _overlaps_merged(places: DataFrame, company: DataFrame) -> DataFrame:
    """``bucket, row`` of ``places(bucket, row, size)``, with overlapping buckets made one where that leaves fewer pairs.

    Edited copies of a text share many buckets whose members differ a little, and in most of them the same
    document has the most company.  Its buckets become one if they hold more pairs apart than together.
    Documents that share a bucket still do."""
    centres = places.join(company, "row").groupBy("bucket").agg(F.max(F.struct("company", "row"))["row"].alias("centre"))
    around = written(places.join(centres, "bucket"))
    # Each place adds the size of its bucket, which makes the square of the size for the whole bucket.
    members = around.groupBy("centre", "row").agg(F.sum("size").alias("pairs"), F.min("bucket").alias("bucket"))
    groups = members.groupBy("centre").agg(F.count("*").alias("size"), F.sum("pairs").alias("pairs"), F.min("bucket").alias("one"))
    one = groups.where("size * size < pairs").select("centre", "one")
    merged = written(around.join(one, "centre", "left").select(F.coalesce("one", "bucket").alias("bucket"), "row").distinct())
    discard(around)
    return merged


def _linked_classes(places: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """``row, label`` for all rows with a bucket; connected documents have the same label, their smallest row.

    Any two documents of a bucket are compared, unless others connect them already.  In the first rounds
    all are compared with one document that stands for the bucket, which then leaves it: the one with most
    company in its buckets, such as the original among its edited copies.  That settles small buckets and
    most copies.  Tasks compare what is left."""
    labels = written(places.groupBy("row").agg(F.col("row").alias("label"), F.sum("size").alias("company")))

    def merged(links: DataFrame) -> DataFrame:
        joined = _components(links).withColumnRenamed("node", "label")
        return written(labels.join(joined, "label", "left").select("row", F.coalesce("component", "label").alias("label"), "company"))

    open_ = _open(_overlaps_merged(places, labels.select("row", "company")), labels)
    for _ in range(CENTRE_ROUNDS):
        if open_.isEmpty():
            return labels
        centres = open_.groupBy("bucket").agg(F.max_by(F.struct("row", "label"), F.struct("company", "row")).alias("centre"))
        around = written(open_.join(centres, "bucket").where("row != centre.row").select("bucket", "row", "label", "centre"))
        pairs = around.where("label != centre.label").select(F.col("row").alias("src"), F.col("centre.row").alias("dst")).distinct()
        ends = _alike(pairs, bags, similarity)
        for end, label in (("src", "one"), ("dst", "two")):
            ends = ends.join(labels.select(F.col("row").alias(end), F.col("label").alias(label)), end)
        before, labels = labels, merged(ends.select(F.col("one").alias("src"), F.col("two").alias("dst")))
        discard(before, open_)
        open_ = _open(around, labels)
        discard(around)
    if open_.isEmpty():
        return labels
    cells = _in_cells(open_.join(bags, "row")).groupBy("bucket", "i", "j")
    return merged(cells.applyInArrow(lambda cell: _links_in_cell(cell, similarity), "src bigint, dst bigint"))
