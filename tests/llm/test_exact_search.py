"""Exact vector searches and periodic runs against plain computations on small rows that the tests make up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from outletflow.llm import jobs, periodic_runs, vector_scan
from outletflow.llm.hard_negatives import CodeScreen, hard_negatives
from outletflow.llm.top_products import SegmentScreen, top_products

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, a third of them equal, with odd ones, repeated rows and another dimension among them."""
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(6, 10))
    rows = [(i, (centres[i % 6] + random_.normal(size=10) * 0.4).tolist(), i % 3, "x") for i in range(300)]
    rows += [(300 + i, [0.5] * 10, i % 3, "x") for i in range(150)]
    odd = [None, [], [None] * 10, [NAN] + [0.0] * 9, [INF] * 10, [1e300] * 10, [0.0] * 10]
    rows += [(500 + i, v, 1, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 10, 1, "x"), (520, [1.0] * 10, None, "x")]
    rows += [(600 + i, random_.normal(size=3).tolist(), i % 3, None) for i in range(20)]
    return spark.createDataFrame(rows + rows[:40], "vec_id bigint, embedding array<double>, label int, part string").repartition(5).cache()


def usable(vectors, scale, labelled):
    out = {}
    for row in vectors.collect():
        value = row.embedding
        if row.vec_id is not None and value and all(x is not None and np.isfinite(x) and abs(x) < 1e200 for x in value) and (row.label is not None or not labelled):
            out[row.vec_id] = [int(np.floor(scale * x)) for x in value], row.label
    return out


def scores(found, id):
    vector = found[id][0]
    near = [(-sum(a * b for a, b in zip(vector, other, strict=True)), i) for i, (other, _) in found.items() if i != id and len(other) == len(vector)]
    return [(i, -score) for score, i in sorted(near)]


def test_top_products_are_those_of_all_pairs(vectors):
    found = top_products(vectors, vectors.where("vec_id % 7 = 0"), k=9)
    rows = usable(vectors, 64, False)
    expected = {(q, rank, i, score) for q in rows if q % 7 == 0 for rank, (i, score) in enumerate(scores(rows, q)[:9], 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_hard_negatives_are_those_of_all_pairs(vectors):
    found = hard_negatives(vectors, vectors.where("vec_id % 5 = 0"), positives=4, negatives=3)
    rows, expected = usable(vectors, 256, True), set()
    for anchor in (i for i in rows if i % 5 == 0):
        near = scores(rows, anchor)
        for positive, own in [(i, s) for i, s in near if rows[i][1] == rows[anchor][1]][:4]:
            others = [(i, s) for i, s in near if rows[i][1] != rows[anchor][1] and 80 * own <= 100 * s <= 100 * own]
            expected |= {(anchor, positive, rank, i, own, s) for rank, (i, s) in enumerate(others[:3], 1)}
    assert expected
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_searches_of_empty_tables(vectors):
    assert top_products(vectors.limit(0), vectors).count() == 0
    assert top_products(vectors, vectors.limit(0)).count() == 0
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_several_blocks_of_vectors_and_queries(vectors, monkeypatch):
    expected = {tuple(r) for r in top_products(vectors, vectors, k=5).collect()}
    monkeypatch.setattr(vector_scan, "VECTORS_PER_BLOCK", 20)
    monkeypatch.setattr(vector_scan, "QUERIES_PER_BLOCK", 100)
    assert {tuple(r) for r in top_products(vectors, vectors, k=5).collect()} == expected


@pytest.mark.parametrize("screen", [SegmentScreen(), CodeScreen()])
@pytest.mark.parametrize("size", [1, 9, 64, 130])
def test_bounds_hold_and_exclude_pairs(screen, size):
    random_ = np.random.default_rng(size)
    centres = random_.normal(size=(4, size)) * 100
    values = np.floor(centres[np.arange(200) % 4] + random_.normal(size=(200, size)) * 10)
    products = vector_scan.products(values, values)
    for asked, held in zip(screen.describe(values, True), screen.describe(values, False), strict=True):
        least, most = screen.bounds(asked, held)
        assert (products <= most).all()
        assert least is None or (products >= least).all()
    if size > 1:
        assert (most < np.sort(products, axis=1)[:, -20:-19]).mean() > 0.3


def test_products_are_exact_in_every_type():
    for largest in (100, 1 << 20, vector_scan.TOO_LARGE - 1):
        values = np.random.default_rng(2).integers(-largest, largest, (20, 30))
        assert (vector_scan.products(values, values).astype(object) == values.astype(object) @ values.astype(object).T).all()


def plain_runs(words, least=6, times=4):
    """Every maximal stretch of each period, the smallest period first."""
    runs = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, times * period):
                runs.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(12)):
        words += [rng.choice("abcdefgh"[: rng.choice([1, 2, 8])]) for _ in range(rng.randrange(1, 14))] * rng.choice([1, 1, 3, 4, 5, 9])
        words = words[: len(words) - rng.randrange(3)]
    return words


def test_runs_are_those_of_a_plain_scan(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "a " * 5, "a b " * 6, "ab\tab\n" * 2000] + [" ".join(repetitive(rng)) for _ in range(300)]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string").coalesce(2)
    found = periodic_runs.collapse_runs(docs)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        expected.append((i // 2, runs, b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    assert got == sorted(expected)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_description_of_runs(spark):
    rows = [(1, "x " + "a b " * 4 + "c c c c c c c c"), (2, None)]
    one, two = jobs.describe_runs(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert one[1:6] == (2, 1, 8, 2, 4000)
    assert one.runs_sha256 == spark.range(1).select(F.sha2(F.lit("1,8,2\n9,8,1\n"), 256)).first()[0]
    assert one.collapsed_sha256 == spark.range(1).select(F.sha2(F.lit("x a b c"), 256)).first()[0]
    assert two[1:6] == (0, None, None, None, None) and two.runs_sha256 == two.collapsed_sha256


def test_one_very_long_text():
    codes = np.random.default_rng(3).integers(0, 2, 300_000).astype(np.uint64)
    codes[100_000:] = np.resize(np.random.default_rng(4).integers(2, 9, 40_000).astype(np.uint64), 200_000)
    found = periodic_runs.find_runs(codes, np.array([len(codes)]))
    assert [100_000, 200_000, 40_000] in found.tolist()


def test_transform_multiplies_polynomials():
    random_ = np.random.default_rng(6)
    left, right = random_.integers(0, 1000, (2, 16, 3)).astype(np.uint64)
    product = periodic_runs.restored(periodic_runs.transformed(left) * periodic_runs.transformed(right) % np.uint64(periodic_runs.PRIME))
    for column in range(3):
        assert (product[:31, column] == np.convolve(left[:, column], right[:, column]) * np.uint64(32) % np.uint64(periodic_runs.PRIME)).all()
