"""Address matching, link following and queued allocation against plain loops on random small tables."""

import datetime as dt
import math
import random
from itertools import accumulate

from pyspark.sql import functions as F

from outletflow.operators.follow import first_stop
from outletflow.operators.running import total_before
from outletflow.operators.similar import most_similar, text_words
from outletflow.plans import network

DAYS = [dt.date(2020, 3, 28), dt.date(2020, 3, 29)]


def test_words_of_an_address(spark):
    """The addresses are made up for the test."""
    rows = [("г. Омск, ул. Мира, д. 5/1", ["5", "1", "г", "д", "мира", "омск", "ул"]), ("Ёлка ёлка ЁЛКА", ["ёлка"]), (" ,; ", []), (None, None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "i int, t string").select("i", text_words("t").alias("w")).orderBy("i")
    assert [r.w and sorted(r.w) for r in df.collect()] == [w and sorted(w) for _, w in rows]


def test_most_similar_equals_all_pairs(spark):
    """Every set holds one common word, many are equal, and some rows have no words."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(25)]

    def sets(n):
        out = [["all", *rng.sample(vocabulary, rng.randrange(0, 10))] for _ in range(n)]
        return out + [out[0]] * 30 + [[], None]

    left, right = list(enumerate(sets(150))), [(i % 40, str(i % 7), w) for i, w in enumerate(sets(200))]
    for at_least in (0.5, 0.7, 1.0):
        found = most_similar(
            spark.createDataFrame(left, "id int, w array<string>"), spark.createDataFrame(right, "a int, b string, w array<string>"), "w", ["a", "b"], at_least
        ).collect()
        assert len(found) == len(left)
        for row in found:
            near = [(-len(set(row.w) & set(w)) / len(set(row.w) | set(w)), a, b) for a, b, w in right if row.w and w]
            near = [x for x in near if -x[0] >= at_least]
            best = min(near, default=None)
            assert (row.a, row.b, row.similarity) == ((best[1], best[2], -best[0]) if best else (None, None, None))


def test_first_stop_equals_following_links(spark):
    """Chains of hundreds of links, circles, dead ends, unknown lengths and a hub that many nodes point to."""
    rng = random.Random(9)
    links = {f"c{i}": (f"c{i + 1}", 1.0) for i in range(300)}
    links |= {f"n{i}": (rng.choice([f"n{rng.randrange(200)}", "hub", "nowhere"]), rng.choice([None, 0.5, 2.0])) for i in range(200)}
    links |= {"hub": ("c250", 4.0), "alone": (None, None)}
    stops = [("c299", DAYS[0]), ("c260", DAYS[1])] + [(f"n{i}", rng.choice(DAYS)) for i in range(0, 200, 9)]
    found = first_stop(
        spark.createDataFrame([(a, b, x) for a, (b, x) in links.items()], "node string, next string, length double"),
        spark.createDataFrame(stops + stops[:5], "node string, dt date"), DAYS,
    ).collect()
    expected = set()
    for node, (next_, _) in links.items():
        for day in DAYS:
            if (node, day) in stops or next_ is None:
                continue
            at, hops, length, seen = node, 0, 0.0, set()
            while at in links and links[at][0] is not None and at not in seen and (hops == 0 or (at, day) not in stops):
                seen.add(at)
                step = links[at][1]
                at, hops, length = links[at][0], hops + 1, None if length is None or step is None else length + step
            arrived = hops > 0 and (at, day) in stops
            expected.add((node, day, at, hops, length) if arrived else (node, day, None, None, None))
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_total_before_splits_a_large_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b"]), rng.choice([None, 1.0, 2.0]), i, rng.randrange(9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, o double, i int, v bigint")
    found = {r.i: r.total for r in total_before(df, "k", ["o", "i"], "v", "total").collect()}
    for key in ("hot", "a", "b"):
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        sums = [0, *accumulate(r[3] for r in own)]
        assert [found[r[2]] for r in own] == sums[:-1]


def registry_rows(spark, links):
    rows = [(f"0380001{i}", None if near is None else f"0380001{near}", dist) for i, near, dist in links]
    columns = [c for c in ("ul_address", "city", "street", "house", "address_add", "subj_rf")]
    df = spark.createDataFrame(rows, "vsp_code string, near_vsp string, near_vsp_dist double")
    return df.withColumns({c: F.lit(None).cast("string") for c in columns})


def test_restocking_equals_a_plain_loop(spark):
    """One donor is the nearest outlet of most others; no donor gives more than it can spare."""
    rng = random.Random(12)
    end = dt.date(2021, 6, 30)
    stock = {i: (rng.randrange(0, 400) + rng.choice([0.0, 0.5]), rng.randrange(-20, 300)) for i in range(1, 120)}
    stock[1] = (5000.0, 0)
    links = [(i, rng.choice([1, 1, 1, rng.randrange(1, 140), None]), rng.choice([None, 0.5, 1.5, 2.5])) for i in range(1, 130)]
    ledger = spark.createDataFrame(
        [(f"0001_{i:05d}", end - dt.timedelta(days=rng.randrange(28)), sales, balance) for i, (balance, sales) in stock.items()],
        "vsp string, dt date, sales bigint, balance double",
    ).withColumn("balance", F.col("balance").cast("decimal(18,2)"))
    found = {r.vsp: r for r in network.restocking_plan(ledger, registry_rows(spark, links), end).collect()}
    near = {i: (n, d) for i, n, d in links if n is not None and n != i}
    spare = {i: math.floor(b - max(s, 0)) for i, (b, s) in stock.items() if b > max(s, 0)}
    given = dict.fromkeys(spare, 0)
    short = {i: math.ceil(max(s, 0) - b) for i, (b, s) in stock.items() if max(s, 0) > b}
    assert set(found) == {f"0001_{i:05d}" for i in short}
    for i in sorted(short, key=lambda i: (near.get(i, (0, None))[1] is None, near.get(i, (0, 0))[1] or 0, f"{i:05d}")):
        donor = near.get(i, (None,))[0]
        moved = min(short[i], spare.get(donor, 0) - given.get(donor, 0))
        if donor in given:
            given[donor] += moved
        row = found[f"0001_{i:05d}"]
        assert (row.short, row.moved, row.to_deliver) == (short[i], moved, math.ceil((short[i] - moved) / 100) * 100)
        assert row.donor == (f"0001_{donor:05d}" if donor else None)
    assert sum(given.values()) > 0 and all(given[i] <= spare[i] for i in spare)
