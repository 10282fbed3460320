"""OR-key neighbour search and connected components against brute force on random inputs."""

import datetime as dt
import random


from outletflow.operators import components
from outletflow.operators.components import connected_components
from outletflow.operators.median import lower_median

T0 = dt.datetime(2020, 1, 1)


def _random_orders(rng, n=300):
    rows = []
    for i in range(n):
        vsp = rng.choice(["A", "B", "C", None])
        dep = rng.choice(["1", "2", "3", "4", None])
        t = None if rng.random() < 0.05 else T0 + dt.timedelta(days=rng.randint(0, 90), hours=rng.choice([0, 9, 13]))
        rows.append((f"O{i:04d}", t, dep, vsp, 0 if rng.random() < 0.6 else 1, rng.choice(["В работе", "Закрыто", None])))
    return rows


def _orders_df(spark, rows):
    return spark.createDataFrame(rows, "id string, dttm timestamp_ntz, dep_id string, vsp string, order_type int, status string")


def _shares(a, b):
    return (a[3] is not None and a[3] == b[3]) or (a[2] is not None and a[2] == b[2])


def _cut(t):
    return dt.datetime.combine(t.date() - dt.timedelta(days=14), dt.time(0))


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # a long chain, so propagation needs many rounds
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    all_nodes = nodes + [f"c{i:03d}" for i in range(41)]
    parent = {n: n for n in all_nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in all_nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    ndf = spark.createDataFrame([(n,) for n in all_nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
    assert got == want


def test_lower_median(spark):
    rows = [("a", v) for v in [5, 1, 3, 9]] + [("b", v) for v in [2, 2, 7]] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    assert got == {"a": 3, "b": 2}


def test_component_rounds_broadcast_nothing(spark, monkeypatch):
    """However many rounds a chain takes, the driver holds no table of any."""
    plans, write = [], components.written
    monkeypatch.setattr(components, "written", lambda df: plans.append(df._jdf.queryExecution().toString()) or write(df))
    chain = list(range(40))
    random.Random(3).shuffle(chain)
    nodes = spark.createDataFrame([(i,) for i in chain], "node long")
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    found = components.connected_components(nodes, edges).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in chain}
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)
    assert len(plans[-1]) < 1.2 * len(plans[3])
