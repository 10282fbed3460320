"""The floored running balance against the worked example and a plain sequential loop."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from outletflow import schemas
from outletflow.plans import ledger

D0 = dt.date(2020, 1, 1)


def _day(i):
    return D0 + dt.timedelta(days=i)


def _feeds(spark, sales, deliveries, reports):
    expense = spark.createDataFrame(
        [(_day(d), "1", v, 0, "g", q) for v, d, q in sales], schemas.EXPENSE
    )
    dl = spark.createDataFrame(
        [(f"D{i}", _day(d), "x", v, Decimal(q), 0, "s", 1) for i, (v, d, q) in enumerate(deliveries)], schemas.DELIVERIES
    )
    orders = spark.createDataFrame(
        [(f"O{i}", dt.datetime.combine(_day(d), dt.time(10)), "dep", v, 1, b, 0, "open", None, None, None)
         for i, (v, d, b) in enumerate(reports)],
        schemas.ORDERS,
    )
    return orders, dl, expense


def test_worked_example(spark):
    # outlet A: deliveries, sales, one reported stock on day 5; outlet B sells from nothing
    sales = [("A", 2, 30), ("A", 3, 90), ("A", 5, 5), ("A", 6, 25), ("A", 7, 10), ("B", 1, 10)]
    deliveries = [("A", 1, 100), ("A", 4, 50), ("A", 7, 40)]
    reports = [("A", 5, 20)]
    orders, dl, expense = _feeds(spark, sales, deliveries, reports)
    book = ledger.stock_ledger(orders, dl, expense, start=D0, end=_day(10)).orderBy("vsp", "dt").collect()
    got = [(r.vsp, (r.dt - D0).days, float(r.balance), None if r.real_balance is None else float(r.real_balance)) for r in book]
    assert got == [
        ("A", 1, 100, None), ("A", 2, 70, 70), ("A", 3, 0, -20), ("A", 4, 50, 50), ("A", 5, 20, 45),
        ("A", 6, 0, -5), ("A", 7, 30, 30), ("B", 1, 0, None),
    ]


def _sequential(rows):
    """Reference: walk each outlet's days in order, exactly as the rule is stated."""
    out = {}
    for vsp in sorted({r[0] for r in rows}):
        bal = None
        for _, d, sales, delivery, reported in sorted(r for r in rows if r[0] == vsp):
            prev = bal
            if reported is not None:
                bal = reported
            else:
                bal = (prev or 0) + delivery - sales
            bal = max(bal, 0)
            real = None if prev is None else prev - sales + delivery
            out[(vsp, d)] = (bal, real)
    return out


def test_matches_sequential_loop_on_random_days(spark):
    rng = random.Random(7)
    sales, deliveries, reports, truth = [], [], [], {}
    for v in ["A", "B", "C", ""]:
        for d in rng.sample(range(1, 120), 60):
            kind = rng.random()
            s = rng.randint(0, 40) if kind < 0.8 else 0
            q = rng.choice([0, 50, 100, 200]) if kind > 0.5 else 0
            rep = rng.randint(0, 150) if rng.random() < 0.15 else None
            if s:
                sales.append((v, d, s))
            if q:
                deliveries.append((v, d, q))
            if rep is not None:
                reports.append((v, d, rep))
            if s or q or rep is not None:
                truth[(v, d)] = (s, q, rep)
    orders, dl, expense = _feeds(spark, sales, deliveries, reports)
    book = ledger.stock_ledger(orders, dl, expense, start=D0, end=_day(200)).collect()
    model = _sequential([(v, d, s, q, rep) for (v, d), (s, q, rep) in truth.items()])
    got = {(r.vsp, (r.dt - D0).days): (float(r.balance), None if r.real_balance is None else float(r.real_balance)) for r in book}
    assert got == {k: (float(b), None if r is None else float(r)) for k, (b, r) in model.items()}
    assert all(r.balance >= 0 for r in book)


def test_equal_deliveries_count_once_and_null_rows_drop(spark):
    orders, dl, expense = _feeds(spark, [("A", 2, 5)], [("A", 1, 100), ("A", 1, 100), (None, 1, 7)], [])
    book = ledger.stock_ledger(orders, dl, expense, start=D0, end=_day(5)).orderBy("dt").collect()
    assert [(r.vsp, float(r.delivery), float(r.balance)) for r in book] == [("A", 100.0, 100.0), ("A", 0.0, 95.0)]


def test_snapshot_resume_equals_full_history(spark):
    sales = [("A", 2, 30), ("A", 12, 20), ("A", 15, 5), ("B", 11, 3)]
    deliveries = [("A", 1, 100), ("A", 13, 10), ("B", 1, 10)]
    orders, dl, expense = _feeds(spark, sales, deliveries, [("A", 14, 60)])
    full = ledger.stock_ledger(orders, dl, expense, start=D0, end=_day(20))
    snap_day = _day(10)
    closing = ledger.closing_balances(full, snap_day)
    # the same snapshot stored twice must count once
    balances = closing.unionByName(closing)
    resumed = ledger.stock_ledger_from_snapshot(orders, dl, expense, balances, snapshot_date=snap_day, end=_day(20))
    after = lambda df: sorted((r.vsp, r.dt, r.balance) for r in df.where(F.col("dt") > F.lit(snap_day)).collect())
    assert after(resumed) == after(full)
    opening = resumed.where(F.col("dt") == F.lit(snap_day)).orderBy("vsp").collect()
    assert [(r.vsp, float(r.balance), r.real_balance, r.sales) for r in opening] == [("A", 70.0, None, 0), ("B", 10.0, None, 0)]


def test_delivery_after_report_option(spark):
    orders, dl, expense = _feeds(spark, [("A", 3, 5)], [("A", 2, 40)], [("A", 2, 20)])
    plain = ledger.stock_ledger(orders, dl, expense, start=D0, end=_day(5)).orderBy("dt").collect()
    late = ledger.stock_ledger(orders, dl, expense, start=D0, end=_day(5), delivery_after_report=True).orderBy("dt").collect()
    assert [float(r.balance) for r in plain] == [20.0, 15.0]
    assert [float(r.balance) for r in late] == [60.0, 55.0]


def test_snapshot_drift_is_zero_for_a_true_snapshot(spark):
    sales = [("A", 2, 30), ("A", 12, 20), ("B", 11, 3)]
    orders, dl, expense = _feeds(spark, sales, [("A", 1, 100), ("B", 1, 10)], [])
    snap_day = _day(10)
    true = ledger.closing_balances(ledger.stock_ledger(orders, dl, expense, start=D0, end=snap_day), snap_day)
    wrong = true.withColumn("balance", F.when(F.col("vsp") == "B", F.col("balance") + 5).otherwise(F.col("balance")))
    drift = {r.vsp: float(r.diff) for r in ledger.snapshot_drift(orders, dl, expense, wrong, snapshot_date=snap_day).collect()}
    assert drift == {"A": 0.0, "B": 5.0}
