"""The sales forecast against a brute-force computation, and the rejection model on held-out orders."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from outletflow import schemas
from outletflow.plans import forecast, rejection


def test_forecast_weighs_all_weeks_and_months(spark):
    rng = random.Random(1)
    origin = dt.date(2021, 3, 31)
    rows = []
    for vsp in ["A", "B", ""]:
        for i in range(400):
            d = origin - dt.timedelta(days=i)
            if rng.random() < 0.7:
                rows.append((d, "1", vsp, 0, "g", rng.randint(0, 9)))
    rows.append((dt.date(2019, 12, 4), "1", "Old", 0, "g", 5))  # an outlet without recent sales
    rows.append((origin + dt.timedelta(days=3), "1", "A", 0, "g", 100))  # after the origin: ignored
    expense = spark.createDataFrame(rows, schemas.EXPENSE)
    got = {(r.vsp, r.dt): r.forecast for r in forecast.daily_sales_forecast(expense, origin, half_life=8).collect()}

    sold, network = defaultdict(float), defaultdict(float)
    for d, _, vsp, _, _, q in rows[:-1]:
        sold[vsp, d] += q
        network[d] += q
    mean = sum(network.values()) / len(network)
    months = defaultdict(list)
    for d, q in network.items():
        months[d.month].append(q)
    factor = {m: sum(q) / len(q) / mean for m, q in months.items()}
    for vsp in ["A", "B", "", "Old"]:
        weeks = 1 + max((origin - d).days // 7 for v, d in sold if v == vsp)
        weights = sum(0.5 ** (k / 8) for k in range(weeks))
        for k in range(1, 29):
            day = origin + dt.timedelta(days=k)
            own = sum(q / factor[d.month] * 0.5 ** ((origin - d).days // 7 / 8) for (v, d), q in sold.items() if v == vsp and d.weekday() == day.weekday())
            assert abs(got[vsp, day] - own / weights * factor[day.month]) < 1e-9
    assert max(f for (v, _), f in got.items() if v == "Old") > 0



def test_rejection_model_separates_held_out_orders(spark):
    # made-up orders: rejected ones ask for many cards while reporting a large stock
    rng = random.Random(2)
    rows = []
    for i in range(600):
        rejected = rng.random() < 0.4
        balance = rng.randint(400, 900) if rejected else rng.randint(0, 150)
        status = "Отклонено" if rejected else rng.choice(["Выполнено", "Закрыто"])
        if i >= 500:
            status = "В работе"
        t = dt.datetime(2021, 1, 1) + dt.timedelta(hours=7 * i)
        rows.append((f"T{i:04d}", t, str(i % 7), f"{i % 9:04d}_00001", rng.choice([50, 100, 200]), balance, 0, status, None, None, None))
    orders = spark.createDataFrame(rows, schemas.ORDERS)
    deliveries = spark.createDataFrame([], schemas.DELIVERIES)
    expense = spark.createDataFrame([], schemas.EXPENSE)
    feats = rejection.order_features(orders, deliveries, expense)
    finished = feats.where(F.col("status").isin(*rejection.FINISHED))
    train = finished.where(F.substring("id", 2, 4).cast("int") % 5 != 0)
    held = finished.where(F.substring("id", 2, 4).cast("int") % 5 == 0)
    model = rejection.train_rejection_model(train)
    scored = rejection.score_orders(model, held).collect()
    correct = sum((r.p_reject > 0.5) == (r.status == rejection.REJECTED) for r in scored)
    assert correct / len(scored) > 0.9
    open_scores = rejection.order_rejection_model(orders, deliveries, expense).collect()
    assert len(open_scores) == 100 and all(0.0 <= r.p_reject <= 1.0 for r in open_scores)


def test_rejection_features_are_computed_once(spark, monkeypatch):
    """Training and scoring read the stored features instead of deriving them again."""
    day, plans = dt.datetime(2021, 3, 1), []
    statuses = [rejection.REJECTED, *rejection.ACCEPTED, None]
    orders = spark.createDataFrame(
        [(f"o{i}", day + dt.timedelta(days=i), f"v{i % 5}", "d", 100 * (i % 4), i, 0, statuses[i % 4]) for i in range(40)],
        "id string, dttm timestamp_ntz, vsp string, dep_id string, order_count long, balance long, order_type int, status string",
    )
    deliveries = spark.createDataFrame([("v1", day.date(), 5)], "vsp string, dt date, delivery_cnt int")
    expense = spark.createDataFrame([("v1", day.date(), 3)], "vsp string, dt date, expense_cnt int")
    train = rejection.train_rejection_model
    monkeypatch.setattr(rejection, "train_rejection_model", lambda f: plans.append(f._jdf.queryExecution().toString()) or train(f))
    scored = rejection.order_rejection_model(orders, deliveries, expense)
    assert scored.count() == 10
    plans.append(scored._jdf.queryExecution().toString())
    assert not any("Window" in plan or "Join" in plan for plan in plans)
