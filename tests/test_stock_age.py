"""Stock age against deliveries counted back one outlet at a time."""

import datetime as dt
import random
import re

from outletflow.plans import stock

DAY = dt.date(2021, 1, 1)


def test_stock_is_traced_in_one_pass(spark):
    rng, rows, expected = random.Random(8), [], set()
    for outlet in ("", "a", "b", "c", "d"):
        days = sorted(rng.sample(range(60), 12))
        book = [(outlet, DAY + dt.timedelta(days=i), rng.choice([0, 0, 5, 40]), rng.randrange(120) * (outlet != "d")) for i in days]
        rows += book
        book = [r for r in book if r[1] <= DAY + dt.timedelta(days=50)]
        left = book[-1][3]
        for _, day, delivery, _ in reversed(book):
            if min(left, delivery) > 0:
                expected.add((outlet, day, min(left, delivery), (DAY + dt.timedelta(days=50) - day).days))
                left -= min(left, delivery)
        if left:
            expected.add((outlet, None, left, None))
    ledger = spark.createDataFrame(rows, "vsp string, dt date, delivery int, balance int")
    found = stock.stock_age(ledger, DAY + dt.timedelta(days=50))
    got = [tuple(r) for r in found.collect()]
    assert set(got) == expected and len(got) == len(expected)
    assert len(re.findall(r"Scan ", found._jdf.queryExecution().sparkPlan().toString())) == 1
