"""Reorder levels against a replay of one level at a time."""

import datetime as dt
import random
import time

import pytest

from outletflow.plans import stock


def replay(sales, level):
    level_stock, arriving, short, packs, held = level + 100, {}, 0, 0, 0
    for day, sold in enumerate(sales):
        level_stock += arriving.pop(day, 0) - sold
        ordered = 0
        while level_stock + sum(arriving.values()) + ordered * 100 <= level:
            ordered += 1
        if ordered:
            arriving[day + 7] = ordered * 100
        short, packs, held = short + (level_stock < 0), packs + ordered, held + max(level_stock, 0)
    return short, packs, held / len(sales)


def test_levels_equal_a_plain_replay(spark):
    """Outlets with gaps, returns, single days and sales beyond the first levels tried."""
    rng = random.Random(4)
    day, rows, expected = dt.date(2021, 1, 1), [("", dt.date(2021, 1, 1), 5), ("none", None, 5)], {}
    for outlet, most in {"quiet": 3, "busy": 90, "large": 400, "back": 10}.items():
        days = {i: rng.randrange(-10 if outlet == "back" else 0, most) for i in range(120) if rng.random() < 0.7}
        rows += [(outlet, day + dt.timedelta(days=i), n) for i, n in days.items()]
        sales = [days.get(i, 0) for i in range(min(days), max(days) + 1)]
        level = next(s for s in range(100_000) if 20 * replay(sales, s)[0] <= len(sales))
        expected[outlet] = (len(sales), level, *replay(sales, level))
    rows.append(("once", day, 500))
    expected["once"] = (1, 400, *replay([500], 400))
    found = stock.reorder_levels(spark.createDataFrame(rows, "vsp string, dt date, sales bigint")).collect()
    got = {r.vsp: tuple(r)[1:] for r in found}
    assert set(got) == set(expected)
    for outlet, row in expected.items():
        assert got[outlet] == pytest.approx(row), outlet


def test_high_levels_take_one_replay(spark):
    """One outlet that sells millions a day needs a level of tens of millions."""
    day, sales = dt.date(2021, 1, 1), [3_000_000 + 1000 * (i % 7) for i in range(300)]
    rows = [("huge", day + dt.timedelta(days=i), n) for i, n in enumerate(sales)]
    began = time.monotonic()
    (found,) = stock.reorder_levels(spark.createDataFrame(rows, "vsp string, dt date, sales bigint")).collect()
    assert time.monotonic() - began < 20

    def short(level):
        level_stock = [level + 100]
        ordered = []
        for i, sold in enumerate(sales):
            level_stock.append(level_stock[-1] - sold + (ordered[i - 7] if i >= 7 else 0))
            below = level - level_stock[-1] - sum(ordered[-6:] if i else [])
            ordered.append((below // 100 + 1) * 100 if below >= 0 else 0)
        return sum(s < 0 for s in level_stock[1:])

    assert found.short_days == short(found.reorder_level) <= 15 < short(found.reorder_level - 1)
