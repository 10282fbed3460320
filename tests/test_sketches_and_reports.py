"""Approximate aggregates against exact ones, and invariants of the reports."""

import datetime as dt
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from outletflow import runs
from outletflow.plans import sales
from outletflow.sources.inputs import Inputs


def _ops(spark, data_dir):
    return Inputs(spark, os.path.join(data_dir, "sf0.01")).table("retail_operations")


def test_distinct_employees_within_five_percent(spark, data_dir):
    ops = _ops(spark, data_dir)
    approx = {(r.vsp, r.month): r.n_employees for r in sales.approx_distinct_employees(ops).collect()}
    exact = {
        (r.vsp, r.month): r.n
        for r in sales.kept_sales(ops).where(F.col("employee_id").isNotNull())
        .groupBy("vsp", F.trunc("date_report", "month").alias("month"))
        .agg(F.countDistinct("employee_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_quantiles_within_rank_bound(spark, data_dir):
    ops = _ops(spark, data_dir)
    got = {r.vsp: r for r in sales.approx_daily_sales_quantiles(ops).collect()}
    values = defaultdict(list)
    for r in sales.daily_outlet_sales(ops).collect():
        values[r.vsp].append(r.sales)
    assert got.keys() == values.keys()
    for vsp, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[vsp].n_days == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[vsp].p50), (0.9, got[vsp].p90), (0.99, got[vsp].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (vsp, q)


def test_heavy_outlets_threshold(spark, data_dir):
    ops = _ops(spark, data_dir)
    got = {r.vsp: r.est for r in sales.heavy_outlets(ops).collect()}
    w = defaultdict(int)
    for r in sales.kept_sales(ops).where(F.col("quantity") > 0).groupBy("vsp").agg(F.sum("quantity").alias("q")).collect():
        w[r.vsp] = r.q
    total = sum(w.values())
    assert {v for v, q in w.items() if q > 0.01 * total} <= set(got)
    assert all(w[v] >= 0.009 * total and abs(got[v] - w[v]) <= 0.001 * total for v in got)


def test_regional_report_numbers_rows_contiguously(spark, odd_dir):
    report = runs.run_regional_hours_report(spark, odd_dir).collect()
    by_slug = defaultdict(list)
    for r in report:
        by_slug[r.slug].append(r)
    for slug, rows in by_slug.items():
        rows.sort(key=lambda r: r.row_no)
        assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r.gosb, r.vsp, r.dt[6:] + r.dt[3:5] + r.dt[:2]) for r in rows]
        assert keys == sorted(keys)
        if slug != "stolichny":
            assert all(r.fa_metro is None for r in rows)


def test_reconciliation_keeps_every_plan_row(spark, odd_dir):
    folder = odd_dir
    inp = Inputs(spark, folder)
    recon = runs.run_branch_reconciliation(spark, folder)
    cases = runs.run_address_check_cases(spark, folder)
    assert recon.count() >= inp.table("branch_plan").count()
    assert sum(r.n for r in cases.collect()) == recon.count()
    assert recon.where(F.col("vsp_mod").isNull() | F.col("adr_equal").isNull()).count() == 0


def test_distinct_employees_of_many_small_groups(spark):
    """Thousands of groups of 2 to 10 employees stay within 5% of the exact count."""
    rows = spark.range(4000).select(
        F.format_string("038_12_%05d", F.col("id")).alias("urf_code_uni"), F.explode(F.sequence(F.lit(0), F.col("id") % 9 + 1)).alias("k"), "id"
    )
    operations = rows.select(
        F.lit(dt.date(2021, 3, 1)).alias("date_report"), F.lit(dt.date(2021, 3, 1)).alias("date_month"), (F.col("id") * 1009 + F.col("k")).alias("employee_id"),
        F.lit("name").alias("employee_fio"), F.lit("group").alias("employee_position_gr"), "urf_code_uni",
        F.lit(435).alias("product_id"), F.lit(118).alias("operation_id"), F.lit(1).cast("bigint").alias("quantity"),
    )
    found = sales.approx_distinct_employees(operations)
    exact = operations.select(F.concat(F.lit("0012_"), F.substring("urf_code_uni", 8, 5)).alias("vsp"), "employee_id").groupBy("vsp").count()
    joined = found.join(exact, "vsp")
    assert joined.count() == 4000
    assert joined.where(F.abs(F.col("n_employees") - F.col("count")) > 0.05 * F.col("count")).isEmpty()
