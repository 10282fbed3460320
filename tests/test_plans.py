"""Physical plans: no nested loops or Python rows in the hot jobs, filters reach the scan, hot keys reduce map-side."""

import os

import pytest

from outletflow import runs
from outletflow.plans import ingest
from outletflow.sources.inputs import Inputs

HOT_JOBS = ["stock_ledger", "order_triage", "open_orders_overview", "nearby_orders_prior_only",
            "branch_reconciliation", "regional_hours_report", "division_monthly_summary"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HOT_JOBS)
def test_no_nested_loop_or_python(spark, data_dir, name):
    plan = _plan(getattr(runs, f"run_{name}")(spark, os.path.join(data_dir, "sf0.001")))
    for op in ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]:
        assert op not in plan, op
    spark.catalog.clearCache()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_sales_filter_reaches_the_scan(spark, data_dir):
    ops = Inputs(spark, os.path.join(data_dir, "sf0.001")).table("retail_operations")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _formatted(ingest.expense_batch(ops, since="2021-06-01"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "In(product_id" in plan
    assert "GreaterThanOrEqual(date_report,2021-06-01)" in plan
    assert "employee_fio" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_latest_ticket_is_limited_before_the_shuffle(spark, data_dir):
    tickets = Inputs(spark, os.path.join(data_dir, "sf0.001")).table("order_tickets")
    text = ingest.latest_tickets(tickets)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
