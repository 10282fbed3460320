"""SIM-sales analytics over the warehouse operations and the expense table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.latest import top_n_per_key
from . import ingest

# Relative standard deviation of the distinct-count sketch (well inside a 5% bound).
#: Sketches of 2^12 slots; small groups are counted exactly.
DISTINCT_SKETCH_BITS = 12
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter share of the total weight.
HEAVY_SHARE = 0.01


def kept_sales(operations: DataFrame) -> DataFrame:
    """SIM-sale operation rows with the canonical outlet key ``vsp``, as the expense load keeps them."""
    ops = ingest.sim_sales_rows(operations).where(F.col("date_report") >= F.lit(ingest.DEFAULT_SALES_START))
    return ops.withColumn("vsp", ingest.sales_outlet_key())


def daily_outlet_sales(operations: DataFrame) -> DataFrame:
    """SIM cards sold per outlet and day, with the number of distinct selling employees."""
    return (
        kept_sales(operations)
        .groupBy("vsp", F.col("date_report").alias("dt"))
        .agg(F.sum("quantity").cast("bigint").alias("sales"), F.countDistinct("employee_id").cast("bigint").alias("n_employees"))
    )


def employee_sales_ranking(operations: DataFrame, top: int = 3) -> DataFrame:
    """Top sellers per division and month; fio is the employee's most frequent name there."""
    rows = (
        kept_sales(operations)
        .where(F.col("employee_id").isNotNull() & (F.length("vsp") >= 4))
        .select(
            F.col("vsp").substr(1, 4).alias("division"),
            F.trunc("date_report", "month").alias("month"),
            "employee_id",
            F.col("employee_fio").alias("fio"),
            "quantity",
        )
    )
    by_name = rows.groupBy("division", "month", "employee_id", "fio").agg(
        F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n")
    )
    # Most frequent non-NULL name; ties go to the smallest text.
    name_order = F.when(F.col("fio").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("fio")))
    per_emp = by_name.groupBy("division", "month", "employee_id").agg(
        F.sum("q").cast("bigint").alias("sales"), F.min_by("fio", name_order).alias("fio")
    )
    ranked = top_n_per_key(per_emp, ["division", "month"], [F.col("sales").desc(), F.col("employee_id").asc()], top)
    return ranked.select("division", "month", F.col("rank").cast("int"), "employee_id", "fio", "sales")


def monthly_outlet_sales(expense: DataFrame) -> DataFrame:
    return expense.groupBy("vsp", F.trunc("dt", "month").alias("month")).agg(
        F.sum("expense_cnt").cast("bigint").alias("sales")
    ).where(F.col("month").isNotNull())


def sales_yoy(expense: DataFrame) -> DataFrame:
    """Monthly sales per outlet against the same month a year earlier."""
    monthly = monthly_outlet_sales(expense)
    prior = monthly.select("vsp", F.add_months("month", 12).alias("month"), F.col("sales").alias("sales_prev_year"))
    joined = monthly.join(prior, on=["vsp", "month"], how="left")
    growth = F.when(
        F.col("sales_prev_year").isNotNull() & (F.col("sales_prev_year") != 0),
        F.col("sales").cast("double") / F.col("sales_prev_year").cast("double") - 1.0,
    )
    return joined.select("vsp", "month", "sales", "sales_prev_year", growth.alias("growth"))


def top_outlets_by_sales(expense: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` outlets by all-time sales ('' excluded), with their share of all sales."""
    totals = expense.groupBy("vsp").agg(F.sum("expense_cnt").alias("sales"))
    grand = totals.agg(F.sum("sales")).first()[0]
    best = totals.where(F.col("vsp") != "").orderBy(F.col("sales").desc(), F.col("vsp").asc()).limit(top)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("sales").desc(), F.col("vsp").asc())
    share = F.col("sales").cast("double") / F.lit(float(grand)) if grand else F.lit(None).cast("double")
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "vsp", F.col("sales").cast("bigint"), share.alias("share")
    )


def approx_distinct_employees(operations: DataFrame) -> DataFrame:
    """Distinct selling employees per outlet and month, estimated with a HyperLogLog sketch."""
    return (
        kept_sales(operations)
        .where(F.col("employee_id").isNotNull())
        .groupBy("vsp", F.trunc("date_report", "month").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", DISTINCT_SKETCH_BITS)).cast("bigint").alias("n_employees"))
    )


def approx_daily_sales_quantiles(operations: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of an outlet's daily sales from a quantile sketch."""
    daily = daily_outlet_sales(operations)
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return daily.groupBy("vsp").agg(F.count(F.lit(1)).cast("bigint").alias("n_days"), q.alias("_q")).select(
        "vsp", "n_days",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_outlets(operations: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Outlets whose positive sales weight exceeds ``share`` of the total.

    Per-outlet weights are summed with map-side partial aggregation (one
    pass over the operations); the summary is exact, so the estimate has
    no error.
    """
    weights = (
        kept_sales(operations)
        .where(F.col("quantity") > 0)
        .groupBy("vsp")
        .agg(F.sum("quantity").alias("est"))
    )
    total = weights.agg(F.sum("est")).scalar()
    return weights.where(F.col("est") > F.lit(share) * total).select("vsp", F.col("est").cast("bigint"))
