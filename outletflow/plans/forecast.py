"""Daily SIM-sales forecast per outlet for replenishment planning.

The forecast for a future day is the outlet's mean sales on the same weekday
over its whole history, in which a week counts half as much as one
``half_life`` weeks later (days without sales count as zero).  A yearly factor
follows from all outlets' sales per calendar month: history is divided by the
factor of its month and the forecast multiplied by that of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 8.0


def monthly_factors(history: DataFrame) -> DataFrame:
    """``month`` (1 to 12) and its daily sales of all outlets against those of the whole history."""
    days = history.groupBy("dt").agg(F.sum("expense_cnt").alias("sold"))
    months = days.groupBy(F.month("dt").alias("month")).agg(F.avg("sold").alias("mean"))
    factor = F.col("mean") / days.agg(F.avg("sold")).scalar()
    return months.select("month", F.when(factor > 0, factor).otherwise(1.0).alias("factor"))


def daily_sales_forecast(
    expense: DataFrame, origin: dt.date, horizon: int = HORIZON_DAYS, half_life: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Rows (vsp, dt, weekday, forecast) for the ``horizon`` days after ``origin``."""
    decay = 0.5 ** (1 / half_life)
    history = expense.where(F.col("dt") <= F.lit(origin))
    factors = F.broadcast(monthly_factors(history))  # at most twelve rows
    week = F.floor(F.datediff(F.lit(origin), "dt") / 7)
    sold = history.groupBy("vsp", "dt").agg(F.sum("expense_cnt").alias("sold")).withColumn("month", F.month("dt")).join(factors, "month")
    by_weekday = sold.groupBy("vsp", F.dayofweek("dt").alias("weekday")).agg(
        F.sum(F.col("sold") / F.col("factor") * F.pow(F.lit(decay), week)).alias("weighted"), F.max(week).alias("weeks")
    )
    weeks = by_weekday.groupBy("vsp").agg((F.max("weeks") + 1).alias("weeks"))
    days = F.sequence(F.lit(origin + dt.timedelta(days=1)), F.lit(origin + dt.timedelta(days=horizon)))
    future = weeks.select("vsp", "weeks", F.explode(days).alias("dt")).withColumns({"weekday": F.dayofweek("dt"), "month": F.month("dt")})
    all_weights = (1 - F.pow(F.lit(decay), F.col("weeks"))) / (1 - decay)
    expected = F.col("weighted") / all_weights * F.coalesce("factor", F.lit(1.0))
    joined = future.join(by_weekday.drop("weeks"), on=["vsp", "weekday"], how="left").join(factors, on="month", how="left")
    return joined.select("vsp", "dt", F.col("weekday").cast("int"), F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast"))
