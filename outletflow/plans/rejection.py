"""Which new urgent orders are likely to be rejected: a logistic model trained on closed tickets.

Labels come from urgent orders whose ticket is finished: rejected (1) or
fulfilled / closed (0).  Features are computed per order with joins and
window aggregates on the outlet key; training and scoring run on Spark ML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..llm.scratch import written
from ..operators.asof import latest_before
from .triage import nearby_orders_prior_only

REJECTED = "Отклонено"
ACCEPTED = ["Выполнено", "Закрыто"]
FINISHED = [REJECTED, *ACCEPTED]
# Days of outlet history summarised for each order.
LOOKBACK_DAYS = 30

FEATURES = ["order_count_log", "balance_log", "sales_30d_log", "delivered_30d_log", "has_prior_14", "month_sin", "month_cos"]


def _cumulative(df: DataFrame, value: str) -> DataFrame:
    """Running total of ``value`` per outlet by day, one row per (vsp, dt)."""
    daily = df.where(F.col("vsp").isNotNull() & F.col("dt").isNotNull()).groupBy("vsp", "dt").agg(F.sum(value).alias("v"))
    w = Window.partitionBy("vsp").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cum", F.sum("v").over(w))


def _window_total(probes: DataFrame, cumulative: DataFrame, out: str, days: int) -> DataFrame:
    """Per (vsp, day): total of the ``days`` days before ``day`` from a running total."""
    at_day = latest_before(probes, cumulative, "vsp", "day", "dt", "cum", "_hi")
    shifted = probes.withColumn("_lo_day", F.date_sub("day", days))
    at_lo = latest_before(shifted.select("vsp", F.col("_lo_day").alias("day")), cumulative, "vsp", "day", "dt", "cum", "_lo")
    at_lo = at_lo.withColumn("day", F.date_add("day", days))
    both = at_day.join(at_lo, on=["vsp", "day"], how="left")
    return both.select("vsp", "day", (F.coalesce("_hi", F.lit(0)) - F.coalesce("_lo", F.lit(0))).cast("double").alias(out))


def order_features(orders: DataFrame, deliveries: DataFrame, expense: DataFrame) -> DataFrame:
    """Urgent orders with a day and the model's feature columns."""
    urgent = orders.where((F.col("order_type") == 0) & F.col("dttm").isNotNull()).withColumn("day", F.to_date("dttm"))
    probes = urgent.select("vsp", "day")
    sales = _window_total(probes, _cumulative(expense, "expense_cnt"), "sales_30d", LOOKBACK_DAYS)
    deliv = _window_total(probes, _cumulative(deliveries, "delivery_cnt"), "delivered_30d", LOOKBACK_DAYS)
    prior = nearby_orders_prior_only(orders).select("id", F.col("id_prev").isNotNull().cast("double").alias("has_prior_14"))
    month = F.month("day").cast("double")
    two_pi = 6.283185307179586
    return (
        urgent.join(sales, on=["vsp", "day"], how="left")
        .join(deliv, on=["vsp", "day"], how="left")
        .join(prior, on="id", how="left")
        .withColumns(
            {
                "order_count_log": F.log1p(F.greatest(F.col("order_count").cast("double"), F.lit(0.0))),
                "balance_log": F.log1p(F.greatest(F.col("balance").cast("double"), F.lit(0.0))),
                "sales_30d_log": F.log1p(F.greatest(F.coalesce("sales_30d", F.lit(0.0)), F.lit(0.0))),
                "delivered_30d_log": F.log1p(F.greatest(F.coalesce("delivered_30d", F.lit(0.0)), F.lit(0.0))),
                "has_prior_14": F.coalesce("has_prior_14", F.lit(0.0)),
                "month_sin": F.sin(month * F.lit(two_pi / 12)),
                "month_cos": F.cos(month * F.lit(two_pi / 12)),
            }
        )
    )


def train_rejection_model(features: DataFrame, reg_param: float = 0.01):
    """Fit a logistic model on finished orders; returns the fitted pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    labelled = features.where(F.col("status").isin(*FINISHED)).withColumn(
        "label", (F.col("status") == REJECTED).cast("double")
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )
    return pipe.fit(labelled)


def score_orders(model, features: DataFrame) -> DataFrame:
    """Rejection probability per order."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select(
        "id", "dttm", "vsp", "status",
        vector_to_array("probability")[1].alias("p_reject"),
        F.col("prediction").cast("int").alias("predicted_reject"),
    )


def order_rejection_model(orders: DataFrame, deliveries: DataFrame, expense: DataFrame) -> DataFrame:
    """Train on finished urgent orders and score every open urgent order."""
    # Training reads the features several times, and scoring once more.
    feats = written(order_features(orders, deliveries, expense).select("id", "dttm", "vsp", "status", *FEATURES))
    model = train_rejection_model(feats)
    open_ = feats.where(F.col("status").isNull() | ~F.col("status").isin(*FINISHED))
    return score_orders(model, open_)
