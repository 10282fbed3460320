"""Ticket and order analytics: export history, status flow, reasons, quarantine, reorders, fulfilment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import dates, keys, text
from ..functions.keys import py_strip
from ..operators.latest import latest_per_key
from ..operators.median import lower_median
from ..operators.nearby import predecessor
from . import ingest

DEC = "decimal(18,2)"

# Service-desk link used when no template is given; ``{}`` takes the ticket id.
DEFAULT_TICKET_LINK = "https://servicedesk.example/incident?id={}"


def order_reason_counts(tickets: DataFrame) -> DataFrame:
    """Stated order reasons per region and month, from the newest export of every ticket."""
    latest = ingest.latest_tickets(tickets)
    f = text.ticket_fields("description")
    rows = latest.select(
        "org",
        F.trunc(dates.parse_dayfirst_timestamp("registered"), "month").alias("month"),
        F.lower(py_strip(f["reason"])).alias("reason"),
        text.digits_or_zero(f["order_count_raw"]).alias("order_count"),
    )
    return rows.groupBy("org", "month", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"), F.sum("order_count").cast("bigint").alias("units")
    )


def ticket_export_history(tickets: DataFrame) -> DataFrame:
    """How each ticket evolved across exports."""
    per_export = tickets.groupBy("ticket_id", "exported_at").agg(
        F.count(F.lit(1)).alias("_n"), F.max("status").alias("_status")
    )
    summary = per_export.groupBy("ticket_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count("exported_at").cast("bigint").alias("n_exports"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
        F.min_by("_status", "exported_at").alias("first_status"),
        F.max_by("_status", "exported_at").alias("last_status"),
    )
    content = tickets.groupBy("ticket_id").agg(
        F.countDistinct("status").cast("bigint").alias("n_status"),
        (F.countDistinct("description") + F.max(F.col("description").isNull().cast("int")) > 1).alias("desc_changed"),
    )
    return summary.join(content, on="ticket_id", how="inner")


def ticket_status_transitions(tickets: DataFrame) -> DataFrame:
    """Counts and lower-median delay of each status change between successive exports."""
    pairs = tickets.select("ticket_id", "exported_at", "status").distinct()
    w = Window.partitionBy("ticket_id").orderBy(F.col("exported_at"), F.col("status").asc_nulls_first())
    stepped = pairs.select(
        "ticket_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("exported_at").over(w).alias("_t0"),
        F.col("exported_at").alias("_t1"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    )
    # whole hours between the exports, counted on the wall clock (no time-zone shifts)
    moves = stepped.where(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status"))).withColumn(
        "hours", F.timestamp_diff("HOUR", F.col("_t0"), F.col("_t1"))
    )
    counts = moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.countDistinct("ticket_id").cast("bigint").alias("n_tickets")
    )
    med = lower_median(moves, ["from_status", "to_status"], "hours", out="median_hours")
    return counts.join(med, on=[counts.from_status.eqNullSafe(med.from_status), counts.to_status.eqNullSafe(med.to_status)], how="left").select(
        counts.from_status, counts.to_status, "n", "n_tickets", F.col("median_hours").cast("bigint")
    )


def ticket_checks(tickets: DataFrame) -> DataFrame:
    """Raw ticket rows with ``reasons``: comma-joined codes of the checks each row fails ('' if none)."""
    f = text.ticket_fields("description")
    # extract once, then test: each pattern runs once per row
    fields = tickets.withColumns({"_vsp_src": f["vsp_src"], "_count": f["order_count_raw"], "_balance": f["balance_raw"]})
    no_text = F.col("description").isNull()
    no_date = dates.parse_dayfirst_timestamp("registered").isNull()
    outlet = keys.key_from_dash("_vsp_src")
    no_outlet = F.col("_vsp_src").isNull() | ~F.coalesce(keys.is_canonical(outlet), F.lit(False))
    no_count = F.col("_count").isNull()
    no_balance = F.col("_balance").isNull()
    codes = [
        F.when(no_date, F.lit("no_date")),
        F.when(~no_text & no_outlet, F.lit("no_outlet")),
        F.when(~no_text & no_count, F.lit("no_count")),
        F.when(~no_text & no_balance, F.lit("no_balance")),
        F.when(no_text, F.lit("no_text")),
    ]
    return fields.withColumn("reasons", F.concat_ws(",", *codes)).drop("_vsp_src", "_count", "_balance")


def split_tickets(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reasons); every input row lands in exactly one."""
    checked = ticket_checks(tickets)
    clean = checked.where(F.col("reasons") == "").drop("reasons")
    bad = checked.where(F.col("reasons") != "")
    return clean, bad


def reorder_intervals(orders: DataFrame) -> DataFrame:
    """Days between consecutive urgent orders of each outlet."""
    urgent = orders.where((F.col("order_type") == 0) & F.col("vsp").isNotNull() & F.col("dttm").isNotNull())
    prev = predecessor(urgent.select("vsp", "dttm", "id"), "vsp", "dttm", "id", "_prev")
    gaps = prev.withColumn("gap", F.datediff(F.to_date("dttm"), F.to_date(F.col("_prev")["t"])))
    return gaps.groupBy("vsp").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.count("gap").cast("bigint").alias("n_gaps"),
        F.min("gap").cast("int").alias("min_gap"),
        F.max("gap").cast("int").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
        F.count_if(F.col("gap") <= 14).cast("bigint").alias("n_within_14"),
    )


def urgent_fulfilment(tickets: DataFrame, urgent_deliveries: DataFrame) -> DataFrame:
    """Per region and order month: urgent orders, how many were delivered, lead time, units."""
    latest = ingest.latest_tickets(tickets)
    orders = ingest.parse_tickets(latest).join(latest.select(F.col("ticket_id").alias("id"), "org"), on="id")
    urgent = orders.where((F.col("order_type") == 0) & F.col("dttm").isNotNull()).select(
        "id", F.col("org").alias("region"), F.to_date("dttm").alias("day")
    )
    dl = urgent_deliveries.select("id", F.col("dt").alias("ddt"), "is_delivered", "delivery_cnt")
    joined = urgent.join(dl, on="id", how="left").withColumn("month", F.trunc("day", "month")).withColumn(
        "_delivered", F.coalesce(F.col("is_delivered") == 1, F.lit(False))
    )
    agg = joined.groupBy("region", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.count_if("_delivered").cast("bigint").alias("n_delivered"),
        F.coalesce(F.sum(F.when(F.col("_delivered"), F.col("delivery_cnt"))), F.lit(0)).cast(DEC).alias("units"),
    )
    lead = joined.where(F.col("_delivered") & F.col("ddt").isNotNull()).withColumn(
        "lead", F.datediff("ddt", "day")
    )
    med = lower_median(lead, ["region", "month"], "lead", out="lead_days_median")
    cond = [agg.region.eqNullSafe(med.region), agg.month.eqNullSafe(med.month)]
    return agg.join(med, on=cond, how="left").select(
        agg.region, agg.month, "n_orders", "n_delivered", F.col("lead_days_median").cast("int"), "units"
    )


def ticket_links(orders: DataFrame, template: str) -> DataFrame:
    """A service-desk link per stored order."""
    return orders.select("id", text.ticket_link("id", template).alias("link"))


def delivery_fulfilment_rate(deliveries: DataFrame) -> DataFrame:
    """Share of deliveries actually delivered, per delivery type and month."""
    delivered = F.coalesce(F.col("is_delivered") == 1, F.lit(False))
    return (
        deliveries.groupBy("delivery_type", F.trunc("dt", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.count_if(delivered).cast("bigint").alias("n_delivered"),
            F.coalesce(F.sum(F.when(delivered, F.col("delivery_cnt"))), F.lit(0)).cast(DEC).alias("units_delivered"),
        )
        .select("delivery_type", "month", "n", "n_delivered", (F.col("n_delivered") / F.col("n")).alias("rate"), "units_delivered")
    )


def division_monthly_summary(orders: DataFrame, deliveries: DataFrame, expense: DataFrame) -> DataFrame:
    """Orders, deliveries and sales per division and month."""
    def keyed(df, date_col):
        return df.where((F.length("vsp") >= 4) & F.col(date_col).isNotNull()).withColumns(
            {"division": F.col("vsp").substr(1, 4), "month": F.trunc(date_col, "month")}
        )

    o = keyed(orders, "dttm").groupBy("division", "month", "vsp").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("order_type") == 0).alias("n_urgent")
    )
    d = keyed(deliveries, "dt").groupBy("division", "month", "vsp").agg(F.sum("delivery_cnt").alias("delivered_units"))
    e = keyed(expense, "dt").groupBy("division", "month", "vsp").agg(F.sum("expense_cnt").alias("sold_units"))
    stacked = o.unionByName(d, allowMissingColumns=True).unionByName(e, allowMissingColumns=True)
    return stacked.groupBy("division", "month").agg(
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce(F.sum("n_urgent"), F.lit(0)).cast("bigint").alias("n_urgent"),
        F.coalesce(F.sum("delivered_units"), F.lit(0)).cast(DEC).alias("delivered_units"),
        F.coalesce(F.sum("sold_units"), F.lit(0)).cast("bigint").alias("sold_units"),
        F.countDistinct("vsp").cast("bigint").alias("n_outlets"),
    )


def supply_kpis(orders: DataFrame, deliveries: DataFrame, expense: DataFrame, as_of) -> DataFrame:
    """Exactly one row of dashboard figures relative to ``as_of``'s month."""
    m = F.trunc(F.lit(as_of).cast("date"), "month")
    p = F.add_months(m, -1)
    od = F.to_date("dttm")
    cols = ["orders_current", "orders_prev", "dt_order", "delivery_current", "delivery_prev", "dt_delivery", "dt_sales"]

    def row(df, **exprs):
        return df.agg(*[exprs[c].alias(c) if c in exprs else F.lit(None).alias(c) for c in cols])

    def count_when(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

    o = row(orders, orders_current=count_when(od >= m), orders_prev=count_when((od >= p) & (od < m)),
            dt_order=dates.format_day(F.max("dttm")))
    d = row(deliveries, delivery_current=count_when(F.col("dt") >= m),
            delivery_prev=count_when((F.col("dt") >= p) & (F.col("dt") < m)),
            dt_delivery=dates.format_day(F.max("dt")))
    e = row(expense, dt_sales=dates.format_day(F.max("dt")))
    stacked = o.unionByName(d).unionByName(e)
    types = {"orders_current": "bigint", "orders_prev": "bigint", "delivery_current": "bigint", "delivery_prev": "bigint"}
    return stacked.agg(*[F.max(c).cast(types.get(c, "string")).alias(c) for c in cols])


def outlet_key_map(
    tickets: DataFrame,
    auto: DataFrame,
    operations: DataFrame,
    plan: DataFrame,
    registry: DataFrame,
    hours_raw: DataFrame,
) -> DataFrame:
    """Every raw outlet spelling per feed with its canonical key."""
    f = text.ticket_fields("description")
    spellings = [
        tickets.select(F.lit("tickets").alias("feed"), f["vsp_src"].alias("raw")),
        auto.select(F.lit("auto_deliveries").alias("feed"), F.col("vsp").alias("raw")),
        operations.select(F.lit("sales").alias("feed"), F.col("urf_code_uni").alias("raw")),
        plan.select(F.lit("plan").alias("feed"), F.col("urf_code").alias("raw")),
        registry.select(F.lit("registry").alias("feed"), F.col("vsp_code").alias("raw")),
        registry.select(F.lit("registry").alias("feed"), F.col("near_vsp").alias("raw")),
        hours_raw.select(F.lit("hours").alias("feed"), F.col("vsp_name").alias("raw")),
    ]
    stacked = spellings[0]
    for s in spellings[1:]:
        stacked = stacked.unionByName(s)
    counted = stacked.where(F.col("raw").isNotNull()).groupBy("feed", "raw").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    raw = F.col("raw")
    canonical = (
        F.when(F.col("feed") == "tickets", keys.key_from_dash(raw))
        .when(F.col("feed") == "auto_deliveries", keys.remap_division(keys.key_from_slash(raw)))
        .when(F.col("feed") == "sales", keys.remap_division(keys.key_from_underscore(raw)))
        .when(F.col("feed") == "plan", keys.key_from_underscore(raw))
        .when(F.col("feed") == "registry", keys.key_from_fixed_width(raw))
        .when(F.col("feed") == "hours", keys.key_from_prefixed(raw))
    )
    return counted.select(
        "feed", "raw", canonical.alias("canonical"), F.coalesce(keys.is_canonical(canonical), F.lit(False)).alias("is_canonical"), "n_rows"
    )


def stored_orders(tickets: DataFrame) -> DataFrame:
    return schemas.conform(ingest.parse_tickets(ingest.latest_tickets(tickets)), schemas.ORDERS)


def quarantine_tickets(tickets: DataFrame, store, clean_table: str = "ticket_rows", quarantine_table: str = "ticket_quarantine") -> DataFrame:
    """Store clean ticket rows onward and unreadable ones in a quarantine table; returns the quarantine."""
    clean, bad = split_tickets(tickets)
    store.write(clean_table, clean)
    store.write(quarantine_table, bad)
    return store.read(quarantine_table, bad.schema)


def delivery_lead_times(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per outlet: urgent orders, how many were delivered, and the lower-median and longest lead in days.

    An urgent order's delivery is the delivery with the same id; the lead is
    its delivery day minus the order day, over delivered orders with a date.
    """
    urgent = orders.where((F.col("order_type") == 0) & F.col("vsp").isNotNull() & F.col("dttm").isNotNull()).select(
        "id", "vsp", F.to_date("dttm").alias("day")
    )
    dl = deliveries.where(F.col("delivery_type") == 1).select("id", F.col("dt").alias("ddt"), "is_delivered")
    joined = urgent.join(dl, on="id", how="left").withColumn(
        "lead", F.when((F.col("is_delivered") == 1) & F.col("ddt").isNotNull(), F.datediff("ddt", "day"))
    )
    agg = joined.groupBy("vsp").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_urgent"),
        F.count_if(F.col("is_delivered") == 1).cast("bigint").alias("n_delivered"),
        F.max("lead").cast("int").alias("lead_days_max"),
    )
    med = lower_median(joined, ["vsp"], "lead", out="lead_days_median")
    return agg.join(med, on="vsp", how="left").select(
        "vsp", "n_urgent", "n_delivered", F.col("lead_days_median").cast("int"), "lead_days_max"
    )


def order_versions(tickets: DataFrame) -> DataFrame:
    """Every state of each order with the time span in which it was current.

    The versions current at a moment are the orders table as loaded from the exports up to that moment.
    An export that repeats the state before it continues that version."""
    state = schemas.ORDERS.fieldNames()
    per_export = latest_per_key(tickets, ["ticket_id", "exported_at"], ["status", "description", "registered"])
    parsed = ingest.parse_tickets(per_export, keep=["exported_at"])
    by_export = Window.partitionBy("id").orderBy("exported_at")
    whole = F.struct(*state)
    changed = parsed.withColumn("_same", whole.eqNullSafe(F.lag(whole).over(by_export))).where(~F.col("_same"))
    return changed.select(
        "id",
        F.row_number().over(by_export).alias("version"),
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(by_export).alias("valid_to"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.ORDERS.fields if f.name != "id"],
    )
