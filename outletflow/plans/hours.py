"""Holiday opening-hours reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, keys
from ..functions.keys import py_strip
from ..sources.export import export_by_region
from ..sources.tables import TableStore

# Service category of outlets that serve companies only.
CORPORATE_CATEGORY = "обслуживание юридических лиц"
# Worktime value of a closed day.
DAY_OFF = "выходной"

# Regions of the network and the slug of each published report.
DEFAULT_REGIONS = [
    ("Береговой банк", "beregovoy"),
    ("Восточный банк", "vostochny"),
    ("Горный банк", "gorny"),
    ("Заречный банк", "zarechny"),
    ("Озёрный банк", "ozerny"),
    ("Полесский банк", "polessky"),
    ("Приморский банк", "primorsky"),
    ("Равнинный банк", "ravninny"),
    ("Северный банк", "severny"),
    ("Степной банк", "stepnoy"),
    ("Столичный банк", "stolichny"),
    ("Таёжный банк", "tayozhny"),
    ("Южный банк", "yuzhny"),
]
# The region whose report carries the metro-station column.
DEFAULT_METRO_REGION = "Столичный банк"

REPORT_COLUMNS = [
    "slug", "row_no", "gosb", "vsp", "category_serv", "subj_rf", "city", "address", "dt", "worktime",
    "dinner_time", "fa_metro",
]
_TIE_COLUMNS = ["category_serv", "subj_rf", "city", "address", "worktime", "dinner_time", "vip", "fa_metro"]


def audience(schedule: DataFrame, with_vip: bool = True, with_ul: bool = True) -> DataFrame:
    """Optionally drop VIP and corporate-only outlets; rows with missing values stay."""
    if not with_vip:
        schedule = schedule.where(~F.col("vip").eqNullSafe(1))
    if not with_ul:
        schedule = schedule.where(~F.col("category_serv").eqNullSafe(CORPORATE_CATEGORY))
    return schedule


def regional_hours_report(
    schedule: DataFrame,
    regions: Sequence[tuple[str, str]] = DEFAULT_REGIONS,
    metro_region: str = DEFAULT_METRO_REGION,
    with_vip: bool = True,
    with_ul: bool = True,
) -> DataFrame:
    """Numbered hours rows per listed region.

    Numbering is exact and distributed: rows are numbered within each outlet
    (a small group), and each outlet's offset is the running count of rows of
    the outlets before it in its region, computed on a one-row-per-outlet
    table.  No region ever has to fit into a single task.
    """
    spark = schedule.sparkSession
    region_df = spark.createDataFrame(list(regions), "tb STRING, slug STRING")
    rows = audience(schedule, with_vip, with_ul).join(F.broadcast(region_df), on="tb", how="inner")
    outlet = ["slug", "gosb", "vsp"]
    ties = [F.col(c).asc_nulls_first() for c in _TIE_COLUMNS]
    within = Window.partitionBy(*outlet).orderBy(F.col("dt").asc_nulls_first(), *ties)
    numbered = rows.withColumn("_i", F.row_number().over(within))
    sizes = rows.groupBy(*outlet).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("slug").orderBy("gosb", "vsp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = numbered.join(offsets, on=outlet, how="inner")
    return out.select(
        "slug",
        (F.col("_off") + F.col("_i")).cast("int").alias("row_no"),
        "gosb", "vsp", "category_serv", "subj_rf", "city", "address",
        dates.format_day("dt").alias("dt"),
        "worktime", "dinner_time",
        F.when(F.col("tb") == metro_region, F.col("fa_metro")).alias("fa_metro"),
    )


def hours_report_period(schedule: DataFrame) -> DataFrame:
    """Date range, caption and row count of the whole schedule, before any filter."""
    agg = schedule.agg(F.min("dt").alias("min_dt"), F.max("dt").alias("max_dt"), F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return agg.select("min_dt", "max_dt", dates.period_caption("min_dt", "max_dt").alias("caption"), "n_rows")


def hours_enriched(hours_raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw hours rows that report hours, with the registry attributes of their outlet."""
    raw = hours_raw.where(F.col("work_time").isNotNull()).withColumn("vsp_mod", keys.key_from_prefixed("vsp_name"))
    reg = registry.withColumn("vsp_mod", keys.key_from_fixed_width("vsp_code"))
    return raw.join(reg, on="vsp_mod", how="left").select(
        "vsp_name", "work_time", "dt", "note", "vsp_mod", "vsp_code", "ul_address", "city", "street", "house",
        "address_add", "near_vsp", "near_vsp_dist", "subj_rf",
    )


def hours_coverage(schedule: DataFrame) -> DataFrame:
    """Open, closed and VIP duty outlets per region and day."""
    open_day = F.coalesce(F.lower(py_strip("worktime")) != DAY_OFF, F.lit(False))
    per_outlet = schedule.groupBy("tb", "dt", "gosb", "vsp").agg(
        F.max(open_day.cast("int")).alias("_open"), F.max((F.col("vip") == 1).cast("int")).alias("_vip")
    )
    return per_outlet.groupBy("tb", "dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_outlets"),
        F.count_if(F.col("_open") == 1).cast("bigint").alias("n_open"),
        F.count_if(F.col("_open") != 1).cast("bigint").alias("n_closed"),
        F.count_if(F.col("_vip") == 1).cast("bigint").alias("n_vip"),
    )


def _norm(c):
    return F.lower(py_strip(c))


def hours_conflicts(schedule: DataFrame, hours_raw: DataFrame) -> DataFrame:
    """Outlet-days where the published schedule and the raw hours list disagree."""
    sched = schedule.select(
        F.concat(keys.pad_code("gosb", 4), F.lit("_"), keys.pad_code("vsp", 5)).alias("vsp_mod"),
        "dt", _norm("worktime").alias("v"),
    ).where(F.col("v").isNotNull()).distinct()
    raw = hours_raw.where(F.col("work_time").isNotNull()).select(
        keys.key_from_prefixed("vsp_name").alias("vsp_mod"), "dt", _norm("work_time").alias("v")
    ).distinct()
    s = sched.groupBy("vsp_mod", "dt").agg(F.array_sort(F.collect_list("v")).alias("S"))
    r = raw.groupBy("vsp_mod", "dt").agg(F.array_sort(F.collect_list("v")).alias("R"))
    both = s.join(r, on=["vsp_mod", "dt"], how="full")
    S = F.coalesce(F.col("S"), F.array().cast("array<string>"))
    R = F.coalesce(F.col("R"), F.array().cast("array<string>"))
    kind = F.when(F.size(R) == 0, F.lit("schedule_only")).when(F.size(S) == 0, F.lit("raw_only")).otherwise(F.lit("differs"))
    return both.where(~(S == R)).select(
        "vsp_mod", "dt", F.array_join(S, "|").alias("sched"), F.array_join(R, "|").alias("raw"), kind.alias("kind")
    )


def publish_regional_reports(
    schedule: DataFrame,
    store: TableStore,
    path: str,
    regions: Sequence[tuple[str, str]] = DEFAULT_REGIONS,
    metro_region: str = DEFAULT_METRO_REGION,
    with_vip: bool = True,
    with_ul: bool = True,
) -> DataFrame:
    """Store the numbered report as ``hours_report`` and write it as ordered CSV files per region slug.

    Each file is captioned with the period of the whole schedule.  Returns the stored report.
    """
    caption = hours_report_period(schedule).first()["caption"]
    store.write("hours_report", regional_hours_report(schedule, regions, metro_region, with_vip, with_ul))
    report = store.read("hours_report")
    export_by_region(report, path, caption=caption)
    return report
