"""Branch-network reconciliation: the branch plan against the master registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys, text
from ..operators.components import connected_components

RECON_COLUMNS = [
    "tb_name", "gosb_name", "vsp_mod", "subj_rf", "city", "street", "house", "address_add", "ul_address",
    "adr_equal", "format", "actions", "plan_dt_open", "plan_dt_close", "dt_close", "kun", "dt_kun", "fact_address",
]
NEW_OUTLET_SUFFIX = "_новое"


def plan_keyed(plan: DataFrame) -> DataFrame:
    """Plan rows with ``vsp_mod`` (code, else division_number, else division_новое) and padded ``gosb_key``."""
    k = keys.key_with_fallback("urf_code", "gosb", "vsp")
    return plan.withColumn("_k", k).withColumns({"vsp_mod": F.col("_k.vsp_mod"), "gosb_key": F.col("_k.gosb")}).drop("_k")


def registry_keyed(registry: DataFrame) -> DataFrame:
    """Registry rows with the fixed-width key, the house without apostrophes and a composed address."""
    house = F.replace(F.col("house"), F.lit("'"), F.lit(""))
    return registry.withColumns(
        {
            "vsp_mod": keys.key_from_fixed_width("vsp_code"),
            "house": house,
        }
    ).withColumn("fact_address", text.compose_address("city", "street", "house"))


def division_names(divisions: DataFrame) -> DataFrame:
    return divisions.select(keys.pad_code("gosb", 4).alias("gosb_key"), "gosb_name")


def reconciliation_rows(plan: DataFrame, registry: DataFrame, divisions: DataFrame) -> DataFrame:
    """Reconciliation rows with the address-check ``reason`` and a ``matched`` flag."""
    p = plan_keyed(plan).select(
        "vsp_mod", "gosb_key", "tb_name", "format", "actions", "kun",
        *[F.col(c).alias(f"{c}_plan") for c in ("subj_rf", "city", "ul_address", "fact_address")],
    )
    r = registry_keyed(registry).select(
        "vsp_mod", "street", "house", "address_add", F.lit(True).alias("_matched"),
        *[F.col(c).alias(f"{c}_reg") for c in ("subj_rf", "city", "ul_address", "fact_address")],
    )
    joined = p.join(r, on="vsp_mod", how="left").join(division_names(divisions), on="gosb_key", how="left")
    preferred = {c: F.coalesce(F.col(f"{c}_reg"), F.col(f"{c}_plan")) for c in ("subj_rf", "city", "ul_address", "fact_address")}
    rows = joined.withColumns(preferred)
    reason = text.address_check_reason("ul_address", "city", "house")
    return rows.withColumns(
        {
            "reason": reason,
            "adr_equal": F.when(reason.isin("city_missing", "house_missing"), F.lit(text.DIFFERS)).otherwise(F.lit(text.MATCHES)),
            "dt_kun": text.last_date_in_text("kun"),
            "plan_dt_open": F.lit(""),
            "plan_dt_close": F.lit(""),
            "dt_close": F.lit(""),
            "matched": F.coalesce(F.col("_matched"), F.lit(False)),
        }
    )


def branch_reconciliation(plan: DataFrame, registry: DataFrame, divisions: DataFrame) -> DataFrame:
    """The 18-column reconciliation report; NULLs become ''."""
    rows = reconciliation_rows(plan, registry, divisions)
    return rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in RECON_COLUMNS])


def address_check_cases(plan: DataFrame, registry: DataFrame) -> DataFrame:
    """Row counts of the reconciliation per address-check reason."""
    empty_divisions = plan.sparkSession.createDataFrame([], "gosb INT, gosb_name STRING")
    rows = reconciliation_rows(plan, registry, empty_divisions)
    return rows.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def division_branch_summary(plan: DataFrame, registry: DataFrame, divisions: DataFrame) -> DataFrame:
    """Per division: reconciliation rows, outlets, unmatched, mismatched, new and planned-action counts."""
    rows = reconciliation_rows(plan, registry, divisions).withColumn("gosb", F.col("vsp_mod").substr(1, 4))
    agg = rows.groupBy("gosb").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("vsp_mod").cast("bigint").alias("n_outlets"),
        F.count_if(~F.col("matched")).cast("bigint").alias("n_unmatched"),
        F.count_if(F.col("adr_equal") == text.DIFFERS).cast("bigint").alias("n_mismatch"),
        F.countDistinct(F.when(F.col("vsp_mod").endswith(NEW_OUTLET_SUFFIX), F.col("vsp_mod"))).cast("bigint").alias("n_new"),
        F.count_if(F.coalesce(F.col("actions"), F.lit("")) != "").cast("bigint").alias("n_actions"),
    )
    names = division_names(divisions).withColumnRenamed("gosb_key", "gosb")
    return agg.join(names, on="gosb", how="left").select(
        "gosb", "gosb_name", "n_rows", "n_outlets", "n_unmatched", "n_mismatch", "n_new", "n_actions"
    )


def _key_counts(plan: DataFrame, registry: DataFrame):
    pk = plan_keyed(plan).groupBy("vsp_mod").agg(F.count(F.lit(1)).alias("n_plan"))
    rk = registry.select(keys.key_from_fixed_width("vsp_code").alias("vsp_mod")).groupBy("vsp_mod").agg(
        F.count(F.lit(1)).alias("n_reg")
    )
    return pk, rk


def registry_plan_diff(plan: DataFrame, registry: DataFrame) -> DataFrame:
    """Keys present on exactly one side, with their row count there."""
    pk, rk = _key_counts(plan, registry)
    both = pk.join(rk, on="vsp_mod", how="full")
    return both.where(F.col("n_plan").isNull() | F.col("n_reg").isNull()).select(
        "vsp_mod",
        F.when(F.col("n_reg").isNull(), F.lit("plan_only")).otherwise(F.lit("registry_only")).alias("side"),
        F.coalesce(F.col("n_plan"), F.col("n_reg")).cast("bigint").alias("n_rows"),
    )


def duplicate_outlet_codes(plan: DataFrame, registry: DataFrame) -> DataFrame:
    """Keys with more than one row in the plan or the registry, and their fan-out in the reconciliation."""
    pk, rk = _key_counts(plan, registry)
    plan_rows = plan_keyed(plan).select(
        "vsp_mod", F.struct(*[F.col(c) for c in plan.columns]).alias("_row")
    )
    reg_rows = registry.select(
        keys.key_from_fixed_width("vsp_code").alias("vsp_mod"), F.struct(*[F.col(c) for c in registry.columns]).alias("_row")
    )
    p = plan_rows.groupBy("vsp_mod").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_row").alias("n_distinct")).withColumn("source", F.lit("plan"))
    r = reg_rows.groupBy("vsp_mod").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_row").alias("n_distinct")).withColumn("source", F.lit("registry"))
    dup = p.unionByName(r).where(F.col("n_rows") > 1)
    counts = pk.join(rk, on="vsp_mod", how="full")
    fan = F.when(F.col("n_plan").isNull(), F.lit(0)).when(F.col("n_reg").isNull(), F.col("n_plan")).otherwise(F.col("n_plan") * F.col("n_reg"))
    return dup.join(counts, on="vsp_mod", how="left").select(
        "source", "vsp_mod", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"), fan.cast("bigint").alias("recon_rows")
    )


def nearest_outlet_links(registry: DataFrame) -> DataFrame:
    """Declared nearest-outlet links with distance, mutuality and whether the target is known."""
    pairs = registry.where(F.col("vsp_code").isNotNull() & F.col("near_vsp").isNotNull()).select(
        keys.key_from_fixed_width("vsp_code").alias("vsp_mod"),
        keys.key_from_fixed_width("near_vsp").alias("near_mod"),
        F.col("near_vsp_dist"),
    ).where(F.col("vsp_mod") != F.col("near_mod"))
    links = pairs.groupBy("vsp_mod", "near_mod").agg(F.min("near_vsp_dist").alias("dist"))
    reverse = links.select(F.col("near_mod").alias("vsp_mod"), F.col("vsp_mod").alias("near_mod"), F.lit(True).alias("mutual"))
    known = registry.where(F.col("vsp_code").isNotNull()).select(
        keys.key_from_fixed_width("vsp_code").alias("near_mod")
    ).distinct().withColumn("near_known", F.lit(True))
    return (
        links.join(reverse, on=["vsp_mod", "near_mod"], how="left")
        .join(known, on="near_mod", how="left")
        .select("vsp_mod", "near_mod", "dist",
                F.coalesce(F.col("mutual"), F.lit(False)).alias("mutual"),
                F.coalesce(F.col("near_known"), F.lit(False)).alias("near_known"))
    )


def branch_clusters(registry: DataFrame, checkpoint_dir: str | None = None) -> DataFrame:
    """Connected groups of outlets linked by declared nearest-outlet links."""
    links = nearest_outlet_links(registry)
    edges = links.select(F.col("vsp_mod").alias("src"), F.col("near_mod").alias("dst"))
    nodes = (
        links.select(F.col("vsp_mod").alias("node"))
        .unionByName(links.select(F.col("near_mod").alias("node")))
        .unionByName(registry.where(F.col("vsp_code").isNotNull()).select(keys.key_from_fixed_width("vsp_code").alias("node")))
        .distinct()
    )
    comp = connected_components(nodes, edges, checkpoint_dir=checkpoint_dir)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comp.join(sizes, on="component").select(F.col("node").alias("vsp_mod"), F.col("component").alias("cluster"), "size")


def orphan_outlet_keys(orders: DataFrame, deliveries: DataFrame, expense: DataFrame, registry: DataFrame) -> DataFrame:
    """Outlet keys of the stock feeds that the registry does not know."""
    known = registry.select(keys.key_from_fixed_width("vsp_code").alias("vsp")).distinct()
    feeds = (
        orders.select(F.lit("orders").alias("feed"), "vsp", F.to_date("dttm").alias("d"))
        .unionByName(deliveries.select(F.lit("deliveries").alias("feed"), "vsp", F.col("dt").alias("d")))
        .unionByName(expense.select(F.lit("expense").alias("feed"), "vsp", F.col("dt").alias("d")))
    )
    counted = feeds.where(F.col("vsp").isNotNull()).groupBy("feed", "vsp").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.max("d").alias("last_dt")
    )
    return counted.join(known, on="vsp", how="left_anti").select("feed", "vsp", "n_rows", "last_dt")


def outlet_profile(
    orders: DataFrame,
    deliveries: DataFrame,
    expense: DataFrame,
    plan: DataFrame,
    registry: DataFrame,
    closing: DataFrame,
) -> DataFrame:
    """One row per known outlet key: plan/registry presence and its feed history."""
    plan_keys = plan_keyed(plan).select("vsp_mod").distinct().select(F.col("vsp_mod").alias("vsp"), F.lit(True).alias("in_plan"))
    reg_keys = registry.select(keys.key_from_fixed_width("vsp_code").alias("vsp")).distinct().withColumn("in_registry", F.lit(True))
    sales = expense.groupBy("vsp").agg(
        F.min("dt").alias("first_sale"), F.max("dt").alias("last_sale"), F.sum("expense_cnt").cast("bigint").alias("sales_all")
    )
    dl = deliveries.groupBy("vsp").agg(F.max("dt").alias("last_delivery"))
    od = orders.groupBy("vsp").agg(F.count(F.lit(1)).cast("bigint").alias("n_orders"), F.max("dttm").alias("last_order"))
    cb = closing.select("vsp", F.col("balance").alias("closing_balance"))
    all_keys = (
        orders.select("vsp").unionByName(deliveries.select("vsp")).unionByName(expense.select("vsp"))
        .unionByName(plan_keys.select("vsp")).unionByName(reg_keys.select("vsp"))
        .where(F.col("vsp").isNotNull() & (F.col("vsp") != "")).distinct()
    )
    out = all_keys
    for part in (plan_keys, reg_keys, sales, dl, od, cb):
        out = out.join(part, on="vsp", how="left")
    return out.select(
        "vsp",
        F.coalesce(F.col("in_plan"), F.lit(False)).alias("in_plan"),
        F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry"),
        "first_sale", "last_sale", "sales_all", "last_delivery",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
        "last_order", "closing_balance",
    )
