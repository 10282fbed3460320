"""Table changes, the versioned store, ad-hoc SQL and the replenishment run."""

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from outletflow import schemas
from outletflow.operators import upsert
from outletflow.plans import adhoc, ingest, orders
from outletflow.sources import tables
from outletflow.sources.inputs import Inputs
from outletflow.sources.tables import TableStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30), (None, 31)], "k string, v int")
    once = upsert.upsert_by_key(target, batch, ["k"])
    assert _rows(once) == sorted([("a", 1), ("b", 20), ("c", 30), (None, 31)], key=str)
    assert _rows(upsert.upsert_by_key(once, batch, ["k"])) == _rows(once)


def test_reload_window_keeps_old_days_and_ignores_empty_batch(spark):
    d = dt.date(2021, 1, 1)
    target = spark.createDataFrame([(d, 1), (d + dt.timedelta(days=20), 2), (None, 3)], "dt date, v int")
    batch = spark.createDataFrame([(d + dt.timedelta(days=15), 9)], "dt date, v int")
    cut = d + dt.timedelta(days=10)
    got = {r.v for r in upsert.reload_if_nonempty(target, batch, "dt", cut).collect()}
    assert got == {1, 9, 3}
    empty = spark.createDataFrame([], "dt date, v int")
    assert {r.v for r in upsert.reload_if_nonempty(target, empty, "dt", cut).collect()} == {1, 2, 3}


def test_update_delete_insert_counts(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y"), (3, "y")], "a int, b string")
    new, n = upsert.update_where(df, F.col("b") == "y", {"a": F.col("a") * 10, "b": F.concat(F.col("b"), F.col("a").cast("string"))})
    assert n.first()[0] == 2
    assert _rows(new) == sorted([(1, "x"), (2, None), (30, "y3"), (30, "y3")], key=str)
    kept, d = upsert.delete_where(df, F.col("b") == "y")
    assert d.first()[0] == 2 and _rows(kept) == sorted([(1, "x"), (2, None)], key=str)
    both, i = upsert.insert_rows(df, spark.createDataFrame([(9, "z"), (9, "z")], "a int, b string"))
    assert i.first()[0] == 2 and both.count() == 6


def test_store_versions_and_catalog(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    assert store.read("balances").count() == 0
    rows = spark.createDataFrame([("0001_00001", dt.date(2020, 1, 1), Decimal("5.00"))], schemas.BALANCES)
    store.write("balances", rows)
    store.write("balances", rows.unionByName(rows))
    assert store.read("balances").count() == 2
    assert store.current_path("balances").endswith("v=00000002")
    cat = {(r.table_name, r.column_name): (r.position, r.data_type) for r in adhoc.list_catalog(store).collect()}
    assert cat[("balances", "balance")] == (3, "DECIMAL(18,2)")
    out = adhoc.insert_rows(store, "balances", rows)
    assert out.first()[0] == 1 and store.read("balances").count() == 3
    assert adhoc.delete_where(store, "balances", "balance = 5").first()[0] == 3
    assert store.read("balances").count() == 0


def test_templated_query_binds_parameters(spark):
    spark.createDataFrame([(1, "a"), (2, "b'; drop")], "n int, s string").createOrReplaceTempView("params_demo")
    got = adhoc.templated_query(spark, "SELECT n FROM params_demo WHERE s = {s}", {"s": "b'; drop"}).collect()
    assert [r.n for r in got] == [2]
    assert adhoc.preview_query(spark, "SELECT * FROM range(1000)").count() == 200


def test_sales_reload_matches_full_load(spark, data_dir):
    ops = Inputs(spark, os.path.join(data_dir, "sf0.001")).table("retail_operations")
    last = ops.agg(F.max("date_report")).first()[0]
    partial = ingest.expense_batch(ops.where(F.col("date_report") < F.lit(last - dt.timedelta(days=30))))
    reloaded = ingest.load_sales(partial, ops, days=14)
    # the rows the stand-in table missed lie after its cutoff, so one reload is not yet complete ...
    full = ingest.expense_batch(ops)
    twice = ingest.load_sales(ingest.load_sales(partial, ops, days=60), ops, days=60)
    assert _rows(twice) == _rows(full)
    # ... and a rerun of the same reload changes nothing
    assert _rows(ingest.load_sales(reloaded, ops, days=14)) == _rows(reloaded)


def test_add_columns(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "alter"))
    store.write("balances", spark.createDataFrame([("a", dt.date(2020, 1, 1), Decimal("1.00"))], schemas.BALANCES))
    store.write("notes", store.read("balances"))
    out = adhoc.add_columns(store, "notes", {"comment": "string", "checked": "boolean"})
    assert out.columns == ["vsp", "dt", "balance", "comment", "checked"] and out.first().comment is None


def test_replaced_days_leave_other_files_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    day = dt.date(2021, 6, 1)
    rows = [("a", day + dt.timedelta(days=i), Decimal(i)) for i in range(5)] + [("b", None, Decimal(9))]
    store.write("balances", spark.createDataFrame(rows, schemas.BALANCES))
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}

    cutoff = day + dt.timedelta(days=2)
    batch = spark.createDataFrame([("a", cutoff, Decimal(20)), ("c", day, Decimal(1))], schemas.BALANCES)
    expected = {("a", day, 0), ("a", day + dt.timedelta(days=1), 1), ("b", None, 9), ("a", cutoff, 20)}
    stopped = store.replace_days("balances", batch, cutoff)
    assert {(r.vsp, r.dt, int(r.balance)) for r in store.read("balances").collect()} == expected
    (Path(stopped) / "_SUCCESS").unlink()  # as a stopped write leaves it
    assert store.read("balances").count() == 6
    for _ in range(2):
        store.replace_days("balances", batch, cutoff)
        assert {(r.vsp, r.dt, int(r.balance)) for r in store.read("balances").collect()} == expected
    assert all(p.stat().st_mtime_ns == at for p, at in before.items())

    store.replace_days("balances", batch.where("vsp = 'c'"), day, day)
    assert {(r.vsp, r.dt) for r in store.read("balances").where("balance < 9").collect()} == {("c", day), ("a", day + dt.timedelta(days=1))}
    store.write("balances", store.read("balances"))
    assert store.read("balances").count() == 4


def test_stored_sales_reload_equals_reload_in_memory(spark, data_dir, tmp_path):
    ops = Inputs(spark, os.path.join(data_dir, "sf0.001")).table("retail_operations")
    last = ops.agg({"date_report": "max"}).first()[0]
    partial = ingest.expense_batch(ops.where(ops.date_report < last - dt.timedelta(days=5)), since=ingest.DEFAULT_SALES_START)
    store = TableStore(spark, str(tmp_path))
    store.write("expense", partial)
    expected = _rows(ingest.load_sales(partial, ops))
    assert _rows(ingest.reload_stored_sales(store, ops)) == expected
    assert _rows(ingest.reload_stored_sales(store, ops)) == expected


def test_order_versions_restore_past_tables(spark, data_dir):
    tickets = Inputs(spark, os.path.join(data_dir, "sf0.001")).table("order_tickets").cache()
    versions = orders.order_versions(tickets.union(tickets.limit(50))).cache()
    first, last = tickets.agg(F.min("exported_at"), F.max("exported_at")).first()
    for moment in (first, first + (last - first) / 2, last):
        current = versions.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
        loaded = ingest.order_tickets_batch(tickets.where(F.col("exported_at") <= F.lit(moment)))
        assert _rows(current.select(loaded.columns)) == _rows(loaded)
    assert versions.where("version > 1").count() > 0
    tickets.unpersist()
    versions.unpersist()


def _files(folder, part=""):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet") if part in str(p)}


def test_upserts_write_only_their_rows_and_merge_only_touched_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=8)
    schema = "id string, part int, v int"
    expected = {}

    def upsert_rows(rows):
        expected.update({(r[0], r[1]): r[2] for r in rows})
        before = _files(tmp_path)
        path = store.upsert("stock", spark.createDataFrame(rows, schema).coalesce(1), ["id", "part"])
        assert {p: at for p, at in _files(tmp_path).items() if not str(p).startswith(path)} == before
        assert {(r.id, r.part): r.v for r in store.read("stock").collect()} == expected
        assert store.read("stock").count() == len(expected)

    upsert_rows([(f"k{i}", i % 3, i) for i in range(100)] + [(None, 1, 7)])
    upsert_rows([("k1", 1, -1), ("new", None, 5), (None, 1, 8)])
    store.merge("stock")
    merged = _files(tmp_path, "_bucket=")
    assert len(merged) == 8 and len(_files(tmp_path)) == 8
    upsert_rows([("k1", 1, -2), ("k1", 1, -2)][:1])
    stopped = store.upsert("stock", spark.createDataFrame([("k5", 2, 99)], schema), ["id", "part"])
    (Path(stopped) / "_SUCCESS").unlink()  # as a stopped write leaves it
    assert {(r.id, r.part): r.v for r in store.read("stock").collect()} == expected
    upsert_rows([("k5", 2, 99)])
    store.merge("stock")
    after = _files(tmp_path, "_bucket=")
    assert len(after) == 8 and 6 <= len(merged.items() & after.items()) < 8
    store.merge("stock")
    assert _files(tmp_path, "_bucket=") == after
    assert {(r.id, r.part): r.v for r in store.read("stock").collect()} == expected


def test_many_loads_leave_few_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 4)
    store = TableStore(spark, str(tmp_path), buckets=2)
    store.write("stock", spark.createDataFrame([(i, 0) for i in range(10)], "id int, v int"))
    for n in range(15):
        store.upsert("stock", spark.createDataFrame([(n % 12, n)], "id int, v int").coalesce(1), ["id"])
    assert {r.id: r.v for r in store.read("stock").collect()} == {i: i + 12 if i < 3 else i for i in range(12)}
    assert len(list((tmp_path / "stock").iterdir())) <= 7
    day = dt.date(2021, 1, 1)
    for n in range(12):
        store.replace_days("balances", spark.createDataFrame([(str(n), day, Decimal(n))], schemas.BALANCES).coalesce(1), day)
    assert _rows(store.read("balances")) == [("11", day, Decimal(11))]
    assert len(list((tmp_path / "balances").iterdir())) <= 6


def test_merged_reloads_leave_one_part(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    day = dt.date(2021, 1, 1)
    for n in range(9):
        rows = [(str(n), day + dt.timedelta(days=n + i), Decimal(n)) for i in range(3)]
        store.replace_days("balances", spark.createDataFrame(rows, schemas.BALANCES).coalesce(1), day + dt.timedelta(days=n))
    before = _rows(store.read("balances"))
    assert len(before) == 11 and len(list((tmp_path / "balances").iterdir())) == 10
    other = TableStore(spark, str(tmp_path))  # a later process, which didn't write these folders
    other.merge("balances")
    assert len(list((tmp_path / "balances").iterdir())) == 11
    assert _rows(other.read("balances")) == before
    store.replace_days("balances", store.read("balances").where("vsp = '8'"), day + dt.timedelta(days=8))
    store.merge("balances")
    assert _rows(store.read("balances")) == before
    assert len(list((tmp_path / "balances").iterdir())) == 2  # its own result, and that of the other process
    store.upsert("balances", spark.createDataFrame([("x", day, Decimal(1))], schemas.BALANCES), ["vsp", "dt"])
    store.replace_days("balances", spark.createDataFrame([], schemas.BALANCES), day, day)
    assert store.read("balances").count() == 10
