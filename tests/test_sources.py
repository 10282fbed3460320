"""Export readers: round trips through CSV and workbooks written by the test."""

import datetime as dt
import os

from outletflow import schemas
from outletflow.plans import ingest
from outletflow.sources import files, workbooks
from outletflow.sources.inputs import Inputs
from xlsx_writer import write_xlsx


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ticket_export_round_trip(spark, data_dir, scratch_dir):
    tickets = Inputs(spark, os.path.join(data_dir, "sf0.001")).table("order_tickets")
    path = os.path.join(scratch_dir, "tickets_csv")
    files.write_ticket_export(tickets, path)
    stamp = dt.datetime(2021, 7, 1, 6, 0)
    back = files.read_ticket_export(spark, path, exported_at=stamp)
    assert back.count() == tickets.count()
    cols = [c for c in schemas.ORDER_TICKETS.fieldNames() if c != "exported_at"]
    assert _rows(back.select(*cols)) == _rows(tickets.select(*cols))
    # multi-line descriptions survive, so the parsed orders agree too
    parsed = ingest.order_tickets_batch(back)
    assert parsed.count() == tickets.select("ticket_id").distinct().count()


def test_cp1251_schedule_round_trip(spark, scratch_dir):
    # made-up schedule rows for the test
    header = "tb;gosb;vsp;category_serv;subj_rf;city;address;dt;worktime;dinner_time;vip;fa_metro\n"
    body = "Северный банк;131;1;обслуживание физических лиц;Северная обл.;г. Ольхоставск;608309, ул. Новая, 52;2020-03-28;09:00-16:00;;0;\n"
    path = os.path.join(scratch_dir, "schedule.csv")
    with open(path, "wb") as f:
        f.write((header + body).encode("cp1251"))
    df = files.read_hours_schedule(spark, path)
    r = df.collect()[0]
    assert (r.tb, r.gosb, r.vsp, r.city, r.dt, r.vip) == ("Северный банк", 131, 1, "г. Ольхоставск", dt.date(2020, 3, 28), 0)


def test_delivery_workbooks_by_header(spark, scratch_dir):
    # made-up delivery rows for the test
    folder = os.path.join(scratch_dir, "auto")
    os.makedirs(folder)
    head = ["Дата поставки", "ВСП", "Кол-во доставл", "ID Обращения", "ID Организации ВК", "Статус", "Лишняя"]
    write_xlsx(os.path.join(folder, "a.xlsx"), {"Sheet1": [head, [dt.date(2020, 3, 7), "12/345", 39, "AP1", "5", "Доставлено", "x"],
                                                            ["-", "29/7", 500, "AP2", None, None, "y"]]})
    write_xlsx(os.path.join(folder, "b.xlsx"), {"Other": [["z"]], "Sheet1": [head, [None, "нет данных", None, "AP3", "7", "Выполнено", None]]})
    raw = workbooks.read_auto_delivery_workbooks(spark, folder)
    got = {r.id: (r.dt, r.vsp, r.delivery_cnt, r.is_delivered) for r in ingest.auto_deliveries_batch(raw).collect()}
    assert got["AP1"] == (dt.date(2020, 3, 7), "0012_00345", 3900, 1)
    assert got["AP2"][:3] == (None, "8647_00007", 500)
    assert got["AP3"] == (None, "нет данных", None, None)


def test_plan_workbook_by_letter(spark, scratch_dir):
    path = os.path.join(scratch_dir, "plan.xlsx")
    row = {"D": "038_12_345", "F": 12, "G": 345, "K": "170000, г. Тверь, ул. Новая, 5", "M": "Северный банк", "P": "г. Тверь", "AH": "от 1.2.19"}
    write_xlsx(path, {}, {workbooks.BRANCH_PLAN_SHEET: [{"D": "Код"}, row]})
    plan = workbooks.read_branch_plan_workbook(spark, path).collect()
    assert len(plan) == 1
    r = plan[0]
    assert (r.urf_code, r.gosb, r.vsp, r.city, r.kun, r.format) == ("038_12_345", 12, 345, "г. Тверь", "от 1.2.19", None)


def test_large_sheet_comes_back_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "big.xlsx")
    rows = [["vsp_name", "work_time", "dt", "note"]] + [[f"ВСП_{i % 50}_{i}", "09:00-18:00", dt.date(2020, 4, 1), None] for i in range(25_000)]
    write_xlsx(path, {"Лист1": rows})
    df = workbooks.read_hours_raw_workbooks(spark, path)
    assert df.count() == 25_000
    assert df.where(df.dt == dt.date(2020, 4, 1)).count() == 25_000
    assert df.select("vsp_name").distinct().count() == 25_000
