"""Column functions on hand-made values, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from outletflow.functions import dates, keys, numbers, text


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_key_from_slash_with_division_remap(spark):
    got = _eval(spark, ["12/345", "1/123456", "abc", "29/7", "38/29/4", None], lambda c: keys.remap_division(keys.key_from_slash(c)))
    assert got == ["0012_00345", "0001_123456", "abc", "8647_00007", "38/29_00004", None]


def test_key_from_dash(spark):
    got = _eval(spark, ["38-12-345", "38-29-7-x", "38-ab-7", "12-345", "12345", None], keys.key_from_dash)
    assert got == ["0012_00345", "0029_00007", "ab_00007", "12_345", "12345", None]


def test_key_from_underscore(spark):
    got = _eval(spark, ["038_12_345", "12_345", "123", None, "038_0012_00345", ""], keys.key_from_underscore)
    assert got == ["0012_00345", "0000_00345", "0012_00123", "", "0012_00345", "0000_00000"]


def test_key_from_fixed_width(spark):
    got = _eval(spark, ["0380012345", "038  18    1", None, "03886471"], keys.key_from_fixed_width)
    assert got == ["0012_00345", "0018_00001", "", "8647_00001"]


def test_key_from_prefixed(spark):
    got = _eval(spark, ["ВСП_038_12_345", "ВСП_12_345", "ВСП_99990"], keys.key_from_prefixed)
    assert got == ["038_12_00345", "0012_00345", "0000_99990"]


def test_key_with_fallback(spark):
    df = spark.createDataFrame(
        [(None, 29, 7), (None, 29, None), (None, 29, 0), ("038_12_345", 99, 1), (None, None, None)],
        "code string, gosb int, vsp int",
    )
    got = [tuple(r) for r in df.select(keys.key_with_fallback("code", "gosb", "vsp").alias("k")).select("k.vsp_mod", "k.gosb").collect()]
    assert got == [("0029_00007", "0029"), ("0029_новое", "0029"), ("0029_новое", "0029"), ("0012_00345", "0012"), ("0000_новое", "0000")]


def test_packs_and_amounts(spark):
    assert _eval(spark, [39, 40, 0, None], numbers.packs_to_units, "bigint") == [Decimal("3900.00"), Decimal("40.00"), Decimal("0.00"), None]
    got = _eval(spark, ["2000,00", "30,00", None, "н/д", "1000,50", "150"], numbers.amount_to_units)
    assert got == [Decimal("100.00"), Decimal("1.50"), Decimal("0.00"), None, None, Decimal("7.50")]


def test_client_short_name(spark):
    assert _eval(spark, ["Иванов Иван Ильич", "Иванов Пётр", "Single", None], text.client_short_name) == ["Иван Ильич", "П", None, None]


def test_last_date_in_text(spark):
    got = _eval(spark, ["от 1.2.19, изм. 15.03.2020", "нет", None, ""], text.last_date_in_text)
    assert got == ["15.03.2020", "", "", ""]


def test_settlement_prefix(spark):
    got = _eval(spark, ["г. Тверь", "пгт Лесной", "Москва", "р.п. Озёрный", "СВЕТЛОСТАВСК"], text.strip_settlement_prefix)
    # A prefix needs no separator, so a city starting with a prefix letter loses it.
    assert got == ["тверь", "лесной", "осква", "озёрный", "ветлоставск"]


def test_address_matches(spark):
    adr = "170000, г. Тверь, ул. Новая, 5"
    rows = [(adr, "г. Тверь", "5"), (adr, "г. Тверь", "б/н"), (adr, "г. Тверь", "7"), (adr, "г. Тверь", "5/2"),
            (adr, "г. Псков", "5"), ("", "г. Тверь", "5"), (adr, "г. Тверь", "")]
    df = spark.createDataFrame(rows, "a string, c string, h string")
    got = [r[0] for r in df.select(text.address_matches("a", "c", "h")).collect()]
    assert got == [text.MATCHES, text.MATCHES, text.DIFFERS, text.DIFFERS, text.DIFFERS, text.MATCHES, text.MATCHES]
    reasons = [r[0] for r in df.select(text.address_check_reason("a", "c", "h")).collect()]
    assert reasons == ["house_found", "house_found", "house_missing", "house_missing", "city_missing", "empty", "no_house"]


def test_ticket_fields_from_labelled_text(spark):
    # made-up ticket text for the test (placeholder phone and address)
    desc = ("Количество СИМ-карт для заказа: 100 Причина подкрепления: рост продаж Остатки СИМ карт в ВСП на начало дня: 12 "
            "ТБ-ГОСБ-ВСП: 38-12-345 Мобильный номер телефона: 000-000 Здание: г. Тверь, ул. Новая, 5")
    crlf = desc.replace(" Причина", "\r\nПричина") + "\nЗаказ СИМ-карт Вектор: повтор"
    df = spark.createDataFrame([(desc,), (crlf,), ("free prose",), (None,)], "d string")
    f = text.ticket_fields("d")
    rows = df.select(*[f[k].alias(k) for k in ["order_count_raw", "balance_raw", "vsp_src", "phone", "address", "reason"]]).collect()
    assert tuple(rows[0]) == ("100", "12", "38-12-345", "000-000", "г. Тверь, ул. Новая, 5", "рост продаж")
    assert rows[1]["order_count_raw"] == "100" and rows[1]["address"] == "г. Тверь, ул. Новая, 5"
    assert tuple(rows[2]) == (None,) * 6 and tuple(rows[3]) == (None,) * 6


def test_dayfirst_and_iso_parsing(spark):
    got = _eval(spark, ["23.4.2021 9:03", "30.01.2019 11:43:42", "12.03.2020", "31.02.2020 10:00", "не указано", None],
                dates.parse_dayfirst_timestamp)
    assert got == [dt.datetime(2021, 4, 23, 9, 3), dt.datetime(2019, 1, 30, 11, 43, 42), None, None, None, None]
    got = _eval(spark, ["2019-09-20 00:00:00", "2020-02-30", "-", "2021-06-29", None], dates.parse_iso_date)
    assert got == [dt.date(2019, 9, 20), None, None, dt.date(2021, 6, 29), None]
    got = _eval(spark, ["01.01.1900", "3.4.2020 12:00", "2020-04-03"], dates.parse_dayfirst_date)
    assert got == [dt.date(1900, 1, 1), dt.date(2020, 4, 3), None]


def test_period_caption(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 28), dt.date(2020, 4, 10)), (dt.date(2020, 12, 5), dt.date(2020, 12, 5))], "a date, b date")
    got = [r[0] for r in df.select(dates.period_caption("a", "b")).collect()]
    assert got == ["С 28 марта 2020г. по 10 апреля 2020г.", "05 декабря 2020г."]
