"""Decoding and typing of export lines, rejects, upserts and the import report.

Export lines below are made up for the tests: real exports are windows-1251
bytes, so every line is encoded that way here.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillroll.sources import exports as E

T0 = dt.datetime(2024, 3, 1, 12, 0)
SCHEMA = ("tenant_code string, file_name string, batch_id bigint, exported_at timestamp_ntz, "
          "line_no bigint, raw binary")


def lines(spark, rows):
    """rows: (file, batch, exported_at, line_no, text or bytes), tenant 'shop'."""
    out = []
    for f, b, t, n, text in rows:
        raw = text if isinstance(text, bytes) else text.encode("cp1251")
        out.append(("shop", f, b, t, n, bytearray(raw)))
    return spark.createDataFrame(out, SCHEMA)


def typed(spark, name, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(E.typed_value(F.col("v"), name).alias("t")).first().t


@pytest.mark.parametrize("value,expected", [
    ("1 234,50", Decimal("1234.50")), ("-3,5", Decimal("-3.50")), ("abc", None),
    ("1 234,50", None), ("", None), ("NULL", None), ("Неопределено", None), ("nan", None),
    ("2,675", Decimal("2.68")),
])
def test_money(spark, value, expected):
    assert typed(spark, "amount", value) == expected


@pytest.mark.parametrize("value,expected", [
    ("5.3.2024 9:05:00", dt.datetime(2024, 3, 5, 9, 5)), ("20240305090500", dt.datetime(2024, 3, 5, 9, 5)),
    ("2024-03-05 09:05:00", dt.datetime(2024, 3, 5, 9, 5)), ("05.03.2024", dt.datetime(2024, 3, 5)),
    ("2024-03-05", dt.datetime(2024, 3, 5)), ("31.02.2024", None), ("05.03.24", None),
    ("05.03.2024 09:05", None), ("01.01.0001", dt.datetime(1, 1, 1)),
])
def test_dates(spark, value, expected):
    assert typed(spark, "full_date", value) == expected


def test_other_kinds(spark):
    assert typed(spark, "hour", "12,9") == 12
    assert typed(spark, "duration", "-7,9") == -7
    assert [typed(spark, "is_active", v) for v in ["Да", "ИСТИНА", "1", "Нет", "x"]] == [True, True, True, False, False]
    u = "0aa5457b-194b-4000-a004-000000000014"
    assert typed(spark, "id", u.upper()) == u
    assert typed(spark, "id", "{" + u + "}") == u
    assert typed(spark, "store_id", u.replace("-", "")) == u
    assert typed(spark, "id", "123") is None
    assert typed(spark, "name", 'ООО "Ёж"') == 'ООО "Ёж"'


def test_decode_split_and_rejects(spark):
    el = lines(spark, [
        ("Скидки.txt", 1, T0, 1, "0aa5457b-194b-4000-a004-000000000014;Скидка 5%\r"),
        ("Скидки.txt", 1, T0, 2, "   \r"),                                 # blank: skipped
        ("Скидки.txt", 1, T0, 3, ";Без ключа;;"),                           # missing id
        ("Скидки.txt", 1, T0, 4, b"0aa5457b-194b-4000-a004-000000000015;\x98"),  # undefined byte
        ("ТорговыеТочки.txt", 1, T0, 1, "1d67e18d-62da-4000-8008-00003b9acacf;Магазин"),  # short row
    ])
    d = {(r.file_name, r.line_no): r for r in E.decode_lines(el).collect()}
    assert d[("ТорговыеТочки.txt", 1)].parts == ["1d67e18d-62da-4000-8008-00003b9acacf", "Магазин"]
    assert d[("Скидки.txt", 1)].parts == ["0aa5457b-194b-4000-a004-000000000014", "Скидка 5%"]
    assert d[("Скидки.txt", 2)].blank and not d[("Скидки.txt", 2)].undecodable
    assert d[("Скидки.txt", 4)].undecodable
    rej = {(r.file_name, r.line_no): (r.reason, r.missing_fields) for r in E.export_rejects(el).collect()}
    assert rej == {("Скидки.txt", 3): ("missing_key", "id"), ("Скидки.txt", 4): ("undecodable", None)}
    stores = E.typed_file(E.decode_lines(el), "ТорговыеТочки.txt").first()
    assert stores.manager_id is None and stores.accepted


def test_whole_numbers_have_no_bound_as_text(spark):
    """Made-up receipt headers with durations of any size."""
    head = "ПродажаЗаголовок.txt"
    values = ["2147483648", "-99999999999999999999,9", "1 000,99", "-0.5", ".5", "1.5e3", "12x", "21"]
    raw = [(head, 1, T0, i, ";".join(v if n == "duration" else "x" for n in E.LAYOUTS[head])) for i, v in enumerate(values)]
    found = {r.line_no: r.value for r in E.parse_export_fields(lines(spark, raw)).where("field = 'duration'").collect()}
    assert [found[i] for i in range(len(values))] == ["2147483648", "-99999999999999999999", "1000", "0", "0", "1500", None, "21"]
    assert [typed(spark, "duration", v) for v in ("2147483648", "21,7")] == [None, 21]
